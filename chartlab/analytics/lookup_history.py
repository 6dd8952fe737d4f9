"""Time series from repeated lookups, for metrics where the store holds only one value per song.

Responses are ordered by fetch time, not ingestion time. Popular songs are looked up far more often
than others, so to avoid skew no window partition here holds all responses for one song.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    desc,
    last,
    lead,
    lit,
    struct,
    trunc,
    try_subtract,
    when,
)

from chartlab.analytics.weekly import WEEK, current_entries, lowest_ranks
from chartlab.functions.measures import microseconds_between
from chartlab.operators.joins import join_aggregate
from chartlab.operators.ordering import with_lag
from chartlab.operators.picking import last_per_key
from chartlab.schemas import CHART_ENTRIES, SEARCH_RESPONSES, STATS_RESPONSES
from chartlab.sources.entries import SONG_KEY, complete_entries, with_main_artist
from chartlab.sources.responses import parse_search_hits, parse_stats_hits
from chartlab.sources.tables import publish, read_table, read_tables

MICROSECONDS_PER_DAY = 86_400e6


def compute_playcount_growth(responses: DataFrame) -> DataFrame:
    """Compute listener and play deltas between consecutive statistics hits for each song."""
    observations = last_per_key(
        parse_stats_hits(responses), [*SONG_KEY, "fetched_at"], ["response_id"]
    )
    lagged = with_lag(
        observations,
        SONG_KEY,
        ["fetched_at"],
        ["response_id", "fetched_at", "listeners", "playcount"],
    )
    listeners_gained = try_subtract("listeners", "previous.listeners")
    plays_gained = try_subtract("playcount", "previous.playcount")
    elapsed_micros = microseconds_between(col("previous.fetched_at"), col("fetched_at"))
    has_decreased = (col("listeners") < col("previous.listeners")) | (
        col("playcount") < col("previous.playcount")
    )
    return lagged.rows.filter(col("previous").isNotNull()).select(
        "response_id",
        "artist",
        "title",
        col("previous.response_id").alias("previous_response_id"),
        listeners_gained.alias("listeners_gained"),
        plays_gained.alias("plays_gained"),
        (plays_gained / (elapsed_micros / MICROSECONDS_PER_DAY)).alias("plays_per_day"),
        has_decreased.alias("fell"),
    )


def popularity_history(responses: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each track's popularity, with contiguous validity periods.

    ``valid_to`` is exclusive and is null for the current period. A new period starts whenever
    popularity changes. Observations are numbered sequentially, so a period's observation count is
    the difference between its starting sequence number and that of the next period.
    """
    track_key = "spotify_track_id"
    hits = parse_search_hits(responses).select(
        track_key,
        "fetched_at",
        "response_id",
        col("spotify_track_popularity").alias("popularity"),
    )
    non_null_hits = hits.dropna(subset="popularity")
    observations = last_per_key(
        non_null_hits, [track_key, "fetched_at"], ["response_id"]
    )
    lagged = with_lag(observations, [track_key], ["fetched_at"], ["popularity"])
    is_change = ~col("popularity").eqNullSafe(col("previous.popularity"))
    period_starts = lagged.rows.filter(is_change).select(
        track_key, "fetched_at", "popularity", col("sequence").alias("start")
    )
    periods = with_lag(
        period_starts, [], [desc("start")], [track_key, "fetched_at", "start"]
    ).rows
    next_period = col("previous")
    end_sequence = coalesce(next_period["start"], lit(lagged.size + 1))
    return periods.select(
        track_key,
        col("fetched_at").alias("valid_from"),
        when(next_period[track_key] == col(track_key), next_period["fetched_at"]).alias(
            "valid_to"
        ),
        "popularity",
        (end_sequence - col("start")).alias("observations"),
    )


def join_plays_as_of_chart_date(entries: DataFrame, responses: DataFrame) -> DataFrame:
    """As-of join each chart entry to the song's latest counts fetched before the chart date.

    Each song's last hit per day is unioned with the start dates of the quarters in which it
    charted, splitting those quarters into periods with constant counts. Window partition size is
    therefore bounded by the date range, and each entry is compared with at most one period per day
    of its quarter, regardless of how many charts list the song or how often it was looked up.
    Entries are deduplicated after the join to reuse its partitioning, so they are shuffled once.
    """
    stats_cols = ["response_id", "listeners", "playcount"]
    chart_date = col("chart_date")
    since = col("since")
    until = col("until")
    hits = parse_stats_hits(responses).withColumn("day", col("fetched_at").cast("date"))
    daily_hits = last_per_key(
        hits, [*SONG_KEY, "day"], ["fetched_at", "response_id"]
    ).select(
        *SONG_KEY, date_add("day", 1).alias("since"), struct(*stats_cols).alias("hit")
    )
    entry_quarters = complete_entries(entries).select(
        "title", "raw_artist", _quarter_start(chart_date).alias("since")
    )
    song_quarters = (
        with_main_artist(entry_quarters.distinct())
        .select(*SONG_KEY, "since")
        .distinct()
    )
    song_window = Window.partitionBy(*SONG_KEY).orderBy(since, col("hit").isNotNull())
    periods = song_quarters.unionByName(daily_hits, allowMissingColumns=True).select(
        *SONG_KEY,
        _quarter_start(since).alias("quarter"),
        since,
        lead(since).over(song_window).alias("until"),
        last("hit", ignorenulls=True).over(song_window).alias("known"),
    )
    # A quarter is either covered without gaps or, if it has no known counts, dropped entirely.
    covered_periods = periods.filter(
        col("known").isNotNull() | (_quarter_start(until) == col("quarter"))
    )
    chart_entries = current_entries(entries).withColumn(
        "quarter", _quarter_start(chart_date)
    )
    joined = join_aggregate(
        chart_entries, covered_periods, [*SONG_KEY, "quarter"], "left"
    ).filter(
        (since.isNull() | (since <= chart_date))
        & (until.isNull() | (chart_date < until))
    )
    deduplicated = lowest_ranks(
        joined.select(*WEEK, *SONG_KEY, "quarter", "rank", "known.*")
    )
    return deduplicated.select(*WEEK, *SONG_KEY, "rank", *stats_cols)


def playcount_growth_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute plays gained per day from repeated statistics lookups and flag decreasing counts."""
    return compute_playcount_growth(read_table(spark, data_dir, STATS_RESPONSES))


def popularity_history_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each track's popularity history as an SCD Type 2 table."""
    history = popularity_history(read_table(spark, data_dir, SEARCH_RESPONSES))
    return publish(history, output_dir, "popularity_history")


def plays_at_chart_date_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each chart entry with the latest listener and play counts before its chart date."""
    return join_plays_as_of_chart_date(
        *read_tables(spark, data_dir, CHART_ENTRIES, STATS_RESPONSES)
    )


def _quarter_start(date_col: Column) -> Column:
    return trunc(date_col, "quarter")
