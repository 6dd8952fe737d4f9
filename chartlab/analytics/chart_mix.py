"""Chart composition: top artists per year and release-decade shares per week."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    lit,
    when,
    year,
)

from chartlab.analytics.leaderboards import LEADERBOARD_SIZE, MAX_RANK
from chartlab.analytics.weekly import weekly_chart
from chartlab.functions.measures import percentage
from chartlab.functions.tracks import decade
from chartlab.operators.picking import top_k_per_group
from chartlab.schemas import ARTISTS, CHART_ENTRIES, SONGS
from chartlab.sources.entries import SONG_KEY
from chartlab.sources.store import with_artist_name
from chartlab.sources.tables import read_table, read_tables

UNKNOWN_DECADE = -1


def rank_top_artists_by_year(
    weekly: DataFrame, k: int = LEADERBOARD_SIZE, max_rank: int = MAX_RANK
) -> DataFrame:
    """Return the top ``k`` artists per chart and year by appearances at ``max_rank`` or better."""
    totals = (
        weekly.filter(col("rank") <= max_rank)
        .groupBy("chart", year("chart_date").alias("chart_year"), "artist")
        .agg(
            count("*").alias("appearances"),
            count_distinct("title").alias("songs"),
            F.min("rank").alias("best_rank"),
            avg("rank").alias("avg_rank"),
        )
    )
    group_cols = ["chart", "chart_year"]
    top_artists = top_k_per_group(
        totals, group_cols, [desc("appearances"), desc("artist")], k
    )
    return top_artists.select(
        *group_cols,
        "position",
        "artist",
        "appearances",
        "songs",
        "best_rank",
        "avg_rank",
    )


def compute_weekly_decade_shares(
    weekly: DataFrame, songs: DataFrame, artists: DataFrame, max_rank: int = MAX_RANK
) -> DataFrame:
    """Compute each release decade's share of entries per chart date, across all charts.

    Entries are pre-aggregated by song and date, so a song on many charts joins once per date.
    """
    entry_counts = (
        weekly.filter(col("rank") <= max_rank)
        .groupBy("chart_date", *SONG_KEY)
        .agg(count("*").alias("places"))
    )
    song_decade = coalesce(decade(col("spotify_release_year")), lit(UNKNOWN_DECADE))
    explicit_count = when(col("spotify_explicit") == 1, col("places")).otherwise(0)
    decade_counts = (
        entry_counts.join(with_artist_name(songs, artists), SONG_KEY, "left")
        .groupBy("chart_date", song_decade.alias("decade"))
        .agg(
            F.sum("places").alias("places"),
            F.sum(explicit_count).alias("explicit_places"),
        )
    )
    date_total = F.sum("places").over(Window.partitionBy("chart_date"))
    return decade_counts.withColumn("share_pct", percentage(col("places"), date_total))


def artist_leaders_by_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 15 artists with the most top-100 appearances on each chart in each year."""
    return rank_top_artists_by_year(
        weekly_chart(read_table(spark, data_dir, CHART_ENTRIES))
    )


def decade_mix_by_week_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly chart share by release decade to show older songs re-entering the charts."""
    entries, songs, artists = read_tables(
        spark, data_dir, CHART_ENTRIES, SONGS, ARTISTS
    )
    return compute_weekly_decade_shares(weekly_chart(entries), songs, artists)
