"""Streaming jobs that update the weekly charts and artist leaderboards from out-of-order captures."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from chartlab.analytics.leaderboards import MAX_RANK, build_leaderboard
from chartlab.analytics.weekly import (
    CAPTURE_ORDER,
    WEEK,
    WEEKLY_COLUMNS,
    deal_by_page,
    lowest_ranks,
    newest_captures,
)
from chartlab.operators.joins import broadcast_if_small, disable_broadcast
from chartlab.operators.picking import last_per_key
from chartlab.runtime import materialize, materialize_with_metrics
from chartlab.schemas import (
    BIGINT,
    CHART_ENTRIES,
    DATE,
    INT,
    STATS_RESPONSES,
    TEXT,
    TIMESTAMP,
    TableSpec,
)
from chartlab.sources.entries import SONG_KEY, complete_entries, with_main_artist
from chartlab.sources.responses import parse_stats_hits
from chartlab.sources.tables import Table
from chartlab.streaming.counters import increment_counts, deduplicate_stream
from chartlab.streaming.runner import (
    get_checkpoint_dir,
    read_landing_stream,
    run_stream,
)

LIVE_WEEKLY_CHART = TableSpec(
    "live_weekly_chart",
    {
        "chart": TEXT,
        "chart_date": DATE,
        "title": TEXT,
        "artist": TEXT,
        "rank": BIGINT,
        "page_id": BIGINT,
        "fetched_at": TIMESTAMP,
    },
    key=("chart", "chart_date"),
    unique_key=False,
    shared=("fetched_at", "page_id"),
)
ARTIST_SONG_COUNTS = TableSpec(
    "artist_song_counts",
    {"artist": TEXT, "frequency": BIGINT, "batch_id": BIGINT},
    key=("artist",),
)
LIVE_ARTIST_FREQUENCY = TableSpec(
    "live_artist_frequency", {"position": INT, "artist": TEXT, "frequency": BIGINT}
)
CURRENT_SONG_COUNTS = TableSpec(
    "current_song_counts",
    {"title": TEXT, "artist": TEXT, "listeners": BIGINT, "playcount": BIGINT},
    key=("title", "artist"),
)
LIVE_ARTIST_PLAYCOUNTS = TableSpec(
    "live_artist_playcounts",
    {
        "artist": TEXT,
        "songs": BIGINT,
        "total_listeners": BIGINT,
        "total_playcount": BIGINT,
    },
    key=("artist",),
)


def upsert_chart_weeks(chart_table: Table, entries: DataFrame) -> None:
    """Upsert the weeks for which ``entries`` contain a newer page or more rows of the current page.

    Each write records its pages as metadata, which is used to select the latest page per week.
    Stored rows are read once, only for pages continued in this batch and within its date range.
    The entries are shuffled once, without the page-level columns.
    """
    entries = complete_entries(entries)
    batch_pages, *date_range = materialize_with_metrics(
        _count_rows_per_page(entries), F.min("chart_date"), F.max("chart_date")
    )
    in_date_range = col("chart_date").between(*date_range)
    stored_rows = chart_table.read().filter(in_date_range)
    stored_pages = materialize(chart_table.read_sets().filter(in_date_range))
    all_pages = stored_pages.unionByName(batch_pages)
    candidate_pages = all_pages.groupBy(*WEEK, *CAPTURE_ORDER).agg(
        F.sum("rows").alias("rows")
    )
    latest_pages = materialize(
        newest_captures(candidate_pages).join(
            disable_broadcast(batch_pages), "page_id", "left_semi"
        )
    )
    stale_page_ids = batch_pages.select("page_id").join(
        disable_broadcast(latest_pages), "page_id", "left_anti"
    )
    continued_page_ids = stored_pages.select("page_id").join(
        disable_broadcast(latest_pages), "page_id", "left_semi"
    )

    rank_columns = ["page_id", *SONG_KEY, "rank"]
    new_rows = with_main_artist(
        entries.join(broadcast_if_small(stale_page_ids), "page_id", "left_anti")
    )
    existing_rows = stored_rows.join(
        broadcast_if_small(continued_page_ids), "page_id", "left_semi"
    )
    partitioned_rows = deal_by_page(
        new_rows.select(*rank_columns).union(existing_rows.select(*rank_columns)),
        latest_pages,
    )
    chart_table.upsert(
        lowest_ranks(partitioned_rows).join(
            latest_pages.hint("shuffle_hash"), "page_id"
        ),
        sets=latest_pages,
    )


def count_new_songs(output_dir: str, songs: DataFrame, batch_id: int) -> None:
    """Add newly seen songs to the per-artist counts and overwrite the leaderboard."""
    counts_table = Table(songs.sparkSession, output_dir, ARTIST_SONG_COUNTS)
    increment_counts(
        counts_table,
        songs.groupBy("artist").agg(count("*").alias("frequency")),
        batch_id,
    )
    leaderboard = build_leaderboard(counts_table.read(), "artist", "frequency")
    Table(songs.sparkSession, output_dir, LIVE_ARTIST_FREQUENCY).replace(leaderboard)


def update_artist_totals(output_dir: str, song_counts: DataFrame) -> None:
    """Upsert the latest song counts and recompute the totals of the affected artists."""
    song_counts_table = Table(song_counts.sparkSession, output_dir, CURRENT_SONG_COUNTS)
    song_counts_table.upsert(song_counts)
    totals = (
        song_counts_table.read()
        .join(
            broadcast_if_small(song_counts.select("artist").distinct()),
            "artist",
            "left_semi",
        )
        .groupBy("artist")
        .agg(
            count("*").alias("songs"),
            _sum_or_null("listeners"),
            _sum_or_null("playcount"),
        )
    )
    Table(song_counts.sparkSession, output_dir, LIVE_ARTIST_PLAYCOUNTS).upsert(totals)


def stream_weekly_chart_job(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    files_per_batch: int | None = None,
    single_batch: bool = False,
) -> DataFrame:
    """Incrementally update the weekly chart table, handling late and corrected captures."""
    chart_table = Table(spark, output_dir, LIVE_WEEKLY_CHART)
    run_stream(
        read_landing_stream(spark, landing_dir, CHART_ENTRIES, files_per_batch),
        lambda entries, _: upsert_chart_weeks(chart_table, entries),
        get_checkpoint_dir(output_dir, "stream_weekly_chart"),
        single_batch,
    )
    return chart_table.read().select(*WEEKLY_COLUMNS)


def stream_artist_frequency_job(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    files_per_batch: int | None = None,
    single_batch: bool = False,
) -> DataFrame:
    """Maintain a leaderboard of the 15 artists with the most distinct top-100 songs."""
    entries = complete_entries(
        read_landing_stream(spark, landing_dir, CHART_ENTRIES, files_per_batch)
    )
    run_stream(
        deduplicate_stream(
            with_main_artist(entries.filter(col("rank") <= MAX_RANK)).select(*SONG_KEY)
        ),
        partial(count_new_songs, output_dir),
        get_checkpoint_dir(output_dir, "stream_artist_frequency"),
        single_batch,
        stateful=True,
    )
    return Table(spark, output_dir, LIVE_ARTIST_FREQUENCY).read()


def stream_artist_playcounts_job(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    files_per_batch: int | None = None,
    single_batch: bool = False,
) -> DataFrame:
    """Maintain each artist's total play count, using the latest count for each song."""
    hits = parse_stats_hits(
        read_landing_stream(spark, landing_dir, STATS_RESPONSES, files_per_batch)
    )
    run_stream(
        last_per_key(hits, SONG_KEY, ["fetched_at", "response_id"]),
        lambda song_counts, _: update_artist_totals(output_dir, song_counts),
        get_checkpoint_dir(output_dir, "stream_artist_playcounts"),
        single_batch,
        stateful=True,
    )
    return Table(spark, output_dir, LIVE_ARTIST_PLAYCOUNTS).read()


def _count_rows_per_page(df: DataFrame) -> DataFrame:
    return df.groupBy(*WEEK, *CAPTURE_ORDER).agg(count("*").alias("rows"))


def _sum_or_null(column: str) -> Column:
    """Sum a column, returning null on bigint overflow so extreme counts cannot fail the stream."""
    decimal_sum = F.sum(col(column).cast("decimal(19, 0)"))
    return decimal_sum.try_cast("bigint").alias(f"total_{column}")
