"""End-to-end pipelines, from captured inputs to a complete store and its reports.

Every stage is incremental and processes only what is missing from the store. To resume an
interrupted pipeline, rerun it; it keeps no state outside the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from chartlab.operators.identifiers import largest_id
from chartlab.plans.ingest import ingest_chart_job, ingest_entries
from chartlab.plans.maintenance import row_counts
from chartlab.plans.reports import publish_reports_job
from chartlab.plans.track_metadata import (
    enrich_track_metadata,
    enrich_track_metadata_job,
)
from chartlab.plans.track_stats import enrich_track_stats, enrich_track_stats_job
from chartlab.runtime import run_in_parallel
from chartlab.schemas import (
    CHART_ENTRIES,
    CHART_PAGES,
    SEARCH_RESPONSES,
    SONGS,
    STATS_RESPONSES,
)
from chartlab.sources.pages import extract_chart_entries
from chartlab.sources.store import Store, open_store
from chartlab.sources.tables import read_table


def enrich_store(store: Store, data_dir: str) -> None:
    """Run both enrichment jobs in parallel.

    They write to different tables and do not depend on each other's columns.
    """
    spark = store.spark
    run_in_parallel(
        spark,
        lambda: enrich_track_stats(store, read_table(spark, data_dir, STATS_RESPONSES)),
        lambda: enrich_track_metadata(
            store, read_table(spark, data_dir, SEARCH_RESPONSES)
        ),
    )


def refresh_and_report_job(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    report_dir: str | None = None,
) -> DataFrame:
    """Ingest new pages into the store, run both enrichment jobs and publish the reports.

    Returns the published records, plus each table's row count under the report name ``row_counts``.
    """
    store = open_store(spark, store_dir, seed_dir=data_dir)
    ingest_entries(
        store, extract_chart_entries(read_table(spark, data_dir, CHART_PAGES))
    )
    enrich_store(store, data_dir)
    table_counts = row_counts(store).select(
        lit("row_counts"), "position", "table_name", col("row_count").cast("double")
    )
    return publish_reports_job(spark, store.folder, report_dir).union(table_counts)


def rebuild_store_job(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build a store from scratch using the entry archive, the pages and the responses.

    The archive is loaded first because it is the older source. Returns every song with its
    artist, album and stats.
    """
    store = open_store(spark, store_dir)
    ingest_entries(store, read_table(spark, data_dir, CHART_ENTRIES))
    ingest_entries(
        store, extract_chart_entries(read_table(spark, data_dir, CHART_PAGES))
    )
    enrich_store(store, data_dir)
    return store.song_details().select(
        *SONGS.columns,
        "artist",
        "spotify_album_id",
        "album_name",
        "listeners",
        "playcount",
    )


def update_store_in_place_job(
    spark: SparkSession, data_dir: str, store_dir: str, limit: int | None = None
) -> DataFrame:
    """Run ingest and both enrichment jobs sequentially on a store written by another tool.

    The store may be plain Parquet files in a legacy layout. They are neither imported nor modified:
    each job writes only its new rows alongside them. Returns every song with its artist, album and
    stats; ``is_new`` flags the songs added by this run.
    """
    store = open_store(spark, store_dir)
    is_new = col("song_id") > largest_id("song_id", [store.songs.read()])
    for job in (ingest_chart_job, enrich_track_stats_job, enrich_track_metadata_job):
        job(spark, data_dir, store_dir, limit)
    columns = [*SONGS.columns, "artist", "spotify_album_id", "listeners", "playcount"]
    return store.song_details().select(*columns, is_new.alias("is_new"))
