"""Size-limited batch mode: each run processes the next few items, resuming from the store.

Useful for trial runs on live data, or for fetchers with a small quota. A lookup miss stays at the
head of its queue, so enough permanent misses block it; ``lookups.lookup_responses_job`` finds them.
Each function returns the items in its batch, with their ``slot`` and whether they were ``stored``.
"""

from __future__ import annotations

import logging
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from chartlab.operators.ordering import Order
from chartlab.operators.picking import top_k
from chartlab.plans.ingest import (
    ARRIVAL_ORDER,
    insert_songs,
    aggregate_first_entries,
    new_chart_entries,
    exclude_stored_songs,
)
from chartlab.plans.track_metadata import (
    look_up_metadata,
    songs_without_track,
    apply_metadata_lookups,
)
from chartlab.plans.track_stats import look_up_stats, songs_without_stats
from chartlab.runtime import run_in_parallel, materialize, materialize_with_metrics
from chartlab.schemas import CHART_PAGES, SEARCH_RESPONSES, STATS_RESPONSES
from chartlab.sources.entries import SONG_KEY
from chartlab.sources.pages import extract_chart_entries
from chartlab.sources.responses import is_hit
from chartlab.sources.store import Store, open_store
from chartlab.sources.tables import read_tables

log = logging.getLogger(__name__)

BATCH_SIZE = 25

_ITEM_COLUMNS = ["job", "slot", *SONG_KEY, "stored"]


def get_next_batch(
    queue: DataFrame, order: Order, limit: int = BATCH_SIZE
) -> DataFrame:
    """Return the first ``limit`` items of a queue, each with a 1-based ``slot``."""
    return top_k(queue, order, limit).withColumnRenamed("position", "slot")


def ingest_batch(
    store: Store, queue: DataFrame, songs_version: int, limit: int = BATCH_SIZE
) -> DataFrame:
    """Ingest the next batch of entries for new songs. A song listed twice uses two slots.

    ``queue`` holds the ``new_chart_entries`` as of ``songs_version``, so only the songs written
    since that version need to be excluded.
    """
    added_songs = store.songs.read_written_since(songs_version)
    pending = exclude_stored_songs(queue, added_songs, store.artists.read_for_join())
    is_first = col("slot") == F.min("slot").over(Window.partitionBy(*SONG_KEY))
    batch, num_to_store = _materialize_batch(
        "ingest", get_next_batch(pending, ARRIVAL_ORDER, limit), is_first
    )
    if num_to_store:
        insert_songs(store, aggregate_first_entries(batch, SONG_KEY))
    return batch.select(*_ITEM_COLUMNS)


def stats_batch(
    store: Store, responses: DataFrame, limit: int = BATCH_SIZE
) -> DataFrame:
    """Look up stats for the pending songs with the lowest ids, parsing only their responses."""
    songs = materialize(get_next_batch(songs_without_stats(store), ["song_id"], limit))
    lookups = look_up_stats(songs, responses.join(songs, SONG_KEY, "left_semi"))
    batch, num_to_store = _materialize_batch("stats", lookups, is_hit())
    if num_to_store:
        store.track_stats.append(batch.filter("stored"))
    return batch.select(*_ITEM_COLUMNS)


def metadata_batch(
    store: Store, responses: DataFrame, limit: int = BATCH_SIZE
) -> DataFrame:
    """Look up metadata for the pending songs with the lowest ids, parsing only their responses."""
    songs = materialize(get_next_batch(songs_without_track(store), ["song_id"], limit))
    lookups = look_up_metadata(songs, responses.join(songs, "query", "left_semi"))
    batch, _ = _materialize_batch("metadata", lookups, is_hit())
    apply_metadata_lookups(store, batch)
    return batch.select(*_ITEM_COLUMNS)


def run_in_batches_job(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    limit: int = BATCH_SIZE,
    runs: int = 4,
) -> DataFrame:
    """Run ingest and both enrichment jobs ``runs`` times, each on at most ``limit`` items per run.

    Returns one row per processed item. The pages are parsed and cleaned once for all runs.
    """
    store = open_store(spark, store_dir, seed_dir=data_dir)
    pages, stats_responses, search_responses = read_tables(
        spark, data_dir, CHART_PAGES, STATS_RESPONSES, SEARCH_RESPONSES
    )
    songs_version = store.songs.latest_version()
    entries = extract_chart_entries(pages)
    existing_tables = store.songs.read_for_join(), store.artists.read_for_join()
    queue = materialize(new_chart_entries(entries, *existing_tables))
    results = []
    for run in range(1, runs + 1):
        ingested = ingest_batch(store, queue, songs_version, limit)
        enriched = run_in_parallel(
            spark,
            partial(stats_batch, store, stats_responses, limit),
            partial(metadata_batch, store, search_responses, limit),
        )
        results += [
            batch.withColumn("run", lit(run)) for batch in (ingested, *enriched)
        ]
    return reduce(DataFrame.union, results).select(
        "job", "run", "slot", *SONG_KEY, "stored"
    )


def _materialize_batch(
    job: str, batch: DataFrame, should_store: Column
) -> tuple[DataFrame, int]:
    """Materialize a batch, log its counts, and return it with the number of items to store."""
    flagged = batch.withColumns(
        {"job": lit(job), "stored": coalesce(should_store, lit(False))}
    )
    batch, num_attempted, num_to_store = materialize_with_metrics(
        flagged, count("*"), count_if("stored")
    )
    log.info(
        "The %s batch attempts %d items and stores %d", job, num_attempted, num_to_store
    )
    return batch, num_to_store
