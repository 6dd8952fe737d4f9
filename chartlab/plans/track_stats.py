"""Populate and refresh the listener and play counts of stored songs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, struct, when

from chartlab.operators.joins import disable_broadcast
from chartlab.operators.picking import last_per_key
from chartlab.plans.lookups import get_pending_batch, get_songs_missing_stats
from chartlab.runtime import materialize_with_metrics
from chartlab.schemas import ARTISTS, SONGS, STATS_RESPONSES, TRACK_STATS
from chartlab.sources.entries import SONG_KEY
from chartlab.sources.responses import is_hit, parse_stats, parse_stats_hits
from chartlab.sources.store import Store, open_store, with_artist_name
from chartlab.sources.tables import read_table

log = logging.getLogger(__name__)

TABLES = (ARTISTS, SONGS, TRACK_STATS)


def songs_without_stats(store: Store) -> DataFrame:
    """Return the stored songs that have no statistics row."""
    artists = store.artists.read_for_join()
    track_stats = store.track_stats.read_for_join()
    return get_songs_missing_stats(store.songs.read(), artists, track_stats)


def look_up_stats(songs: DataFrame, responses: DataFrame) -> DataFrame:
    """Left-join each song to its latest parsed response, by ``response_id``."""
    latest_responses = last_per_key(parse_stats(responses), SONG_KEY, ["response_id"])
    return songs.join(disable_broadcast(latest_responses), SONG_KEY, "left")


def enrich_track_stats(
    store: Store, responses: DataFrame, limit: int | None = None
) -> int:
    """Append statistics for pending songs whose latest response is a hit; return the row count."""
    lookups = look_up_stats(
        *get_pending_batch(songs_without_stats(store), responses, SONG_KEY, limit)
    )
    hits, hit_count = materialize_with_metrics(lookups.filter(is_hit()), count("*"))
    if hit_count:
        store.track_stats.append(hits)
    log.info("Appended statistics for %d songs", hit_count)
    return hit_count


def compute_stats_changes(
    songs: DataFrame, artists: DataFrame, track_stats: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return the statistics rows to insert or update from each song's latest hit, with ``action``.

    Hits are ordered by fetch time rather than arrival order. Updated rows keep their ``artist_id``.
    """
    latest_hits = last_per_key(
        parse_stats_hits(responses), SONG_KEY, ["fetched_at", "response_id"]
    )
    counts = struct("listeners", "playcount")
    stored_stats = track_stats.select(
        "song_id",
        col("artist_id").alias("stored_artist_id"),
        counts.alias("stored_counts"),
    )
    is_stored = col("stored_counts").isNotNull()
    return (
        with_artist_name(songs, artists)
        .join(disable_broadcast(latest_hits), SONG_KEY)
        .join(stored_stats, "song_id", "left")
        .filter(~counts.eqNullSafe(col("stored_counts")))
        .select(
            "song_id",
            coalesce("stored_artist_id", "artist_id").alias("artist_id"),
            "listeners",
            "playcount",
            when(is_stored, "updated").otherwise("inserted").alias("action"),
        )
    )


def refresh_track_stats(store: Store, responses: DataFrame) -> DataFrame:
    """Upsert the latest counts into the store in a single write, and return the changed rows."""
    stored_dfs = store.songs.read(), store.artists.read(), store.track_stats.read()
    changes, inserted_count, updated_count = materialize_with_metrics(
        compute_stats_changes(*stored_dfs, responses),
        count_if(col("action") == "inserted"),
        count_if(col("action") == "updated"),
    )
    if inserted_count or updated_count:
        store.track_stats.upsert(changes)
    log.info(
        "Inserted %d statistics rows and updated %d", inserted_count, updated_count
    )
    return changes


def enrich_track_stats_job(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Append listener and play counts from captured responses for songs that are missing them.

    Returns the statistics table; ``is_new`` flags the rows inserted by this run.
    """
    store = open_store(spark, store_dir, TABLES, seed_dir=data_dir)
    previous_version = store.track_stats.latest_version()
    enrich_track_stats(store, read_table(spark, data_dir, STATS_RESPONSES), limit)
    return store.track_stats.read_marking_new(previous_version)


def refresh_track_stats_job(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert the latest captured counts. Unlike enrichment, this also updates existing rows.

    Returns the statistics table with the ``action`` taken on each row.
    """
    store = open_store(spark, store_dir, TABLES, seed_dir=data_dir)
    changes = refresh_track_stats(store, read_table(spark, data_dir, STATS_RESPONSES))
    return (
        store.track_stats.read()
        .join(changes.select("song_id", "action"), "song_id", "left")
        .fillna({"action": "unchanged"})
    )
