"""Ingest chart entries into the ``artists`` and ``songs`` tables.

Each song is inserted once, with the rank of its first entry, and is not updated by later entries.
Ids are assigned consecutively in order of first entry.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from chartlab.operators.identifiers import (
    insert_missing_rows,
    lookup_surrogate_key,
    assign_surrogate_keys,
)
from chartlab.operators.joins import broadcast_if_small
from chartlab.runtime import run_in_parallel, materialize
from chartlab.schemas import (
    ARTISTS,
    CHART_ENTRIES,
    CHART_PAGES,
    METADATA_COLUMNS,
    SONGS,
)
from chartlab.sources.entries import SONG_KEY, complete_entries, with_main_artist
from chartlab.sources.pages import extract_chart_entries
from chartlab.sources.store import Store, open_store, with_artist_name
from chartlab.sources.tables import read_table, read_tables

log = logging.getLogger(__name__)

# Sort columns for arrival order, which determines the "first" entry.
ARRIVAL_ORDER = ["page_id", "pos"]

_TITLE_CREDIT_KEY = ["title", "raw_artist"]


class IngestCounts(NamedTuple):
    """Number of entry rows for new songs (attempted) and number of songs inserted."""

    attempted: int
    inserted: int


def exclude_stored_songs(
    df: DataFrame, songs: DataFrame, artists: DataFrame
) -> DataFrame:
    """Return rows with no exact match on ``title`` and ``artist`` among the stored songs."""
    return df.join(with_artist_name(songs, artists), SONG_KEY, "left_anti")


def new_chart_entries(
    entries: DataFrame, songs: DataFrame, artists: DataFrame
) -> DataFrame:
    """Return the complete, deduplicated entries for songs not yet in the store."""
    new_entries = exclude_stored_songs(
        with_main_artist(complete_entries(entries)), songs, artists
    )
    return new_entries.select(*ARRIVAL_ORDER, "rank", *SONG_KEY).distinct()


def aggregate_first_entries(entries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``first`` entry's arrival position and rank and the ``entries`` count per key."""
    return entries.groupBy(*keys).agg(
        F.min(struct(*ARRIVAL_ORDER, "rank")).alias("first"),
        count("*").alias("entries"),
    )


def aggregate_entries_by_credit(entries: DataFrame) -> DataFrame:
    """Materialize the first entry and count per title and artist credit, cleaning each pair once."""
    return materialize(
        with_main_artist(
            aggregate_first_entries(complete_entries(entries), _TITLE_CREDIT_KEY)
        )
    )


def ingest_entries(
    store: Store,
    entries: DataFrame,
    limit: int | None = None,
    *,
    charted: DataFrame | None = None,
    holders: Sequence[DataFrame] = (),
) -> IngestCounts:
    """Insert the new songs and artists in ``entries``. Each row for a new song counts as an attempt.

    If ``limit`` is set, only that many entries for new songs are processed, in arrival order.
    Pass ``charted`` to reuse a precomputed result of ``aggregate_entries_by_credit``.
    See ``insert_songs`` for ``holders``.
    """
    if limit is None:
        charted = aggregate_entries_by_credit(entries) if charted is None else charted
        new_songs = _merge_credit_aggregates(
            _filter_new_credits(store, charted), *SONG_KEY
        )
    else:
        stored_dfs = store.songs.read_for_join(), store.artists.read_for_join()
        new_entries = new_chart_entries(entries, *stored_dfs)
        new_songs = aggregate_first_entries(
            materialize(new_entries.orderBy(*ARRIVAL_ORDER).limit(limit)), SONG_KEY
        )
    return _log_counts(insert_songs(store, new_songs, holders))


def backfill(store: Store, archive: DataFrame) -> IngestCounts:
    """Insert the new songs and artists from an archive that may contain duplicate rows.

    Duplicates do not affect the stored rows, so entries are deduplicated only to count attempts.
    """
    new_credits = materialize(
        _filter_new_credits(store, aggregate_entries_by_credit(archive))
    )
    new_credit_keys = broadcast_if_small(new_credits.select(*_TITLE_CREDIT_KEY))
    new_entries = complete_entries(archive).join(
        new_credit_keys, _TITLE_CREDIT_KEY, "left_semi"
    )
    attempted_count, counts = run_in_parallel(
        store.spark,
        new_entries.select(*ARRIVAL_ORDER).distinct().count,
        lambda: insert_songs(store, _merge_credit_aggregates(new_credits, *SONG_KEY)),
    )
    return _log_counts(counts._replace(attempted=attempted_count))


def insert_songs(
    store: Store, new_songs: DataFrame, holders: Sequence[DataFrame] = ()
) -> IngestCounts:
    """Insert songs not yet in the store, given in the schema of ``aggregate_first_entries``.

    New ids start above the maximum id in any store table. Artists are written before songs, so a
    run interrupted between the writes leaves only unreferenced artists, which the next run reuses.
    Pass ``holders``, e.g. from ``get_max_ids``, to avoid scanning songs and statistics for ids.
    """
    holders = holders or [store.songs.read(), store.track_stats.read()]
    keyed_songs = assign_surrogate_keys(
        new_songs.withColumnRenamed("artist", "name"), ["first"], "song_id", holders
    )
    counts = IngestCounts(0, 0)
    if keyed_songs.size:
        first_song_ids = keyed_songs.rows.groupBy("name").agg(
            F.min("song_id").alias("debut")
        )
        insert_missing_rows(store.artists, first_song_ids, "name", ["debut"], holders)
        observation = Observation()
        null_metadata = {
            name: lit(None).cast(data_type)
            for name, data_type in METADATA_COLUMNS.items()
        }
        store.songs.append(
            lookup_surrogate_key(keyed_songs.rows, store.artists, "name")
            .observe(observation, F.sum("entries").alias("entries"))
            .withColumns({"rank": col("first.rank"), **null_metadata})
        )
        counts = IngestCounts(observation.get["entries"], keyed_songs.size)
    return counts


def ingest_chart_job(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Load new songs and artists from captured chart pages into the store.

    Returns all stored songs with their artist name; ``is_new`` flags those inserted by this run.
    """
    store = open_store(spark, store_dir, (ARTISTS, SONGS), seed_dir=data_dir)
    previous_version = store.songs.latest_version()
    ingest_entries(
        store, extract_chart_entries(read_table(spark, data_dir, CHART_PAGES)), limit
    )
    songs = with_artist_name(
        store.songs.read_marking_new(previous_version), store.artists.read(), "left"
    )
    return songs.select("song_id", "rank", "title", "artist_id", "artist", "is_new")


def insert_new_songs_job(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Backfill the store with new songs and artists from the entry archive.

    Returns all stored songs; ``is_new`` flags those inserted by this run.
    """
    store = open_store(spark, store_dir, (ARTISTS, SONGS), seed_dir=data_dir)
    previous_version = store.songs.latest_version()
    backfill(store, read_table(spark, data_dir, CHART_ENTRIES))
    return store.songs.read_marking_new(previous_version).drop(*METADATA_COLUMNS)


def upsert_artists_job(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Assign an id to every main artist in the entry archive, preserving existing ids.

    Returns all stored artists with their count of archived entries.
    """
    store = open_store(spark, store_dir, (ARTISTS, SONGS), seed_dir=data_dir)
    previous_version = store.artists.latest_version()
    archive = complete_entries(read_table(spark, data_dir, CHART_ENTRIES))
    entries = archive.select(*ARRIVAL_ORDER, "rank", "raw_artist").distinct()
    artist_aggregates = _merge_credit_aggregates(
        with_main_artist(aggregate_first_entries(entries, ["raw_artist"])), "artist"
    )
    archive_artists = materialize(artist_aggregates.withColumnRenamed("artist", "name"))
    inserted_count = insert_missing_rows(
        store.artists, archive_artists, "name", ["first"], [store.songs.read()]
    )
    log.info("Added %d artists", inserted_count)
    entry_counts = lookup_surrogate_key(archive_artists, store.artists, "name").select(
        "artist_id", "entries"
    )
    artists = store.artists.read_marking_new(previous_version)
    return artists.join(entry_counts, "artist_id", "left").fillna({"entries": 0})


def new_chart_entries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a backfill: return archived entries for songs not yet stored, without writing."""
    return new_chart_entries(
        *read_tables(spark, data_dir, CHART_ENTRIES, SONGS, ARTISTS)
    )


def _filter_new_credits(store: Store, charted: DataFrame) -> DataFrame:
    """Filter the output of ``aggregate_entries_by_credit`` to songs not yet in the store."""
    return exclude_stored_songs(charted, *store.songs_and_artists_matching(charted))


def _merge_credit_aggregates(credit_aggregates: DataFrame, *keys: str) -> DataFrame:
    agg_exprs = F.min("first").alias("first"), F.sum("entries").alias("entries")
    return credit_aggregates.groupBy(*keys).agg(*agg_exprs)


def _log_counts(counts: IngestCounts) -> IngestCounts:
    log.info("Attempted %d entries and inserted %d songs", *counts)
    return counts
