"""Enrich stored songs with track search metadata and insert their albums."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from chartlab.functions.tracks import has_metadata
from chartlab.operators.identifiers import insert_missing_rows, lookup_surrogate_key
from chartlab.operators.joins import disable_broadcast
from chartlab.operators.picking import first_per_key, last_per_key
from chartlab.plans.lookups import get_pending_batch, get_songs_missing_metadata
from chartlab.plans.maintenance import evolve_song_schema
from chartlab.runtime import materialize, materialize_with_metrics
from chartlab.schemas import (
    ALBUMS,
    ARTISTS,
    METADATA_COLUMNS,
    SEARCH_RESPONSES,
    SONGS,
    TRACK_ATTRIBUTES,
)
from chartlab.sources.responses import is_hit, parse_search, parse_search_hits
from chartlab.sources.store import Store, open_store
from chartlab.sources.tables import read_table

log = logging.getLogger(__name__)

TABLES = (ARTISTS, SONGS, ALBUMS)

# Columns of a parsed search response needed to enrich a song.
HIT_COLUMNS = [
    "query",
    "response_id",
    "spotify_album_id",
    "album_name",
    *TRACK_ATTRIBUTES,
]


def songs_without_track(store: Store) -> DataFrame:
    """Return the stored songs pending a track search, with their metadata columns dropped.

    ``has_leftovers`` flags songs that have non-null metadata despite a null track id.
    """
    pending_songs = get_songs_missing_metadata(
        store.songs.read(), store.artists.read_for_join()
    )
    return pending_songs.withColumn("has_leftovers", has_metadata()).drop(
        *METADATA_COLUMNS
    )


def look_up_metadata(songs: DataFrame, responses: DataFrame) -> DataFrame:
    """Left-join each song to the latest parsed response for its query, by ``response_id``."""
    parsed_responses = parse_search(responses).select("outcome", *HIT_COLUMNS)
    latest_responses = last_per_key(parsed_responses, ["query"], ["response_id"])
    return songs.join(disable_broadcast(latest_responses), "query", "left")


def insert_albums(
    store: Store, hits: DataFrame, first_by: str, holders: Sequence[DataFrame] = ()
) -> int:
    """Insert the new albums in the search hits, and return the number inserted.

    The hit with the lowest ``first_by`` value determines an album's name and id order. Existing
    albums keep their name. Pass ``holders``, e.g. from ``get_max_ids``, to avoid scanning songs
    for album ids.
    """
    album_hits = hits.select("spotify_album_id", "album_name", first_by)
    albums = first_per_key(album_hits, ["spotify_album_id"], [first_by])
    inserted_count = insert_missing_rows(
        store.albums,
        albums,
        "spotify_album_id",
        [first_by],
        holders or [store.songs.read()],
    )
    log.info("Added %d albums", inserted_count)
    return inserted_count


def update_song_metadata(
    store: Store, updates: DataFrame, first_by: str, holders: Sequence[DataFrame] = ()
) -> int:
    """Overwrite all six metadata columns of the songs in ``updates``, and return the song count.

    Albums are written before songs, so a run interrupted between the writes leaves only
    unreferenced albums, which the next run reuses. See ``insert_albums`` for ``holders``.
    """
    updates, song_count, hit_count = materialize_with_metrics(
        updates, count("*"), count("spotify_album_id")
    )
    if not song_count:
        return 0
    if hit_count:
        insert_albums(
            store, updates.dropna(subset="spotify_album_id"), first_by, holders
        )
    return store.songs.upsert(
        lookup_surrogate_key(updates, store.albums, "spotify_album_id", "left")
    )


def apply_metadata_lookups(store: Store, lookups: DataFrame) -> int:
    """Apply ``look_up_metadata`` results: hits populate metadata and misses clear stale values."""
    updated_count = update_song_metadata(
        store, lookups.filter(is_hit() | col("has_leftovers")), first_by="song_id"
    )
    log.info("Updated the metadata of %d songs", updated_count)
    return updated_count


def enrich_track_metadata(
    store: Store, responses: DataFrame, limit: int | None = None
) -> int:
    """Enrich pending songs from ``responses``, and return the number of songs updated."""
    evolve_song_schema(store)
    songs, responses = get_pending_batch(
        songs_without_track(store), responses, ["query"], limit
    )
    return apply_metadata_lookups(store, look_up_metadata(songs, responses))


def enrich_track_metadata_job(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Enrich pending songs with metadata from captured search responses and insert their albums.

    Returns the metadata and album of every stored song.
    """
    store = open_store(spark, store_dir, TABLES, seed_dir=data_dir)
    enrich_track_metadata(store, read_table(spark, data_dir, SEARCH_RESPONSES), limit)
    songs = store.songs.read().join(store.albums.read(), "album_id", "left")
    return songs.select("song_id", *METADATA_COLUMNS, "spotify_album_id", "album_name")


def upsert_albums_job(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Assign an id to the album of every search hit, even if the hit matches no stored song.

    Returns all stored albums; ``is_new`` flags those inserted by this run.
    """
    store = open_store(spark, store_dir, (SONGS, ALBUMS), seed_dir=data_dir)
    previous_version = store.albums.latest_version()
    hits = parse_search_hits(read_table(spark, data_dir, SEARCH_RESPONSES))
    albums = materialize(hits.select("response_id", "spotify_album_id", "album_name"))
    insert_albums(store, albums, first_by="response_id")
    return store.albums.read_marking_new(previous_version)
