"""Streaming jobs that update the store as entries, pages and responses arrive in id order.

Unlike the batch enrichment jobs, which use a song's latest response, a stream enriches a song from
its first hit. Only that rule makes the result independent of batch boundaries. The tables serve as
the state: a replayed batch finds its songs already inserted or enriched, and is a no-op.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, inline, struct

from chartlab.functions.tracks import build_search_key, songs_of_search_key
from chartlab.operators.identifiers import get_max_ids
from chartlab.operators.picking import first_per_key
from chartlab.plans import track_metadata, track_stats
from chartlab.plans.ingest import aggregate_entries_by_credit, ingest_entries
from chartlab.plans.lookups import get_songs_missing_metadata, get_songs_missing_stats
from chartlab.runtime import run_in_parallel, materialize, materialize_with_metrics
from chartlab.schemas import (
    ARTISTS,
    BIGINT,
    CHART_ENTRIES,
    CHART_PAGES,
    METADATA_COLUMNS,
    SEARCH_RESPONSES,
    SONGS,
    STATS_RESPONSES,
    TEXT,
    TRACK_ATTRIBUTES,
    TableSpec,
)
from chartlab.sources.entries import SONG_KEY
from chartlab.sources.pages import extract_chart_entries
from chartlab.sources.responses import parse_search_hits, parse_stats_hits
from chartlab.sources.store import Store, open_store, with_artist_name
from chartlab.sources.tables import Table
from chartlab.streaming.runner import (
    get_checkpoint_dir,
    read_landing_stream,
    run_stream,
)

# Lineage: the source response of each statistics row appended by a stream.
STATS_SOURCES = TableSpec(
    "track_stats_sources", {"song_id": BIGINT, "response_id": BIGINT}, key=("song_id",)
)

# The first hit for every lookup key, persisted because its song may not chart until a later batch.
FIRST_STATS_HITS = TableSpec(
    "first_stats_hits",
    {
        "title": TEXT,
        "artist": TEXT,
        "response_id": BIGINT,
        "listeners": BIGINT,
        "playcount": BIGINT,
    },
    key=("title", "artist"),
)
FIRST_SEARCH_HITS = TableSpec(
    "first_search_hits",
    {
        "query": TEXT,
        "response_id": BIGINT,
        "spotify_album_id": TEXT,
        "album_name": TEXT,
        **TRACK_ATTRIBUTES,
    },
    key=("query",),
)


def get_first_hits(hits: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the earliest hit for each lookup key, materialized with the columns of ``spec``."""
    valid_hits = hits.select(*spec.columns).dropna(subset=spec.key)
    return materialize(first_per_key(valid_hits, spec.key, ["response_id"]))


def insert_pending_stats(store: Store, first_hits: DataFrame) -> None:
    """Append statistics for pending songs in ``first_hits``, recording the response ids first."""
    songs, artists = store.songs_and_artists_matching(first_hits)
    existing_stats = store.track_stats.read_matching(songs.select("song_id"))
    matched = get_songs_missing_stats(
        songs.drop(*METADATA_COLUMNS), artists, existing_stats
    ).join(first_hits, SONG_KEY)
    new_stats, row_count = materialize_with_metrics(matched, count("*"))
    if row_count:
        store.table(STATS_SOURCES).upsert(new_stats)
        store.track_stats.append(new_stats)


def update_pending_metadata(
    store: Store, first_hits: DataFrame, holders: Sequence[DataFrame] = ()
) -> None:
    """Update the metadata of pending songs in ``first_hits`` and insert their albums."""
    song_keys = first_hits.select(inline(songs_of_search_key(col("query"))))
    pending = get_songs_missing_metadata(
        *store.songs_and_artists_matching(song_keys)
    ).drop(*METADATA_COLUMNS)
    track_metadata.update_song_metadata(
        store, pending.join(first_hits, "query"), "response_id", holders
    )


def store_and_lookup_first_hits(
    hits_table: Table, hits: DataFrame, charted: DataFrame
) -> DataFrame:
    """Append first hits for new keys, and return the earliest known hit for each key in the batch.

    Keys come from both ``hits`` and ``charted``, so a hit and its song may arrive in either order.
    """
    key_columns = list(hits_table.spec.key)
    batch_hits = get_first_hits(hits, hits_table.spec)
    batch_keys = (
        batch_hits.select(*key_columns).union(charted.select(*key_columns)).distinct()
    )
    existing_hits, existing_count = materialize_with_metrics(
        hits_table.read_matching(batch_keys).join(batch_keys, key_columns, "left_semi"),
        count("*"),
    )
    new_hits = (
        materialize(batch_hits.join(existing_hits, key_columns, "left_anti"))
        if existing_count
        else batch_hits
    )
    hits_table.append(new_hits)
    return existing_hits.unionByName(new_hits)


def merge_batch_into_store(
    store: Store, entries: DataFrame, stats: DataFrame, searches: DataFrame
) -> None:
    """Merge one batch of chart entries, stats hits and search hits into the store.

    The charted songs and the max ids are computed once and reused by three steps each. New songs
    have no album, so the max album id computed before ingestion is still valid afterwards.
    """
    id_tables = store.songs.read(), store.track_stats.read()
    charted, max_ids = run_in_parallel(
        store.spark,
        lambda: aggregate_entries_by_credit(entries),
        lambda: get_max_ids(["song_id", "artist_id", "album_id"], id_tables),
    )
    lookup_keys = charted.withColumn(
        "query", build_search_key(col("title"), col("artist"))
    )
    _, first_stats_hits, first_search_hits = run_in_parallel(
        store.spark,
        lambda: ingest_entries(store, entries, charted=charted, holders=[max_ids]),
        lambda: store_and_lookup_first_hits(
            store.table(FIRST_STATS_HITS), stats, lookup_keys
        ),
        lambda: store_and_lookup_first_hits(
            store.table(FIRST_SEARCH_HITS), searches, lookup_keys
        ),
    )
    run_in_parallel(
        store.spark,
        lambda: insert_pending_stats(store, first_stats_hits),
        lambda: update_pending_metadata(store, first_search_hits, holders=[max_ids]),
    )


def stream_ingest_chart_job(
    spark: SparkSession,
    landing_dir: str,
    store_dir: str,
    files_per_batch: int | None = None,
    single_batch: bool = False,
) -> DataFrame:
    """Insert new artists and songs from incoming entries, storing each song once with its first rank."""
    store = open_store(spark, store_dir, (ARTISTS, SONGS))
    run_stream(
        read_landing_stream(spark, landing_dir, CHART_ENTRIES, files_per_batch),
        lambda entries, _: ingest_entries(store, entries),
        get_checkpoint_dir(store_dir, "stream_ingest_chart"),
        single_batch,
    )
    songs = with_artist_name(store.songs.read(), store.artists.read())
    return songs.select(*SONG_KEY, "rank", "song_id", "artist_id")


def stream_track_stats_job(
    spark: SparkSession,
    landing_dir: str,
    store_dir: str,
    files_per_batch: int | None = None,
    single_batch: bool = False,
) -> DataFrame:
    """Append statistics for pending songs as responses arrive. A song stays pending until a hit.

    Returns the statistics table with the source ``response_id`` of each streamed row.
    """
    store = open_store(spark, store_dir, track_stats.TABLES)
    run_stream(
        parse_stats_hits(
            read_landing_stream(spark, landing_dir, STATS_RESPONSES, files_per_batch)
        ),
        lambda hits, _: insert_pending_stats(
            store, get_first_hits(hits, FIRST_STATS_HITS)
        ),
        get_checkpoint_dir(store_dir, "stream_track_stats"),
        single_batch,
    )
    return store.track_stats.read().join(
        store.table(STATS_SOURCES).read(), "song_id", "left"
    )


def stream_track_metadata_job(
    spark: SparkSession,
    landing_dir: str,
    store_dir: str,
    files_per_batch: int | None = None,
    single_batch: bool = False,
) -> DataFrame:
    """Enrich pending songs with metadata and insert their albums as search responses arrive."""
    store = open_store(spark, store_dir, track_metadata.TABLES)
    run_stream(
        parse_search_hits(
            read_landing_stream(spark, landing_dir, SEARCH_RESPONSES, files_per_batch)
        ),
        lambda hits, _: update_pending_metadata(
            store, get_first_hits(hits, FIRST_SEARCH_HITS)
        ),
        get_checkpoint_dir(store_dir, "stream_track_metadata"),
        single_batch,
    )
    songs = store.songs.read().join(store.albums.read(), "album_id", "left")
    return songs.select("song_id", *TRACK_ATTRIBUTES, "spotify_album_id", "album_name")


def resume_incrementally_job(
    spark: SparkSession,
    landing_dir: str,
    store_dir: str,
    files_per_batch: int | None = None,
    single_batch: bool = False,
) -> DataFrame:
    """Process the pages and responses that have arrived since the last run, then stop.

    The three streams are multiplexed into one query, so ``songs`` never has concurrent writers.
    """
    store = open_store(spark, store_dir)
    pages, stats, searches = (
        read_landing_stream(spark, landing_dir, spec, files_per_batch)
        for spec in (CHART_PAGES, STATS_RESPONSES, SEARCH_RESPONSES)
    )
    run_stream(
        _multiplex_streams(
            extract_chart_entries(pages),
            parse_stats_hits(stats),
            parse_search_hits(searches),
        ),
        lambda batch_df, _: merge_batch_into_store(
            store, *_demultiplex_batch(materialize(batch_df))
        ),
        get_checkpoint_dir(store_dir, "resume_incrementally"),
        single_batch,
    )
    return store.song_details().select(
        "song_id",
        "rank",
        *SONG_KEY,
        *TRACK_ATTRIBUTES,
        "spotify_album_id",
        "listeners",
        "playcount",
    )


def _multiplex_streams(*streams: DataFrame) -> DataFrame:
    """Union streams with different schemas by wrapping each in its own struct column."""
    wrapped = (
        stream.select(struct("*").alias(f"stream_{n}"))
        for n, stream in enumerate(streams)
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), wrapped
    )


def _demultiplex_batch(batch_df: DataFrame) -> list[DataFrame]:
    return [
        batch_df.filter(col(name).isNotNull()).select(f"{name}.*")
        for name in batch_df.columns
    ]
