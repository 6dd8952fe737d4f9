"""Store maintenance: table creation, schema migration, deduplication and compaction."""

from __future__ import annotations

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, lower

from chartlab import filesystem
from chartlab.operators.joins import join_aggregate
from chartlab.runtime import run_in_parallel, materialize_with_metrics
from chartlab.schemas import ARTISTS, SONGS, STORE_TABLES, TRACK_STATS
from chartlab.sources.store import Store, open_store, with_artist_name, with_track_stats
from chartlab.sources.versions import list_expired_versions

log = logging.getLogger(__name__)


def row_counts(store: Store) -> DataFrame:
    """Return each table's ``row_count`` and its 1-based ``position`` in ``STORE_TABLES``."""
    count_dfs = (
        store.table(spec)
        .read()
        .select(
            lit(position).alias("position"),
            lit(spec.name).alias("table_name"),
            count("*").alias("row_count"),
        )
        for position, spec in enumerate(STORE_TABLES, start=1)
    )
    return reduce(DataFrame.union, count_dfs)


def evolve_song_schema(store: Store) -> list[str]:
    """Migrate a store that predates track search, and return the names of the added columns.

    Adds any missing metadata columns to ``songs`` as nulls, and creates ``albums`` if needed.
    """
    if not store.albums.versions():
        store.albums.create()
    added_columns = store.songs.add_missing_columns()
    log.info("Columns added to songs: %s", ", ".join(added_columns) or "none")
    return added_columns


def merge_artist_spellings(store: Store) -> DataFrame:
    """Deduplicate artists by case-insensitive name, then any songs that become duplicates.

    The lowest id in each group is kept. Returns the deleted song ids with their ``survivor_id``.
    Child tables are written before their parents (statistics first, artists last), so a rerun
    after an interruption computes the same merges.
    """
    artists = store.artists.read()
    normalized_artists = artists.withColumn("folded_name", lower("name"))
    duplicate_artists, artist_count = _find_duplicate_ids(
        normalized_artists, ["folded_name"], "artist_id"
    )
    songs = _remap_artist_ids(store.songs.read(), duplicate_artists)
    duplicate_songs, song_count = _find_duplicate_ids(
        songs, ["artist_id", "title"], "song_id"
    )
    log.info("Merging %d artists and %d songs into others", artist_count, song_count)
    if not artist_count and not song_count:
        return duplicate_songs
    track_stats = _remap_artist_ids(store.track_stats.read(), duplicate_artists)
    store.track_stats.replace(track_stats.join(duplicate_songs, "song_id", "left_anti"))
    store.songs.replace(songs.join(duplicate_songs, "song_id", "left_anti"))
    store.artists.replace(artists.join(duplicate_artists, "artist_id", "left_anti"))
    return duplicate_songs


def ensure_tables_job(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Initialize a store by importing or creating any of its four tables that are missing.

    Returns the row count of each table.
    """
    return row_counts(open_store(spark, store_dir, seed_dir=data_dir))


def evolve_song_schema_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Migrate a store whose songs table has an older schema, and return the migrated songs."""
    store = open_store(spark, store_dir, (SONGS,))
    evolve_song_schema(store)
    return store.songs.read()


def merge_artist_spellings_job(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Merge artists whose names differ only in case, and re-key their songs and statistics.

    Returns the remaining songs, each with the number of duplicates merged into it.
    """
    store = open_store(
        spark, store_dir, (ARTISTS, SONGS, TRACK_STATS), seed_dir=data_dir
    )
    merge_counts = (
        merge_artist_spellings(store)
        .groupBy(col("survivor_id").alias("song_id"))
        .agg(count("*").alias("merged_songs"))
    )
    songs = with_track_stats(store.songs.read(), store.track_stats.read(), "left")
    return (
        with_artist_name(
            songs.join(merge_counts, "song_id", "left"), store.artists.read(), "left"
        )
        .select("song_id", "title", "artist_id", "artist", "merged_songs", "playcount")
        .fillna({"merged_songs": 0})
    )


def compact_store_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Compact each store table into a single snapshot, and list the expired version directories.

    The list covers every table under ``store_dir``, so this also works on an output directory.
    Nothing is deleted, because a running query may still be reading the expired versions.
    """
    tables = [Store(spark, store_dir).table(spec) for spec in STORE_TABLES]
    tables_to_compact = [table for table in tables if len(table.versions()) > 1]
    run_in_parallel(
        spark, *(partial(table.replace, table.read()) for table in tables_to_compact)
    )
    expired_versions = [
        (table_dir.rpartition("/")[2], version.path)
        for table_dir in filesystem.glob(spark, filesystem.join(store_dir, "*"))
        for version in list_expired_versions(spark, table_dir)
    ]
    return spark.createDataFrame(
        expired_versions, "table_name string, unused_folder string"
    )


def _find_duplicate_ids(
    df: DataFrame, keys: list[str], id_column: str
) -> tuple[DataFrame, int]:
    """Return duplicate ids mapped to the lowest id per key (``survivor_id``), and their count."""
    duplicate_groups = (
        df.groupBy(*keys)
        .agg(F.min(id_column).alias("survivor_id"), count("*").alias("members"))
        .filter(col("members") > 1)
    )
    id_mapping = join_aggregate(df, duplicate_groups, keys).select(
        id_column, "survivor_id"
    )
    duplicates = id_mapping.filter(col(id_column) != col("survivor_id"))
    return materialize_with_metrics(duplicates, count("*"))


def _remap_artist_ids(df: DataFrame, id_mapping: DataFrame) -> DataFrame:
    return (
        df.join(id_mapping, "artist_id", "left")
        .withColumn("artist_id", coalesce("survivor_id", "artist_id"))
        .drop("survivor_id")
    )
