"""The store: a directory containing the artist, song, album and listening statistics tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chartlab.runtime import run_in_parallel, create_scratch_dir
from chartlab.schemas import (
    ALBUMS,
    ARTISTS,
    SONGS,
    STORE_TABLES,
    TRACK_STATS,
    TableSpec,
)
from chartlab.session import apply_session_defaults
from chartlab.sources.tables import Table


class Store:
    """Access to the four core tables in a store directory.

    Each write is atomic, but there are no multi-table transactions. Jobs therefore order their
    writes so that rerunning an interrupted job produces the same tables.
    """

    def __init__(self, spark: SparkSession, store_dir: str):
        apply_session_defaults(spark)
        self.spark = spark
        self.folder = store_dir
        self.artists = self.table(ARTISTS)
        self.songs = self.table(SONGS)
        self.albums = self.table(ALBUMS)
        self.track_stats = self.table(TRACK_STATS)

    def table(self, spec: TableSpec) -> Table:
        """Return a table in this store, either a core table or a job-specific one."""
        return Table(self.spark, self.folder, spec)

    def songs_and_artists_matching(
        self, keys_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Prefilter songs by ``title`` and artists by ``artist``. May return non-matching rows."""
        names_df = keys_df.select(col("artist").alias("name"))
        return self.songs.read_matching(
            keys_df.select("title")
        ), self.artists.read_matching(names_df)

    def song_details(self) -> DataFrame:
        """Return all stored songs joined with their artist, album and listening statistics."""
        return song_details(
            *(self.table(spec).read_for_join() for spec in STORE_TABLES)
        )


def open_store(
    spark: SparkSession,
    store_dir: str | None,
    tables: Sequence[TableSpec] = STORE_TABLES,
    seed_dir: str | None = None,
) -> Store:
    """Open a store and create any of ``tables`` that are missing, leaving existing ones unchanged.

    A missing table is copied from ``seed_dir`` if it exists there, or else created empty. A store
    with plain Parquet files is used in place and never seeded, because it has its own ids.
    Without ``store_dir`` a scratch directory is used, which makes the job a dry run.
    """
    store = Store(spark, store_dir or create_scratch_dir(spark, "store"))
    if any(store.table(spec).has_plain_file() for spec in STORE_TABLES):
        seed_dir = None
    missing_tables = [
        table for table in map(store.table, tables) if not table.versions()
    ]
    run_in_parallel(
        spark,
        *(partial(_initialize_table, table, seed_dir) for table in missing_tables),
    )
    return store


def with_artist_name(
    df: DataFrame, artists_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join on ``artist_id`` to add the artist name as ``artist``."""
    return df.join(
        artists_df.select("artist_id", col("name").alias("artist")), "artist_id", how
    )


def with_track_stats(
    songs_df: DataFrame, track_stats_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join on ``song_id`` to add ``listeners`` and ``playcount``."""
    return songs_df.join(
        track_stats_df.select("song_id", "listeners", "playcount"), "song_id", how
    )


def song_details(
    artists_df: DataFrame,
    songs_df: DataFrame,
    albums_df: DataFrame,
    track_stats_df: DataFrame,
) -> DataFrame:
    """Left join songs with their artist name, album and listening statistics."""
    enriched_df = with_artist_name(
        with_track_stats(songs_df, track_stats_df, "left"), artists_df, "left"
    )
    return enriched_df.join(albums_df, "album_id", "left")


def _initialize_table(table: Table, seed_dir: str | None) -> None:
    if seed_dir and (seed_table := Table(table.spark, seed_dir, table.spec)).versions():
        table.replace(seed_table.read())
    else:
        table.create()
