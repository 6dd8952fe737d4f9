"""Denormalized store exports for consumers that do not want to join the four tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif

from chartlab import filesystem
from chartlab.functions.tracks import decade, explicit_label
from chartlab.runtime import create_scratch_dir
from chartlab.schemas import ARTISTS, SONGS, STORE_TABLES, TRACK_STATS
from chartlab.sources.csv_files import read_csv, write_csv_folder
from chartlab.sources.store import song_details, with_artist_name, with_track_stats
from chartlab.sources.tables import publish, read_tables


def song_catalog(
    artists: DataFrame, songs: DataFrame, albums: DataFrame, track_stats: DataFrame
) -> DataFrame:
    """Return one denormalized row per song, with artist and album ids resolved to names."""
    return song_details(artists, songs, albums, track_stats).select(
        "song_id",
        "rank",
        "title",
        "artist",
        "album_name",
        "spotify_track_popularity",
        "spotify_duration_ms",
        "spotify_release_year",
        "listeners",
        "playcount",
        explicit_label(col("spotify_explicit")).alias("explicit_label"),
        decade(col("spotify_release_year")).alias("decade"),
    )


def build_song_list(
    songs: DataFrame, artists: DataFrame, track_stats: DataFrame
) -> DataFrame:
    """Return songs that have a matching artist, with the artist name and play count, if any."""
    joined_df = with_artist_name(with_track_stats(songs, track_stats, "left"), artists)
    return joined_df.select("song_id", "rank", "title", "artist", "playcount")


def read_song_list(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported song list and cast its numeric columns back to integers."""
    raw_df = read_csv(spark, path, ["song_id", "rank", "title", "artist", "playcount"])
    numeric_columns = ("song_id", "rank", "playcount")
    return raw_df.withColumns(
        {name: nullif(name, lit("")).cast("bigint") for name in numeric_columns}
    )


def song_catalog_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all songs with their artist, album and statistics, partitioned by release decade.

    The rebalance hint avoids small files while letting a skewed partition be split across tasks.
    """
    catalog = song_catalog(*read_tables(spark, data_dir, *STORE_TABLES))
    return publish(
        catalog.hint("rebalance", "decade"), output_dir, "song_catalog", ["decade"]
    )


def export_songs_csv_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the song list as CSV files in the report format, and return the rows read back."""
    export_dir = filesystem.join(
        output_dir or create_scratch_dir(spark, "output"), "songs_csv"
    )
    songs = build_song_list(*read_tables(spark, data_dir, SONGS, ARTISTS, TRACK_STATS))
    return read_song_list(spark, write_csv_folder(songs, export_dir))
