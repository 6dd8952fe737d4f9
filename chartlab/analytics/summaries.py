"""Averages and distributions over all stored songs. Each needs one scan and a small shuffle."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, count, inline, lit, struct

from chartlab.functions.tracks import decade, explicit_label
from chartlab.schemas import SONGS, TRACK_STATS
from chartlab.sources.tables import read_table, read_tables

# Output metric name -> source column. Downstream consumers expect the space in "average listeners".
SONG_MEAN_COLUMNS = {"average_track_duration_ms": "spotify_duration_ms"}
STATS_MEAN_COLUMNS = {
    "average_playcount": "playcount",
    "average listeners": "listeners",
}


def summary_stats(songs: DataFrame, track_stats: DataFrame) -> DataFrame:
    """Return mean duration, plays and listeners as three rows. Empty input yields null means."""
    return _compute_means(songs, SONG_MEAN_COLUMNS, 1).union(
        _compute_means(track_stats, STATS_MEAN_COLUMNS, len(SONG_MEAN_COLUMNS) + 1)
    )


def summarize_popularity_by_explicit(songs: DataFrame) -> DataFrame:
    """Return song count and mean popularity per explicit flag. Null flags form their own group."""
    explicit_flag = col("spotify_explicit")
    return songs.groupBy(explicit_flag).agg(
        explicit_label(explicit_flag).alias("label"),
        explicit_label(explicit_flag, legacy=True).alias("legacy_label"),
        count("*").alias("songs"),
        avg("spotify_track_popularity").alias("avg_popularity"),
    )


def count_songs_by_year(songs: DataFrame) -> DataFrame:
    """Count songs per non-null release year. Implausible years are not filtered out."""
    years = songs.select(col("spotify_release_year").alias("release_year")).dropna()
    return (
        years.groupBy("release_year")
        .agg(count("*").alias("songs"))
        .orderBy("release_year")
    )


def songs_by_decade(songs: DataFrame) -> DataFrame:
    """Count songs per release decade. Decades with no songs are omitted."""
    decades = songs.select(decade(col("spotify_release_year")).alias("decade")).dropna()
    return decades.groupBy("decade").agg(count("*").alias("songs")).orderBy("decade")


def summary_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mean track duration, mean plays and mean listeners."""
    return summary_stats(*read_tables(spark, data_dir, SONGS, TRACK_STATS))


def popularity_by_explicit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean popularity of explicit and non-explicit songs."""
    return summarize_popularity_by_explicit(read_table(spark, data_dir, SONGS))


def songs_by_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored songs per release year."""
    return count_songs_by_year(read_table(spark, data_dir, SONGS))


def songs_by_decade_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored songs per release decade."""
    return songs_by_decade(read_table(spark, data_dir, SONGS))


def _compute_means(
    df: DataFrame, metrics: Mapping[str, str], start_position: int
) -> DataFrame:
    mean_structs = [
        struct(
            lit(position).alias("position"),
            lit(metric).alias("metric"),
            avg(column).alias("value"),
        )
        for position, (metric, column) in enumerate(
            metrics.items(), start=start_position
        )
    ]
    return df.agg(array(*mean_structs).alias("means")).select(inline("means"))
