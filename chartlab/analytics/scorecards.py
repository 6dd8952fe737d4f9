"""Summary metrics for all artists and albums, with no top-k limit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bitwise_not,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    min_by,
    struct,
    when,
)

from chartlab.analytics.leaderboards import MAX_RANK
from chartlab.functions.measures import percentage
from chartlab.operators.ordering import with_running_totals
from chartlab.schemas import ALBUMS, ARTISTS, SONGS, TRACK_STATS
from chartlab.sources.store import with_artist_name, with_track_stats
from chartlab.sources.tables import read_tables


def build_artist_scorecard(
    artists: DataFrame, songs: DataFrame, track_stats: DataFrame
) -> DataFrame:
    """Return one row per artist with song counts, chart ranks, popularity, plays and play rank."""
    song_metrics = songs.groupBy("artist_id").agg(
        *_song_count_aggregates(),
        count_distinct("album_id").alias("albums"),
        F.min("rank").alias("best_rank"),
        avg("rank").alias("avg_rank"),
        avg("spotify_track_popularity").alias("avg_popularity"),
    )
    plays = sum_plays_by_artist(track_stats).join(artists, "artist_id", "left_semi")
    return (
        artists.select("artist_id", col("name").alias("artist"))
        .join(song_metrics, "artist_id", "left")
        .join(
            plays.join(rank_play_totals(plays), "total_playcount"), "artist_id", "left"
        )
        .fillna(0, ["songs", "top100_songs", "albums"])
    )


def build_album_scorecard(
    albums: DataFrame, songs: DataFrame, track_stats: DataFrame
) -> DataFrame:
    """Return one row per album that has songs. Albums with the same name are kept separate."""
    top_song_sort_key = when(
        col("playcount").isNotNull(), struct(bitwise_not("playcount"), "song_id")
    )
    album_metrics = (
        with_track_stats(songs, track_stats, "left")
        .groupBy("album_id")
        .agg(
            *_song_count_aggregates(),
            count_distinct("artist_id").alias("artists"),
            F.min("rank").alias("best_rank"),
            F.min("spotify_release_year").alias("release_year"),
            F.sum("spotify_duration_ms").alias("total_duration_ms"),
            F.sum("playcount").alias("total_playcount"),
            min_by("song_id", top_song_sort_key).alias("top_song_id"),
        )
    )
    return albums.select("album_id", "album_name").join(album_metrics, "album_id")


def compute_play_concentration(artists: DataFrame, track_stats: DataFrame) -> DataFrame:
    """Rank all artists with plays by descending total, with individual and cumulative shares."""
    plays = with_artist_name(
        sum_plays_by_artist(track_stats.filter(col("playcount") > 0)), artists
    )
    ranked = with_running_totals(
        plays,
        [desc("total_playcount"), desc("artist"), "artist_id"],
        {"position": lit(1), "cumulative_playcount": col("total_playcount")},
    )
    return ranked.withColumn(
        "overall", ranked.agg(F.sum("total_playcount")).scalar()
    ).select(
        "position",
        "artist_id",
        "artist",
        "total_playcount",
        percentage(col("total_playcount"), col("overall")).alias("share_pct"),
        "cumulative_playcount",
        percentage(col("cumulative_playcount"), col("overall")).alias("cumulative_pct"),
    )


def artist_scorecard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all artist leaderboard metrics and a play-count rank for every artist."""
    return build_artist_scorecard(
        *read_tables(spark, data_dir, ARTISTS, SONGS, TRACK_STATS)
    )


def album_scorecard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each album by id, including its most played song."""
    return build_album_scorecard(
        *read_tables(spark, data_dir, ALBUMS, SONGS, TRACK_STATS)
    )


def play_concentration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all artists by plays with cumulative shares, to show how concentrated listening is."""
    return compute_play_concentration(
        *read_tables(spark, data_dir, ARTISTS, TRACK_STATS)
    )


def _song_count_aggregates() -> list[Column]:
    is_top100 = col("rank") <= MAX_RANK
    return [count("*").alias("songs"), count_if(is_top100).alias("top100_songs")]


def sum_plays_by_artist(track_stats: DataFrame) -> DataFrame:
    """Return ``total_playcount`` for each ``artist_id`` in ``track_stats``."""
    return track_stats.groupBy("artist_id").agg(
        F.sum("playcount").alias("total_playcount")
    )


def rank_play_totals(plays: DataFrame) -> DataFrame:
    """Return each distinct play total's descending rank among artists, as in SQL ``RANK()``."""
    tie_counts = plays.groupBy("total_playcount").agg(count("*").alias("tied"))
    cumulative_counts = with_running_totals(
        tie_counts, [desc("total_playcount")], {"reached": col("tied")}
    )
    rank = col("reached") - col("tied") + 1
    return cumulative_counts.select("total_playcount", rank.alias("play_rank"))
