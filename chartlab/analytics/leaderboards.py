"""Top-k leaderboards of artists, albums and songs, and the figure data derived from them.

Leaderboards aggregate by id before joining names, so a prolific artist is reduced to one row
before the join and cannot skew it. Ties are broken by name, in the metric's sort direction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, desc_nulls_last, lit, row_number

from chartlab.functions.measures import percentage
from chartlab.functions.tracks import decade
from chartlab.operators.picking import top_k, top_k_per_group
from chartlab.schemas import ALBUMS, ARTISTS, SONGS, TRACK_STATS
from chartlab.sources.store import with_artist_name, with_track_stats
from chartlab.sources.tables import read_tables

LEADERBOARD_SIZE = 15
PIE_SLICES = 10
MAX_RANK = 100


def build_leaderboard(
    totals: DataFrame, label_col: str, metric_col: str, k: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the top ``k`` values of ``label_col`` by the sum of ``metric_col``."""
    by_label = totals.groupBy(label_col).agg(F.sum(metric_col).alias(metric_col))
    return top_k(by_label, [desc(metric_col), desc_nulls_last(label_col)], k)


def artist_playcounts(
    artists: DataFrame, track_stats: DataFrame, k: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the top ``k`` artists by plays, attributed using ``track_stats.artist_id``."""
    totals = track_stats.groupBy("artist_id").agg(
        F.sum("playcount").alias("total_playcount")
    )
    return build_leaderboard(
        with_artist_name(totals, artists), "artist", "total_playcount", k
    )


def artist_avg_rank(
    artists: DataFrame, songs: DataFrame, k: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the ``k`` artists with the lowest mean rank, with no rank cutoff or song minimum."""
    totals = songs.groupBy("artist_id").agg(
        F.sum("rank").alias("ranks"), count("*").alias("n")
    )
    avg_ranks = (
        with_artist_name(totals, artists)
        .groupBy("artist")
        .agg((F.sum("ranks") / F.sum("n")).alias("avg_rank"))
    )
    return top_k(avg_ranks, ["avg_rank", "artist"], k)


def artist_frequency(
    artists: DataFrame,
    songs: DataFrame,
    k: int = LEADERBOARD_SIZE,
    max_rank: int = MAX_RANK,
) -> DataFrame:
    """Return the ``k`` artists with the most songs ranked ``max_rank`` or better."""
    counts = _count_ranked_songs(songs, "artist_id", max_rank)
    return build_leaderboard(
        with_artist_name(counts, artists), "artist", "frequency", k
    )


def album_frequency(
    albums: DataFrame,
    songs: DataFrame,
    k: int = LEADERBOARD_SIZE,
    max_rank: int = MAX_RANK,
) -> DataFrame:
    """Return the ``k`` album names with the most songs ranked ``max_rank`` or better.

    Albums with the same name are counted together.
    """
    counts = _count_ranked_songs(songs, "album_id", max_rank).join(albums, "album_id")
    return build_leaderboard(
        counts.withColumnRenamed("album_name", "album"), "album", "frequency", k
    )


def build_frequency_series(frequencies: DataFrame) -> DataFrame:
    """Number the rows of an artist-frequency leaderboard in ascending order of frequency.

    ``text_position`` uses the legacy lexicographic order, in which "12" sorts before "9".
    """
    numeric_window = Window.orderBy("frequency", "position")
    text_window = Window.orderBy(col("frequency").cast("string"), "position")
    return frequencies.select(
        "artist",
        "frequency",
        row_number().over(numeric_window).alias("position"),
        row_number().over(text_window).alias("text_position"),
    )


def compute_play_shares(
    playcounts: DataFrame, num_slices: int = PIE_SLICES, as_text: bool = False
) -> DataFrame:
    """Return a play-count leaderboard's top artists, each with its share of their combined plays.

    ``as_text`` selects them by the legacy lexicographic order, in which "9" ranks above "12".
    """
    total = col("total_playcount")
    order_by = [desc(total.cast("string") if as_text else total), "place"]
    top_artists = top_k(
        playcounts.withColumnRenamed("position", "place"), order_by, num_slices
    )
    share = percentage(total, F.sum(total).over(Window.partitionBy()))
    return top_artists.select(
        "position", "artist", "total_playcount", share.alias("share_pct")
    )


def rank_top_songs_by_decade(
    songs: DataFrame,
    artists: DataFrame,
    track_stats: DataFrame,
    k: int = LEADERBOARD_SIZE,
) -> DataFrame:
    """Return the ``k`` most played songs per release decade, with their share of its plays."""
    song_stats = with_track_stats(
        songs.dropna(subset="spotify_release_year"), track_stats
    ).withColumn("decade", decade(col("spotify_release_year")))
    totals = song_stats.groupBy("decade").agg(
        F.sum("playcount").alias("decade_playcount")
    )
    top_songs = top_k_per_group(
        song_stats, ["decade"], [desc("playcount"), "song_id"], k
    )
    share = percentage(col("playcount"), col("decade_playcount"))
    return with_artist_name(top_songs.join(totals, "decade"), artists, "left").select(
        "decade",
        "position",
        "song_id",
        "title",
        "artist",
        "playcount",
        share.alias("share_pct"),
    )


def artist_playcounts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 15 artists with the most plays."""
    return artist_playcounts(*read_tables(spark, data_dir, ARTISTS, TRACK_STATS))


def artist_avg_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 15 artists with the best mean chart rank."""
    return artist_avg_rank(*read_tables(spark, data_dir, ARTISTS, SONGS))


def artist_frequency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 15 artists with the most songs in the top 100."""
    return artist_frequency(*read_tables(spark, data_dir, ARTISTS, SONGS))


def album_frequency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 15 album names with the most songs in the top 100."""
    return album_frequency(*read_tables(spark, data_dir, ALBUMS, SONGS))


def artist_frequency_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order the artist-frequency leaderboard numerically and lexicographically for a bar chart."""
    return build_frequency_series(artist_frequency_job(spark, data_dir))


def artist_play_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute play shares among the top ten artists under numeric and lexicographic ordering."""
    leaderboard = artist_playcounts_job(spark, data_dir)
    numeric_shares = compute_play_shares(leaderboard).select(
        lit("numeric").alias("ordering"), "*"
    )
    return numeric_shares.union(
        compute_play_shares(leaderboard, as_text=True).select(lit("text"), "*")
    )


def top_songs_by_decade_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 15 most played songs of each release decade."""
    return rank_top_songs_by_decade(
        *read_tables(spark, data_dir, SONGS, ARTISTS, TRACK_STATS)
    )


def _count_ranked_songs(songs: DataFrame, key: str, max_rank: int) -> DataFrame:
    return (
        songs.filter(col("rank") <= max_rank)
        .groupBy(key)
        .agg(count("*").alias("frequency"))
    )
