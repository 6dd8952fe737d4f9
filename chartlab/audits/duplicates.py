"""Detection of duplicate artists and songs stored under different spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    length,
    lit,
    lower,
    struct,
)

from chartlab.functions.text import fold_title
from chartlab.operators.components import connected_components, build_star_edges
from chartlab.operators.joins import join_aggregate
from chartlab.operators.spelling import find_one_edit_pairs
from chartlab.runtime import materialize
from chartlab.schemas import ARTISTS, SONGS
from chartlab.sources.tables import read_table

# Shorter names produce too many false positives at edit distance 1.
MIN_NAME_LENGTH = 5


def similar_artist_names(
    artists: DataFrame, min_length: int = MIN_NAME_LENGTH
) -> DataFrame:
    """Return all pairs of artists whose lowercased names are within edit distance 1.

    Matching runs on the distinct lowercased names. Artists are joined back afterwards, so the
    joins only produce pairs that belong in the result.
    """
    names = artists.withColumn("text", lower("name")).filter(
        length("text") >= min_length
    )
    distinct_names = materialize(
        names.groupBy("text").agg(
            F.min("artist_id").alias("id"), count("*").alias("artists")
        )
    )
    exact_matches = distinct_names.filter(col("artists") > 1).select(
        "text", "text", lit(0)
    )
    matches = (
        find_one_edit_pairs(distinct_names)
        .withColumn("distance", lit(1))
        .union(exact_matches)
    )
    artist = struct("artist_id", "name")
    pairs = (
        matches.join(names.select("text", artist).toDF("text_a", "one"), "text_a")
        .join(names.select("text", artist).toDF("text_b", "other"), "text_b")
        .filter((col("distance") == 1) | (col("one") < col("other")))
    )
    artist_a = least("one", "other")
    artist_b = greatest("one", "other")
    return pairs.select(
        artist_a["artist_id"].alias("artist_id_a"),
        artist_b["artist_id"].alias("artist_id_b"),
        artist_a["name"].alias("name_a"),
        artist_b["name"].alias("name_b"),
        "distance",
    )


def find_duplicate_song_clusters(songs: DataFrame) -> DataFrame:
    """Cluster songs transitively linked by track ID, or by artist and normalized title."""
    by_track = songs.select("song_id", "spotify_track_id").dropna()
    by_title = songs.select(
        "song_id", "artist_id", fold_title(col("title")).alias("folded")
    )
    edges = build_star_edges(by_track, "song_id").union(
        build_star_edges(by_title, "song_id")
    )
    members = (
        connected_components(materialize(edges))
        .toDF("song_id", "cluster_id", "cluster_size")
        .join(songs.select("song_id", "rank"), "song_id")
    )
    best_ranks = members.groupBy("cluster_id").agg(F.min("rank").alias("best_rank"))
    return join_aggregate(members, best_ranks, ["cluster_id"]).select(
        "song_id", "cluster_id", "cluster_size", "best_rank"
    )


def similar_artist_names_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find artists whose names differ only by case or by one character, as merge candidates."""
    return similar_artist_names(read_table(spark, data_dir, ARTISTS))


def duplicate_song_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster duplicate songs that refer to the same recording and inflate the leaderboards."""
    return find_duplicate_song_clusters(read_table(spark, data_dir, SONGS))
