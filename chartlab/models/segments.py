"""Audience segmentation: cluster songs by reach, repeat listening, popularity and length."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    greatest,
    lit,
    log10,
    sqrt,
    stddev_pop,
    struct,
    when,
)

from chartlab.functions.measures import has_multiple_values
from chartlab.functions.tracks import has_listeners_and_plays
from chartlab.models.training import feature_vector
from chartlab.runtime import run_in_parallel, materialize_with_metrics
from chartlab.schemas import SONGS, TRACK_STATS
from chartlab.sources.store import with_track_stats
from chartlab.sources.tables import publish, read_tables

FEATURES = ("reach", "repeat_listening", "popularity", "length")
NUM_SEGMENTS = 6

# K-means only finds a local optimum, so fit with several seeds and keep the lowest-cost model.
SEEDS = (1, 2, 3)


def build_standardized_features(songs: DataFrame, track_stats: DataFrame) -> DataFrame:
    """Return ``FEATURES`` for each fully enriched song, scaled to zero mean and unit variance."""
    popularity = col("spotify_track_popularity")
    duration = col("spotify_duration_ms")
    enriched = with_track_stats(songs, track_stats).filter(
        has_listeners_and_plays() & popularity.isNotNull() & (duration > 0)
    )
    raw_features, *feature_stats = materialize_with_metrics(
        enriched.select(
            "song_id",
            log10("listeners").alias("reach"),
            log10(col("playcount") / col("listeners")).alias("repeat_listening"),
            popularity.cast("double").alias("popularity"),
            log10(duration).alias("length"),
        ),
        *(
            struct(avg(n), when(has_multiple_values(col(n)), stddev_pop(n)))
            for n in FEATURES
        ),
    )
    return raw_features.withColumns(
        {
            name: (col(name) - mean) / stddev if stddev else lit(0.0)
            for name, (mean, stddev) in zip(FEATURES, feature_stats)
        }
    )


def assign_segments(features: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Add each song's zero-based ``segment``. If all features are constant, use one segment."""
    if features.filter(greatest(*(F.abs(name) for name in FEATURES)) > 0).isEmpty():
        return features.withColumn("segment", lit(0))
    vectors = features.withColumn(
        "features", feature_vector({n: col(n) for n in FEATURES})
    )
    estimators = (
        KMeans(k=num_segments, seed=seed, tol=0.01, predictionCol="segment")
        for seed in SEEDS
    )
    models = run_in_parallel(
        features.sparkSession,
        *(partial(estimator.fit, vectors) for estimator in estimators),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(vectors).drop("features")


def segment_profiles(assignments: DataFrame) -> DataFrame:
    """Return the song count and feature means for each segment."""
    means = (avg(name).alias(f"mean_{name}") for name in FEATURES)
    return assignments.groupBy("segment").agg(count("*").alias("songs"), *means)


def song_segments_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster enriched songs into six audience segments, and publish the segment profiles.

    Returns each song's segment and its Euclidean distance from that segment's centroid.
    """
    assignments = assign_segments(
        build_standardized_features(*read_tables(spark, data_dir, SONGS, TRACK_STATS))
    )
    profiles = broadcast(
        publish(segment_profiles(assignments), output_dir, "segment_profiles")
    )
    distance = sqrt(sum((col(name) - col(f"mean_{name}")) ** 2 for name in FEATURES))
    return assignments.join(profiles, "segment").select(
        "song_id", "segment", distance.alias("distance")
    )
