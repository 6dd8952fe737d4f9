"""Regression models that estimate a song's play count and popularity from its other attributes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    greatest,
    lit,
    log10,
    regr_intercept,
    regr_slope,
    when,
)

from chartlab.functions.measures import clamp
from chartlab.functions.tracks import has_listeners_and_plays
from chartlab.models.training import (
    feature_vector,
    fit_and_score,
    is_held_out,
    report_errors,
    ridge_regression,
)
from chartlab.runtime import materialize
from chartlab.schemas import SONGS, TRACK_STATS
from chartlab.sources.store import with_track_stats
from chartlab.sources.tables import read_tables

# Values outside these ranges are placeholders or errors, and are treated as missing.
VALID_YEAR_RANGE = (1900, 2100)
VALID_DURATION_RANGE_MS = (30_000, 1_200_000)


def predict_playcount(
    songs: DataFrame, track_stats: DataFrame, model_dir: str | None = None
) -> DataFrame:
    """Return ``actual`` and ``predicted`` log10(playcount) for songs with listeners and plays.

    The baseline is a simple linear regression on log10(listeners), fitted to the same training set.
    """
    examples = _songs_with_stats(songs, track_stats).select(
        "song_id",
        is_held_out().alias("held_out"),
        log10("listeners").alias("reach"),
        log10("playcount").alias("label"),
        feature_vector(_playcount_features()).alias("features"),
    )
    training = examples.filter(~col("held_out"))
    scored = fit_and_score(
        ridge_regression(), training, examples, model_dir, "playcount"
    )
    slope, intercept = training.agg(
        regr_slope("label", "reach"), regr_intercept("label", "reach")
    ).first()
    report_errors(
        "playcount",
        scored.filter("held_out"),
        col("prediction") - col("label"),
        col("reach") * lit(slope) + lit(intercept) - col("label"),
    )
    predictions = scored.withColumnsRenamed(
        {"label": "actual", "prediction": "predicted"}
    )
    return predictions.select("song_id", "held_out", "actual", "predicted")


def impute_popularity(
    songs: DataFrame, track_stats: DataFrame, model_dir: str | None = None
) -> DataFrame:
    """Estimate popularity for songs whose value is ``missing`` or ``held_out``.

    The only features are listeners, plays and rank, because songs without a search match have no
    other metadata. The baseline is the mean popularity of the training set.
    """
    popularity = col("spotify_track_popularity")
    features = {
        "reach": log10("listeners"),
        "plays": log10("playcount"),
        "rank": _log_rank(),
    }
    examples = _songs_with_stats(songs, track_stats).select(
        "song_id",
        when(popularity.isNull(), "missing")
        .when(is_held_out(), "held_out")
        .alias("role"),
        popularity.alias("label"),
        feature_vector(features).alias("features"),
    )
    training = examples.filter(col("role").isNull())
    to_score = examples.dropna(subset="role")
    predictions = fit_and_score(
        ridge_regression(), training, to_score, model_dir, "popularity"
    ).select(
        "song_id",
        "role",
        col("label").alias("actual"),
        clamp(col("prediction"), 0.0, 100.0).alias("predicted"),
    )
    report_errors(
        "popularity",
        predictions.withColumn("training_mean", training.agg(avg("label")).scalar()),
        col("predicted") - col("actual"),
        col("training_mean") - col("actual"),
    )
    return predictions


def predict_playcount_job(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Predict each song's play count from its listeners, rank and metadata."""
    return predict_playcount(
        *read_tables(spark, data_dir, SONGS, TRACK_STATS), model_dir
    )


def impute_popularity_job(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Impute popularity for songs without a search match."""
    return impute_popularity(
        *read_tables(spark, data_dir, SONGS, TRACK_STATS), model_dir
    )


def _songs_with_stats(songs: DataFrame, track_stats: DataFrame) -> DataFrame:
    played_songs = with_track_stats(songs, track_stats).filter(
        has_listeners_and_plays()
    )
    return materialize(
        played_songs.drop("title", "artist_id", "spotify_track_id", "album_id")
    )


def _playcount_features() -> dict[str, Column]:
    """Build feature columns, with missing-value indicators so that unenriched songs can be kept."""
    year = col("spotify_release_year")
    duration = col("spotify_duration_ms")
    attributes = {
        "popularity": col("spotify_track_popularity"),
        "explicit": col("spotify_explicit"),
        "length": when(
            duration.between(*VALID_DURATION_RANGE_MS), log10(duration / 200_000)
        ),
        "era": when(year.between(*VALID_YEAR_RANGE), (year - 2000) / 10),
    }
    return {
        "reach": log10("listeners"),
        "rank": _log_rank(),
        **attributes,
        "era_squared": attributes["era"] ** 2,
        **{f"{name}_unknown": value.isNull() for name, value in attributes.items()},
    }


def _log_rank() -> Column:
    return log10(greatest("rank", lit(1)))
