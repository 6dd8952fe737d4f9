"""Log-log regression of plays on listeners, and the data for the matching scatter plots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    least,
    length,
    lit,
    log10,
    regr_intercept,
    regr_slope,
    struct,
    try_divide,
    when,
    xxhash64,
)

from chartlab.functions.measures import safe_corr, has_multiple_values
from chartlab.functions.tracks import has_listeners_and_plays
from chartlab.operators.huber import fit_huber_line
from chartlab.operators.picking import top_k_per_group
from chartlab.schemas import ARTISTS, TRACK_STATS
from chartlab.sources.store import with_artist_name
from chartlab.sources.tables import read_table, read_tables

MIN_POINTS_PER_ARTIST = 5
HUBER_THRESHOLD = 0.2
BINS_PER_POWER_OF_TEN = 10
SAMPLE_SIZE_PER_STRATUM = 500


def scatter_points(track_stats: DataFrame) -> DataFrame:
    """Filter to positive counts and add ``x`` = log10(listeners) and ``y`` = log10(playcount)."""
    log_cols = {"x": log10("listeners"), "y": log10("playcount")}
    return track_stats.filter(has_listeners_and_plays()).withColumns(log_cols)


def fit_loglog(track_stats: DataFrame) -> DataFrame:
    """Return the least-squares fit as one row. Coefficients are null unless listeners vary."""
    return scatter_points(track_stats).agg(
        *_regression_aggregates(), count("*").alias("n")
    )


def fit_loglog_by_artist(
    artists: DataFrame, track_stats: DataFrame, min_points: int = MIN_POINTS_PER_ARTIST
) -> DataFrame:
    """Fit a least-squares line per artist with at least ``min_points`` and a defined slope."""
    fits = (
        scatter_points(track_stats)
        .groupBy("artist_id")
        .agg(
            count("*").alias("n"),
            *_regression_aggregates(),
            F.pow(safe_corr(col("x"), col("y")), 2).alias("r_squared"),
        )
        .filter((col("n") >= min_points) & col("slope").isNotNull())
    )
    return with_artist_name(fits, artists).select(
        "artist_id", "artist", "n", "slope", "intercept", "r_squared"
    )


def fit_robust_loglog(
    track_stats: DataFrame, threshold: float = HUBER_THRESHOLD
) -> DataFrame:
    """Fit a line by minimising mean Huber loss, which is robust to inflated play counts."""
    fit = fit_huber_line(scatter_points(track_stats), threshold)
    return track_stats.sparkSession.range(1).select(
        lit(fit.slope).cast("double").alias("slope"),
        lit(fit.intercept).cast("double").alias("intercept"),
        lit(fit.mean_loss).cast("double").alias("mean_loss"),
        lit(fit.points).cast("bigint").alias("n"),
    )


def compare_with_fit(track_stats: DataFrame, fit: DataFrame) -> DataFrame:
    """Return each point's fitted plays and actual-to-fitted ratio, given a one-row ``fit``."""
    fitted_playcount = F.pow(10.0, col("line.slope") * col("x") + col("line.intercept"))
    return (
        scatter_points(track_stats)
        .withColumn("line", fit.select(struct("slope", "intercept")).scalar())
        .select(
            "song_id",
            "listeners",
            "playcount",
            fitted_playcount.alias("fitted_playcount"),
        )
        .withColumn("ratio", try_divide("playcount", "fitted_playcount"))
    )


def compare_playcount_with_trend(track_stats: DataFrame) -> DataFrame:
    """Compare each track's play count with the global least-squares fit."""
    return compare_with_fit(track_stats, fit_loglog(track_stats))


def compute_scatter_density(
    track_stats: DataFrame, bins: int = BINS_PER_POWER_OF_TEN
) -> DataFrame:
    """Aggregate the points into a 2D histogram with ``bins`` bins per power of ten."""
    by_bin = scatter_points(track_stats).groupBy(
        floor(col("x") * bins).cast("int").alias("listeners_bin"),
        floor(col("y") * bins).cast("int").alias("playcount_bin"),
    )
    return by_bin.agg(
        count("*").alias("points"), F.sum("playcount").alias("total_playcount")
    )


def sample_scatter_points(
    track_stats: DataFrame, sample_size: int = SAMPLE_SIZE_PER_STRATUM
) -> DataFrame:
    """Draw a stratified sample of up to ``sample_size`` points per stratum, with sampling weights.

    The stratum is the number of digits in the listener count. Points with the lowest ``song_id``
    hashes are selected, so the sample is uniform within a stratum and does not depend on row order
    or partitioning.
    """
    points = track_stats.filter(has_listeners_and_plays()).select(
        "song_id",
        "listeners",
        "playcount",
        length(col("listeners").cast("string")).alias("stratum"),
    )
    weight = count("*") / least(count("*"), lit(sample_size))
    weights = points.groupBy("stratum").agg(weight.alias("weight"))
    sampled = top_k_per_group(
        points, ["stratum"], [xxhash64("song_id"), "song_id"], sample_size
    )
    return sampled.join(weights, "stratum").select(*points.columns, "weight")


def loglog_fit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a log-log linear regression of plays on listeners."""
    return fit_loglog(read_table(spark, data_dir, TRACK_STATS))


def loglog_fit_by_artist_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit plays against listeners separately for every artist with at least five tracks."""
    return fit_loglog_by_artist(*read_tables(spark, data_dir, ARTISTS, TRACK_STATS))


def robust_loglog_fit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit plays against listeners using Huber loss to down-weight outliers."""
    return fit_robust_loglog(read_table(spark, data_dir, TRACK_STATS))


def trend_playcount_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each track's plays with the trend, to show over- and under-performers."""
    return compare_playcount_with_trend(read_table(spark, data_dir, TRACK_STATS))


def scatter_density_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin listeners and plays into a 2D histogram that can be plotted at any data volume."""
    return compute_scatter_density(read_table(spark, data_dir, TRACK_STATS))


def scatter_sample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic stratified sample that covers very low and high listener counts."""
    return sample_scatter_points(read_table(spark, data_dir, TRACK_STATS))


def _regression_aggregates() -> list[Column]:
    slope = when(has_multiple_values(col("playcount")), regr_slope("y", "x")).otherwise(
        0.0
    )
    is_fit_defined = has_multiple_values(col("listeners"))
    return [
        when(is_fit_defined, slope).alias("slope"),
        when(is_fit_defined, regr_intercept("y", "x")).alias("intercept"),
    ]
