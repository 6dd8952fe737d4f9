"""Outlier detection for inflated play counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chartlab.analytics.trend import compare_with_fit, fit_robust_loglog
from chartlab.schemas import TRACK_STATS
from chartlab.sources.tables import read_table

# Typical tracks stay within about 3x the predicted play count.
MIN_INFLATION_RATIO = 10.0


def find_inflated_playcounts(
    track_stats: DataFrame, min_ratio: float = MIN_INFLATION_RATIO
) -> DataFrame:
    """Return tracks with at least ``min_ratio`` times the plays predicted from their listeners.

    The baseline is a robust regression, because these outliers would skew a least-squares fit.
    """
    scored = compare_with_fit(track_stats, fit_robust_loglog(track_stats))
    return scored.filter(col("ratio") >= min_ratio)


def audit_inflated_playcounts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag tracks whose play counts appear inflated and distort the leaderboards."""
    return find_inflated_playcounts(read_table(spark, data_dir, TRACK_STATS))
