"""Simple linear regression that minimizes the Huber loss at a fixed threshold.

MLlib's Huber regression estimates a scale along with the line, so its threshold cannot be fixed
in the units of the data. Here each iteration scores a few candidate lines in one aggregation.
The candidates range from the iteratively reweighted least squares (IRLS) step, which never
increases the loss, towards the Newton step, which is exact once the set of outliers is stable.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    regr_slope,
    struct,
    when,
)

from chartlab.functions.measures import has_multiple_values

# Factor applied to the outliers' IRLS weights in each candidate's Hessian approximation.
_OUTLIER_WEIGHT_FACTORS = (1.0, 0.2, 1e-2, 1e-4, 1e-8)
_GRADIENT_TOLERANCE = 1e-10
_MAX_STEPS = 200


class HuberLine(NamedTuple):
    """A fitted line. All fields except ``points`` are None if x is constant."""

    slope: float | None
    intercept: float | None
    mean_loss: float | None
    points: int


def fit_huber_line(points: DataFrame, threshold: float) -> HuberLine:
    """Regress ``y`` on ``x``. The loss is quadratic for residuals up to ``threshold``, then linear."""
    points = points.select("x", "y").persist()
    try:
        num_points, mean_x, mean_y, slope = points.agg(
            count("*"),
            avg("x"),
            avg("y"),
            when(has_multiple_values(col("x")), regr_slope("y", "x")),
        ).first()
        if slope is None:
            return HuberLine(None, None, None, num_points)
        best = _minimize_loss(
            points.withColumn("x", col("x") - mean_x), (mean_y, slope), threshold
        )
        return HuberLine(
            best.slope, best.level - best.slope * mean_x, best.loss, num_points
        )
    finally:
        points.unpersist()


def _minimize_loss(
    points: DataFrame, initial_line: tuple[float, float], threshold: float
) -> Row:
    best = _select_best_line(points, [initial_line], threshold)
    for _ in range(_MAX_STEPS):
        if np.abs(best.pull).max() <= _GRADIENT_TOLERANCE:
            return best
        candidate = _select_best_line(
            points,
            [_newton_step(best, factor) for factor in _OUTLIER_WEIGHT_FACTORS],
            threshold,
        )
        if candidate.loss >= best.loss:
            return best
        best = candidate
    raise RuntimeError(f"The Huber fit did not converge in {_MAX_STEPS} steps")


def _newton_step(line: Row, outlier_factor: float) -> tuple[float, float]:
    weight, first_moment, second_moment = np.add(
        line.inliers, np.multiply(line.outliers, outlier_factor)
    )
    step = np.linalg.lstsq(
        [[weight, first_moment], [first_moment, second_moment]], line.pull, rcond=None
    )[0]
    return line.level + float(step[0]), line.slope + float(step[1])


def _select_best_line(
    points: DataFrame, lines: list[tuple[float, float]], threshold: float
) -> Row:
    """Return the lowest-loss line, with its negative gradient (``pull``) and weighted x moments."""
    candidates = [
        struct(lit(intercept).alias("level"), lit(slope).alias("slope"))
        for intercept, slope in lines
    ]
    x = col("x")
    residual = col("y") - col("level") - col("slope") * x
    clipped = greatest(least(residual, lit(threshold)), lit(-threshold))
    is_outlier = F.abs(residual) > threshold

    def weighted_moments(weight: Column) -> Column:
        return array(avg(weight), avg(weight * x), avg(weight * x * x))

    scores = (
        points.select("x", "y", inline(array(*candidates)))
        .groupBy("level", "slope")
        .agg(
            avg(clipped * (residual - clipped / 2)).alias("loss"),
            array(avg(clipped), avg(clipped * x)).alias("pull"),
            weighted_moments((~is_outlier).cast("double")).alias("inliers"),
            weighted_moments(when(is_outlier, clipped / residual).otherwise(0.0)).alias(
                "outliers"
            ),
        )
    )
    return scores.orderBy("loss").first()
