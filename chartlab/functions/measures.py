"""Arithmetic and aggregate expressions that return null, never an error or NaN, when undefined."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import covar_pop, sqrt, try_divide, var_pop, when


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero."""
    return try_divide(part * 100.0, total)


def microseconds_between(start: Column, end: Column) -> Column:
    """Return the exact microseconds between TIMESTAMP_NTZ values, in any session time zone."""
    return ((end - start).cast("decimal(20, 6)") * 1_000_000).cast("bigint")


def has_multiple_values(value: Column) -> Column:
    """Aggregate function: check whether the group has at least two distinct values.

    Variance is unreliable here: merging partial aggregates leaves it nonzero for a constant column.
    """
    return F.min(value) < F.max(value)


def safe_corr(col1: Column, col2: Column) -> Column:
    """Aggregate function: compute the Pearson correlation over rows where both values are non-null.

    Spark's built-in ``corr`` raises an error for a constant column in ANSI mode.
    """
    x = when(col2.isNotNull(), col1)
    y = when(col1.isNotNull(), col2)
    stddev_product = sqrt(var_pop(x) * var_pop(y))
    return when(
        has_multiple_values(x) & has_multiple_values(y),
        try_divide(covar_pop(x, y), stddev_product),
    )


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to a range. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)
