"""Top-k selection and deduplication by key. Each task reduces its rows before the shuffle."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, max_by, min_by, row_number, struct

from chartlab.operators.ordering import Order

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_k(df: DataFrame, order: Order, k: int) -> DataFrame:
    """Return the first ``k`` rows in ``order``, with a 1-based ``position`` as the first column."""
    position = row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(k).select(position.alias("position"), "*")


def top_k_per_group(
    df: DataFrame, group_keys: Sequence[str], order: Order, k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group in ``order``, with a 1-based ``position``.

    Spark plans a window group limit on both sides of the shuffle, so a task emits at most ``k``
    rows per group regardless of group size. This applies only up to a configured threshold for ``k``.
    """
    threshold = int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING))
    if k > threshold:
        raise ValueError(
            f"k = {k} would shuffle whole groups; raise {_GROUP_LIMIT_SETTING}"
        )
    position = row_number().over(Window.partitionBy(*group_keys).orderBy(*order))
    return df.withColumn("position", position).filter(col("position") <= k)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the lowest values in the ``order`` columns."""
    return _deduplicate_by_key(df, keys, order, min_by)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the highest values in the ``order`` columns."""
    return _deduplicate_by_key(df, keys, order, max_by)


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    non_key_struct = struct(*(name for name in df.columns if name not in keys))
    deduplicated = df.groupBy(*keys).agg(
        agg_func(non_key_struct, struct(*order)).alias("picked")
    )
    return deduplicated.select(*keys, "picked.*")
