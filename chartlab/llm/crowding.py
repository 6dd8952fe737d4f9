"""Salting and tiling of skewed groups, to bound how many rows of a group a task holds at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sign,
    xxhash64,
)

from chartlab.operators.joins import broadcast_if_small


def salt_skewed_groups(
    df: DataFrame,
    keys: Sequence[str],
    hash_cols: Sequence[str],
    rows_per_salt: int,
    sizing_df: DataFrame | None = None,
) -> DataFrame:
    """Salt each group so that about ``rows_per_salt`` rows share a salt value.

    Adds ``parts`` (the group's number of salts) and ``part`` (the row's salt). Group sizes are
    counted on ``sizing_df`` if given, which should hold the same keys and be cheaper to compute.
    Only the few skewed groups that need multiple salts are joined back.
    """
    num_salts = ceil(count("*") / rows_per_salt).alias("parts")
    skewed_keys_df = (
        (df if sizing_df is None else sizing_df)
        .groupBy(*keys)
        .agg(num_salts)
        .filter("parts > 1")
    )
    return (
        df.join(broadcast_if_small(skewed_keys_df), list(keys), "left")
        .fillna({"parts": 1})
        .withColumn("part", pmod(xxhash64(*hash_cols), "parts"))
    )


def assign_tiles(
    entries_df: DataFrame, keys: Sequence[str], node_col: str, rows_per_salt: int
) -> DataFrame:
    """Replicate entries so that every pair in a bucket is co-located in a ``tile`` of bounded size.

    An unskewed bucket is a single tile. A skewed bucket has one tile per salt, with ``side`` 0,
    and one per pair of salts, with sides -1 and 1. The result is repartitioned by ``keys`` and
    ``tile``, and sorted within partitions by those and ``side``. ``entries_df`` is evaluated twice.
    """
    min_salt = least("part", "partner")
    max_salt = greatest("part", "partner")
    return (
        salt_skewed_groups(entries_df, keys, [node_col], rows_per_salt)
        .withColumn("partner", explode(sequence(lit(0), col("parts") - 1)))
        .select(
            *entries_df.columns,
            (min_salt * col("parts") + max_salt).alias("tile"),
            sign(col("part") - col("partner")).cast("tinyint").alias("side"),
        )
        .repartition(*keys, "tile")
        .sortWithinPartitions(*keys, "tile", "side")
    )
