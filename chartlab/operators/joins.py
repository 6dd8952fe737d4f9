"""Skew-tolerant joins and size-checked broadcasts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, zeroifnull

from chartlab.functions.barrier import optimizer_barrier
from chartlab.runtime import materialize_with_metrics

MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a join input with a flat schema, and add a broadcast hint if it is small.

    Adaptive execution would detect this too, but only after shuffling the large side of the join.
    An input above ``MAX_BROADCAST_BYTES`` gets no hint and uses a shuffle join, as does any input
    in a session with broadcast joins disabled.
    """
    df, can_broadcast = materialize_and_check_broadcast(df)
    return broadcast(df) if can_broadcast else df


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, so an input that grows with the data is never sent to the driver.

    Spark estimates sizes from compressed file sizes and column types. It can estimate hundreds of
    megabytes as only a few, especially after string parsing.
    """
    return df.hint("merge")


def prefilter(df: DataFrame, filter_keys: DataFrame) -> DataFrame:
    """Filter ``df`` to the rows matching ``filter_keys`` with a broadcast semi join, if possible.

    If ``filter_keys`` is too large to broadcast, all rows are kept for the caller's own join.
    """
    keys, can_broadcast = materialize_and_check_broadcast(filter_keys.distinct())
    return (
        df.join(broadcast(keys), filter_keys.columns, "left_semi")
        if can_broadcast
        else df
    )


def join_aggregate(
    df: DataFrame, aggregate: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a DataFrame with skewed keys to an aggregate grouped by the same keys.

    Spark splits a skewed join partition only if both inputs come directly from a shuffle. An
    aggregate is already partitioned by its keys, so a plain join would reuse that partitioning and
    send a hot key to one task. Hiding it from the optimizer costs one shuffle of the smaller side.
    """
    return df.join(
        aggregate.withColumn(keys[0], optimizer_barrier(col(keys[0]))), list(keys), how
    )


def materialize_and_check_broadcast(df: DataFrame) -> tuple[DataFrame, bool]:
    """Return the materialized DataFrame and whether it can be broadcast."""
    string_sizes = [
        zeroifnull(octet_length(name)) for name, dtype in df.dtypes if dtype == "string"
    ]
    row_bytes = sum(string_sizes, lit(16 * len(df.columns)))
    df, total_bytes = materialize_with_metrics(df, zeroifnull(F.sum(row_bytes)))
    broadcast_disabled = df.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return df, total_bytes <= MAX_BROADCAST_BYTES and not broadcast_disabled
