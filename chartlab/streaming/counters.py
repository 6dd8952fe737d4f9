"""Exact distinct counts over a stream, regardless of how late duplicates arrive."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit

from chartlab.sources.tables import Table


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears. The result is stateful.

    Streaming ``dropDuplicates`` would shuffle every copy of a hot key to one task, whereas an
    aggregation combines them map-side. The current timestamp is fixed per batch, even on replay,
    so a row is new if and only if its first-seen and last-seen timestamps are equal.
    """
    flagged_df = (
        stream.withColumn("_seen", current_timestamp())
        .groupBy(*stream.columns)
        .agg((F.min("_seen") == F.max("_seen")).alias("_is_new"))
    )
    return flagged_df.filter("_is_new").drop("_is_new")


def increment_counts(
    table: Table,
    increments: DataFrame,
    batch_id: int,
    derived: Mapping[str, Column] | None = None,
) -> None:
    """Add one batch's counts, one row per key, to the running totals in ``table``.

    Each total records the last ``batch_id`` applied to it, so replaying a batch is a no-op. Batch 0
    means that the stream has restarted from scratch, so the totals are reset. ``derived`` columns
    are computed from the updated totals.
    """
    key_columns = list(table.spec.key)
    extra_columns = {"batch_id": lit(batch_id), **(derived or {})}
    if batch_id == 0:
        table.replace(increments.withColumns(extra_columns))
        return
    sum_exprs = [
        F.sum(name).alias(name) for name in increments.drop(*key_columns).columns
    ]
    totals = (
        table.read()
        .join(increments, key_columns, "left_semi")
        .unionByName(increments, allowMissingColumns=True)
        .groupBy(*key_columns)
        .agg(*sum_exprs, F.max("batch_id").alias("batch_id"))
        .filter(~col("batch_id").eqNullSafe(batch_id))
    )
    table.upsert(totals.withColumns(extra_columns))
