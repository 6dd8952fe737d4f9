"""Scalable row numbers, running totals and lag over a global sort order.

A window function sends each window partition to one task. These operators instead range-partition
the rows into similar-sized partitions, which also splits hot keys, and combine one summary row per
partition. The partitions are checkpointed because their bounds are sampled and would differ if
recomputed. ``order`` must be a total order, with no ties.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lag,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    split,
    struct,
    zeroifnull,
)

from chartlab.runtime import materialize_with_metrics

Order = Sequence[Column | str]

# ``monotonically_increasing_id`` stores the row offset within a partition in its low 33 bits.
_ROW_OFFSET_MASK = (1 << 33) - 1


class NumberedRows(NamedTuple):
    """A numbered DataFrame and its row count."""

    rows: DataFrame
    size: int


def number_rows(rows: DataFrame, order: Order, name: str) -> NumberedRows:
    """Add the bigint column ``name`` with consecutive 1-based row numbers in ``order``."""
    partitioned, (offsets,) = _slice(rows, order, [lit(1)])
    row_number = _lookup_by_partition(offsets) + col("_place") + 1
    return NumberedRows(
        partitioned.withColumn(name, row_number).drop("_slice", "_place"), offsets[-1]
    )


def with_running_totals(
    rows: DataFrame, order: Order, totals: Mapping[str, Column]
) -> DataFrame:
    """Add an inclusive cumulative sum for each integer expression in ``totals``."""
    partitioned, prefix_sums = _slice(rows, order, list(totals.values()))
    window = (
        Window.partitionBy("_slice")
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: _lookup_by_partition(offsets) + F.sum(value).over(window)
        for (name, value), offsets in zip(totals.items(), prefix_sums)
    }
    return partitioned.withColumns(running_totals).drop("_slice", "_place")


def with_lag(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    columns: Sequence[str],
    block_size: int = 1000,
) -> NumberedRows:
    """Add ``previous``, a struct of ``columns`` from the preceding row with the same ``keys``.

    This is a skew-tolerant ``lag``: it runs over fixed-size blocks of the global order, and each
    block gets a copy of the previous block's last row. ``previous`` is null on a key's first row.
    Also adds the row number ``sequence``, ordered by ``keys`` and then ``order``.
    """
    numbered = number_rows(rows, [*keys, *order], "sequence")
    current_block = expr(f"(sequence - 1) div {block_size}")
    next_row_block = expr(f"sequence div {block_size}")
    window = Window.partitionBy("_block", *keys).orderBy("sequence")
    lagged = (
        numbered.rows.withColumn(
            "_block", explode(sequence(current_block, next_row_block))
        )
        .withColumn("previous", lag(struct(*columns)).over(window))
        .filter(col("_block") == current_block)
    )
    return NumberedRows(lagged.drop("_block"), numbered.size)


def _slice(
    rows: DataFrame, order: Order, values: Sequence[Column]
) -> tuple[DataFrame, list[list[int]]]:
    """Range-partition the rows and return them with each value's prefix sums by partition.

    Adds the partition id ``_slice`` and the row offset ``_place``. Each list of prefix sums holds
    the sum before every partition, followed by the grand total. Collects one row per shuffle
    partition, unless adaptive execution has coalesced them into one.
    """
    row_offset = monotonically_increasing_id().bitwiseAND(_ROW_OFFSET_MASK)
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    sums = [zeroifnull(F.sum(value)) for value in values]
    partitioned, max_partition_id, *grand_totals = materialize_with_metrics(
        sorted_rows.withColumns({"_slice": spark_partition_id(), "_place": row_offset}),
        F.max("_slice"),
        *sums,
    )
    totals = [grand_totals]
    if max_partition_id:
        by_partition = {
            row[0]: row[1:]
            for row in partitioned.groupBy("_slice").agg(*sums).collect()
        }
        totals = [
            by_partition.get(index, [0] * len(sums))
            for index in range(max_partition_id + 1)
        ]
    return partitioned, [list(accumulate(column, initial=0)) for column in zip(*totals)]


def _lookup_by_partition(values: Sequence[int]) -> Column:
    return split(lit(",".join(map(str, values))), ",").cast("array<bigint>")[
        col("_slice")
    ]
