"""An exact Hamming-distance self-join of 64-bit values, based on the ``pigeonhole`` module.

Two fixed-size aggregations summarize the data: bit co-occurrence counts, which determine the bit
partitions, and a histogram per field, which estimates candidate counts. Each value is then indexed
in one bucket per bit partition and probes the buckets within its own distance thresholds.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, posexplode

from chartlab.llm import pigeonhole
from chartlab.llm.arrays import (
    iter_bounded_slices,
    columns_to_numpy,
    expand_ranges,
    runs,
    rebatch_by_group,
)
from chartlab.llm.crowding import assign_tiles
from chartlab.llm.pigeonhole import (
    NUM_BITS,
    Partition,
    split_into_fields,
    project_bits,
    unpack_bits,
)
from chartlab.operators import components_tasks
from chartlab.operators.components_tasks import label_components
from chartlab.runtime import register_pickle_by_value

register_pickle_by_value(components_tasks)

ROWS_PER_SALT = 2048

_ENTRY_SCHEMA = (
    "partition int, bucket bigint, value bigint, is_filed boolean, is_probe boolean"
)
_BUCKET_KEYS = ("partition", "bucket")
_PAIRS_PER_BATCH = 1_000_000

Batches = Iterator[pa.RecordBatch]


def find_hamming_edges(
    df: DataFrame,
    column: str,
    distance: int,
    partition_count: int | None = None,
    part_rows: int = ROWS_PER_SALT,
) -> DataFrame:
    """Return ``(source, target)`` edges that span the connected components of matching values.

    ``column`` must hold distinct, non-null bigints. Two values match if they differ in at most
    ``distance`` bits. Each tile emits a spanning forest instead of all its matching pairs.
    ``partition_count`` and ``part_rows`` only affect performance. ``df`` is scanned four times.
    """
    values_df = df.select(col(column).alias("value"))
    cooccurrences, total = _count_bit_cooccurrences(values_df)
    num_partitions = partition_count or pigeonhole.choose_partition_count(
        total, distance
    )
    partitions = pigeonhole.group_correlated_bits(cooccurrences, total, num_partitions)
    neighbor_counts = {
        first_bit: pigeonhole.count_by_distance(histogram, distance)
        for first_bit, histogram in _compute_field_histograms(
            values_df, partitions
        ).items()
    }
    emit_entries = partial(
        _emit_index_and_probe_entries,
        partitions=partitions,
        nearby=neighbor_counts,
        total=total,
    )
    tiles_df = assign_tiles(
        values_df.mapInArrow(emit_entries, _ENTRY_SCHEMA),
        _BUCKET_KEYS,
        "value",
        part_rows,
    )
    return tiles_df.mapInArrow(
        partial(_verify_candidates, distance=distance), "source bigint, target bigint"
    )


def _count_bit_cooccurrences(values_df: DataFrame) -> tuple[np.ndarray, int]:
    """Return the bit co-occurrence matrix and the total number of values."""

    def compute_partial_counts(batches: Batches) -> Batches:
        sums = np.zeros(NUM_BITS * NUM_BITS + 1, np.int64)
        for batch in batches:
            bits = unpack_bits(batch["value"].to_numpy()).astype(np.float64)
            sums += np.append(bits.T @ bits, len(bits)).astype(np.int64)
        yield pa.record_batch({"cell": np.arange(len(sums)), "count": sums})

    cell_counts_df = (
        values_df.mapInArrow(compute_partial_counts, "cell bigint, count bigint")
        .groupBy("cell")
        .sum("count")
    )
    sums = np.zeros(NUM_BITS * NUM_BITS + 1)
    for cell, total in cell_counts_df.collect():
        sums[cell] = total
    return sums[:-1].reshape(NUM_BITS, NUM_BITS), int(sums[-1])


def _compute_field_histograms(
    values_df: DataFrame, partitions: Sequence[Partition]
) -> dict[int, np.ndarray]:
    """Return a histogram of each bit field's values, keyed by the field's first bit."""
    fields = [
        field for partition in partitions for field in split_into_fields(partition)
    ]
    field_exprs = [
        " + ".join(
            f"getbit(value, {bit}) * {1 << position}"
            for position, bit in enumerate(field)
        )
        for field in fields
    ]
    grouped = values_df.select(posexplode(array(*map(expr, field_exprs)))).groupBy(
        "pos", "col"
    )
    field_ids, field_values, counts = columns_to_numpy(
        grouped.count().toArrow(), "pos", "col", "count"
    )
    return {
        field[0]: np.bincount(
            field_values[field_ids == field_id],
            counts[field_ids == field_id],
            1 << len(field),
        )
        for field_id, field in enumerate(fields)
    }


def _emit_index_and_probe_entries(
    batches: Batches,
    partitions: Sequence[Partition],
    nearby: Mapping[int, np.ndarray],
    total: int,
) -> Batches:
    for batch in batches:
        values = batch["value"].to_numpy()
        bits = unpack_bits(values)
        costs = []
        for partition in partitions:
            counts = [
                nearby[field[0]][:, project_bits(bits, field)]
                for field in split_into_fields(partition)
            ]
            costs.append(
                pigeonhole.estimate_threshold_costs(counts, len(partition), total)
            )

        for partition_id, thresholds in enumerate(
            pigeonhole.allocate_thresholds(costs)
        ):
            buckets = project_bits(bits, partitions[partition_id])
            yield _make_entry_batch(
                partition_id, buckets, values, True, thresholds >= 0
            )
            for radius in range(1, thresholds.max(initial=0) + 1):
                probe_rows = np.flatnonzero(thresholds >= radius)
                for flip_mask in pigeonhole.iter_flip_masks(
                    len(partitions[partition_id]), radius
                ):
                    yield _make_entry_batch(
                        partition_id,
                        buckets[probe_rows] ^ flip_mask,
                        values[probe_rows],
                        False,
                        True,
                    )


def _make_entry_batch(
    partition_id: int,
    buckets: np.ndarray,
    values: np.ndarray,
    is_indexed: bool,
    is_probe: np.ndarray | bool,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "partition": np.full(len(values), partition_id, np.int32),
            "bucket": buckets,
            "value": values,
            "is_filed": np.full(len(values), is_indexed),
            "is_probe": np.full(len(values), is_probe),
        }
    )


def _verify_candidates(batches: Batches, distance: int) -> Batches:
    """Compare each probe with its tile's indexed values and yield a spanning forest of matches."""
    for table in rebatch_by_group(batches, [*_BUCKET_KEYS, "tile"]):
        values, is_indexed, is_probe = columns_to_numpy(
            table, "value", "is_filed", "is_probe"
        )
        _, tile_ids = expand_ranges(
            *runs(*columns_to_numpy(table, *_BUCKET_KEYS, "tile"))
        )
        indexed_rows = np.flatnonzero(is_indexed)
        probe_rows = np.flatnonzero(is_probe)
        starts = np.searchsorted(tile_ids[indexed_rows], tile_ids[probe_rows])
        counts = (
            np.searchsorted(tile_ids[indexed_rows], tile_ids[probe_rows], "right")
            - starts
        )

        roots = np.arange(len(values))
        for chunk in iter_bounded_slices(counts, _PAIRS_PER_BATCH):
            candidate_indices, probe_indices = expand_ranges(
                starts[chunk], counts[chunk]
            )
            left = probe_rows[chunk][probe_indices]
            right = indexed_rows[candidate_indices]
            is_match = (
                np.bitwise_count((values[left] ^ values[right]).view(np.uint64))
                <= distance
            )
            roots = label_components(
                roots[left[is_match]], roots[right[is_match]], len(roots)
            )[roots]
        has_edge = values != values[roots]
        yield pa.record_batch(
            {"source": values[has_edge], "target": values[roots][has_edge]}
        )
