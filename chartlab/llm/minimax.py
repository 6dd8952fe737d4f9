"""Contiguous partitioning of ordered groups that minimises the size of the largest partition.

A capacity is feasible if filling the partitions greedily covers every group, and a binary search
finds the smallest feasible capacity. There are too many groups to collect to the driver, so the
search runs on a summary of their boundaries: ranges with only their endpoints known, inside which
a cut is allowed anywhere. This relaxation gives a lower bound. Ranges that contain a cut are
refined until every cut falls on an actual boundary, at which point the bound is exact.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import pairwise
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, shiftright, struct, when

FAN_OUT = 1024


class BoundaryRange(NamedTuple):
    """``count`` consecutive boundaries, ``first`` to ``last``, differing only in the low ``bits``."""

    first: int
    last: int
    count: int
    bits: int


def find_minimax_cuts(
    boundaries: DataFrame, num_partitions: int, fan_out: int = FAN_OUT
) -> list[int]:
    """Return each partition's end, given each group's ``end``, a strictly increasing running total.

    If greedy filling leaves partitions unused, the largest multi-group partitions are bisected, so
    there are fewer than ``num_partitions`` only if there are fewer groups. Each pass over
    ``boundaries`` collects about ``fan_out`` rows per partition, and the number of passes is
    logarithmic in the number of boundaries.
    """
    first, total, count = boundaries.agg(
        F.min("end"), F.max("end"), F.count("*")
    ).first()
    if not count:
        return []
    ranges = [BoundaryRange(first, total, count, total.bit_length())]
    while True:
        cuts = _fill_greedily(
            ranges, _find_min_capacity(ranges, num_partitions), num_partitions
        )
        while len(cuts) < num_partitions and (
            cut := _bisect_heaviest_run(ranges, cuts)
        ):
            cuts = sorted([*cuts, cut])
        cut_ranges = {_find_range_at(ranges, cut) for cut in cuts}
        unresolved = [
            boundary_range for boundary_range in cut_ranges if boundary_range.count > 1
        ]
        if not unresolved:
            return cuts
        ranges = sorted(
            {*ranges, *_refine_ranges(boundaries, unresolved, fan_out)} - {*unresolved}
        )


def _find_min_capacity(ranges: list[BoundaryRange], num_partitions: int) -> int:
    total = ranges[-1].last
    return bisect_left(
        range(total),
        True,
        key=lambda size: _fill_greedily(ranges, size, num_partitions)[-1] == total,
    )


def _fill_greedily(
    ranges: list[BoundaryRange], capacity: int, num_partitions: int
) -> list[int]:
    """Return the cuts produced by greedily filling each partition up to ``capacity``."""
    cuts = [0]
    while len(cuts) <= num_partitions and cuts[-1] < ranges[-1].last:
        cuts.append(_find_last_cut_within(ranges, cuts[-1] + capacity))
    return cuts[1:]


def _bisect_heaviest_run(ranges: list[BoundaryRange], cuts: list[int]) -> int | None:
    """Return the cut nearest the midpoint of the largest splittable partition, if any."""
    for start, end in sorted(
        pairwise([0, *cuts]), key=lambda bounds: bounds[0] - bounds[1]
    ):
        midpoint = (start + end) // 2
        next_index = bisect_right(ranges, midpoint, key=attrgetter("first"))
        candidates = [_find_last_cut_within(ranges, midpoint)]
        candidates += [
            boundary_range.first
            for boundary_range in ranges[next_index : next_index + 1]
        ]
        if valid_cuts := [cut for cut in candidates if start < cut < end]:
            return min(valid_cuts, key=lambda cut: abs(cut - midpoint))
    return None


def _find_last_cut_within(ranges: list[BoundaryRange], limit: int) -> int:
    return (
        min(limit, _find_range_at(ranges, limit).last)
        if limit >= ranges[0].first
        else 0
    )


def _find_range_at(ranges: list[BoundaryRange], position: int) -> BoundaryRange:
    return ranges[bisect_right(ranges, position, key=attrgetter("first")) - 1]


def _refine_ranges(
    boundaries: DataFrame, ranges: list[BoundaryRange], fan_out: int
) -> list[BoundaryRange]:
    """Split ``ranges`` into subranges, or into single boundaries where a range has few of them."""
    prefixes = defaultdict(list)
    for boundary_range in ranges:
        num_splits = min(boundary_range.count // fan_out, fan_out - 1)
        refined_bits = (
            max(boundary_range.bits - num_splits.bit_length(), 0) if num_splits else 0
        )
        prefixes[boundary_range.bits, refined_bits].append(
            boundary_range.first >> boundary_range.bits
        )
    cases = [
        when(shiftright("end", bits).isin(prefix_values), refined_bits)
        for (bits, refined_bits), prefix_values in prefixes.items()
    ]
    subranges = (
        boundaries.select("end", coalesce(*cases).alias("bits"))
        .dropna()
        .groupBy("bits", expr("shiftright(end, bits)"))
        .agg(struct(F.min("end"), F.max("end"), F.count("*"), "bits").alias("stretch"))
    )
    return [BoundaryRange(*row.stretch) for row in subranges.collect()]
