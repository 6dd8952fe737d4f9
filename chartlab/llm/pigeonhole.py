"""The generalised pigeonhole principle for Hamming distance search over 64-bit values.

Split the bits into m partitions and assign each a threshold of at least -1. If the thresholds sum
to ``distance - m + 1``, two values within Hamming distance ``distance`` are within the threshold in
at least one partition (Qin et al., "GPH: Similarity Search in Hamming Space", 2018). Thresholds are
chosen per query, so each query can skip the partitions that would produce many candidates.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations
from math import comb

import numpy as np

NUM_BITS = 64

# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 100

# Exact histograms are built over fields of this many bits; a wider partition has several fields.
FIELD_BITS = 16

Partition = Sequence[int]


def unpack_bits(values: np.ndarray) -> np.ndarray:
    """Unpack each value into a row of bits, least significant first."""
    return np.unpackbits(
        values.astype("<i8").view(np.uint8), bitorder="little"
    ).reshape(-1, NUM_BITS)


def project_bits(bits: np.ndarray, positions: Partition) -> np.ndarray:
    """Pack the bits at ``positions`` into one integer per row."""
    return bits[:, positions] @ (1 << np.arange(len(positions)))


def split_into_fields(partition: Partition) -> list[Partition]:
    """Split a partition into fields. Each field is uniquely identified by its first bit."""
    return [
        partition[start : start + FIELD_BITS]
        for start in range(0, len(partition), FIELD_BITS)
    ]


def choose_partition_count(num_values: int, distance: int) -> int:
    """Return the cheapest partition count. Wider partitions need more probes but fewer checks."""

    def estimate_cost(num_partitions: int) -> float:
        width = NUM_BITS // num_partitions
        probes = sum(
            _hamming_ball_size(width, (distance - i) // num_partitions)
            for i in range(num_partitions)
        )
        return probes * (PROBE_COST + num_values / 2**width)

    return min(range(2, max(distance + 1, 2) + 1), key=estimate_cost)


def group_correlated_bits(
    cooccurrence: np.ndarray, num_values: int, num_partitions: int
) -> list[Partition]:
    """Greedily group correlated bits into ``num_partitions`` partitions of near-equal width.

    ``cooccurrence[i, j]`` is the number of values with both bits set. Keeping correlated bits
    together confines the skew to one partition, which a threshold of -1 can then skip.
    """
    means = np.diag(cooccurrence) / max(num_values, 1)
    covariance = cooccurrence / max(num_values, 1) - np.outer(means, means)
    std_devs = np.sqrt(np.maximum(np.diag(covariance), 1e-12))
    abs_correlation = np.abs(covariance) / np.outer(std_devs, std_devs)

    unassigned, partitions = list(range(NUM_BITS)), []
    for remaining in range(num_partitions, 0, -1):
        partition: list[int] = []
        for _ in range(len(unassigned) // remaining):
            affinity = abs_correlation[np.ix_(unassigned, partition or unassigned)].sum(
                axis=1
            )
            partition.append(unassigned.pop(int(affinity.argmax())))
        partitions.append(partition)
    return partitions


def count_by_distance(histogram: np.ndarray, distance: int) -> np.ndarray:
    """Return a matrix whose entry ``[d, v]`` counts the field values exactly d bits away from v."""
    counts = np.zeros((distance + 1, len(histogram)), np.float32)
    counts[0] = histogram
    for bit in range(len(histogram).bit_length() - 1):
        counts[1:] += counts[:-1, np.arange(len(histogram)) ^ (1 << bit)]
    return counts


def estimate_threshold_costs(
    field_counts: Sequence[np.ndarray], width: int, num_values: int
) -> np.ndarray:
    """Estimate the cost of each threshold, starting at -1, for a batch of queries in one partition.

    ``field_counts`` holds the queries' columns of ``count_by_distance`` for each field of the
    partition. The fields are assumed to be independent.
    """
    counts = field_counts[0]
    radii = range(len(counts))
    for next_counts in field_counts[1:]:
        counts = (
            np.array(
                [(counts[: d + 1] * next_counts[d::-1]).sum(axis=0) for d in radii]
            )
            / num_values
        )
    probes = np.array([[float(_hamming_ball_size(width, radius))] for radius in radii])
    return np.pad(counts.cumsum(axis=0) + PROBE_COST * probes, ((1, 0), (0, 0)))


def allocate_thresholds(costs: Sequence[np.ndarray]) -> np.ndarray:
    """Return the minimum-cost valid thresholds, with a row per partition and a column per query.

    Uses dynamic programming. A threshold of t consumes t + 1 of a budget of ``distance + 1`` units,
    and ``min_costs[u]`` is the minimum cost of allocating u units to the partitions seen so far.
    """
    min_costs, backpointers = costs[0], []
    for cost in costs[1:]:
        options = [
            cost[: units + 1] + min_costs[units::-1] for units in range(len(min_costs))
        ]
        backpointers.append(np.array([option.argmin(axis=0) for option in options]))
        min_costs = np.array([option.min(axis=0) for option in options])

    queries = np.arange(min_costs.shape[1])
    remaining = np.full(len(queries), len(min_costs) - 1)
    allocations = []
    for backpointer in reversed(backpointers):
        allocations.append(backpointer[remaining, queries])
        remaining = remaining - allocations[-1]
    return np.array([remaining, *reversed(allocations)]) - 1


def iter_flip_masks(width: int, radius: int) -> Iterator[int]:
    """Iterate over all ``width``-bit masks with exactly ``radius`` bits set."""
    return (
        sum(1 << bit for bit in bits) for bits in combinations(range(width), radius)
    )


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(comb(width, distance) for distance in range(radius + 1))
