"""NumPy and Arrow utilities for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa


class BitVector:
    """A bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = (
            np.pad(packed, (0, 4 - len(packed) % 4)).view("<u4").astype(np.int64)
        )
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))

    def is_set(self, positions: np.ndarray) -> np.ndarray:
        """Return whether the bit at each position is set."""
        return (self._words[positions >> 5] >> (positions & 31)) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position. A position may equal the vector's length."""
        word_indices = positions >> 5
        lower_bits = self._words[word_indices] & ((1 << (positions & 31)) - 1)
        return self._ones_before[word_indices] + np.bitwise_count(lower_bits)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive range, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray | int, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values of the given ranges and the range index of each value."""
    range_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        np.arange(len(range_indices))
        + (starts - lengths_to_offsets(lengths)[:-1])[range_indices],
        range_indices,
    )


def runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive rows with equal ``keys``."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of non-negative integers.

    When they fit, indices are packed into the keys' low bits, which sorts several times faster.
    """
    index_bits = len(keys).bit_length()
    key_bits = int(keys.max(initial=0)).bit_length()
    if key_bits <= 16:
        return np.argsort(keys.astype(np.uint16), kind="stable")
    if key_bits + index_bits > 63:
        return np.argsort(keys, kind="stable")
    packed = np.sort(keys.astype(np.int64) << index_bits | np.arange(len(keys)))
    return packed & ((1 << index_bits) - 1)


def iter_bounded_slices(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices covering all items, each within ``max_weight`` or a single item."""
    offsets = lengths_to_offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_weight, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def columns_to_numpy(table: pa.Table | pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Convert the named non-nested columns to NumPy arrays."""
    return [table[name].to_numpy(zero_copy_only=False) for name in names]


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from the given columns."""
    return pa.record_batch(fields).to_struct_array()


def make_list_array(
    values: pa.Array, parent_indices: np.ndarray, num_lists: int
) -> pa.ListArray:
    """Group ``values`` into ``num_lists`` lists by ``parent_indices``, which must be ascending."""
    offsets = np.searchsorted(parent_indices, np.arange(num_lists + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Rebatch rows sorted by ``keys`` so that no group spans two tables.

    Each table holds at most one batch plus one group, so many small groups share a single call.
    """
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = runs(*columns_to_numpy(batch, *keys))[0][-1]
        if (
            last_group_start
            or pending
            and any(pending[-1][key][-1] != batch[key][0] for key in keys)
        ):
            yield pa.Table.from_batches(
                [*pending, batch[:last_group_start]]
            ).combine_chunks()
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.Table.from_batches(pending).combine_chunks()
