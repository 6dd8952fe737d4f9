"""Column-wise construction of the Burrows-Wheeler transform (BWT) of a string collection.

Strings are processed from right to left. Each iteration inserts one more symbol of every string
into the BWT, the longest common prefix (LCP) array and the suffix array, by scanning the previous
file sequentially and writing the next (Bauer, Cox, Rosone and Sciortino, "Lightweight LCP
Construction for Next-Generation Sequencing Datasets", 2012). The cost is quadratic in the number of
symbols per string, so each symbol packs ``SYMBOL_BYTES`` bytes. LCP values are still byte-exact.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem

from chartlab.llm.arrays import lengths_to_offsets, runs, stable_argsort

SYMBOL_BYTES = 16
BLOCK_ROWS = 128 * 1024

_INFINITE_LCP = 2**15


class SuffixBlock(NamedTuple):
    """A block of consecutive rows of the BWT, LCP array and suffix array.

    ``symbol`` is the symbol preceding the suffix, or 0 if the suffix is a whole string. ``common``
    is the LCP with the previous row, in bytes. ``suffix`` is encoded as
    ``length_in_symbols * num_strings + string_id``.
    """

    symbol: np.ndarray
    common: np.ndarray
    suffix: np.ndarray


class StringCollection:
    """Equal-length strings, given as a byte matrix whose width is a multiple of ``SYMBOL_BYTES``.

    ``alphabet`` holds the bytes of each symbol in sorted order, with the end marker at index 0.
    """

    def __init__(self, strings: np.ndarray):
        num_symbols = strings.size // SYMBOL_BYTES
        buffers = [None, pa.py_buffer(strings)]
        encoded = pa.Array.from_buffers(
            pa.binary(SYMBOL_BYTES), num_symbols, buffers
        ).dictionary_encode()
        order = pc.sort_indices(encoded.dictionary).to_numpy()
        symbol_ids = np.empty(len(order), np.int32)
        symbol_ids[order] = np.arange(1, len(order) + 1)
        self._symbols = symbol_ids[encoded.indices.to_numpy()].reshape(len(strings), -1)

        data = np.frombuffer(
            encoded.dictionary.buffers()[1], np.uint8, len(order) * SYMBOL_BYTES
        )
        self.alphabet = np.pad(data.reshape(-1, SYMBOL_BYTES)[order], ((1, 0), (0, 0)))
        symbol_lcps = (self.alphabet[2:] != self.alphabet[1:-1]).argmax(axis=1)
        self._shared_with_previous = np.pad(symbol_lcps, (2, 0)).astype(np.uint16)

    def sorted_suffixes(
        self, work_uri: str, block_rows: int = BLOCK_ROWS
    ) -> SuffixBlock:
        """Return all sorted suffixes, built in a temporary directory under ``work_uri``."""
        filesystem, parent_dir = FileSystem.from_uri(work_uri)
        temp_dir = f"{parent_dir}/{uuid.uuid4().hex}"
        filesystem.create_dir(temp_dir)
        try:
            files = [
                _SequentialFile(filesystem, f"{temp_dir}/{name}", block_rows)
                for name in "ab"
            ]
            return SuffixBlock(*map(np.concatenate, zip(*self._build(*files))))
        finally:
            filesystem.delete_dir(temp_dir)

    def _build(
        self, current_file: _SequentialFile, next_file: _SequentialFile
    ) -> _SequentialFile:
        num_strings = len(self._symbols)
        columns = np.pad(self._symbols.T[::-1], ((0, 1), (0, 0)))
        current_file.write(
            [
                SuffixBlock(
                    columns[0],
                    np.zeros(num_strings, np.uint16),
                    np.arange(num_strings, dtype="i4"),
                )
            ]
        )
        frequencies = np.zeros(len(self.alphabet), np.int64)
        for length in range(1, len(columns)):
            frequencies += np.bincount(columns[length - 1], minlength=len(frequencies))
            first_rows = num_strings + lengths_to_offsets(frequencies)[:-1]
            lf_results = _apply_lf_mapping(
                current_file, first_rows.copy(), (length - 1) * num_strings
            )
            new_rows, string_ids, updated_rows, lcps = map(
                np.concatenate, zip(*lf_results)
            )

            # Where adjacent rows start with different symbols, their LCP is that of the symbols.
            present_symbols = np.flatnonzero(frequencies)
            gap_starts = np.append(1, present_symbols[:-1] + 1)
            boundary_lcps = np.minimum.reduceat(
                self._shared_with_previous[: present_symbols[-1] + 1], gap_starts
            )

            order = stable_argsort(new_rows)
            string_ids = string_ids[order]
            new_block = SuffixBlock(
                columns[length][string_ids],
                np.zeros(num_strings),
                length * num_strings + string_ids,
            )
            lcp_updates = [
                (updated_rows, lcps),
                (first_rows[present_symbols], boundary_lcps),
            ]
            next_file.write(
                _merge_blocks(current_file, new_rows[order], new_block, lcp_updates)
            )
            current_file, next_file = next_file, current_file
        return current_file


class _SequentialFile:
    """An Arrow IPC stream of suffix blocks that is only read and written sequentially."""

    def __init__(self, filesystem: FileSystem, path: str, block_rows: int):
        self.system = filesystem
        self.path = path
        self.block_rows = block_rows

    def write(self, blocks: Iterable[SuffixBlock]) -> None:
        schema = pa.schema(
            zip(SuffixBlock._fields, [pa.int32(), pa.uint16(), pa.int32()])
        )
        with self.system.open_output_stream(self.path) as sink:
            with pa.ipc.new_stream(sink, schema) as writer:
                for block in blocks:
                    writer.write_table(
                        pa.table(list(block), schema=schema), self.block_rows
                    )

    def __iter__(self) -> Iterator[SuffixBlock]:
        with self.system.open_input_stream(self.path) as source:
            for batch in pa.ipc.open_stream(source):
                yield SuffixBlock(*(column.to_numpy() for column in batch.columns))


def _apply_lf_mapping(
    blocks: Iterable[SuffixBlock], next_rows: np.ndarray, first_new_suffix: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Compute the insert positions and LCP updates for extending the latest suffixes by one symbol.

    The k-th occurrence of a symbol maps to the k-th row that starts with it. That row's LCP is the
    symbol's width plus the minimum LCP since the symbol's previous occurrence.
    Yields ``(new_rows, string_ids, updated_rows, lcps)`` for each block.
    """
    running_min_lcps = np.full(len(next_rows), _INFINITE_LCP, np.uint16)
    last_was_new = np.zeros(len(next_rows), bool)
    for block in blocks:
        order = stable_argsort(block.symbol)
        run_starts, run_lengths = runs(block.symbol[order])
        run_ends = run_starts + run_lengths - 1
        symbols = block.symbol[order[run_starts]]
        is_new = (block.suffix >= first_new_suffix)[order]
        follows_new = np.roll(is_new, 1)
        follows_new[run_starts] = last_was_new[symbols]

        updated = np.flatnonzero(is_new | follows_new)
        run_ids = np.searchsorted(run_starts, updated, "right") - 1
        ranks = updated - run_starts[run_ids]
        range_starts = np.where(ranks > 0, order[updated - 1] + 1, 0)
        carried_lcps = np.where(
            ranks > 0, _INFINITE_LCP, running_min_lcps[symbols[run_ids]]
        )
        min_lcps = np.minimum(
            _query_range_minima(block.common, range_starts, order[updated] + 1),
            carried_lcps,
        )
        rows = next_rows[symbols[run_ids]] + ranks
        is_inserted = is_new[updated]
        string_ids = block.suffix[order[updated[is_inserted]]] - first_new_suffix
        yield rows[is_inserted], string_ids, rows, min_lcps + SYMBOL_BYTES

        trailing_min_lcps = np.minimum.accumulate(
            np.append(block.common, np.uint16(_INFINITE_LCP))[::-1]
        )[::-1]
        np.minimum(running_min_lcps, trailing_min_lcps[0], out=running_min_lcps)
        running_min_lcps[symbols] = trailing_min_lcps[order[run_ends] + 1]
        last_was_new[symbols] = is_new[run_ends]
        next_rows[symbols] += run_lengths


def _merge_blocks(
    blocks: Iterable[SuffixBlock],
    new_rows: np.ndarray,
    new_block: SuffixBlock,
    lcp_updates: list[tuple[np.ndarray, np.ndarray]],
) -> Iterator[SuffixBlock]:
    """Insert ``new_block`` into the blocks at ``new_rows``, then apply ``lcp_updates``."""
    old_rows_before = new_rows - np.arange(len(new_rows))
    num_read = num_inserted = 0
    for block in blocks:
        first_row = num_read + num_inserted
        num_read = num_read + len(block.symbol)
        insert_slice = slice(
            num_inserted,
            num_inserted := np.searchsorted(old_rows_before, num_read, "right"),
        )
        is_old = np.ones(num_read + num_inserted - first_row, bool)
        is_old[new_rows[insert_slice] - first_row] = False
        positions = np.concatenate(
            [np.flatnonzero(is_old), new_rows[insert_slice] - first_row]
        )
        merged = SuffixBlock(
            *(np.empty(len(positions), column.dtype) for column in block)
        )
        for column, old_values, new_values in zip(merged, block, new_block):
            column[positions] = np.concatenate(
                [old_values, new_values[insert_slice].astype(old_values.dtype)]
            )
        for rows, lcps in lcp_updates:
            in_block = (rows >= first_row) & (rows < first_row + len(positions))
            merged.common[rows[in_block] - first_row] = lcps[in_block]
        yield merged


def _query_range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of each non-empty range ``[start, end)``, using a sparse table."""
    levels = np.frexp(ends - starts)[1] - 1
    minima = np.empty((levels.max(initial=0) + 1, len(values)), values.dtype)
    minima[0] = values
    for level in range(1, len(minima)):
        half = 1 << (level - 1)
        np.minimum(
            minima[level - 1, :-half],
            minima[level - 1, half:],
            out=minima[level, :-half],
        )
    return np.minimum(minima[levels, starts], minima[levels, ends - (1 << levels)])
