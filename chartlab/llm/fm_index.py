"""An FM-index over integer symbols, with vectorized batch queries.

See Ferragina and Manzini, "Opportunistic Data Structures with Applications", 2000.
"""

from __future__ import annotations

import numpy as np

from chartlab.llm.arrays import BitVector, lengths_to_offsets, runs, stable_argsort

# Only suffix array values that are multiples of this are stored; LF-mapping recovers the rest.
SAMPLE_RATE = 8


class WaveletTree:
    """A wavelet tree for rank queries over a sequence, with one bit vector per level.

    Each level stably partitions the symbols by one bit, zeros first, so traversal needs no node
    boundaries (Claude, Navarro and Ordóñez, "The wavelet matrix", 2015).
    """

    def __init__(self, symbols: np.ndarray):
        self._leaf_starts = np.zeros(int(symbols.max()) + 1, np.int64)
        self._levels = []
        for bit in range((len(self._leaf_starts) - 1).bit_length()):
            is_one = symbols & (1 << bit) != 0
            zero_symbols = symbols.compress(~is_one)
            self._levels.append((BitVector(is_one), len(zero_symbols)))
            symbols = np.concatenate([zero_symbols, symbols.compress(is_one)])
        starts, _ = runs(symbols)
        self._leaf_starts[symbols[starts]] = starts

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before its position. Symbols must be in the sequence."""
        for bit, (level, num_zeros) in enumerate(self._levels):
            ones_before = level.rank(positions)
            positions = np.where(
                symbols & (1 << bit), num_zeros + ones_before, positions - ones_before
            )
        return positions - self._leaf_starts[symbols]

    def symbols_and_ranks(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its number of earlier occurrences."""
        symbols = np.zeros_like(positions)
        for bit, (level, num_zeros) in enumerate(self._levels):
            is_one = level.is_set(positions)
            ones_before = level.rank(positions)
            symbols += is_one * (1 << bit)
            positions = np.where(
                is_one, num_zeros + ones_before, positions - ones_before
            )
        return symbols, positions - self._leaf_starts[symbols]


class FMIndex:
    """An FM-index of a text that ends with a unique zero sentinel."""

    def __init__(self, text: np.ndarray):
        suffix_array = build_suffix_array(text)
        self._size = len(text)
        self._bwt = WaveletTree(text[suffix_array - 1])
        self._first_rows = lengths_to_offsets(np.bincount(text))
        is_sampled = suffix_array % SAMPLE_RATE == 0
        self._sampled_rows = BitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first matching suffix array row and the match count for each pattern.

        Patterns are given as ranges of ``symbols`` and are matched by backward search.
        """
        bounds = np.array([[0], [self._size]]).repeat(len(starts), axis=1)
        active = np.arange(len(starts))
        for step in range(lengths.max(initial=0)):
            active = active[
                (lengths[active] > step) & (bounds[0, active] < bounds[1, active])
            ]
            symbol = symbols[starts[active] + lengths[active] - step - 1]
            bounds[:, active] = self._first_rows[symbol] + self._bwt.rank(
                symbol, bounds[:, active]
            )
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each suffix array row."""
        positions = np.empty_like(rows)
        pending = np.arange(len(rows))
        for step in range(SAMPLE_RATE):
            is_sampled = self._sampled_rows.is_set(rows)
            samples = self._samples[self._sampled_rows.rank(rows[is_sampled])]
            positions[pending[is_sampled]] = samples + step
            symbols, ranks = self._bwt.symbols_and_ranks(rows[~is_sampled])
            rows = self._first_rows[symbols] + ranks
            pending = pending[~is_sampled]
        return positions


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of ``text`` by prefix doubling.

    Tied suffixes are ranked by the first row of their group. Each pass sorts only the ties.
    """
    size = len(text)
    ranks = lengths_to_offsets(np.bincount(text))[text]
    suffix_array = np.arange(size)
    tied_rows = np.arange(size)
    prefix_length = 1
    while len(tied_rows):
        tied_suffixes = suffix_array[tied_rows]
        keys = ranks[tied_suffixes] * size + ranks.take(
            tied_suffixes + prefix_length, mode="clip"
        )
        order = stable_argsort(keys)
        starts, lengths = runs(keys[order])
        suffix_array[tied_rows] = tied_suffixes = tied_suffixes[order]
        ranks[tied_suffixes] = np.repeat(tied_rows[starts], lengths)
        tied_rows = tied_rows[np.repeat(lengths > 1, lengths)]
        prefix_length = 2 * prefix_length
    return suffix_array
