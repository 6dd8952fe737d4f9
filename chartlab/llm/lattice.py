"""Segmentation lattices of words over a vocabulary of subword pieces.

Nodes are byte offsets and edges are pieces. The forward and backward passes advance one byte at a
time, vectorised across many words. A very long word, such as an encoded file, is processed
separately, edge by edge, with only one segment's edges in memory at a time.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import exp, log1p

import numpy as np

from chartlab.llm.arrays import (
    BitVector,
    expand_ranges,
    lengths_to_offsets,
    runs,
    stable_argsort,
)

SEGMENT_BYTES = 4096


class PieceTrie:
    """A level-order trie of byte strings, stored as one bit per (node, next byte) pair."""

    def __init__(self, pieces: Sequence[bytes]):
        prefixes = {
            piece[:length] for piece in pieces for length in range(len(piece) + 1)
        }
        sorted_prefixes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        node_ids = {prefix: node for node, prefix in enumerate(sorted_prefixes)}
        has_child = np.zeros(256 * len(node_ids), bool)
        has_child[
            [256 * node_ids[prefix[:-1]] + prefix[-1] for prefix in sorted_prefixes[1:]]
        ] = True
        self._children = BitVector(has_child)
        self._pieces = np.full(len(node_ids), -1)
        self._pieces[[node_ids[piece] for piece in pieces]] = np.arange(len(pieces))

    def matches(
        self, data: np.ndarray, max_lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the start, end and id of each piece in ``data`` within ``max_lengths[start]``."""
        starts = np.flatnonzero(max_lengths)
        nodes, by_length = np.zeros_like(starts), []
        while len(starts):
            transitions = 256 * nodes + data[starts + len(by_length)]
            has_child = self._children.is_set(transitions)
            starts = starts[has_child]
            nodes = self._children.rank(transitions[has_child]) + 1
            pieces = self._pieces[nodes]
            terminal = np.flatnonzero(pieces >= 0)
            by_length.append(
                (
                    starts[terminal],
                    starts[terminal] + len(by_length) + 1,
                    pieces[terminal],
                )
            )
            can_extend = max_lengths[starts] > len(by_length)
            starts = starts[can_extend]
            nodes = nodes[can_extend]
        return tuple(map(np.concatenate, zip(*by_length)))


class Lattice:
    """Segmentation lattices for one or more non-empty words. Every single byte must be a piece."""

    def __init__(
        self,
        words: Sequence[bytes],
        trie: PieceTrie,
        segment_bytes: int = SEGMENT_BYTES,
    ):
        is_long = np.fromiter(map(len, words), np.int64) > segment_bytes
        self._size = len(words)
        self._parts = [
            ([i], _SegmentedLattice(words[i], trie, segment_bytes))
            for i in np.flatnonzero(is_long)
        ]
        if short_indices := np.flatnonzero(~is_long).tolist():
            self._parts.append(
                (
                    short_indices,
                    _BatchedLattice([words[i] for i in short_indices], trie),
                )
            )

    def log_probabilities(self, scores: np.ndarray) -> np.ndarray:
        """Return each word's log probability, marginalised over all its segmentations."""
        log_probs = np.empty(self._size)
        for indices, part in self._parts:
            log_probs[indices] = part.log_probabilities(scores)
        return log_probs

    def expected_uses(self, scores: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece, given the word frequencies in ``counts``."""
        return sum(
            part.expected_uses(scores, counts[indices]) for indices, part in self._parts
        )


class _BatchedLattice:
    """A batch of word lattices with all edges held in memory."""

    def __init__(self, words: Sequence[bytes], trie: PieceTrie):
        lengths = np.fromiter(map(len, words), np.int64)
        self._firsts = lengths_to_offsets(lengths + 1)[:-1]
        self._lasts = self._firsts + lengths
        self._bytes_before, self._words = expand_ranges(0, lengths + 1)
        self._bytes_after = lengths[self._words] - self._bytes_before
        data = np.frombuffer(b"\0".join(words), np.uint8)
        self._starts, self._ends, self._pieces = trie.matches(data, self._bytes_after)

    def log_probabilities(self, scores: np.ndarray) -> np.ndarray:
        return self._forward(scores[self._pieces])[self._lasts]

    def expected_uses(self, scores: np.ndarray, counts: np.ndarray) -> np.ndarray:
        weights = scores[self._pieces]
        forward = self._forward(weights)
        backward = _compute_path_log_sums(
            self._ends, self._starts, weights, self._bytes_after
        )
        log_scale = (np.log(counts) - forward[self._lasts])[self._words[self._starts]]
        edge_counts = np.exp(
            forward[self._starts] + weights + backward[self._ends] + log_scale
        )
        return np.bincount(self._pieces, edge_counts, len(scores))

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        return _compute_path_log_sums(
            self._starts, self._ends, weights, self._bytes_before
        )


class _SegmentedLattice:
    """A single word's lattice, whose edges are recomputed segment by segment on each pass."""

    def __init__(self, word: bytes, trie: PieceTrie, segment_bytes: int):
        self._data = np.frombuffer(word, np.uint8)
        self._trie = trie
        self._firsts = range(0, len(word), segment_bytes)

    def log_probabilities(self, scores: np.ndarray) -> np.ndarray:
        return self._forward(scores)[-1:]

    def expected_uses(self, scores: np.ndarray, counts: np.ndarray) -> np.ndarray:
        forward = self._forward(scores)
        piece_counts = np.zeros(len(scores))
        backward = self._starting_at(-1)
        for offset in reversed(self._firsts):
            starts, ends, pieces = (column[::-1] for column in self._edges(offset))
            _accumulate_edge_scores(backward, ends, starts, scores[pieces])
            posteriors = np.exp(
                forward[starts] + scores[pieces] + backward[ends] - forward[-1]
            )
            piece_counts += np.bincount(pieces, posteriors, len(scores))
        return counts * piece_counts

    def _forward(self, scores: np.ndarray) -> np.ndarray:
        log_sums = self._starting_at(0)
        for starts, ends, pieces in map(self._edges, self._firsts):
            _accumulate_edge_scores(log_sums, starts, ends, scores[pieces])
        return log_sums

    def _starting_at(self, node: int) -> np.ndarray:
        log_sums = np.full(len(self._data) + 1, -np.inf)
        log_sums[node] = 0.0
        return log_sums

    def _edges(self, offset: int) -> tuple[np.ndarray, ...]:
        """Return the edges that start in the segment at ``offset``, sorted by start position."""
        suffix = self._data[offset:]
        max_lengths = len(suffix) - np.arange(min(self._firsts.step, len(suffix)))
        starts, ends, pieces = self._trie.matches(suffix, max_lengths)
        order = stable_argsort(starts)
        return offset + starts[order], offset + ends[order], pieces[order]


def _accumulate_edge_scores(
    log_sums: np.ndarray, sources: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> None:
    """Add each edge's paths to its target's log-sum in place. Edges must be topologically sorted."""
    view = memoryview(log_sums)
    for source, target, weight in zip(
        sources.tolist(), targets.tolist(), weights.tolist()
    ):
        high, low = view[source] + weight, view[target]
        if high < low:
            high, low = low, high
        view[target] = high + log1p(exp(low - high))


def _compute_path_log_sums(
    sources: np.ndarray, targets: np.ndarray, weights: np.ndarray, depths: np.ndarray
) -> np.ndarray:
    """Compute the log-sum-exp of all path scores from depth 0 to each node, one depth at a time."""
    order = stable_argsort(depths[targets])
    sources = sources[order]
    targets = targets[order]
    weights = weights[order]
    log_sums = np.where(depths == 0, 0.0, -np.inf)
    exp_sums = np.zeros(len(depths))
    for start, length in zip(*runs(depths[targets])):
        edges = slice(start, start + length)
        nodes = targets[edges]
        path_scores = log_sums[sources[edges]] + weights[edges]
        np.maximum.at(log_sums, nodes, path_scores)
        max_scores = log_sums[nodes]
        np.add.at(exp_sums, nodes, np.exp(path_scores - max_scores))
        log_sums[nodes] = max_scores + np.log(exp_sums[nodes])
    return log_sums
