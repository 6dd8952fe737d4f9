"""Executor-side code for ``components``, run on bounded chunks of edges."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa

# Number of Arrow batches (10,000 edges each by default) that a task holds in memory at once.
_BATCHES_PER_CHUNK = 200


def local_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to the node with the lowest hash (``draw``) in its chunk-local component."""
    batches = iter(batches)
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        edges = pa.Table.from_batches(chunk)
        endpoints = pa.concat_arrays(
            edges["source"].chunks + edges["target"].chunks
        ).dictionary_encode()
        nodes = endpoints.dictionary
        codes = endpoints.indices.to_numpy()
        hashes = np.empty(len(nodes), np.int64)
        hashes[codes] = np.concatenate([edges["source_draw"], edges["target_draw"]])
        hash_order = np.argsort(hashes)
        ranks = np.argsort(hash_order)
        leaders = hash_order[
            label_components(*np.split(ranks[codes], 2), len(nodes))[ranks]
        ]
        yield pa.record_batch(
            [nodes, nodes.take(leaders), hashes[leaders]],
            names=["node", "leader", "draw"],
        )


def label_components(sources: np.ndarray, targets: np.ndarray, size: int) -> np.ndarray:
    """Label each node in ``range(size)`` with the smallest node in its connected component."""
    roots = np.arange(size)
    while len(sources):
        np.minimum.at(roots, np.maximum(sources, targets), np.minimum(sources, targets))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
        unmerged = roots[sources] != roots[targets]
        sources = roots[sources[unmerged]]
        targets = roots[targets[unmerged]]
    return roots
