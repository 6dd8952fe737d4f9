"""Executor-side code for ``neighbours``, run on one batch or one leaf at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Enough hyperplanes to separate vectors that are about one degree apart.
_NUM_HYPERPLANES = 256

# Similarities are rounded to this many decimals, so that equal vectors tie exactly.
_DECIMALS = 9


def descend_trees(
    trees: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each row once per ``tree``, with its ``path`` in that tree."""
    for batch in filter(len, batches):
        vectors = _to_matrix(batch["vector"])
        for tree in range(trees):
            sign_bits = np.packbits(
                vectors @ _generate_hyperplanes(tree, vectors.shape[1]).T > 0, axis=1
            )
            with_tree = batch.append_column("tree", pa.repeat(tree, len(batch)))
            yield with_tree.append_column(
                "path", pa.array(map(bytes, sign_bits), pa.binary())
            )


def top_k_similar(leaf_items: pa.Table, k: int) -> pa.Table:
    """Return the ``k`` most similar other items for each item in a leaf."""
    leaf_items = leaf_items.sort_by("id")
    ids = leaf_items["id"].to_numpy()
    vectors = _to_matrix(leaf_items["vector"].combine_chunks())
    similarities = vectors @ vectors.T
    np.fill_diagonal(similarities, -np.inf)
    k = min(k, len(ids) - 1)
    top_indices = np.argpartition(-similarities, k, axis=1)[:, :k]
    top_similarities = np.take_along_axis(similarities, top_indices, axis=1).round(
        _DECIMALS
    )
    columns = [ids.repeat(k), ids[top_indices].ravel(), top_similarities.ravel()]
    return pa.table(columns, ["id", "neighbour", "similarity"])


def _generate_hyperplanes(tree: int, dimension: int) -> np.ndarray:
    """Return a tree's hyperplane normals, in orthogonal blocks for the most balanced splits."""
    shape = (-(-_NUM_HYPERPLANES // dimension), dimension, dimension)
    rotations = np.linalg.qr(np.random.default_rng(tree).standard_normal(shape))[0]
    return rotations.transpose(0, 2, 1).reshape(-1, dimension)[:_NUM_HYPERPLANES]


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)
