"""Approximate nearest neighbours of unit vectors by cosine, using a random-projection forest.

A tree is a sequence of random hyperplanes, and a vector's path records which side of each it is on.
Sorting by path makes every subtree a contiguous range, which is split into equal-sized leaves, so
dense regions are split further and no vector is dropped (based on Bawa, Condie and Ganesan, "LSH
Forest", 2005). Each vector is compared with the rest of its leaf in every tree. The cost per vector
is the leaf size times the number of trees, which is logarithmic in the number of vectors.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from chartlab.operators import neighbours_tasks
from chartlab.operators.ordering import number_rows
from chartlab.operators.picking import top_k_per_group
from chartlab.runtime import register_pickle_by_value

register_pickle_by_value(neighbours_tasks)

LEAF_SIZE = 1000


def compute_forest_shape(
    num_vectors: int, leaf_size: int = LEAF_SIZE
) -> tuple[int, int]:
    """Return the number of trees and of leaves per tree. Deeper trees require a larger forest."""
    num_leaves = max(num_vectors // leaf_size, 1)
    return 6 + round(1.5 * math.log2(num_leaves)), num_leaves


def nearest_neighbours(
    items: DataFrame, k: int, leaf_size: int = LEAF_SIZE
) -> DataFrame:
    """Return ``id``, ``neighbour``, ``similarity`` and ``position`` of each item's top ``k`` matches.

    ``items`` has a bigint ``id`` and a ``vector``, and is read three times. Every item gets ``k``
    approximate nearest neighbours, or all other items if there are fewer.
    """
    num_items = items.count()
    num_trees, num_leaves = compute_forest_shape(num_items, max(leaf_size, k + 1))
    paths = items.select("id", "vector").mapInArrow(
        partial(neighbours_tasks.descend_trees, num_trees),
        "id bigint, vector array<double>, tree bigint, path binary",
    )
    leaf = expr(f"(place - 1) * {num_leaves} div {max(num_items, 1)}")
    candidates = (
        number_rows(paths, ["tree", "path", "id"], "place")
        .rows.select("id", "vector", leaf.alias("leaf"))
        .groupBy("leaf")
        .applyInArrow(
            lambda leaf_items: neighbours_tasks.top_k_similar(leaf_items, k),
            "id bigint, neighbour bigint, similarity double",
        )
    )
    grouped_pairs = candidates.repartition("id").groupBy("id", "neighbour")
    distinct_pairs = grouped_pairs.agg(F.max("similarity").alias("similarity"))
    return top_k_per_group(distinct_pairs, ["id"], [desc("similarity"), "neighbour"], k)
