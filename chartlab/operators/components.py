"""Connected components by randomised contraction.

Each iteration contracts nodes into leaders and keeps only the edges between different leaders, so
the graph shrinks geometrically and the iteration count is logarithmic, even for a long chain
(Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). Tasks contract
their local components first, which saves most iterations. No task collects a node's adjacency list.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from chartlab.operators import components_tasks
from chartlab.operators.joins import broadcast_if_small, join_aggregate
from chartlab.runtime import (
    materialize,
    materialize_with_metrics,
    register_pickle_by_value,
)

register_pickle_by_value(components_tasks)


def build_star_edges(members: DataFrame, node_column: str) -> DataFrame:
    """Build edges that connect nodes with equal values in all other columns.

    Each node is linked to the smallest node in its group, so a group of n needs n - 1 edges.
    """
    keys = members.drop(node_column).columns
    hubs = (
        members.groupBy(*keys)
        .agg(F.min(node_column).alias("target"), F.count("*").alias("group_size"))
        .filter(col("group_size") > 1)
    )
    edges = join_aggregate(members, hubs, keys).select(
        col(node_column).alias("source"), "target"
    )
    return edges.filter(col("source") != col("target"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node``, ``component`` and ``component_size`` for the edges ``(source, target)``.

    A component is identified by its smallest node. ``edges`` is read twice.
    """
    levels = []
    for seed in count():
        leaders = materialize(_find_local_roots(edges, seed))
        levels.append(leaders)
        edges, edge_count = materialize_with_metrics(
            _contract_edges(edges, leaders), F.count("*")
        )
        if not edge_count:
            break

    members = levels.pop()
    for level in reversed(levels):
        joined = level.join(members.toDF("leader", "final_leader"), "leader", "left")
        final_leader = coalesce("final_leader", "leader").alias("leader")
        members = materialize(joined.select("node", final_leader))

    components = members.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return members.join(broadcast_if_small(components), "leader").drop("leader")


def _find_local_roots(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node's ``leader``: the node with the lowest hash in its task-local components."""
    node_type = edges.schema["source"].dataType.simpleString()
    schema = f"node {node_type}, leader {node_type}, draw bigint"
    hashes = [
        xxhash64(lit(seed), end).alias(f"{end}_draw") for end in ("source", "target")
    ]
    return (
        edges.select("source", "target", *hashes)
        .mapInArrow(components_tasks.local_leaders, schema)
        .groupBy("node")
        .agg(F.min(struct("draw", "leader"))["leader"].alias("leader"))
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Map endpoints to their leaders, then drop self-loops and duplicate edges."""
    endpoints = ("source_leader", "target_leader")
    return (
        edges.join(leaders.toDF("source", "source_leader"), "source")
        .join(leaders.toDF("target", "target_leader"), "target")
        .filter(col("source_leader") != col("target_leader"))
        .select(least(*endpoints).alias("source"), greatest(*endpoints).alias("target"))
        .distinct()
    )
