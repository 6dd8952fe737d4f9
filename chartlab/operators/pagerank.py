"""Weighted PageRank on an undirected graph, with a guaranteed relative error bound.

Each iteration is one join and one partial aggregate, so a hub's outgoing edges are split by
adaptive execution and its incoming contributions are pre-aggregated in every task. The transition
matrix of an undirected graph has real eigenvalues, which allows Chebyshev acceleration: at a
damping of 0.85, each iteration scales the error by 0.56 instead of 0.85.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from chartlab.functions.barrier import optimizer_barrier
from chartlab.operators.joins import join_aggregate
from chartlab.runtime import materialize, materialize_with_metrics

_STEPS_PER_CHECKPOINT = 6
_MAX_CHECKPOINTS = 100


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, reading the input once."""
    forward = struct("source", "target")
    backward = struct(col("target").alias("source"), col("source").alias("target"))
    other_columns = edges.drop("source", "target").columns
    return edges.select(inline(array(forward, backward)), *other_columns)


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.009
) -> DataFrame:
    """Return ``node``, ``strength`` and ``score`` for the edges ``(source, target, weight)``.

    Scores sum to 1, and each has a relative error of at most ``tolerance``. The bound holds once
    no node's residual exceeds ``tolerance`` times the teleport term, because the errors solve the
    same non-negative system as the scores, with the residuals in place of that term.
    """
    directed_edges = materialize(symmetrize_edges(edges))
    strengths = directed_edges.groupBy("source").agg(F.sum("weight").alias("strength"))
    nodes, num_nodes, total_strength = materialize_with_metrics(
        strengths, count("*"), F.sum("strength")
    )
    if not num_nodes:
        return nodes.withColumn("score", lit(0.0)).toDF("node", "strength", "score")

    teleport = (1 - damping) / num_nodes
    transitions = materialize(_build_transitions(directed_edges, nodes, damping))
    initial_score = teleport + damping * col("strength") / total_strength
    state = nodes.select(
        "source", initial_score.alias("score"), initial_score.alias("earlier")
    )
    acceleration_weights = _chebyshev_weights(damping)
    for _ in range(_MAX_CHECKPOINTS):
        for omega in islice(acceleration_weights, _STEPS_PER_CHECKPOINT):
            state = _run_iteration(transitions, state, teleport, omega)
        max_residual = F.max(F.abs(col("walked") - col("earlier")))
        state, residual = materialize_with_metrics(state, max_residual)
        if residual <= tolerance * teleport:
            scores = nodes.join(state.select("source", "walked"), "source")
            return scores.toDF("node", "strength", "score")
    raise RuntimeError("PageRank did not converge")


def _build_transitions(edges: DataFrame, nodes: DataFrame, damping: float) -> DataFrame:
    """Return the damped transition probability (``share``) of each directed edge.

    Each node also gets a self-loop with a null share, which carries its own scores through an
    iteration. An iteration therefore reads the state only once, and the query plan grows linearly.
    """
    share = damping * col("weight") / col("strength")
    transitions = edges.join(nodes, "source").select(
        "source", "target", share.alias("share")
    )
    self_loops = nodes.select("source", col("source").alias("target"))
    return transitions.unionByName(self_loops, allowMissingColumns=True)


def _run_iteration(
    transitions: DataFrame, state: DataFrame, teleport: float, omega: float
) -> DataFrame:
    """Run one power iteration (``walked``) and extrapolate from the scores two iterations back."""
    is_self_loop = col("share").isNull()
    propagated = (
        join_aggregate(
            transitions, state.select("source", "score", "earlier"), ["source"]
        )
        .groupBy(col("target").alias("source"))
        .agg(
            (teleport + F.sum(col("share") * col("score"))).alias("walked"),
            F.max(when(is_self_loop, col("score"))).alias("earlier"),
            F.max(when(is_self_loop, col("earlier"))).alias("earliest"),
        )
    )
    # Pass the Chebyshev weight as a column, not a literal, so all iterations share generated code.
    score = col("earliest") + col("boost") * (col("walked") - col("earliest"))
    return propagated.withColumn("boost", optimizer_barrier(lit(omega))).select(
        "source", score.alias("score"), "earlier", "walked"
    )


def _chebyshev_weights(damping: float) -> Iterator[float]:
    yield 1.0
    omega = 2.0
    while True:
        omega = 1 / (1 - damping**2 * omega / 4)
        yield omega
