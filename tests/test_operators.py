"""Test the distributed operators against brute-force results, with rows across many partitions."""

import random
from itertools import accumulate, combinations

import numpy as np
import pytest
from pyspark.sql.functions import col

from chartlab.operators.components import connected_components
from chartlab.operators.embedding import embed_rows
from chartlab.operators.huber import fit_huber_line
from chartlab.operators.neighbours import compute_forest_shape, nearest_neighbours
from chartlab.operators.ordering import number_rows, with_lag, with_running_totals
from chartlab.operators.pagerank import pagerank
from chartlab.operators.picking import top_k_per_group
from chartlab.operators.spelling import find_one_edit_pairs
from tests.helpers import simulate_cluster, collect_sorted


@pytest.fixture(autouse=True)
def spread_out(spark):
    with simulate_cluster(spark):
        yield


@pytest.fixture
def skewed_rows():
    """Return sorted ``(key, time, value)`` rows, about half of which share one hot key."""
    rng = random.Random(3)
    keys = [rng.choice(["hot", f"k{rng.randrange(40)}"]) for _ in range(600)]
    return sorted((key, time, rng.randrange(-5, 50)) for time, key in enumerate(keys))


@pytest.fixture
def skewed(spark, skewed_rows):
    shuffled = random.Random(4).sample(skewed_rows, len(skewed_rows))
    return spark.createDataFrame(shuffled, "key string, time bigint, value bigint")


def test_number_rows(skewed, skewed_rows):
    numbered = number_rows(skewed, ["key", "time"], "number")
    assert numbered.size == len(skewed_rows)
    assert collect_sorted(numbered.rows) == [
        (*row, n) for n, row in enumerate(skewed_rows, start=1)
    ]


def test_running_totals(skewed, skewed_rows):
    result = with_running_totals(skewed, ["key", "time"], {"total": col("value")})
    totals = accumulate(row[2] for row in skewed_rows)
    assert collect_sorted(result) == [
        (*row, total) for row, total in zip(skewed_rows, totals)
    ]


@pytest.mark.parametrize("block_size", [1, 16])
def test_lag_crosses_block_boundaries(skewed, skewed_rows, block_size):
    result = with_lag(skewed, ["key"], ["time"], ["time"], block_size).rows
    expected = [
        (key, time, prev_row[1] if prev_row[0] == key else None)
        for (key, time, _), prev_row in zip(skewed_rows, [(None,), *skewed_rows])
    ]
    assert collect_sorted(result.select("key", "time", "previous.time")) == expected


def test_top_k_rejects_limit_above_pushdown_threshold(skewed):
    with pytest.raises(ValueError, match="whole groups"):
        top_k_per_group(skewed, ["key"], ["time"], 5000)


def test_connected_components_on_long_chain_star_and_disjoint_pairs(spark):
    chain = [(node, node + 1) for node in range(299)]
    star = [(1500, node) for node in range(1000, 1500)]
    pairs = [(node + 1, node) for node in range(2000, 2100, 2)]
    edges = spark.createDataFrame(
        chain + star + pairs * 2, "source bigint, target bigint"
    )
    assert collect_sorted(connected_components(edges.repartition(7))) == [
        *((node, 0, 300) for node in range(300)),
        *((node, 1000, 501) for node in range(1000, 1501)),
        *((node, node - node % 2, 2) for node in range(2000, 2100)),
    ]


def test_pagerank_is_within_one_percent_on_star_chain_and_disconnected_pair(spark):
    rng = random.Random(5)
    pairs = (
        [(0, n) for n in range(1, 150)]
        + [(n, n + 1) for n in range(149, 197)]
        + [(198, 199)]
    )
    edges = [(*pair, rng.choice([1, 1, 2, 40])) for pair in pairs]
    weights = np.zeros((200, 200))
    for source, target, weight in edges:
        weights[source, target] = weights[target, source] = weight
    exact = np.linalg.solve(
        np.eye(200) - 0.85 * weights / weights.sum(0), np.full(200, 0.15 / 200)
    )

    result = pagerank(
        spark.createDataFrame(edges, "source bigint, target bigint, weight bigint")
    )
    _, strengths, scores = zip(*collect_sorted(result))
    assert list(strengths) == list(weights.sum(0))
    assert scores == pytest.approx(exact, rel=0.01)
    assert sum(scores) == pytest.approx(1)


def test_one_edit_pairs_are_complete_and_unique(spark):
    def is_one_edit(left, right):
        shorter, longer = sorted([left, right], key=len)
        if len(left) == len(right):
            return sum(a != b for a, b in zip(left, right)) == 1
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    rng = random.Random(6)
    words = sorted(
        {"".join(rng.choices("aa b𝕏", k=rng.randrange(6))) for _ in range(400)}
    )
    result = find_one_edit_pairs(
        spark.createDataFrame(enumerate(words), "id bigint, text string")
    )
    expected = [list(pair) for pair in combinations(words, 2) if is_one_edit(*pair)]
    assert sorted(map(sorted, result.collect())) == expected


@pytest.mark.parametrize(
    ("size", "noise"), [(400, 0.1), (400, 5.0), (5, 9.0), (2, 1.0)]
)
def test_huber_fit_has_zero_gradient(spark, size, noise):
    rng = np.random.default_rng(size)
    x = rng.uniform(0, 7, size)
    y = 1.2 * x + rng.normal(0, noise, size) + 6 * (rng.random(size) < 0.1)
    points = spark.createDataFrame(zip(x.tolist(), y.tolist()), "x double, y double")
    fit = fit_huber_line(points, 0.2)
    residuals = y - fit.slope * x - fit.intercept
    losses = np.where(
        abs(residuals) <= 0.2, residuals**2 / 2, 0.2 * (abs(residuals) - 0.1)
    )
    clipped_residuals = residuals.clip(-0.2, 0.2)
    assert [clipped_residuals.mean(), (clipped_residuals * x).mean()] == pytest.approx(
        [0, 0], abs=1e-7
    )
    assert (fit.mean_loss, fit.points) == (pytest.approx(losses.mean()), size)


@pytest.mark.parametrize("rows", [[], [(0.3, 1.0), (0.3, 2.0), (0.3, 4.0)]])
def test_huber_fit_is_undefined_for_empty_or_constant_x(spark, rows):
    fit = fit_huber_line(spark.createDataFrame(rows, "x double, y double"), 0.2)
    assert fit == (None, None, None, len(rows))


@pytest.mark.parametrize(("size", "leaf_size"), [(3, 40), (600, 100), (20_000, 1000)])
def test_nearest_neighbours_have_high_recall_with_many_duplicate_vectors(
    spark, size, leaf_size
):
    rng = np.random.default_rng(7)
    k = min(10, size - 1)
    centres = rng.normal(size=(8, 12))[rng.integers(8, size=size)]
    vectors = centres + rng.normal(0, 0.6, (size, 12))
    vectors[: size // 3] = vectors[0]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)

    items = spark.createDataFrame(
        enumerate(vectors.tolist()), "id bigint, vector array<double>"
    )
    result = (
        nearest_neighbours(items, 10, leaf_size)
        .toPandas()
        .sort_values(["id", "position"])
    )
    assert list(result.id) == list(np.repeat(range(size), k)) and all(
        result.id != result.neighbour
    )
    assert not result.duplicated(["id", "neighbour"]).any()
    assert np.allclose(
        result.similarity, (vectors[result.id] * vectors[result.neighbour]).sum(axis=1)
    )

    query_ids = np.arange(size // 3, size)[:500]
    kth_similarity = np.sort(vectors[query_ids] @ vectors.T)[:, [-k - 1]]
    similarities = result.similarity.to_numpy().reshape(size, k)
    assert np.mean(similarities[query_ids] > kth_similarity - 1e-8) >= 0.9


@pytest.mark.parametrize("size", [20_000, 10**6, 10**9])
def test_forest_comparisons_scale_near_linearly(size):
    (trees, leaves), (trees_4x, leaves_4x) = compute_forest_shape(
        size
    ), compute_forest_shape(4 * size)
    assert 16 * trees_4x / leaves_4x <= 5.1 * trees / leaves


def test_full_rank_embedding_preserves_cosine_similarity_of_scaled_matrix(spark):
    weights = np.random.default_rng(8).integers(1, 9, size=(20, 3)).astype(float)
    scaled = weights / np.sqrt(weights.sum(0))
    scaled /= np.linalg.norm(scaled, axis=1, keepdims=True)
    matrix_entries = [
        (*index, float(weight)) for index, weight in np.ndenumerate(weights)
    ]
    embeddings = embed_rows(
        spark.createDataFrame(matrix_entries, ["row", "column", "weight"]), dimensions=4
    )
    vectors = np.array([row.vector for row in embeddings.orderBy("row").collect()])
    assert vectors @ vectors.T == pytest.approx(scaled @ scaled.T, abs=1e-4)
