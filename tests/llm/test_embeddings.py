import numpy as np

from chartlab.catalog import find_jobs
from chartlab.cli import main
from chartlab.llm.embeddings import find_near_duplicates
from chartlab.llm.stable_hashing import LSHTables
from chartlab.sources.tables import read_published
from tests.helpers import load_rows
from tests.llm.corpora import collect_by_id, brute_force_components

SCHEMA = "vec_id bigint, embedding array<double>, node string, content string"


def table(spark, rows):
    return spark.createDataFrame(
        [(*row, "clash", "clash") for row in rows], SCHEMA
    ).coalesce(2)


def make_pairs_with_cosine(cosine, count, seed, dimension=32):
    """Return two arrays of unit vectors whose paired rows have exactly the given cosine similarity."""
    base, orthogonal = np.random.default_rng(seed).standard_normal(
        (2, count, dimension)
    )
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    orthogonal -= base * (base * orthogonal).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return base, cosine * base + np.sqrt(1 - cosine**2) * orthogonal


def test_dense_clusters_and_edge_cases_match_brute_force(spark):
    rng = np.random.default_rng(0)
    cluster = rng.standard_normal(32) + 0.12 * rng.standard_normal((70, 32))
    chain = [np.pad([np.cos(step / 4), np.sin(step / 4)], (0, 30)) for step in range(9)]
    valid_vectors = [
        *cluster,
        *[cluster[0]] * 5,
        *chain,
        *np.concatenate(make_pairs_with_cosine(0.899, 30, 1)),
    ]
    valid_vectors += [np.array([1.0, 2.0]), np.array([2.0, 4.0])]
    vectors = dict(enumerate(valid_vectors, start=-5))
    invalid_vectors = [
        None,
        None,
        [],
        [0.0, -0.0],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [1.0, np.inf],
    ]
    rows = [(k, (v * 1e300 if k == 3 else v).tolist()) for k, v in vectors.items()]
    rows += [rows[0], (None, rows[0][1]), *enumerate(invalid_vectors, start=1000)]

    def is_similar(a, b):
        u, v = vectors[a], vectors[b]
        return a != b and len(u) == len(v) and u @ v >= 0.9 * np.sqrt((u @ u) * (v @ v))

    expected = {k: (k, 0, k, True) for k in range(1000, 1000 + len(invalid_vectors))}
    for k, component in brute_force_components(vectors, is_similar).items():
        expected[k] = (
            k,
            sum(is_similar(k, other) for other in vectors),
            component,
            component == k,
        )
    assert (
        collect_by_id(
            find_near_duplicates(table(spark, rows), recall=0.9999, part_rows=16)
        )
        == expected
    )


def test_recall_at_similarity_threshold(spark):
    vectors = np.concatenate(make_pairs_with_cosine(0.9001, 500, 2))
    result = collect_by_id(
        find_near_duplicates(table(spark, enumerate(vectors.tolist())))
    )
    exact_counts = (vectors @ vectors.T >= 0.9).sum(axis=1) - 1
    actual_counts = np.array([result[k].n_links for k in range(len(vectors))])
    assert (
        actual_counts <= exact_counts
    ).all() and actual_counts.sum() >= 0.97 * exact_counts.sum()


def test_lsh_tables_sized_for_large_corpus_maintain_recall():
    tables = LSHTables(10**8, 0.9, 0.99, seed=0)
    near, far = (
        list(map(tables.buckets, make_pairs_with_cosine(cosine, 1000, 3)))
        for cosine in (0.9, 0.0)
    )
    assert np.equal(*near).any(axis=1).mean() >= 0.97
    assert np.equal(*far).any(axis=1).mean() <= 0.01


def test_empty_input(spark):
    assert not find_near_duplicates(table(spark, [])).collect()


def test_job_runs_from_cli(spark, tiny_dir, tmp_path):
    options = ["--data-dir", tiny_dir, "--result-dir", str(tmp_path)]
    main(["embedding_duplicates", *options], find_jobs(["llm"]))
    result = collect_by_id(read_published(spark, str(tmp_path), "embedding_duplicates"))
    assert result.keys() == {row["vec_id"] for row in load_rows(tiny_dir, "embeddings")}
