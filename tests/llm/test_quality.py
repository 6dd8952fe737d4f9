import numpy as np
import pytest

from chartlab.llm.quality import document_quality_job, score_quality, add_site_priors
from tests.helpers import load_rows
from tests.llm.corpora import (
    collect_by_id,
    documents,
    make_edge_case_texts,
    make_random_text,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_held_out_accuracy(spark, small_dir):
    result = collect_by_id(document_quality_job(spark, small_dir))
    labeled_rows = [
        (result[row["doc_id"]], row["quality"])
        for row in load_rows(small_dir, "labels")
    ]
    assert (
        np.mean([row.kept == label for row, label in labeled_rows if row.held_out])
        >= 0.95
    )


def test_path_prior_has_lower_mse_than_host_prior_path_mean_and_global_mean(spark):
    rng = np.random.default_rng(0)
    rows = []
    true_means = {}
    for host, host_mean in enumerate(rng.normal(0.5, 0.08, 60)):
        for path in range(10 * host, 10 * host + 5):
            true_means[path] = host_mean + rng.normal(0, 0.04)
            scores = rng.normal(true_means[path], 0.12, rng.choice([2, 3, 20]))
            rows += [(host, path, score) for score in scores.tolist()]
    scored_df = spark.createDataFrame(
        [*rows, (-1, -1, 0.99)], "host int, path int, text_score double"
    )
    result = add_site_priors(scored_df).toPandas()

    singleton = result[result.host < 0]
    pooled = result[result.host >= 0]
    assert singleton.path_prior.item() == pytest.approx(result.text_score.mean())
    by_path = pooled.groupby("path").text_score
    leave_one_out_mean = (by_path.transform("sum") - pooled.text_score) / (
        by_path.transform("size") - 1
    )
    estimates = (
        pooled.path_prior,
        pooled.host_prior,
        leave_one_out_mean,
        pooled.text_score.mean(),
    )
    path_prior_mse, *baseline_mses = (
        ((estimate - pooled.path.map(true_means)) ** 2).mean() for estimate in estimates
    )
    assert path_prior_mse < 0.7 * min(baseline_mses)


def test_site_prior_affects_score_and_edge_cases_are_scored(spark):
    texts = {
        i: make_random_text(i, 50) if i < 140 else "BUY!!! NOW $$$ " * i
        for i in range(100, 180)
    }
    labels = [(doc_id, int(doc_id < 140)) for doc_id in texts] + [
        (100, 1),
        (None, 0),
        (0, None),
    ]
    sources = {doc_id: "library" if doc_id < 140 else "farm" for doc_id in texts}
    texts |= (
        dict.fromkeys([200, 201, 202], make_random_text(0, 25) + " BUY!!! NOW $$$" * 8)
        | make_edge_case_texts()
    )
    docs = documents(spark, texts, sources | {200: "library", 201: "new", 202: "farm"})
    scored_df = score_quality(
        docs, spark.createDataFrame(labels, LABELS_SCHEMA), "source", "lang", 60
    )
    result = collect_by_id(scored_df)
    assert result.keys() == texts.keys() and all(
        0 <= row.score <= 1 for row in result.values()
    )
    assert result[200].score > result[201].score > result[202].score


@pytest.mark.parametrize("texts", [{1: None, 2: "a text"}, {}], ids=["some", "empty"])
def test_probabilities_default_to_one_half_without_labels(spark, texts):
    labels_df = spark.createDataFrame([], LABELS_SCHEMA)
    result = collect_by_id(
        score_quality(documents(spark, texts), labels_df, "source", "lang")
    )
    assert result == {doc_id: (doc_id, 0.5, 0.5, 0.5, 0.5) for doc_id in texts}
