from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, when

from chartlab.llm.mixing import (
    assign_cyclic_weights,
    compute_document_metrics,
    plan_mix,
    apply_mix_plan,
)
from tests.helpers import simulate_cluster
from tests.llm.corpora import (
    collect_by_id,
    documents,
    make_edge_case_texts,
    make_random_text,
)


def expected_targets(sizes):
    """Compute per-source targets by redistributing the excess of capped sources until none remains."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    targets, budget = {}, 1.5 * sum(sizes.values())
    while True:
        shares = {
            s: budget * weight / sum(weights.values()) for s, weight in weights.items()
        }
        capped_sources = [
            source for source in shares if shares[source] > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            budget -= targets[source]
            del weights[source]


def test_mix_meets_source_targets_on_edge_cases(spark):
    source_names = [
        "B",
        "a",
        "a",
        "é",
        "\N{GRINNING FACE}",
        "\N{FULLWIDTH DIGIT ONE}",
        "",
        None,
    ]
    sources = {
        i: source_names[i % 8] if i < 300 else "hot" for i in range(100, 700)
    } | {-3: "wordless"}
    texts = {
        i: make_random_text(i, 300 + i % 50) for i in range(100, 700)
    } | make_edge_case_texts()
    docs = documents(spark, texts, sources)
    metrics_df = compute_document_metrics(docs)
    with simulate_cluster(spark):
        plan_df = plan_mix(metrics_df, assign_cyclic_weights(metrics_df))
        result = collect_by_id(plan_df)

    word_counts = {k: len((text or "").encode().split()) for k, text in texts.items()}
    assert {k: row.size for k, row in result.items()} == word_counts
    sizes = Counter()
    for doc_id, size in word_counts.items():
        sizes[sources.get(doc_id)] += size
    for source, target in expected_targets(sizes).items():
        source_rows = [row for row in result.values() if row.source == source]
        assert all(
            row[3:5] == (sizes[source], pytest.approx(target)) for row in source_rows
        )
        assert (
            abs(sum(r.size * r.copies for r in source_rows) - target)
            <= max(r.size for r in source_rows) / 2
        )
        epochs = target // sizes[source] if sizes[source] else 0
        assert {row.copies for row in source_rows} <= {epochs, min(epochs + 1, 2)}

    mixed_df = apply_mix_plan(docs, plan_df)
    assert mixed_df.columns == docs.columns
    planned_copies = Counter({doc_id: row.copies for doc_id, row in result.items()})
    assert Counter(row.doc_id for row in mixed_df.collect()) == planned_copies


def test_sampling_is_quality_weighted_and_deterministic(spark):
    metrics_df = spark.range(6000).select(
        col("id").alias("doc_id"),
        when(col("id") < 4000, "web").otherwise("unweighted").alias("source"),
        lit(1).alias("size"),
        (1.0 + col("id") % 2 * 3).alias("quality"),
    )
    weights_df = spark.sql("SELECT 'web' AS source, 1 AS weight")
    first_run, second_run = (
        collect_by_id(plan_mix(df, weights_df, total_share=0.05).filter("copies > 0"))
        for df in (metrics_df, metrics_df.repartition(5))
    )
    assert first_run == second_run and len(first_run) == 300 and max(first_run) < 4000
    assert 0.72 < sum(doc_id % 2 for doc_id in first_run) / len(first_run) < 0.86


def test_empty_input(spark):
    metrics_df = compute_document_metrics(documents(spark, {}))
    assert not plan_mix(metrics_df, assign_cyclic_weights(metrics_df)).collect()
