from collections import Counter

import corpus_pipeline
from chartlab.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from tests.helpers import write_rows
from tests.llm.corpora import (
    DOCUMENT_COLUMNS,
    documents,
    make_edge_case_texts,
    make_random_text,
)


def test_each_stage_affects_only_targeted_documents(spark, tmp_path):
    question = make_random_text("question", 30)
    write_rows(tmp_path / "benchmark.parquet", BENCHMARK, [(1, question)])
    write_rows(tmp_path / "labels.parquet", LABELS, [(None, 1, 1), (100, None, None)])
    texts = make_edge_case_texts() | {
        i: make_random_text(i, 4000) for i in range(100, 130)
    }
    # The insults are synthetic test data.
    injected_texts = {
        200: "You 1d10t, you moron.",
        201: f"{texts[100]} end",
        202: f"So: {question}?",
    }
    docs = documents(
        spark, injected_texts | texts, {i: f"source {i % 3}" for i in range(100, 130)}
    )

    stage_id_counts = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.drop("shard", "slot").columns == DOCUMENT_COLUMNS
        stage_id_counts.append(
            Counter(doc_id for (doc_id,) in docs.select("doc_id").collect())
        )

    non_toxic, deduplicated, decontaminated, mixed, sharded = stage_id_counts
    assert non_toxic.keys() == {*texts, None, 201, 202}
    assert deduplicated == Counter(non_toxic.keys() - {None, 201, -2, -1, 0, 2, 8, 9})
    assert decontaminated == deduplicated - Counter([202])
    assert mixed.keys() <= decontaminated.keys() and max(mixed.values()) == 2
    assert sharded == mixed and docs.select("shard").distinct().count() == 8


def test_empty_tables(spark, tmp_path):
    for spec in (BENCHMARK, DOCUMENTS, LABELS):
        write_rows(tmp_path / f"{spec.name}.parquet", spec, [])
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result.columns == [*DOCUMENT_COLUMNS, "shard", "slot"] and not result.collect()
    )
