"""Test that operators returning full documents preserve extra columns of any name and type."""

import pytest
from pyspark.sql.functions import create_map, lit

from chartlab.llm import decontamination, mixing, sharding, simhash, toxicity
from tests.llm.corpora import documents, make_random_text


def mix(docs):
    metrics_df = mixing.compute_document_metrics(docs)
    return mixing.apply_mix_plan(
        docs, mixing.plan_mix(metrics_df, mixing.assign_cyclic_weights(metrics_df))
    )


def decontaminate(docs):
    benchmark_df = docs.sparkSession.sql("SELECT 1 AS item_id, 'never quoted' AS text")
    return decontamination.drop_contaminated(docs, benchmark_df)


@pytest.mark.parametrize(
    "apply",
    [
        toxicity.drop_toxic,
        simhash.drop_near_duplicates,
        decontaminate,
        mix,
        sharding.shard_documents,
    ],
)
def test_preserves_map_columns_and_special_character_names(spark, apply):
    extra_columns = {
        "meta.tags": create_map(lit("seen"), lit(1)),
        "odd`name": lit("kept"),
    }
    docs = documents(spark, {i: make_random_text(i, 30) for i in range(3)}).withColumns(
        extra_columns
    )
    result = apply(docs).drop("shard", "slot")
    rows = result.collect()
    assert result.columns == docs.columns
    assert {row.doc_id for row in rows} - {None} == {0, 1, 2}
    assert all(row[-2:] == ({"seen": 1}, "kept") for row in rows)
