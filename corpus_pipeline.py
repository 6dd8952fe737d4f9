"""Five-stage pipeline that turns raw documents into training shards.

Each stage takes the session, the previous stage's output and the input table directory.
All but the last return exactly the columns of ``documents``, so any others are dropped.

Null texts are treated as empty. The two filters evaluate each row independently. Deduplication and
mixing drop rows with a null id and count duplicate ids once. Mixing then emits one row for each
time a document is sampled, and sharding assigns each of those rows a slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartlab.llm import decontamination, mixing, sharding, simhash, toxicity
from chartlab.llm.tables import BENCHMARK, DOCUMENTS, LABELS, materialize_to_parquet
from chartlab.session import apply_session_defaults
from chartlab.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a lexicon learned from the labelled documents."""
    docs = _load_documents(spark, docs)
    lexicon = toxicity.learn_lexicon_from_training_split(
        docs, read_table(spark, sf_dir, LABELS)
    )
    return toxicity.drop_toxic(docs, lexicon)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of SimHash near-duplicates."""
    return simhash.drop_near_duplicates(_load_documents(spark, docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text overlaps with the benchmark."""
    benchmark = read_table(spark, sf_dir, BENCHMARK)
    return decontamination.drop_contaminated(_load_documents(spark, docs), benchmark)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the total word count."""
    docs = _load_documents(spark, docs)
    doc_metrics = mixing.compute_document_metrics(docs)
    return mixing.apply_mix_plan(
        docs, mixing.plan_mix(doc_metrics, mixing.assign_cyclic_weights(doc_metrics))
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` and ``slot`` across eight shards of roughly equal byte size."""
    return sharding.shard_documents(_load_documents(spark, docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each stage's output to Parquet."""
    docs = read_table(spark, sf_dir, DOCUMENTS)
    for _, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir))
    return docs


def _load_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    apply_session_defaults(spark)
    return docs.select(*DOCUMENTS.columns)
