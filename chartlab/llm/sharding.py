"""Assign rows to size-balanced shards without splitting a group across shards.

Rows are sorted by group with a range shuffle, which can spread a skewed group over several
partitions. Shards are contiguous ranges of that order, with boundaries chosen by ``minimax``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    greatest,
    length,
    lit,
    spark_partition_id,
    struct,
)

from chartlab.llm.minimax import find_minimax_cuts
from chartlab.llm.tables import DOCUMENTS, quote_columns
from chartlab.llm.texts import text_digest, encode_utf8
from chartlab.operators.ordering import number_rows, with_running_totals
from chartlab.runtime import materialize
from chartlab.sources.tables import publish, read_table

NUM_SHARDS = 8


def assign_shards(
    df: DataFrame,
    shards: int,
    size: Column,
    group_key: Column,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``shard`` and ``slot`` columns, both zero-based and consecutive, to every row.

    Groups are sorted by ``group_key``, and rows within a group by ``order_by``. That sequence is
    split at the group boundaries that minimize the size of the largest shard. ``size`` is an
    integer; a value that is null or below 1 counts as 1. Null keys form one group, duplicate rows
    get distinct slots, and shards are empty only if there are fewer groups than shards.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    data_columns = df.drop("shard", "slot").columns
    packed = df.select(
        struct(*quote_columns(data_columns)).alias("row"),
        group_key.alias("group"),
        greatest(size, lit(1)).alias("size"),
        spark_partition_id().alias("origin"),
    )
    # The input partition id spreads out heavy ties. Unlike row position, it is stable on retry.
    sort_keys = ["group", *(col("row")[name] for name in order_by), "origin"]
    numbered = number_rows(packed, sort_keys, "number").rows
    aggregates = F.max("number").alias("last"), F.sum("size").alias("size")
    groups = numbered.groupBy("group").agg(*aggregates).drop("group")
    boundaries = materialize(
        with_running_totals(groups, ["last"], {"end": col("size")})
    )
    shard_ends = boundaries.filter(
        col("end").isin(find_minimax_cuts(boundaries, shards)[:-1])
    )
    shard_starts = [
        1,
        *sorted(last + 1 for (last,) in shard_ends.select("last").collect()),
    ]

    splits = [0, *shard_starts, float("inf")]
    shard = col("bucket").cast("int") - 1
    slot = col("number") - lit(shard_starts)[shard]
    bucketed = Bucketizer(
        splits=splits, inputCol="number", outputCol="bucket"
    ).transform(numbered)
    return bucketed.select("row.*", shard.alias("shard"), slot.alias("slot"))


def shard_documents(documents: DataFrame, shards: int = NUM_SHARDS) -> DataFrame:
    """Add ``shard`` and ``slot``, balancing shards by bytes and keeping identical texts together.

    Rows are ordered by text digest, so each shard is a well-shuffled sample of the corpus.
    A null text is treated as empty.
    """
    return assign_shards(
        documents, shards, _stored_size_bytes(), text_digest("text"), ["doc_id"]
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> DataFrame:
    """Publish the ``shards`` table, partitioned by shard, with each file sorted by slot."""
    return publish(
        sharded_df.sortWithinPartitions("shard", "slot"),
        output_dir,
        "shards",
        ["shard"],
    )


def shard_manifest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document a slot in one of eight shards of roughly equal byte size."""
    manifest = read_table(spark, data_dir, DOCUMENTS).select(
        "doc_id",
        _stored_size_bytes().alias("size"),
        crc32(encode_utf8("text")).alias("text_crc32"),
        lit("bytes").alias("law"),
        text_digest("text").alias("digest"),
    )
    materialized_df = materialize(manifest)
    sharded_df = assign_shards(
        materialized_df, NUM_SHARDS, col("size"), col("digest"), ["doc_id"]
    )
    return sharded_df.drop("digest").withColumn("grown_shard", lit(None).cast("int"))


def _stored_size_bytes() -> Column:
    """Return the size of a text in bytes, including its trailing separator."""
    return length(encode_utf8("text")).cast("bigint") + 1
