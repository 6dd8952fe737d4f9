import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from chartlab.llm.minimax import find_minimax_cuts
from chartlab.llm.sharding import (
    assign_shards,
    shard_documents,
    shard_manifest_job,
    write_shards,
)
from tests.helpers import simulate_cluster, load_rows
from tests.llm.corpora import collect_by_id, documents, make_edge_case_texts


def optimal_max_shard_size(sizes, num_shards):
    """Minimize the largest shard size by dynamic programming over all cut points."""
    prefix_sums = np.cumsum([0, *sizes])
    best = prefix_sums
    for _ in range(num_shards - 1):
        best = [
            np.maximum(best[: i + 1], end - prefix_sums[: i + 1]).min()
            for i, end in enumerate(prefix_sums)
        ]
    return best[-1]


def assert_valid_sharding(rows, get_text):
    slots_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        shards_by_text[get_text(row) or ""].add(row.shard)
    assert sorted(slots_by_shard) == list(range(min(8, len(shards_by_text))))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_text.values())


@pytest.mark.parametrize(
    "sizes",
    [
        np.random.default_rng(0).integers(1, 5000, 900).tolist(),
        [3] * 200 + [900] + [3] * 100,
        [7, 1, 1],
    ],
    ids=["uneven", "one_huge_group", "fewer_groups_than_runs"],
)
def test_cuts_are_optimal_with_small_fan_out(spark, sizes):
    end_offsets = np.cumsum(sizes).tolist()
    boundaries_df = spark.createDataFrame(np.array(end_offsets), ["end"]).coalesce(2)
    cuts = find_minimax_cuts(boundaries_df, 8, fan_out=8)
    assert (
        set(cuts) <= set(end_offsets)
        and cuts[-1] == end_offsets[-1]
        and len(set(cuts)) == min(8, len(sizes))
    )
    assert np.diff([0, *cuts]).max() == optimal_max_shard_size(sizes, 8)


def test_hot_key_maps_to_one_shard_without_partition_skew(spark):
    text = when(col("id") % 2 == 0, col("id").cast("string"))
    df = spark.range(0, 7000, numPartitions=14).select(text.alias("text"))
    with simulate_cluster(spark):
        sharded = assign_shards(df, 8, lit(1), col("text"))
        sharded = sharded.withColumn("task", spark_partition_id()).collect()
    assert len(sharded) == 7000
    assert_valid_sharding(sharded, lambda row: row.text)
    assert max(Counter(row.task for row in sharded).values()) < 2000


def test_manifest(spark, small_dir):
    texts = {
        row["doc_id"]: row["text"].encode() for row in load_rows(small_dir, "documents")
    }
    result = collect_by_id(shard_manifest_job(spark, small_dir))
    assert {
        k: (r.size, r.text_crc32, r.law, r.grown_shard) for k, r in result.items()
    } == {
        k: (len(text) + 1, zlib.crc32(text), "bytes", None) for k, text in texts.items()
    }
    assert_valid_sharding(result.values(), lambda row: texts[row.doc_id])
    shard_sizes = np.bincount(*zip(*((row.shard, row.size) for row in result.values())))
    assert shard_sizes.max() < 1.03 * shard_sizes.mean()


@pytest.mark.parametrize(
    "texts", [make_edge_case_texts(), {1: "x"}, {}], ids=["odd", "few", "empty"]
)
def test_write_shards_preserves_all_rows(spark, tmp_path, texts):
    docs = documents(spark, texts)
    written_rows = write_shards(shard_documents(docs), str(tmp_path)).collect()
    assert Counter(row[:-2] for row in written_rows) == Counter(
        map(tuple, docs.collect())
    )
    assert_valid_sharding(written_rows, lambda row: row.text)
