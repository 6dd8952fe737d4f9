"""Tests for the physical plan properties that determine whether a job scales."""

import re
import subprocess
import sys
import textwrap
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import count

from chartlab import runtime
from chartlab.analytics import leaderboards, lookup_history, scorecards, trend
from chartlab.operators import joins
from chartlab.plans import lookups, track_metadata, track_stats
from chartlab.sources import pages, responses
from tests.helpers import simulate_cluster, settings

ROOT = Path(__file__).parents[1]


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_predicate_pushdown_and_column_pruning(spark, tiny_dir, plan_of):
    plan = plan_of(leaderboards.artist_frequency_job(spark, tiny_dir), "formatted")
    assert "LessThanOrEqual(rank,100)" in plan
    assert "ReadSchema: struct<rank:bigint,artist_id:bigint>" in plan
    assert "TakeOrderedAndProject" in plan


def test_pages_are_parsed_without_shuffle(spark, tiny_dir, plan_of):
    assert "Exchange" not in plan_of(pages.extract_chart_entries_job(spark, tiny_dir))


@pytest.mark.parametrize(
    "job", [responses.parse_track_stats_job, responses.parse_track_search_job]
)
def test_response_body_is_parsed_once_in_jvm(spark, tiny_dir, plan_of, job):
    plan = plan_of(job(spark, tiny_dir).filter(responses.is_hit()))
    assert plan.count("parseJson") == 1 and "Python" not in plan


@pytest.mark.parametrize(
    ("module", "parser", "job"),
    [
        (track_stats, "parse_stats", "enrich_track_stats_job"),
        (track_metadata, "parse_search", "enrich_track_metadata_job"),
        (lookups, "parse_stats", "lookup_responses_job"),
        (lookups, "parse_search", "lookup_responses_job"),
    ],
)
def test_only_responses_for_pending_songs_are_parsed(
    spark, tiny_dir, plan_of, monkeypatch, module, parser, job
):
    spy = Mock(wraps=getattr(responses, parser))
    monkeypatch.setattr(module, parser, spy)
    getattr(module, job)(spark, tiny_dir)
    parser_input_plan = plan_of(spy(*spy.call_args.args)).partition("parseJson")[2]
    assert re.search("BroadcastHashJoin .* LeftSemi", parser_input_plan)


@pytest.mark.parametrize(
    "job", [leaderboards.top_songs_by_decade_job, trend.scatter_sample_job]
)
def test_window_group_limit_is_applied_before_shuffle(spark, tiny_dir, plan_of, job):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(job(spark, tiny_dir)))


@pytest.mark.parametrize(
    "job",
    [
        scorecards.artist_scorecard_job,
        lookup_history.playcount_growth_job,
        lookup_history.plays_at_chart_date_job,
    ],
)
def test_ranking_and_history_jobs_avoid_single_partition_and_broadcast(
    spark, tiny_dir, plan_of, job
):
    with simulate_cluster(spark):
        plan = plan_of(job(spark, tiny_dir))
    assert not re.search("SinglePartition|Broadcast|Cartesian", plan)


def test_join_aggregate_splits_skewed_partitions(spark, plan_of):
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, id, -1) AS key", "id"
    )
    totals = skewed_df.groupBy("key").agg(count("*").alias("rows"))
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with simulate_cluster(spark), settings(spark, low_skew_thresholds):
        plain_join = skewed_df.join(totals, "key")
        skew_join = joins.join_aggregate(skewed_df, totals, ["key"])
        assert sorted(plain_join.collect()) == sorted(skew_join.collect())
    assert "skew=true" in plan_of(skew_join) and "skew=true" not in plan_of(plain_join)


def test_broadcast_if_small_respects_size_threshold(spark, plan_of, monkeypatch):
    df = spark.range(100).selectExpr("id", "repeat('x', 100) AS text")
    assert "strategy=broadcast" in plan_of(joins.broadcast_if_small(df), "extended")
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 10_000)
    assert "strategy=broadcast" not in plan_of(joins.broadcast_if_small(df), "extended")


def test_prefilter_by_small_batch_avoids_shuffle(spark, plan_of, monkeypatch):
    table = spark.range(100)
    batch = spark.range(6).selectExpr("id % 3 AS id")
    filtered = joins.prefilter(table, batch)
    assert filtered.count() == 3 and "hashpartitioning" not in plan_of(filtered)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 10)
    assert joins.prefilter(table, batch) is table


def test_scratch_dir_is_created_under_configured_shared_dir(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {runtime.SHARED_FOLDER_SETTING: str(tmp_path)}):
            assert runtime.create_scratch_dir(spark, "test").startswith(str(tmp_path))


def test_only_materialize_checkpoints_are_removed_on_application_exit(tmp_path):
    script = f"""
        from pyspark.sql import SparkSession
        from chartlab.runtime import materialize

        settings = {{"spark.ui.enabled": "false", "spark.checkpoint.dir": "{tmp_path}"}}
        spark = SparkSession.builder.master("local[1]").config(map=settings).getOrCreate()
        assert materialize(spark.range(3)).count() == spark.range(3).checkpoint().count()
    """
    command = [sys.executable, "-c", textwrap.dedent(script)]
    subprocess.run(command, cwd=ROOT, check=True, capture_output=True, timeout=300)
    assert len(list(tmp_path.glob("*/rdd-*"))) == 1


def test_missing_shared_dir_raises_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(runtime, "SHARED_FOLDER_SETTING", "chartlab.test.unset")
    monkeypatch.setattr(runtime, "is_local", lambda _: False)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="all executors share"):
        runtime.get_shared_dir(spark)
