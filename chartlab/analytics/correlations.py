"""Correlations between song metrics from the charts, track search and listening statistics."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    stack,
    struct,
)

from chartlab.functions.measures import safe_corr
from chartlab.operators.ordering import with_running_totals
from chartlab.runtime import materialize
from chartlab.schemas import SONGS, TRACK_STATS
from chartlab.sources.store import with_track_stats
from chartlab.sources.tables import read_tables

METRIC_COLUMNS = {
    "rank": "rank",
    "popularity": "spotify_track_popularity",
    "duration": "spotify_duration_ms",
    "listeners": "listeners",
    "playcount": "playcount",
}


def compute_metric_correlations(songs: DataFrame, track_stats: DataFrame) -> DataFrame:
    """Compute exact Pearson and Spearman correlations for each pair of metrics.

    Each pair uses only songs where both metrics are non-null (pairwise deletion), so a value's
    rank depends on the pair.
    """
    song_metrics = with_track_stats(songs, track_stats, "left").select(
        *(col(column).alias(name) for name, column in METRIC_COLUMNS.items())
    )
    ranks = materialize(_compute_average_ranks(song_metrics))
    for name in METRIC_COLUMNS:
        metric_ranks = ranks.filter(col("measure") == name).select("value", "ranks")
        song_metrics = song_metrics.join(
            metric_ranks.toDF(name, f"{name}_ranks"), name, "left"
        )

    pairs = list(combinations(METRIC_COLUMNS, 2))
    pair_structs = [
        struct(
            lit(a).alias("measure_a"),
            lit(b).alias("measure_b"),
            col(a).alias("value_a"),
            col(b).alias("value_b"),
            col(f"{a}_ranks")[b].alias("rank_a"),
            col(f"{b}_ranks")[a].alias("rank_b"),
        )
        for a, b in pairs
    ]
    all_pairs = songs.sparkSession.range(1).select(
        stack(lit(len(pairs)), *(lit(name) for pair in pairs for name in pair))
    )
    return (
        song_metrics.select(inline(array(*pair_structs)))
        .dropna(subset=["value_a", "value_b"])
        .unionByName(all_pairs.toDF("measure_a", "measure_b"), allowMissingColumns=True)
        .groupBy("measure_a", "measure_b")
        .agg(
            count("value_a").alias("n"),
            safe_corr(col("value_a"), col("value_b")).alias("pearson"),
            safe_corr(col("rank_a"), col("rank_b")).alias("spearman"),
        )
    )


def metric_correlations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of chart rank, popularity, duration, listeners and plays."""
    return compute_metric_correlations(
        *read_tables(spark, data_dir, SONGS, TRACK_STATS)
    )


def _compute_average_ranks(song_metrics: DataFrame) -> DataFrame:
    """Compute a ``ranks`` struct for each metric and distinct value.

    Each field holds the value's average rank among songs where that field's metric is non-null.
    All twenty rankings share one sort of the distinct values. Running totals do not reset between
    metrics, which offsets a metric's ranks by a constant and does not affect correlations.
    """
    not_null_flags = {f"has_{name}": col(name).isNotNull() for name in METRIC_COLUMNS}
    tie_counts = (
        song_metrics.withColumns(not_null_flags)
        .unpivot(list(not_null_flags), list(METRIC_COLUMNS), "measure", "value")
        .dropna(subset="value")
        .groupBy("measure", "value")
        .agg(
            *(count_if(f"has_{name}").alias(f"tied_{name}") for name in METRIC_COLUMNS)
        )
    )
    running_total_cols = {
        f"reached_{name}": col(f"tied_{name}") for name in METRIC_COLUMNS
    }
    rank_cols = (
        (col(f"reached_{name}") - (col(f"tied_{name}") - 1) / 2).alias(name)
        for name in METRIC_COLUMNS
    )
    cumulative_counts = with_running_totals(
        tie_counts, ["measure", "value"], running_total_cols
    )
    return cumulative_counts.select(
        "measure", "value", struct(*rank_cols).alias("ranks")
    )
