"""Build figure datasets as ``(item, x, y)`` data points that any plotting tool can render."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from chartlab.analytics.leaderboards import build_frequency_series, compute_play_shares
from chartlab.analytics.summaries import (
    summarize_popularity_by_explicit,
    songs_by_decade,
)
from chartlab.analytics.trend import compare_playcount_with_trend
from chartlab.plans.reports import read_report, write_reports
from chartlab.runtime import run_in_parallel, create_scratch_dir
from chartlab.schemas import SONGS, TRACK_STATS
from chartlab.sources.tables import publish, read_tables


def build_figure_datasets(
    frequencies: DataFrame,
    playcounts: DataFrame,
    songs: DataFrame,
    track_stats: DataFrame,
    legacy: bool = False,
) -> dict[str, DataFrame]:
    """Build each figure's dataset from two artist leaderboards and the store tables.

    ``legacy`` reproduces two bugs in older figures for comparison: counts are sorted as strings,
    and songs with a null explicit flag are labelled as explicit.
    """
    position_column = "text_position" if legacy else "position"
    label_column = "legacy_label" if legacy else "label"
    shares = compute_play_shares(playcounts, as_text=legacy)
    trend = compare_playcount_with_trend(track_stats)
    explicit_summary = summarize_popularity_by_explicit(songs)
    return {
        "appearances": _select_plot_columns(
            build_frequency_series(frequencies), "artist", position_column, "frequency"
        ),
        "play_share": _select_plot_columns(shares, "artist", "position", "share_pct"),
        "scatter": _select_plot_columns(trend, "song_id", "listeners", "playcount"),
        "trend": _select_plot_columns(
            trend, "song_id", "listeners", "fitted_playcount"
        ),
        "explicit": _select_plot_columns(
            explicit_summary, label_column, "spotify_explicit", "avg_popularity"
        ),
        "decades": _select_plot_columns(
            songs_by_decade(songs), "decade", "decade", "songs"
        ),
    }


def build_figure_data_job(
    spark: SparkSession,
    store_dir: str,
    report_dir: str | None = None,
    output_dir: str | None = None,
    legacy: bool = False,
) -> DataFrame:
    """Publish one dataset per figure, without rendering any plots.

    The CSV reports are written first and the two artist figures are built from them, so the
    figures always match the published files.
    """
    report_dir = report_dir or create_scratch_dir(spark, "reports")
    output_dir = output_dir or create_scratch_dir(spark, "output")
    report_names = ("artist_frequency", "artist_playcounts")
    write_reports(spark, store_dir, report_dir, report_names)
    leaderboard_dfs = (
        read_report(spark, report_dir, name, "bigint") for name in report_names
    )
    datasets = build_figure_datasets(
        *leaderboard_dfs, *read_tables(spark, store_dir, SONGS, TRACK_STATS), legacy
    )
    write_tasks = (
        partial(publish, df.select(lit(name).alias("figure"), "*"), output_dir, name)
        for name, df in datasets.items()
    )
    return reduce(DataFrame.union, run_in_parallel(spark, *write_tasks))


def _select_plot_columns(
    df: DataFrame, item_column: str, x_column: str, y_column: str
) -> DataFrame:
    return df.select(
        col(item_column).cast("string").alias("item"),
        col(x_column).cast("double").alias("x"),
        col(y_column).cast("double").alias("y"),
    )
