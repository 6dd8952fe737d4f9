"""Write and read the five CSV reports: a summary of three averages and four leaderboards."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id, nullif

from chartlab import filesystem
from chartlab.analytics import leaderboards, summaries
from chartlab.functions.text import plain_number
from chartlab.runtime import run_in_parallel, create_scratch_dir
from chartlab.sources.csv_files import read_csv, write_csv_file


class Report(NamedTuple):
    """Report definition: the job that computes it and its two CSV column names."""

    compute: Callable[[SparkSession, str], DataFrame]
    label: str
    value: str


REPORTS = {
    "summary_stats": Report(summaries.summary_stats_job, "metric", "value"),
    "artist_playcounts": Report(
        leaderboards.artist_playcounts_job, "artist", "total_playcount"
    ),
    "avg_artist_ranks": Report(leaderboards.artist_avg_rank_job, "artist", "avg_rank"),
    "artist_frequency": Report(
        leaderboards.artist_frequency_job, "artist", "frequency"
    ),
    "album_frequency": Report(leaderboards.album_frequency_job, "album", "frequency"),
}


def write_reports(
    spark: SparkSession, store_dir: str, report_dir: str, names: Iterable[str] = REPORTS
) -> None:
    """Compute reports from a store and write each as ``<report_dir>/<name>.csv``."""

    def write_report(name: str) -> None:
        compute, label_column, value_column = REPORTS[name]
        formatted_value = plain_number(col(value_column)).alias(value_column)
        report_df = compute(spark, store_dir).select(
            "position", label_column, formatted_value
        )
        write_csv_file(report_df, report_dir, f"{name}.csv")

    run_in_parallel(spark, *(partial(write_report, name) for name in names))


def read_report(
    spark: SparkSession, report_dir: str, name: str, value_type: str
) -> DataFrame:
    """Read a report as ``position``, label and value columns, casting the value to ``value_type``.

    A multiline CSV file is read by a single task, so the generated row ids follow file order.
    """
    _, label_column, value_column = REPORTS[name]
    raw_df = read_csv(
        spark, filesystem.join(report_dir, f"{name}.csv"), [label_column, value_column]
    )
    position = (monotonically_increasing_id() + 1).cast("int")
    parsed_value = nullif(value_column, lit("")).cast(value_type)
    return raw_df.select(
        position.alias("position"), label_column, parsed_value.alias(value_column)
    )


def publish_reports_job(
    spark: SparkSession, store_dir: str, report_dir: str | None = None
) -> DataFrame:
    """Publish a store's summary statistics and four leaderboards as five CSV files.

    Returns the union of all five reports, read back from the files.
    """
    report_dir = report_dir or create_scratch_dir(spark, "reports")
    write_reports(spark, store_dir, report_dir)
    report_dfs = (
        read_report(spark, report_dir, name, "double").select(lit(name), "*")
        for name in REPORTS
    )
    return reduce(DataFrame.union, report_dfs).toDF(
        "report", "position", "label", "value"
    )
