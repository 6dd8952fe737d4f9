"""Data quality audits for chart captures: parse failures, revisions and missing weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    date_add,
    datediff,
    explode,
    greatest,
    lead,
    lit,
    max_by,
    percentile,
    sequence,
    struct,
    when,
)

from chartlab.analytics.weekly import (
    CAPTURE_ORDER,
    DAYS_PER_WEEK,
    WEEK,
    captures,
    entries_on_pages,
)
from chartlab.operators.ordering import with_lag
from chartlab.runtime import materialize
from chartlab.schemas import CHART_ENTRIES, CHART_PAGES
from chartlab.sources.entries import SONG_KEY, is_complete
from chartlab.sources.pages import DROP_REASONS, parse_page_entries
from chartlab.sources.tables import publish, read_table

# Number of captured weeks on each side of the rolling window for a chart's median length.
NEARBY_WEEKS = 8


def summarize_extraction(pages: DataFrame, parsed_entries: DataFrame) -> DataFrame:
    """Return each page's extraction ``status`` and its counts of kept and dropped entries."""
    is_kept = col("drop_reason").isNull()
    conditions = {
        "entries": col("pos").isNotNull(),
        "kept": is_kept,
        **{reason: col("drop_reason") == reason for reason in DROP_REASONS},
        "by_fallback": is_kept & col("by_fallback"),
    }
    counts = parsed_entries.groupBy("page_id").agg(
        *(count_if(condition).alias(name) for name, condition in conditions.items())
    )
    status = (
        when(col("entries").isNull(), "failed")
        .when(col("entries") == 0, "empty")
        .when(col("kept") < col("entries"), "partial")
        .otherwise("ok")
    )
    summary = pages.join(counts, "page_id", "left")
    return summary.select("page_id", status.alias("status"), *conditions).fillna(0)


def chart_revisions(entries: DataFrame) -> DataFrame:
    """Return the songs added, removed or moved between consecutive captures of a chart week.

    A page belongs to at most two revisions, once as the later capture and once as the earlier.
    Its entries are joined to both, and a single aggregation pivots the old and new ranks.
    """
    pages = with_lag(captures(entries), WEEK, CAPTURE_ORDER, ["page_id"]).rows
    revisions = pages.filter(col("previous").isNotNull()).select(
        *WEEK,
        col("page_id").alias("later_page_id"),
        col("previous.page_id").alias("previous_page_id"),
    )
    exploded = revisions.withColumn(
        "page_id", explode(array("later_page_id", "previous_page_id"))
    )
    is_later = col("page_id") == col("later_page_id")
    old_rank = col("old_rank")
    new_rank = col("new_rank")
    change_type = (
        when(old_rank.isNull(), "added")
        .when(new_rank.isNull(), "removed")
        .otherwise("moved")
    )
    return (
        entries_on_pages(entries, exploded)
        .groupBy(*revisions.columns, *SONG_KEY)
        .agg(
            F.min(when(~is_later, col("rank"))).alias("old_rank"),
            F.min(when(is_later, col("rank"))).alias("new_rank"),
        )
        .filter(~old_rank.eqNullSafe(new_rank))
        .select(
            col("later_page_id").alias("page_id"),
            *SONG_KEY,
            *WEEK,
            "previous_page_id",
            change_type.alias("change"),
            old_rank,
            new_rank,
        )
    )


def weeks_to_refetch(entries: DataFrame) -> DataFrame:
    """Return the chart weeks that are missing or truncated in the archive, with the ``reason``.

    A week is ``missing`` if it falls a multiple of seven days after one captured week and at least
    seven days before the next. It is ``cut_off`` if its latest capture is more than 10% shorter
    than that week's longest capture, or than the rolling median of the weekly longest captures.
    """
    pages = (
        entries.groupBy(*WEEK, *CAPTURE_ORDER)
        .agg(
            (F.max("pos") + 1.0).alias("listed"), bool_or(is_complete()).alias("counts")
        )
        .filter("counts")
    )
    weeks = pages.groupBy(*WEEK).agg(
        max_by("listed", struct(*CAPTURE_ORDER)).alias("listed"),
        F.max("listed").alias("longest"),
    )
    chart_window = Window.partitionBy("chart").orderBy("chart_date")
    rolling_window = chart_window.rowsBetween(-NEARBY_WEEKS, NEARBY_WEEKS)
    expected_size = greatest("longest", percentile("longest", 0.5).over(rolling_window))
    days_to_next = datediff(lead("chart_date").over(chart_window), "chart_date")
    last_offset = greatest(days_to_next - DAYS_PER_WEEK, lit(0))
    offsets = sequence(lit(0), last_offset, lit(DAYS_PER_WEEK))
    reason = when(col("offset") > 0, "missing").when(col("is_short"), "cut_off")
    return (
        weeks.withColumns(
            {"is_short": 10 * col("listed") < 9 * expected_size, "offsets": offsets}
        )
        .withColumn("offset", explode("offsets"))
        .select("chart", date_add("chart_date", "offset"), reason)
        .toDF(*WEEK, "reason")
        .dropna(subset="reason")
    )


def audit_page_extraction_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the entries kept and dropped per page, to detect failed fetches and layout changes.

    Dropped entries are published to ``quarantined_entries`` with their drop reason.
    """
    pages = read_table(spark, data_dir, CHART_PAGES)
    parse_results = parse_page_entries(pages).select(
        "page_id", "pos", "drop_reason", "by_fallback"
    )
    parsed_entries = materialize(parse_results)
    dropped = parsed_entries.select(
        "page_id", "pos", col("drop_reason").alias("reason")
    ).dropna()
    publish(dropped, output_dir, "quarantined_entries")
    return summarize_extraction(pages, parsed_entries)


def chart_revisions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the changes between consecutive captures of the same chart week."""
    return chart_revisions(read_table(spark, data_dir, CHART_ENTRIES))


def weeks_to_refetch_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the missing or truncated chart weeks for the page fetcher to backfill.

    Until they are refetched, these weeks break streaks and make songs appear to drop out.
    """
    weeks = weeks_to_refetch(read_table(spark, data_dir, CHART_ENTRIES))
    return publish(weeks, output_dir, "weeks_to_refetch")
