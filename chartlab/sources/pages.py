"""Extract chart entries from raw chart pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, posexplode_outer, when, zeroifnull
from pyspark.sql.pandas.types import from_arrow_schema

from chartlab.functions.barrier import optimizer_barrier
from chartlab.functions.credits import first_credit_label
from chartlab.functions.text import parse_digits
from chartlab.runtime import register_pickle_by_value
from chartlab.schemas import CHART_PAGES
from chartlab.session import cap_size_conf
from chartlab.sources import markup
from chartlab.sources.tables import read_table

register_pickle_by_value(markup)

DROP_REASONS = ("bad_rank", "no_title", "no_artist")

# The default Arrow batch of 10,000 rows puts hundreds of megabytes of HTML in each Python worker.
# Spark has no per-operator limit, so the session-wide limit is lowered instead.
ARROW_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
MAX_BATCH_BYTES = 4 * 1024 * 1024


def parse_page_entries(pages_df: DataFrame) -> DataFrame:
    """Parse all entries, complete or not, from successfully fetched pages without a shuffle.

    Error pages are skipped because they can contain stale entries. A page with no entries yields
    one row with a null ``pos``. ``drop_reason`` is null only for complete entries. ``by_fallback``
    means no artist credit was found next to the title, an early sign of a page layout change.
    """
    cap_size_conf(pages_df.sparkSession, ARROW_BATCH_BYTES_SETTING, MAX_BATCH_BYTES)
    scanned_df = (
        pages_df.where((col("http_status") < 400) & col("html").isNotNull())
        .select("page_id", "html")
        .mapInArrow(markup.scan_batches, from_arrow_schema(markup.SCANNED_PAGE_SCHEMA))
        .select("page_id", posexplode_outer("entries").alias("pos", "entry"))
        .withColumn(
            "near_credit",
            optimizer_barrier(first_credit_label(col("entry.near_labels"))),
        )
    )
    fallback_credit = first_credit_label(col("entry.all_labels"))
    entries_df = scanned_df.select(
        "page_id",
        "pos",
        parse_digits(col("entry.rank_text")).alias("rank"),
        "entry.title",
        coalesce("near_credit", fallback_credit).alias("raw_artist"),
        col("near_credit").isNull().alias("by_fallback"),
    )
    drop_reason = (
        when(col("pos").isNull(), "no_entry")
        .when(zeroifnull("rank") == 0, "bad_rank")
        .when(coalesce("title", lit("")) == "", "no_title")
        .when(col("raw_artist").isNull(), "no_artist")
    )
    return entries_df.withColumn("drop_reason", drop_reason)


def extract_chart_entries(pages_df: DataFrame) -> DataFrame:
    """Extract complete entries from batch or streaming pages. ``pos`` also counts dropped ones."""
    complete_df = parse_page_entries(pages_df).where(col("drop_reason").isNull())
    return complete_df.select("page_id", "pos", "rank", "title", "raw_artist")


def extract_chart_entries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw chart pages into one row per entry with a rank, a title and an artist credit."""
    return extract_chart_entries(read_table(spark, data_dir, CHART_PAGES))
