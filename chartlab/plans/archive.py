"""Incrementally load captured pages into the entry archive, so analyses cover the latest weeks."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from chartlab.analytics.weekly import deal_by_page
from chartlab.operators.identifiers import assign_surrogate_keys
from chartlab.operators.joins import broadcast_if_small
from chartlab.runtime import materialize, create_scratch_dir
from chartlab.schemas import BIGINT, CHART_ENTRIES, CHART_PAGES
from chartlab.sources.pages import extract_chart_entries
from chartlab.sources.tables import Table, read_table

log = logging.getLogger(__name__)

# The archive assigns its own page ids. This column holds the original id of the captured page.
SOURCE_PAGE_COLUMN = "source_page_id"
ARCHIVE = replace(
    CHART_ENTRIES, columns=CHART_ENTRIES.columns | {SOURCE_PAGE_COLUMN: BIGINT}
)


def archive_pages(archive: Table, pages: DataFrame) -> tuple[int, int]:
    """Append the complete entries of unarchived pages and return the page and entry counts.

    Pages get consecutive ids in source id order. All are appended in one write, so an interrupted
    run leaves no page partially loaded. Archived pages are not parsed again.
    """
    archived_ids = (
        archive.read().select(SOURCE_PAGE_COLUMN).dropna().distinct().toDF("page_id")
    )
    unarchived = pages.join(broadcast_if_small(archived_ids), "page_id", "left_anti")
    entries = materialize(
        extract_chart_entries(unarchived).withColumnRenamed(
            "page_id", SOURCE_PAGE_COLUMN
        )
    )

    page_metadata = pages.drop("http_status", "html").withColumnRenamed(
        "page_id", SOURCE_PAGE_COLUMN
    )
    pages_with_entries = page_metadata.join(
        entries.select(SOURCE_PAGE_COLUMN).distinct(), SOURCE_PAGE_COLUMN
    )
    numbered = assign_surrogate_keys(
        pages_with_entries, [SOURCE_PAGE_COLUMN], "page_id", [archive.read()]
    )
    entry_count = (
        archive.append(entries.join(numbered.rows, SOURCE_PAGE_COLUMN))
        if numbered.size
        else 0
    )
    log.info("Archived %d pages with %d entries", numbered.size, entry_count)
    return numbered.size, entry_count


def archive_chart_pages_job(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Append the entries of captured pages to the entry archive, and return the archive.

    The first run migrates and deduplicates the existing entries, reading them from the archive
    directory if it has any, or otherwise from the data directory.
    """
    pages = read_table(spark, data_dir, CHART_PAGES)
    archive = Table(spark, archive_dir or create_scratch_dir(spark, "archive"), ARCHIVE)
    if SOURCE_PAGE_COLUMN not in archive.stored_columns():
        existing = (
            archive.read()
            if archive.versions()
            else read_table(spark, data_dir, ARCHIVE)
        )
        page_sizes = materialize(
            existing.groupBy("page_id").agg(count("*").alias("rows"))
        )
        archive.replace(deal_by_page(existing, page_sizes).distinct())
    archive_pages(archive, pages)
    return archive.read()
