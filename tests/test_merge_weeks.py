"""Tests for upserting batches into the live weekly chart. All entries are synthetic."""

import pytest

from chartlab.schemas import CHART_ENTRIES
from chartlab.sources import tables
from chartlab.sources.tables import Table, read_table
from chartlab.streaming.live_charts import LIVE_WEEKLY_CHART, upsert_chart_weeks
from tests.helpers import assert_same_rows, collect_sorted, write_rows, write_tables
from tests.made_up import BASE_DATE, BASE_TIMESTAMP, make_archive_rows


@pytest.fixture
def chart(spark, tmp_path):
    return Table(spark, str(tmp_path), LIVE_WEEKLY_CHART)


@pytest.fixture
def merge(spark, chart, tmp_path_factory):
    def merge_rows(rows):
        batch_dir = write_tables(tmp_path_factory.mktemp("batch"), chart_entries=rows)
        upsert_chart_weeks(chart, read_table(spark, batch_dir, CHART_ENTRIES))

    return merge_rows


def test_existing_and_replaced_weeks_are_found_by_index_only_scan(
    spark, chart, merge, monkeypatch
):
    scanned_files = []
    original_checkpoint = type(spark.range(0)).checkpoint

    def checkpoint_spy(df):
        scanned_files.extend(df.inputFiles())
        return original_checkpoint(df)

    monkeypatch.setattr(type(spark.range(0)), "checkpoint", checkpoint_spy)
    monkeypatch.setattr(tables, "MAX_VERSIONS", 2)
    merge(
        make_archive_rows(1, (1, "Withdrawn", "Ann"))
        + make_archive_rows(2, (1, "Two", "Bo"), days=7)
    )
    merge(make_archive_rows(3, (2, "One", "Ann"), hours=1))
    merge(
        make_archive_rows(3, (1, "One", "Ann & Cy"), hours=1)
        + make_archive_rows(4, (1, "Stale", "Di"))
    )
    assert collect_sorted(chart.read()["page_id", "title", "rank"]) == [
        (2, "Two", 1),
        (3, "One", 1),
    ]
    assert [version.kind for version in chart.versions()] == ["snapshot", "upsert"]
    assert {"/_index/" in path for path in scanned_files if chart.folder in path} == {
        True
    }


@pytest.mark.parametrize("as_version", [False, True])
def test_upserts_into_existing_table_without_page_index(chart, merge, as_version):
    existing_rows = [
        (name, BASE_DATE, "One", "Ann", 1, n, BASE_TIMESTAMP)
        for n, name in enumerate(["pop", "rock"])
    ]
    write_rows(chart.plain_path, LIVE_WEEKLY_CHART, existing_rows)
    if as_version:
        chart.upsert(chart.read())
    merge(
        make_archive_rows(0, (2, "Two", "Bo"))
        + make_archive_rows(5, (1, "New", "Cy"), chart="rock")
    )
    assert collect_sorted(chart.read()["page_id", "title"]) == [
        (0, "One"),
        (0, "Two"),
        (5, "New"),
    ]


def test_null_keys_do_not_overwrite_and_invalid_rows_are_dropped(chart, merge):
    merge([])
    merge(
        make_archive_rows(
            1, (1, "One", "Ann"), (2, None, "Bo"), (3, "Two", None), chart=None
        )
        * 2
    )
    merge(
        make_archive_rows(2, (1, "Two", "Bo"), chart=None)
        + make_archive_rows(None, (1, "No page", "Cy"))
    )
    rows = chart.read()["chart", "page_id", "title"].collect()
    assert_same_rows(rows, [(None, 1, "One"), (None, 2, "Two")])
