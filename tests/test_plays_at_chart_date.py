"""Tests for the as-of join of chart positions and play counts. All test data is synthetic."""

import re
from datetime import date, datetime

from chartlab.analytics.lookup_history import plays_at_chart_date_job
from tests.helpers import simulate_cluster, assert_same_rows, write_tables
from tests.made_up import (
    BASE_TIMESTAMP,
    make_archive_rows,
    make_stats_body,
    make_stats_response,
)


def hit(response_id, fetched_at, title="One"):
    return response_id, "Ann", title, fetched_at, 200, make_stats_body("10", "20")


def get_shuffle_row_counts(df):
    """Return the row count of each shuffle stage. The DataFrame must already have been collected."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return [
        float(count)
        for count in re.findall(r"ShuffleQueryStage.*rowCount=([\d.E+]+)", plan)
    ]


def test_only_one_shuffle_grows_with_weeks_on_chart(spark, tmp_path):
    songs = [(n + 1, f"Song {n}", "Ann") for n in range(10)]
    entries = [
        row
        for week in range(40)
        for row in make_archive_rows(week, *songs, days=7 * week)
    ]
    responses = [
        make_stats_response(rank, "Ann", title, 5, hours=-24)
        for rank, title, _ in songs
    ]
    input_dir = write_tables(tmp_path, chart_entries=entries, stats_responses=responses)
    result = plays_at_chart_date_job(spark, input_dir)
    with simulate_cluster(spark):
        assert [row.playcount for row in result.collect()] == [5] * len(entries)
    assert [
        count for count in get_shuffle_row_counts(result) if count > len(entries) / 4
    ] == [len(entries)]


def test_as_of_join_forward_fills_across_quarters_with_nulls_and_duplicates(
    spark, tmp_path
):
    responses = [
        hit(1, datetime(2023, 2, 10, 12)),
        hit(2, datetime(2023, 3, 31, 23, 59)),
        hit(3, datetime(2023, 4, 1)),
        hit(4, datetime(2023, 4, 1)),
        hit(5, datetime(2023, 8, 1)),
        hit(6, datetime(2030, 1, 1)),
        hit(7, datetime(2020, 1, 1), title=None),
        hit(8, None, title="Undated"),
    ]
    expected_id_by_date = {
        date(2022, 12, 31): None,
        date(2023, 1, 1): None,
        date(2023, 2, 10): None,
        date(2023, 2, 11): 1,
        date(2023, 3, 31): 1,
        date(2023, 4, 1): 2,
        date(2023, 4, 2): 4,
        date(2025, 5, 5): 5,
        None: None,
    }
    page_entries = [
        (3, "One", "Ann"),
        (1, "One", "Ann & Bo"),
        (2, "Never found", "Ann"),
        (4, "Undated", "Ann"),
        (5, None, "Ann"),
        (6, "One", None),
    ]
    entries = [
        (page_id, pos, "pop", day, BASE_TIMESTAMP, *entry)
        for page_id, day in enumerate(expected_id_by_date)
        for pos, entry in enumerate(page_entries)
    ]
    input_dir = write_tables(
        tmp_path, chart_entries=entries * 2, stats_responses=responses * 2
    )
    result = plays_at_chart_date_job(spark, input_dir)
    expected = [
        (day, *row)
        for day, response_id in expected_id_by_date.items()
        for row in [
            ("One", 1, response_id),
            ("Never found", 2, None),
            ("Undated", 4, day and 8),
        ]
    ]
    assert_same_rows(
        result["chart_date", "title", "rank", "response_id"].collect(), expected
    )
