"""Tests that jobs operate in place on a directory of plain Parquet files."""

import inspect
from dataclasses import replace

import pytest

from chartlab.catalog import find_jobs
from chartlab.plans.maintenance import evolve_song_schema
from chartlab.schemas import (
    ARTISTS,
    RAW_TABLES,
    METADATA_COLUMNS,
    SONGS,
    STORE_TABLES,
    TRACK_STATS,
)
from chartlab.sources.store import open_store
from chartlab.sources.tables import read_table
from tests.helpers import collect_sorted, write_rows, write_tables
from tests.made_up import (
    make_archive_rows,
    page,
    make_search_body,
    make_search_response,
    make_stats_response,
)

LEGACY_SONGS = replace(
    SONGS, columns={k: v for k, v in SONGS.columns.items() if k not in METADATA_COLUMNS}
)
STORED_ROWS = [
    (ARTISTS, [(1, "Ann")]),
    (LEGACY_SONGS, [(1, 5, "One", 1), (2, 6, "Two", 1)]),
    (TRACK_STATS, [(1, 1, 3, 4)]),
]
ENTRIES = [(1, "One", "Ann"), (2, "New", "Bo"), (3, "Newer", "Bo")]
RAW_ROWS = {
    "chart_pages": [page(1, *ENTRIES)],
    "chart_entries": make_archive_rows(1, *ENTRIES),
    "stats_responses": [
        make_stats_response(1, "Ann", "Two", 20),
        make_stats_response(2, "Bo", "New", 30),
    ],
    "search_responses": [
        make_search_response(n, title, "Ann", make_search_body())
        for n, title in enumerate(["One", "Two"])
    ],
}
STORE_JOBS = {
    name: job
    for name, job in find_jobs().items()
    if "store_dir" in inspect.signature(job).parameters and name != "publish_reports"
}


@pytest.fixture
def folders(tmp_path):
    for spec, rows in STORED_ROWS:
        write_rows(tmp_path / "store_dir" / f"{spec.name}.parquet", spec, rows)
    for spec in RAW_TABLES:
        write_rows(
            tmp_path / "landing_dir" / spec.name / "1.parquet",
            spec,
            RAW_ROWS[spec.name],
        )
    write_tables(
        tmp_path / "data_dir", albums=[(7, "of another store", None)], **RAW_ROWS
    )
    return {folder.name: str(folder) for folder in tmp_path.iterdir()}


@pytest.mark.parametrize("name", STORE_JOBS)
def test_job_preserves_existing_rows(spark, folders, name):
    job_params = inspect.signature(STORE_JOBS[name]).parameters
    options = folders | {"runs": 1}
    STORE_JOBS[name](
        spark, **{key: value for key, value in options.items() if key in job_params}
    )
    for spec, rows in STORED_ROWS:
        assert set(rows) <= set(
            collect_sorted(read_table(spark, folders["store_dir"], spec))
        )


def test_schema_evolution_adds_missing_song_columns_without_copy(spark, folders):
    store = open_store(spark, folders["store_dir"], seed_dir=folders["data_dir"])
    assert [store.table(spec).latest_version() for spec in STORE_TABLES] == [0, 0, 1, 0]
    assert (
        evolve_song_schema(store) == list(METADATA_COLUMNS)
        and evolve_song_schema(store) == []
    )
    assert store.songs.read().count() == 2 and store.albums.read().isEmpty()


def test_limit_applies_to_each_job_separately(spark, folders):
    songs = STORE_JOBS["update_store_in_place"](
        spark, folders["data_dir"], folders["store_dir"], 1
    )
    assert collect_sorted(
        songs.select("song_id", "title", "album_id", "playcount", "is_new")
    ) == [
        (1, "One", 1, 4, False),
        (2, "Two", None, 20, False),
        (3, "New", None, None, True),
    ]
