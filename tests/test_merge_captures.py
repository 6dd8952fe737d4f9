"""Tests for merging a batch into the store. All stored rows, entries and responses are synthetic."""

import pytest

from chartlab.schemas import CHART_ENTRIES, SEARCH_RESPONSES, STATS_RESPONSES
from chartlab.sources.responses import parse_search_hits, parse_stats_hits
from chartlab.sources.store import open_store
from chartlab.sources.tables import read_tables
from chartlab.streaming.store_updates import merge_batch_into_store
from tests.helpers import collect_sorted, write_tables
from tests.made_up import (
    make_archive_rows,
    make_search_body,
    make_search_response,
    make_stats_response,
)


def merge(store, batch_dir, **rows_by_table):
    specs = CHART_ENTRIES, STATS_RESPONSES, SEARCH_RESPONSES
    entries, stats, searches = read_tables(
        store.spark, write_tables(batch_dir, **rows_by_table), *specs
    )
    merge_batch_into_store(
        store, entries, parse_stats_hits(stats), parse_search_hits(searches)
    )


@pytest.fixture
def store(spark, tmp_path):
    """Return a store whose maximum song, artist and album IDs are all dangling references."""
    store_dir = write_tables(
        tmp_path / "store",
        artists=[(1, "Ann"), (2, None)],
        songs=[(1, 5, "One", 1, "t0", None, None, 70), (2, 6, None, None)],
        lastfm_track_stats=[(30, 50, 1, 1)] * 2,
    )
    return open_store(spark, store_dir)


def test_batch_computes_ids_and_charted_songs_once(spark, store, tmp_path, monkeypatch):
    merge(
        store,
        tmp_path / "early",
        stats_responses=[make_stats_response(1, "Bo", "Two", 77)],
    )
    materialized_dfs = []
    dataframe_cls = type(spark.range(0))

    def spy_on(action):
        def wrapper(df):
            materialized_dfs.append(df)
            return action(df)

        return wrapper

    for name in ("checkpoint", "collect"):
        monkeypatch.setattr(dataframe_cls, name, spy_on(getattr(dataframe_cls, name)))
    merge(
        store,
        tmp_path / "batch",
        chart_entries=make_archive_rows(1, (1, "Two", "Bo")),
        search_responses=[make_search_response(1, "Two", "Bo", make_search_body())],
    )
    scanned_files = [
        path.rpartition("/")[2] for df in materialized_dfs for path in df.inputFiles()
    ]
    plans = [
        df._jdf.queryExecution().optimizedPlan().toString() for df in materialized_dfs
    ]
    assert (
        scanned_files.count("songs.parquet"),
        scanned_files.count("lastfm_track_stats.parquet"),
    ) == (4, 2)
    assert sum("substring_index" in plan for plan in plans) == 1


def test_new_ids_skip_dangling_ids_despite_invalid_rows_and_replay(store, tmp_path):
    entries = (
        (1, "Two", "Bo"),
        (2, "Two", "Bo & Cy"),
        (3, None, "Bo"),
        (4, "Three", None),
    )
    stats = [
        make_stats_response(1, "Bo", "Two", 77),
        make_stats_response(2, None, "Two", 88),
    ]
    merge(store, tmp_path / "empty")
    for delivery in ("first", "replay"):
        merge(
            store,
            tmp_path / delivery,
            chart_entries=make_archive_rows(1, *entries) * 2,
            stats_responses=stats * 2,
            search_responses=[make_search_response(1, "Two", "Bo", make_search_body())]
            * 2,
        )
    songs = store.song_details().select(
        "song_id", "title", "artist_id", "album_id", "playcount"
    )
    assert collect_sorted(songs) == [
        (1, "One", 1, 70, None),
        (2, None, None, None, None),
        (31, "Two", 51, 71, 77),
    ]
