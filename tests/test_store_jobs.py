"""Tests for the jobs that write to the store: correctness, idempotency and failure recovery."""

import logging
from contextlib import contextmanager

import pytest
from chartlab.plans import (
    batches,
    chains,
    ingest,
    maintenance,
    repair,
    track_metadata,
    track_stats,
)
from chartlab.schemas import STORE_TABLES
from chartlab.sources import tables
from chartlab.sources.store import Store, open_store
from chartlab.statements import load_statement
from tests.brute_force import MemoryStore, load_archive_entries, load_page_entries
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    run_sql,
    collect_sorted,
    write_tables,
)
from tests.made_up import make_archive_rows, make_stats_response


class Stopped(Exception):
    pass


@contextmanager
def stopping_before_write_to(table_name):
    original_write = tables.write_version

    def write_or_fail(df, table_dir, *args, **kwargs):
        if table_dir.endswith(f"/{table_name}"):
            raise Stopped
        return original_write(df, table_dir, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(tables, "write_version", write_or_fail)
        yield


def collect_store_tables(store):
    return {
        spec.name: collect_sorted(store.table(spec).read()) for spec in STORE_TABLES
    }


def versions(store):
    return [store.table(spec).versions() for spec in STORE_TABLES]


def test_ingest_chart(spark, data_dir):
    model = MemoryStore(data_dir)
    existing_song_ids = set(model.songs)
    model.ingest(load_page_entries(data_dir))
    result = ingest.ingest_chart_job(spark, data_dir)
    expected = [
        (*row, row[0] not in existing_song_ids)
        for row in model.details(result.columns[:-1])
    ]
    assert_same_rows(result.collect(), expected)


def test_rebuild_store(spark, data_dir):
    model = MemoryStore(data_dir, seeded=False)
    model.ingest(load_archive_entries(data_dir) + load_page_entries(data_dir))
    model.enrich_stats()
    model.enrich_metadata()
    result = chains.rebuild_store_job(spark, data_dir)
    assert_same_rows(result.collect(), model.details(result.columns))


def test_refresh_and_report(spark, data_dir, tmp_path):
    model = MemoryStore(data_dir, avoid_stats_ids=True)
    model.ingest(load_page_entries(data_dir))
    model.enrich_stats()
    model.enrich_metadata()
    row_counts_sql = f"SELECT 'row_counts', * FROM ({load_statement('ensure_tables')})"
    sql = f"{load_statement('publish_reports')} UNION ALL {row_counts_sql}"
    _, expected = run_sql(sql, write_tables(tmp_path, **model.tables()))
    assert_same_rows(chains.refresh_and_report_job(spark, data_dir).collect(), expected)


def test_run_in_batches(spark, data_dir):
    model = MemoryStore(data_dir, avoid_stats_ids=True)
    entries = load_page_entries(data_dir)
    expected = []
    for run in (1, 2, 3, 4):
        processed_by_job = {
            "ingest": model.ingest(entries, 25),
            "stats": model.enrich_stats(25),
            "metadata": model.enrich_metadata(25),
        }
        for job, items in processed_by_job.items():
            expected += [
                (job, run, slot, *item) for slot, item in enumerate(items, start=1)
            ]
    assert_same_rows(batches.run_in_batches_job(spark, data_dir).collect(), expected)


def test_permanent_lookup_misses_block_queue_only_when_limit_is_set(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        artists=[(1, "Ann")],
        songs=[(1, 1, "Rare", 1), (2, 2, "Known", 1)],
        stats_responses=[
            make_stats_response(1, "Ann", "Rare"),
            make_stats_response(2, "Ann", "Known", 99),
        ],
    )
    limited_runs = batches.run_in_batches_job(spark, data_dir, limit=1, runs=2).filter(
        "job = 'stats'"
    )
    assert collect_sorted(limited_runs) == [
        ("stats", run, 1, "Rare", "Ann", False) for run in (1, 2)
    ]
    assert collect_sorted(track_stats.enrich_track_stats_job(spark, data_dir)) == [
        (2, 1, 10, 99, True)
    ]


def test_insert_new_songs_keeps_first_rank_and_logs_attempts(spark, tmp_path, caplog):
    rows = make_archive_rows(
        1, (5, "One", "Ann"), (2, "One", "Ann With Bo"), (0, "Two", "Ann")
    )
    data_dir = write_tables(
        tmp_path, chart_entries=rows * 2 + make_archive_rows(2, (1, "One", "Ann"))
    )
    with caplog.at_level(logging.INFO, "chartlab"):
        assert collect_sorted(ingest.insert_new_songs_job(spark, data_dir)) == [
            (1, 5, "One", 1, True)
        ]
    assert "Attempted 3 entries and inserted 1 songs" in caplog.text


@pytest.mark.parametrize(
    ("job", "stops"),
    [
        (ingest.ingest_chart_job, ["songs"]),
        (track_metadata.enrich_track_metadata_job, ["songs"]),
        (track_stats.refresh_track_stats_job, ["lastfm_track_stats"]),
        (maintenance.merge_artist_spellings_job, ["songs", "artists"]),
        (repair.repair_store_job, ["quarantined_songs", "lastfm_track_stats", "songs"]),
        (chains.refresh_and_report_job, ["songs", "albums"]),
    ],
)
def test_job_recovers_from_failure_and_is_idempotent(
    spark, awkward_dir, tmp_path, job, stops
):
    baseline_store, interrupted_store = (
        open_store(spark, str(tmp_path / name), seed_dir=awkward_dir)
        for name in ("one", "two")
    )
    job(spark, awkward_dir, baseline_store.folder)
    for table_name in stops:
        with stopping_before_write_to(table_name):
            job(spark, awkward_dir, interrupted_store.folder)
    job(spark, awkward_dir, interrupted_store.folder)
    assert collect_store_tables(interrupted_store) == collect_store_tables(
        baseline_store
    )

    files_before_rerun = set(tmp_path.rglob("*"))
    job(spark, awkward_dir, interrupted_store.folder)
    assert set(tmp_path.rglob("*")) == files_before_rerun


@pytest.mark.parametrize("job", [chains.rebuild_store_job, batches.run_in_batches_job])
def test_empty_input_creates_empty_store(spark, empty_dir, tmp_path, job):
    assert job(spark, empty_dir, str(tmp_path)).isEmpty()
    assert [
        len(table_versions) for table_versions in versions(Store(spark, str(tmp_path)))
    ] == [1, 1, 1, 1]


@pytest.mark.parametrize(
    "job",
    [
        ingest.insert_new_songs_job,
        ingest.upsert_artists_job,
        track_metadata.enrich_track_metadata_job,
        track_metadata.upsert_albums_job,
    ],
)
def test_prefiltering_large_store_does_not_change_results(
    spark, awkward_dir, monkeypatch, job
):
    monkeypatch.setattr(tables, "MIN_BYTES_TO_PREFILTER", 0)
    sql = load_statement(job.__name__.removesuffix("_job"))
    assert_matches_sql(job(spark, awkward_dir), sql, awkward_dir)


def test_retried_repair_quarantines_each_original_row_once(spark, tmp_path):
    store_dir = write_tables(
        tmp_path,
        artists=[(1, "Ann")],
        songs=[(1, 1, "No album", 1, "t", 5, 5, 77), (2, 1, "No artist", 9)],
        lastfm_track_stats=[(1, 8, 0, 0), (2, 9, 1, 1)],
    )
    with stopping_before_write_to("songs"):
        repair.repair_store_job(spark, store_dir, store_dir)
    repair.repair_store_job(spark, store_dir, store_dir)
    store = Store(spark, store_dir)
    repaired_tables = store.songs, store.track_stats
    songs, stats = (
        repair.get_quarantine_table(table, store_dir).read()
        for table in repaired_tables
    )
    assert collect_sorted(songs.select("album_id", "action")) == [
        (77, "reset"),
        (None, "removed"),
    ]
    assert collect_sorted(stats) == [(1, 8, 0, 0, "rekeyed"), (2, 9, 1, 1, "removed")]
    assert collect_sorted(store.songs.read()) == [(1, 1, "No album", 1, *[None] * 6)]
