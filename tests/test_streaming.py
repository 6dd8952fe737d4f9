"""Tests that stop each streaming job with input pending, resume it and replay a micro-batch."""

import os
import random
from pathlib import Path

import pytest

from chartlab.schemas import STORE_TABLES
from chartlab.sources import tables
from chartlab.sources.store import open_store
from chartlab.statements import load_statement
from chartlab.streaming import live_charts, monitoring, store_updates
from tests.brute_force import MemoryStore, load_archive_entries, load_page_entries
from tests.helpers import (
    ALL_TABLES,
    assert_matches_sql,
    assert_same_rows,
    load_rows,
    collect_sorted,
    write_rows,
)
from tests.made_up import (
    page,
    make_search_body,
    make_search_response,
    make_stats_response,
)


class LandingZone:
    """Test harness that manages the landing and target directories of a streaming job."""

    def __init__(self, spark, root, data_dir):
        self.spark, self.data_dir = spark, data_dir
        self.folder = str(root / "landing")
        self.target = str(root / "target")
        self.files = 0

    def land(self, table_name, rows):
        self.files += 1
        path = Path(self.folder, table_name, f"{self.files}.parquet")
        write_rows(path, ALL_TABLES[table_name], rows)
        os.utime(path, (self.files, self.files))

    def land_table(self, table_name, in_order):
        rows = [tuple(row.values()) for row in load_rows(self.data_dir, table_name)]
        random.Random(9).shuffle(rows)
        if in_order:
            rows.sort(
                key=lambda row: row[:2] if table_name == "chart_entries" else row[0]
            )
        chunk_size = len(rows) // 3
        for chunk in (
            rows[:chunk_size],
            rows[chunk_size:-chunk_size],
            rows[-chunk_size:] + rows[:5],
        ):
            self.land(table_name, chunk)

    def seed_store(self):
        open_store(self.spark, self.target, STORE_TABLES, self.data_dir)

    def run(self, job, **options):
        return job(self.spark, self.folder, self.target, **options)

    def run_with_interruptions(self, job, *input_tables, in_order=False):
        for table_name in input_tables:
            self.land_table(table_name, in_order)
        self.run(job, files_per_batch=1, single_batch=True)
        assert self.committed_batches() == ["0"]
        rows_before_replay = collect_sorted(self.run(job, files_per_batch=1))
        assert self.committed_batches() == ["0", "1", "2"]

        next(Path(self.target).glob("_progress/*/commits/2")).unlink()
        next(Path(self.target).glob("_progress/*/commits/.2.crc")).unlink()
        replayed = self.run(job, files_per_batch=1)
        assert (
            self.committed_batches() == ["0", "1", "2"]
            and collect_sorted(replayed) == rows_before_replay
        )
        return replayed

    def committed_batches(self):
        return sorted(
            path.name for path in Path(self.target).glob("_progress/*/commits/[0-9]")
        )

    def check(self, result, statement_name):
        assert_matches_sql(result, load_statement(statement_name), self.data_dir)


@pytest.fixture
def landing(spark, tmp_path, awkward_dir):
    return LandingZone(spark, tmp_path, awkward_dir)


def test_stream_ingest_chart(landing, awkward_dir):
    job = store_updates.stream_ingest_chart_job
    result = landing.run_with_interruptions(job, "chart_entries", in_order=True)
    model = MemoryStore(awkward_dir, seeded=False)
    model.ingest(load_archive_entries(awkward_dir))
    assert_same_rows(result.collect(), model.details(result.columns))


def test_stream_track_stats(landing):
    landing.seed_store()
    job = store_updates.stream_track_stats_job
    result = landing.run_with_interruptions(job, "stats_responses", in_order=True)
    landing.check(result, "stats_from_first_hits")


def test_stream_track_metadata(landing):
    landing.seed_store()
    job = store_updates.stream_track_metadata_job
    result = landing.run_with_interruptions(job, "search_responses", in_order=True)
    landing.check(result, "metadata_from_first_hits")


@pytest.mark.parametrize("large_from_bytes", [tables.MIN_BYTES_TO_PREFILTER, 0])
def test_resume_incrementally(landing, awkward_dir, monkeypatch, large_from_bytes):
    monkeypatch.setattr(tables, "MIN_BYTES_TO_PREFILTER", large_from_bytes)
    landing.seed_store()
    input_tables = ("chart_pages", "stats_responses", "search_responses")
    job = store_updates.resume_incrementally_job
    result = landing.run_with_interruptions(job, *input_tables, in_order=True)
    model = MemoryStore(awkward_dir, avoid_stats_ids=True)
    model.ingest(load_page_entries(awkward_dir))
    model.enrich_stats(first_hit=True)
    model.enrich_metadata(first_hit=True)
    assert_same_rows(result.collect(), model.details(result.columns))


def test_lookup_hit_is_retained_for_late_arriving_song(landing):
    job = store_updates.resume_incrementally_job
    assert landing.run(job, single_batch=True).isEmpty()
    landing.land("stats_responses", [make_stats_response(1, "Ann", "One", 77)])
    landing.land(
        "search_responses", [make_search_response(1, "One", "Ann", make_search_body())]
    )
    assert landing.run(job).isEmpty()
    landing.land("stats_responses", [make_stats_response(2, "Ann", "One", 88)])
    landing.land("chart_pages", [page(1, (4, "One", "Ann With Bo"))])
    assert collect_sorted(landing.run(job)) == [
        (1, 4, "One", "Ann", "t1", 50, 1000, 1, 1999, "a1", 10, 77)
    ]


def test_stream_artist_frequency(landing):
    job = live_charts.stream_artist_frequency_job
    landing.check(
        landing.run_with_interruptions(job, "chart_entries"), "artists_by_charted_songs"
    )


def test_counts_are_recomputed_when_checkpoint_is_lost(landing):
    landing.land_table("chart_entries", in_order=False)
    landing.run(live_charts.stream_artist_frequency_job, files_per_batch=2)
    Path(landing.target, "_progress").rename(Path(landing.target, "_lost"))
    result = landing.run(live_charts.stream_artist_frequency_job, files_per_batch=1)
    landing.check(result, "artists_by_charted_songs")


def test_stream_artist_playcounts(landing):
    job = live_charts.stream_artist_playcounts_job
    landing.check(
        landing.run_with_interruptions(job, "stats_responses"), "current_artist_plays"
    )


def test_bigint_overflow_in_total_does_not_fail_stream(landing):
    landing.land(
        "stats_responses",
        [make_stats_response(n, "Ann", str(n), 2**62) for n in range(3)],
    )
    assert collect_sorted(landing.run(live_charts.stream_artist_playcounts_job)) == [
        ("Ann", 3, 30, None)
    ]


def test_stream_lookup_health(landing):
    input_tables = ("stats_responses", "search_responses")
    result = landing.run_with_interruptions(
        monitoring.stream_lookup_health_job, *input_tables
    )
    landing.check(result, "daily_lookup_outcomes")


def test_late_responses_can_clear_outage_flag(landing):
    responses = [make_stats_response(n, "Ann", "One", 1) for n in range(7)]
    landing.land(
        "stats_responses", [timeout[:4] for timeout in responses[:3]] + responses[3:6]
    )
    assert landing.run(monitoring.stream_lookup_health_job).first().outage
    landing.land("stats_responses", responses[5:])
    daily_health = landing.run(monitoring.stream_lookup_health_job).first()
    assert (daily_health.responses, daily_health.failed, daily_health.outage) == (
        7,
        3,
        False,
    )


def test_stream_enrichment_delay(landing):
    input_tables = ("chart_entries", "stats_responses")
    result = landing.run_with_interruptions(
        monitoring.stream_enrichment_delay_job, *input_tables
    )
    landing.check(result, "wait_for_first_hit")
