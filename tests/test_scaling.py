"""Tests that memory usage, broadcasts and shuffles stay bounded. All test data is synthetic."""

import io
import shutil
from contextlib import redirect_stdout

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, md5, xxhash64
from chartlab.audits.captures import audit_page_extraction_job
from chartlab.operators import joins
from chartlab.operators.identifiers import lookup_surrogate_key
from chartlab.plans.archive import archive_chart_pages_job
from chartlab.plans.ingest import ingest_chart_job
from chartlab.plans.track_metadata import look_up_metadata, songs_without_track
from chartlab.plans.track_stats import look_up_stats, songs_without_stats
from chartlab.schemas import CHART_ENTRIES, SEARCH_RESPONSES, STATS_RESPONSES
from chartlab.sources import markup
from chartlab.sources.pages import extract_chart_entries_job
from chartlab.sources.store import Store
from chartlab.sources.tables import Table, read_table
from chartlab.streaming.live_charts import LIVE_WEEKLY_CHART, upsert_chart_weeks
from chartlab.streaming.store_updates import resume_incrementally_job
from tests.helpers import settings, collect_sorted, write_tables
from tests.made_up import make_archive_rows, make_entry_html, page


def test_large_page_batch_is_parsed_in_chunks():
    pages = [make_entry_html(n, "x" * 100_000, "Ann") for n in range(50)]
    batch = pa.record_batch({"page_id": list(range(50)), "html": pages})
    output_batches = list(markup.scan_batches([batch[:0], batch]))
    assert max(map(len, output_batches)) <= 11
    rows = pa.Table.from_batches(output_batches).to_pylist()
    ranks = [(row["page_id"], row["entries"][0]["rank_text"]) for row in rows]
    assert ranks == [(n, str(n)) for n in range(50)]


@pytest.fixture
def bulky_dir(spark, tmp_path, monkeypatch):
    """Write 20 MB of padded pages and patch the scanner to fail on Arrow batches over 6 MB."""
    original_scan = markup.scan_batches

    def scan_with_size_limit(batches):
        for batch in batches:
            if batch.nbytes > 6_000_000:
                raise MemoryError(f"A batch of {batch.nbytes} bytes")
            yield from original_scan([batch])

    monkeypatch.setattr(markup, "scan_batches", scan_with_size_limit)
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    _, *page_metadata, html = page(0, (1, "One", "Ann"))
    padded_pages = [
        (n, *page_metadata, f"{html}<!--{'x' * 200_000}-->") for n in range(100)
    ]
    return write_tables(tmp_path / "bulky", chart_pages=padded_pages)


def test_ingest_limits_arrow_batch_size(spark, bulky_dir):
    assert collect_sorted(ingest_chart_job(spark, bulky_dir)) == [
        (1, 1, "One", 1, "Ann", True)
    ]


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


@pytest.fixture(scope="module")
def sizeable_store(spark, tmp_path_factory):
    """Create a store with tables of a few megabytes each, which Spark would broadcast by default."""
    store = Store(spark, str(tmp_path_factory.mktemp("sizeable")))
    expr_by_type = {"bigint": xxhash64("id"), "string": md5(col("id").cast("string"))}
    for table in (store.artists, store.songs, store.albums, store.track_stats):
        columns = [
            expr_by_type[f.dataType.simpleString()].alias(f.name)
            for f in table.spec.schema
        ]
        table.replace(spark.range(50_000, numPartitions=2).select(*columns))
    return store


@pytest.mark.parametrize("queue", [songs_without_stats, songs_without_track])
def test_pending_songs_query_does_not_broadcast_store_tables(sizeable_store, queue):
    assert "Broadcast" not in get_query_plan(queue(sizeable_store))


def test_surrogate_key_lookup_for_small_batch_does_not_broadcast_table(
    spark, sizeable_store
):
    artist = sizeable_store.artists.read().first()
    batch = spark.createDataFrame([(artist.name,)], "name string")
    batch_with_ids = lookup_surrogate_key(batch, sizeable_store.artists, "name", "left")
    assert collect_sorted(batch_with_ids) == [(artist.name, artist.artist_id)]
    assert "Broadcast" not in get_query_plan(batch_with_ids)


@pytest.mark.parametrize(
    ("look_up", "spec"),
    [(look_up_stats, STATS_RESPONSES), (look_up_metadata, SEARCH_RESPONSES)],
)
def test_parsed_responses_are_not_broadcast(spark, empty_dir, look_up, spec):
    songs = spark.createDataFrame([("One", "Ann", "q")], ["title", "artist", "query"])
    assert "Broadcast" not in get_query_plan(
        look_up(songs, read_table(spark, empty_dir, spec))
    )


@pytest.fixture
def few_rows_broadcast(spark, monkeypatch):
    """Lower the broadcast thresholds so that a few rows fit, but 40 weekly rows do not."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 300)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        yield


def make_forty_weeks_of_entries():
    page_entries = (1, "One", "Ann"), (2, "Two", "Bo"), (3, "One", "Ann & Cy")
    return [
        row
        for n in range(40)
        for row in make_archive_rows(n, *page_entries, days=7 * n)
    ]


def test_live_chart_is_read_without_shuffle(spark, tmp_path, few_rows_broadcast):
    chart = Table(spark, str(tmp_path), LIVE_WEEKLY_CHART)
    first_batch = make_forty_weeks_of_entries()[:4] + make_archive_rows(
        99, (1, "Withdrawn", "Di"), days=14, hours=-1
    )
    for index, rows in enumerate([first_batch, make_forty_weeks_of_entries()[4:]]):
        input_dir = write_tables(tmp_path / str(index), chart_entries=rows)
        upsert_chart_weeks(chart, read_table(spark, input_dir, CHART_ENTRIES))
    result = chart.read().select("page_id", "title", "rank")
    assert "Exchange hashpartitioning" not in get_query_plan(result)
    assert collect_sorted(result) == [
        (n, *entry) for n in range(40) for entry in [("One", 1), ("Two", 2)]
    ]


def test_song_details_does_not_broadcast_store_tables(sizeable_store):
    details = sizeable_store.song_details()
    assert "Broadcast" not in get_query_plan(details)
    assert details.dropna().count() == 50_000


def test_stream_limits_arrow_batch_size(spark, bulky_dir, tmp_path):
    pages_dir = tmp_path / "landing" / "chart_pages"
    pages_dir.mkdir(parents=True)
    shutil.copy(f"{bulky_dir}/chart_pages.parquet", pages_dir)
    songs = resume_incrementally_job(
        spark, str(pages_dir.parent), str(tmp_path / "store")
    )
    assert collect_sorted(songs.select("song_id", "rank", "title", "artist")) == [
        (1, 1, "One", "Ann")
    ]


def test_audit_limits_arrow_batch_size(spark, bulky_dir):
    audit = audit_page_extraction_job(spark, bulky_dir).select(
        "page_id", "status", "kept"
    )
    assert collect_sorted(audit) == [(n, "ok", 1) for n in range(100)]


def test_extraction_limits_arrow_batch_size(spark, bulky_dir):
    entries = extract_chart_entries_job(spark, bulky_dir)
    assert collect_sorted(entries) == [(n, 0, 1, "One", "Ann") for n in range(100)]


@pytest.fixture
def large_arrow_batches(spark, bulky_dir):
    """Simulate a session tuned for narrow rows, whose Arrow limit fits all padded pages in one batch."""
    with settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "256m"}):
        yield


def test_ingest_overrides_larger_session_batch_limit(
    spark, bulky_dir, large_arrow_batches
):
    assert collect_sorted(ingest_chart_job(spark, bulky_dir)) == [
        (1, 1, "One", 1, "Ann", True)
    ]


def test_resumed_stream_overrides_larger_session_batch_limit(
    spark, bulky_dir, large_arrow_batches, tmp_path
):
    pages_dir = tmp_path / "landing" / "chart_pages"
    pages_dir.mkdir(parents=True)
    first_dir = write_tables(
        tmp_path / "first", chart_pages=[page(-1, (2, "Two", "Bo"))]
    )
    for index, input_dir in enumerate([first_dir, bulky_dir]):
        shutil.copy(f"{input_dir}/chart_pages.parquet", pages_dir / f"{index}.parquet")
        songs = resume_incrementally_job(
            spark, str(pages_dir.parent), str(tmp_path / "store")
        )
    result = songs.select("song_id", "rank", "title", "artist")
    assert collect_sorted(result) == [(1, 2, "Two", "Bo"), (2, 1, "One", "Ann")]


def test_audit_overrides_larger_session_batch_limit(
    spark, bulky_dir, large_arrow_batches
):
    audit = audit_page_extraction_job(spark, bulky_dir).select(
        "page_id", "status", "kept"
    )
    assert collect_sorted(audit) == [(n, "ok", 1) for n in range(100)]


def test_extraction_overrides_larger_session_batch_limit(
    spark, bulky_dir, large_arrow_batches
):
    entries = extract_chart_entries_job(spark, bulky_dir)
    assert collect_sorted(entries) == [(n, 0, 1, "One", "Ann") for n in range(100)]


def test_extraction_preserves_smaller_session_batch_limit(spark, empty_dir):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    with settings(spark, {config_key: "512k"}):
        assert collect_sorted(extract_chart_entries_job(spark, empty_dir)) == []
        assert spark.conf.get(config_key) == "512k"
