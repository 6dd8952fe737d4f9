"""Tests for versioned tables, published results and CSV files."""

import csv
import random
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from chartlab.plans.maintenance import compact_store_job, evolve_song_schema
from chartlab.schemas import ALBUMS, ARTISTS, METADATA_COLUMNS, SONGS, STORE_TABLES
from chartlab.sources import tables, versions
from chartlab.sources.csv_files import read_csv, write_csv_folder
from chartlab.sources.store import Store, open_store
from chartlab.sources.tables import Table, publish, read_published, read_table
from tests.helpers import collect_sorted, write_tables


@pytest.fixture
def artists(spark):
    return lambda *rows: spark.createDataFrame(list(rows), ARTISTS.schema).coalesce(1)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a store"), ARTISTS)


def test_appends_and_upserts_apply_to_latest_snapshot(table, artists, monkeypatch):
    monkeypatch.setattr(versions, "_OPENED_AT_ONCE", 2)
    assert collect_sorted(table.read()) == []
    table.replace(artists((9, "Gone")))
    table.replace(artists((1, "Ann")))
    snapshot_df = table.read()
    assert table.append(artists((2, "Bo"), (3, "Cy"))) == 2
    table.upsert(artists((2, "Bob"), (4, "Di")))
    table.upsert(artists((2, "Bobby")))
    assert collect_sorted(table.read()) == [
        (1, "Ann"),
        (2, "Bobby"),
        (3, "Cy"),
        (4, "Di"),
    ]
    assert collect_sorted(snapshot_df) == [(1, "Ann")]


def test_upsert_replaces_all_rows_for_non_unique_key(spark, tmp_path, artists):
    table = Table(spark, str(tmp_path), replace(ARTISTS, unique_key=False))
    table.upsert(artists((1, "a"), (1, "b"), (2, "c")))
    table.upsert(artists((1, "d"), (1, "e")))
    assert collect_sorted(table.read()) == [(1, "d"), (1, "e"), (2, "c")]


def test_failed_or_empty_write_commits_no_version(table, artists):
    table.replace(artists((1, "Ann")))
    versions_before = table.versions()
    with pytest.raises(PySparkException):
        table.replace(
            artists((2, "Bo")).withColumn("name", raise_error("stop").cast("string"))
        )
    assert table.append(artists()) == 0
    assert table.versions() == versions_before
    table.append(artists((3, "Cy")))
    assert collect_sorted(table.read()) == [(1, "Ann"), (3, "Cy")]


def test_table_is_compacted_at_max_versions(table, artists, monkeypatch):
    monkeypatch.setattr(tables, "MAX_VERSIONS", 2)
    table.append(artists((1, "Ann")))
    table.append(artists((2, "Bo")))
    previous_version = table.latest_version()
    table.append(artists((3, "Cy")))
    assert [version.kind for version in table.versions()] == ["snapshot", "append"]
    flagged_rows = collect_sorted(table.read_marking_new(previous_version))
    assert flagged_rows == [(1, "Ann", False), (2, "Bo", False), (3, "Cy", True)]


def test_compaction_preserves_rows_and_old_version_files(spark, tmp_path, artists):
    table = Table(spark, str(tmp_path), ARTISTS)
    table.replace(artists((1, "Ann")))
    table.upsert(artists((1, "Anne")))
    old_paths = [version.path for version in table.versions()]
    assert collect_sorted(compact_store_job(spark, str(tmp_path))) == [
        ("artists", p) for p in old_paths
    ]
    assert len(table.versions()) == 1 and collect_sorted(table.read()) == [(1, "Anne")]
    assert all(Path(path.removeprefix("file:")).exists() for path in old_paths)


def test_open_store_creates_only_missing_tables(spark, tmp_path, artists):
    seed_dir = write_tables(
        tmp_path / "seed", artists=[(1, "Seed")], albums=[(1, "a1", "Hits")]
    )
    store_dir = str(tmp_path / "store")
    Table(spark, store_dir, ARTISTS).replace(artists((7, "Kept")))
    store = open_store(spark, store_dir, seed_dir=seed_dir)
    assert collect_sorted(read_table(spark, store_dir, ARTISTS)) == [(7, "Kept")]
    assert collect_sorted(read_table(spark, store_dir, ALBUMS)) == [(1, "a1", "Hits")]
    for spec in STORE_TABLES:
        assert store.table(spec).stored_columns() == list(spec.columns)


def test_legacy_song_schema_is_migrated_once_by_column_name(spark, tmp_path):
    legacy_columns = ["title", "spotify_explicit", "song_id", "rank", "artist_id"]
    legacy_spec = replace(
        SONGS, columns={name: SONGS.columns[name] for name in legacy_columns}
    )
    legacy_df = spark.createDataFrame([("One", 1, 5, 2, 3)], legacy_spec.schema)
    Table(spark, str(tmp_path), legacy_spec).replace(legacy_df)
    store = Store(spark, str(tmp_path))
    assert evolve_song_schema(store) == [
        name for name in METADATA_COLUMNS if name not in legacy_columns
    ]
    assert evolve_song_schema(store) == []
    assert collect_sorted(store.songs.read()) == [
        (5, 2, "One", 3, None, None, None, None, 1, None)
    ]
    assert store.albums.stored_columns() == list(ALBUMS.columns)


def test_publish_overwrites_previous_result(spark, tmp_path, artists):
    publish(artists((1, "Ann"), (2, None)), str(tmp_path), "result", ["name"])
    assert collect_sorted(
        publish(artists((3, None)), str(tmp_path), "result", ["name"])
    ) == [(3, None)]
    assert collect_sorted(read_published(spark, str(tmp_path), "result")) == [(3, None)]


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    # Generate random text from characters that have special meaning in CSV dialects.
    rng = random.Random(2)
    tokens = [*'",\\\n\r \t#\x00\ufeff\u2028', "\r\n", "NULL", "é", "😀"]

    def make_random_field():
        return "".join(rng.choices(tokens, k=rng.randrange(5)))

    rows = sorted(
        (str(row_id), make_random_field(), make_random_field())
        for row_id in range(3000)
    )
    columns = ["id", "title", "artist"]
    path = write_csv_folder(spark.createDataFrame(rows, columns), str(tmp_path))
    assert collect_sorted(read_csv(spark, path, columns)) == rows

    records = []
    for csv_path in tmp_path.rglob("*.csv"):
        with csv_path.open(newline="", encoding="utf-8") as csv_file:
            header, *data_rows = csv.reader(csv_file)
        assert header == columns
        records += map(tuple, data_rows)
    assert sorted(records) == rows
