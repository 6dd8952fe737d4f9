"""Tests for the output files of the reporting and export jobs, and for the CLI that runs them."""

import logging

import pytest

from chartlab import cli
from chartlab.audits.integrity import (
    RULES,
    audit_store_integrity_job,
    count_violations_by_rule,
)
from chartlab.catalog import find_jobs
from chartlab.plans.exports import song_catalog_job
from chartlab.plans.figures import build_figure_data_job
from chartlab.plans.reports import publish_reports_job
from chartlab.sources.tables import read_published
from tests.helpers import collect_sorted, write_tables


@pytest.fixture(scope="module")
def store_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("store"),
        artists=[(1, 'Di "Doc" Roe'), (2, "")],
        albums=[(1, "a1", "Hits, Vol. 2"), (2, "a2", None)],
        songs=[
            (1, 100, "One", 1, "t1", 40, 1000, 1, 0, 1959),
            (2, 102, "Two", 1, "t2", 60, 2001, 1, 1, 1960),
            (3, 3, "Three", 2, "t3", 80, None, 2, None, None),
        ],
        lastfm_track_stats=[(1, 1, 10, 120_000_000), (3, 2, 5, 9)],
    )


def read_report_files(report_dir):
    visible_paths = (
        path for path in report_dir.iterdir() if not path.name.startswith(".")
    )
    return {path.name: path.read_bytes().decode() for path in visible_paths}


def test_publish_reports_writes_five_csv_files_and_overwrites_on_rerun(
    spark, store_dir, empty_dir, tmp_path
):
    publish_reports_job(spark, store_dir, str(tmp_path))
    assert read_report_files(tmp_path) == {
        "summary_stats.csv": "metric,value\naverage_track_duration_ms,1500.5\n"
        "average_playcount,60000004.5\naverage listeners,7.5\n",
        "artist_playcounts.csv": 'artist,total_playcount\n"Di ""Doc"" Roe",120000000\n,9\n',
        "avg_artist_ranks.csv": 'artist,avg_rank\n,3.0\n"Di ""Doc"" Roe",101.0\n',
        "artist_frequency.csv": 'artist,frequency\n"Di ""Doc"" Roe",1\n,1\n',
        "album_frequency.csv": 'album,frequency\n"Hits, Vol. 2",1\n,1\n',
    }
    assert publish_reports_job(spark, empty_dir, str(tmp_path)).count() == 3
    files = read_report_files(tmp_path)
    assert len(files) == 5 and files["album_frequency.csv"] == "album,frequency\n"
    assert files["summary_stats.csv"].endswith("average listeners,\n")


def test_legacy_figures_sort_lexicographically_and_treat_null_flags_as_explicit(
    spark, store_dir, tmp_path
):
    build_figure_data_job(spark, store_dir, output_dir=str(tmp_path), legacy=True)
    shares = read_published(spark, str(tmp_path), "play_share").select("item", "x")
    assert collect_sorted(shares) == [("", 1.0), ('Di "Doc" Roe', 2.0)]
    bars = read_published(spark, str(tmp_path), "explicit").select("item", "y")
    assert collect_sorted(bars) == [
        ("Explicit", 60.0),
        ("Explicit", 80.0),
        ("Non-Explicit", 40.0),
    ]


def test_song_catalog_is_partitioned_by_decade(spark, store_dir, tmp_path):
    song_catalog_job(spark, store_dir, str(tmp_path))
    partitions = {
        path.name.removeprefix("decade=") for path in tmp_path.rglob("decade=*")
    }
    assert partitions == {"1950", "1960", "__HIVE_DEFAULT_PARTITION__"}


def test_valid_store_reports_zero_violations_for_every_rule(spark, store_dir):
    assert count_violations_by_rule(
        audit_store_integrity_job(spark, store_dir)
    ) == dict.fromkeys(RULES, 0)


def test_cli_runs_job(spark, store_dir, tmp_path, capsys):
    cli.main(
        ["songs_by_decade", "--data-dir", store_dir, "--result-dir", str(tmp_path)]
    )
    assert collect_sorted(read_published(spark, str(tmp_path), "songs_by_decade")) == [
        (1950, 1),
        (1960, 1),
    ]
    cli.main(["artist_playcounts", "--data-dir", store_dir])
    assert "120000000" in capsys.readouterr().out


def test_cli_provides_help_for_every_job(capsys):
    parser = cli.build_parser()
    for name in find_jobs():
        assert name in parser.format_help()
        with pytest.raises(SystemExit):
            parser.parse_args([name, "--help"])
        assert "--result-dir" in capsys.readouterr().out
