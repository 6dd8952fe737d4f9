"""Test that fits and correlations are undefined for a constant column.

Merging partial moments across tasks yields a floating-point error instead of exactly zero variance,
so each test distributes its rows unevenly across many partitions.
"""

import pytest

from chartlab.analytics import correlations, trend
from chartlab.models import segments
from tests.helpers import simulate_cluster, collect_sorted


@pytest.fixture(autouse=True)
def spread_out(spark):
    with simulate_cluster(spark):
        yield


@pytest.fixture(params=[3, 7, 13])
def songs(spark, request):
    return spark.range(1, 78, numPartitions=7).selectExpr(
        "id AS song_id",
        "1L AS artist_id",
        "id AS rank",
        f"{request.param}L + id div 100 AS spotify_track_popularity",
        "spotify_track_popularity AS spotify_duration_ms",
    )


def make_track_stats(songs, listeners_col, playcount_col):
    selected_df = songs.select("song_id", "artist_id", listeners_col, playcount_col)
    return selected_df.toDF("song_id", "artist_id", "listeners", "playcount")


def test_constant_listeners_return_null_fit(songs):
    stats = make_track_stats(songs, "spotify_duration_ms", "rank")
    assert collect_sorted(trend.fit_loglog(stats)) == [(None, None, 77)]
    assert collect_sorted(trend.fit_robust_loglog(stats)) == [(None, None, None, 77)]


def test_constant_playcount_returns_zero_slope(spark, songs):
    artists = spark.createDataFrame([(1, "Ann")], "artist_id bigint, name string")
    stats = make_track_stats(songs, "rank", "spotify_duration_ms")
    fit = trend.fit_loglog_by_artist(artists, stats).first()
    assert (fit.slope, fit.r_squared) == (0, None)


def test_constant_metrics_have_undefined_correlations(songs):
    result = correlations.compute_metric_correlations(
        songs, make_track_stats(songs, "rank", "spotify_duration_ms")
    )
    non_null_df = result.dropna(how="all", subset=["pearson", "spearman"])
    assert collect_sorted(non_null_df.select("measure_a", "measure_b")) == [
        ("rank", "listeners")
    ]


def test_constant_features_are_scaled_to_zero(songs):
    stats = make_track_stats(songs, "spotify_duration_ms", "rank")
    features = segments.build_standardized_features(songs, stats).select(
        "reach", "popularity", "length"
    )
    assert set(collect_sorted(features)) == {(0, 0, 0)}
