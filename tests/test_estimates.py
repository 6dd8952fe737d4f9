"""Test that the approximate jobs stay within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import numpy as np
import pytest

from chartlab.analytics import collaborations, estimates, trend
from chartlab.audits import playcounts
from chartlab.schemas import SONGS, TRACK_STATS
from chartlab.sources.tables import read_table
from chartlab.statements import expand_includes, load_statement
from tests.helpers import run_sql, collect_sorted


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = sorted(run_sql(load_statement("exact_distinct_charted"), data_dir)[1])
    estimated = collect_sorted(estimates.approx_distinct_charted_job(spark, data_dir))
    assert [row[0] for row in estimated] == [row[0] for row in exact]
    assert [row[1:] for row in estimated] == [
        pytest.approx(r[1:], rel=0.05, abs=2) for r in exact
    ]


def test_quantiles_are_observed_values_within_rank_error_bound(spark, empty_dir):
    stats = spark.range(200_000).selectExpr(
        "id % 7 - 3 AS listeners", f"{2**62} + id * id % 999983 AS playcount"
    )
    quantiles = estimates.estimate_metric_quantiles(
        read_table(spark, empty_dir, SONGS), stats
    ).collect()
    assert len(quantiles) == 2 * len(estimates.PERCENTILES)
    values = {
        name: sorted(column) for name, column in stats.toArrow().to_pydict().items()
    }
    for metric, percentile, value, n in quantiles:
        lower_rank = bisect_left(values[metric], value)
        upper_rank = bisect_right(values[metric], value)
        assert n == 200_000 and lower_rank < upper_rank
        assert lower_rank / n - 0.001 <= percentile / 100 <= upper_rank / n + 0.001


def test_scatter_sample_is_stratified_uniform_and_deterministic(spark, data_root):
    stats = read_table(spark, str(data_root / "sf0.1"), TRACK_STATS)
    sample = collect_sorted(trend.sample_scatter_points(stats))
    assert collect_sorted(trend.sample_scatter_points(stats.repartition(5))) == sample

    strata = defaultdict(list)
    for song_id, _, listeners, playcount in stats.collect():
        if listeners > 0 and playcount > 0:
            strata[len(str(listeners))].append((song_id, listeners, playcount))
    assert max(map(len, strata.values())) > 500 > min(map(len, strata.values()))
    for stratum, points in strata.items():
        sampled_rows = [row for row in sample if row[3] == stratum]
        assert len(sampled_rows) == min(500, len(points))
        assert len({row[:3] for row in sampled_rows} & set(points)) == len(sampled_rows)
        assert sum(row[4] for row in sampled_rows) == pytest.approx(len(points))
        for column in (0, 2):
            population, sampled_values = (
                sorted(row[column] for row in rows) for rows in (points, sampled_rows)
            )
            for value in population:
                population_cdf = bisect_right(population, value) / len(population)
                assert (
                    abs(
                        bisect_right(sampled_values, value) / len(sampled_values)
                        - population_cdf
                    )
                    <= 0.12
                )


def test_influence_is_within_one_percent_of_exact_solution(spark, data_dir):
    names, strengths, scores = zip(
        *collect_sorted(collaborations.artist_influence_job(spark, data_dir))
    )
    size = len(names)
    weights = np.zeros((size, size))
    for artist_a, artist_b, song_count, *_ in run_sql(
        load_statement("collaboration_pairs"), data_dir
    )[1]:
        weights[names.index(artist_a), names.index(artist_b)] = song_count
    weights += weights.T
    system = np.eye(size) - 0.85 * weights / weights.sum(0)
    assert list(strengths) == list(weights.sum(0))
    assert scores == pytest.approx(
        np.linalg.solve(system, np.full(size, 0.15 / size)), rel=0.01
    )


def test_robust_fit_minimizes_huber_loss(spark, data_dir):
    x, y = np.array(
        run_sql(expand_includes("SELECT x, y FROM {{scatter_points}}"), data_dir)[1]
    ).T
    slope, intercept, _, n = trend.robust_loglog_fit_job(spark, data_dir).first()
    clipped_residuals = (y - slope * x - intercept).clip(-0.2, 0.2)
    assert n == len(x)
    assert [clipped_residuals.mean(), (clipped_residuals * x).mean()] == pytest.approx(
        [0, 0], abs=1e-7
    )


def test_detects_inflated_playcounts_even_among_largest_tracks(spark):
    # Synthetic counts: about five plays per listener, inflated 100x for ten tracks.
    inflated_ids = range(280, 300, 2)
    rows = [
        (n, 1, 10 + n**2, (10 + n**2) * (4 + n % 3) * (100 if n in inflated_ids else 1))
        for n in range(300)
    ]
    stats = spark.createDataFrame(
        [*rows, (300, 1, 0, 10**9), (301, 1, 5, -1)], TRACK_STATS.schema
    )
    outliers = playcounts.find_inflated_playcounts(stats).orderBy("song_id").collect()
    assert [row.song_id for row in outliers] == list(inflated_ids)
    assert all(70 < row.ratio < 130 for row in outliers)


@pytest.mark.parametrize(
    "job",
    [
        estimates.approx_distinct_charted_job,
        estimates.approx_metric_quantiles_job,
        collaborations.artist_influence_job,
        trend.scatter_sample_job,
        playcounts.audit_inflated_playcounts_job,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
