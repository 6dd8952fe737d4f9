"""Edge-case tests (ties, nulls and gaps) on small synthetic tables with hand-computed results."""

import json
from datetime import timedelta

import pytest

from chartlab.catalog import find_jobs
from tests.helpers import assert_same_rows, collect_sorted, write_tables
from tests.made_up import (
    BASE_DATE,
    BASE_TIMESTAMP,
    make_archive_rows,
    make_search_body,
    make_search_response,
    make_stats_response,
)

JOBS = find_jobs()


@pytest.fixture
def run(spark, tmp_path):
    return lambda job_name, **tables: JOBS[job_name](
        spark, write_tables(tmp_path, **tables)
    )


def chart(name, first_page_id, titles_by_week):
    """Build chart entries with one page per week, using each character as a song title."""
    return [
        row
        for week, titles in titles_by_week.items()
        for row in make_archive_rows(
            first_page_id + week,
            *((1, title, "Ann") for title in titles),
            chart=name,
            days=7 * week,
        )
    ]


def test_adjacent_truncated_weeks_and_shorter_recaptures_are_refetched(run):
    entry_counts = {0: 100, 1: 100, 2: 10, 3: 10, 4: 100, 6: 100, 7: 100}
    entries = chart(
        "pop", 0, {week: "S" * count for week, count in entry_counts.items()}
    )
    entries += chart("pop", 10, {4: "S" * 80, 6: "S" * 99})
    entries += chart(
        "grown", 20, {week: "S" * (20 if week < 10 else 40) for week in range(20)}
    )
    assert collect_sorted(run("weeks_to_refetch", chart_entries=entries)) == [
        ("pop", BASE_DATE + timedelta(weeks=week), reason)
        for week, reason in [
            (2, "cut_off"),
            (3, "cut_off"),
            (4, "cut_off"),
            (5, "missing"),
        ]
    ]


def test_avg_rank_breaks_ties_at_cutoff_by_code_point(run):
    names = ["", *"ABCDEFGHIJKL", "Z", "a", "É"]
    songs = [(n, 5, "One", n) for n in range(16)] + [
        (20, 2, "Two", 15),
        (21, 1, "Orphan", 99),
    ]
    result = run("artist_avg_rank", artists=list(enumerate(names)), songs=songs)
    assert collect_sorted(result) == [
        (1, "É", 3.5),
        *((n + 2, names[n], 5.0) for n in range(14)),
    ]


def test_frequencies_are_ranked_in_numeric_and_text_order(run):
    artist_ids = [0] * 12 + [1] * 9 + [2] * 9
    songs = [(n, 100, str(n), artist_id) for n, artist_id in enumerate(artist_ids)] + [
        (99, 101, "Low", 1)
    ]
    result = run("artist_frequency_series", artists=list(enumerate("ABC")), songs=songs)
    assert collect_sorted(result) == [("A", 12, 3, 1), ("B", 9, 2, 3), ("C", 9, 1, 2)]


def test_play_share_is_relative_to_top_ten_of_each_sort_order(run):
    names = "ABCDEFGHIJK"
    stats = [(n, n, 1, 119 if n == 0 else 9) for n in range(11)]
    result = run(
        "artist_play_share", artists=list(enumerate(names)), lastfm_track_stats=stats
    )
    numeric_rows = [("numeric", n + 1, names[-n], 9, 4.5) for n in range(1, 10)]
    text_rows = [("text", n, names[-n], 9, 10.0) for n in range(1, 11)]
    assert_same_rows(
        result.collect(), [("numeric", 1, "A", 119, 59.5), *numeric_rows, *text_rows]
    )


def test_play_share_is_null_when_total_is_zero(run):
    result = run(
        "artist_play_share", artists=[(1, "A")], lastfm_track_stats=[(1, 1, 0, 0)]
    )
    assert collect_sorted(result) == [
        ("numeric", 1, "A", 0, None),
        ("text", 1, "A", 0, None),
    ]


def test_upsert_albums_keeps_first_name_and_skips_dangling_ids(run):
    hits = {5: ("old", "Renamed"), 9: ("b", "Late"), 3: ("b", None), 7: ("B", "Late")}
    responses = [
        make_search_response(n, "One", "Ann", make_search_body("t", *album))
        for n, album in hits.items()
    ]
    result = run(
        "upsert_albums",
        albums=[(1, "old", None)],
        songs=[(1, 1, "One", 1, "t", 1, 1, 40)],
        search_responses=responses * 2,
    )
    inserted_rows = [(41, "b", None, True), (42, "B", "Late", True)]
    assert collect_sorted(result) == [(1, "old", None, False), *inserted_rows]


def test_lookup_is_stuck_only_after_three_distinct_misses_and_no_hit(run):
    titles = ["Stuck", "Repeated", "Once found", "Never asked"]
    lookups = [(0, None)] * 3 + [(1, None), (2, 5), (2, None), (2, None)]
    responses = [
        make_stats_response(n, "Ann", titles[t], plays)
        for n, (t, plays) in enumerate(lookups)
    ]
    responses += [responses[3]] * 2 + [
        make_stats_response(8, name, titles[3]) for name in ("ann", None)
    ]
    result = run(
        "lookup_responses",
        artists=[(1, "Ann")],
        songs=[(n, 1, title, 1, "t") for n, title in enumerate(titles)],
        stats_responses=responses,
    )
    assert collect_sorted(result) == [
        ("stats", 0, 3, 0, 2, "not_found", True),
        ("stats", 1, 1, 0, 3, "not_found", False),
        ("stats", 2, 3, 1, 6, "not_found", False),
        ("stats", 3, 0, 0, None, "no_response", False),
    ]


def test_revisions_are_ordered_by_fetch_time_then_page_id_and_skip_empty_pages(run):
    entries = make_archive_rows(9, (1, "A", "Ann"), (2, "B", "Ann"), (3, "A", "Ann"))
    entries += make_archive_rows(5, (None, "A", "Ann"), hours=1)
    entries += make_archive_rows(2, (1, "B", "Ann With Bo"), (2, "C", "Ann"), hours=2)
    entries += make_archive_rows(3, (1, "B", "Ann"), (2, "C", "Ann"), hours=2)
    result = run("chart_revisions", chart_entries=entries).drop(
        "artist", "chart", "chart_date"
    )
    assert collect_sorted(result) == [
        (2, "A", 9, "removed", 1, None),
        (2, "B", 9, "moved", 2, 1),
        (2, "C", 9, "added", None, 2),
    ]


def test_popularity_periods_are_ordered_by_fetch_time(run):
    timestamps = [BASE_TIMESTAMP + timedelta(hours=n) for n in range(5)]
    observations = [(4, 50), (0, 50), (1, 99), (1, 50), (2, None), (3, 60)]
    responses = [
        (n, f"query {n}", timestamps[hour], 200, make_search_body(popularity=value))
        for n, (hour, value) in enumerate(observations)
    ]
    assert collect_sorted(
        run("popularity_history", search_responses=responses * 2)
    ) == [
        ("t1", timestamps[0], timestamps[3], 50, 2),
        ("t1", timestamps[3], timestamps[4], 60, 1),
        ("t1", timestamps[4], None, 50, 1),
    ]


def test_genres_use_latest_hit_and_only_string_tag_names(run):
    def make_response(response_id, artist, title, plays, tags):
        track = {"listeners": 1, "playcount": plays, "toptags": {"tag": tags}}
        return (
            response_id,
            artist,
            title,
            BASE_TIMESTAMP,
            200,
            json.dumps({"track": track}),
        )

    edge_case_tags = [{"name": name} for name in ("POP", "pop", "", 7, None, "É")] + [
        "rock",
        None,
    ]
    responses = [
        make_response(1, "Ann", "One", 999, [{"name": "jazz"}]),
        make_response(2, "Ann", "One", 30, edge_case_tags),
        make_response(3, "Bo", "One", 10, [{"name": "pop"}]),
        make_response(4, "Bo", "Two", 5, {"name": "pop"}),
        make_response(5, "Cy", "One", 0, [{"name": "folk"}]),
    ]
    assert collect_sorted(run("artist_genres", stats_responses=responses * 2)) == [
        ("Ann", "pop", 1, 30, 75.0, True),
        ("Ann", "é", 1, 30, 100.0, False),
        ("Bo", "pop", 1, 10, 25.0, True),
        ("Cy", "folk", 1, 0, None, True),
    ]


def test_act_playcounts_are_summed_across_name_variants(run):
    plays_by_artist = {1: 50, 2: 30, 3: 30, 5: -1, 9: 99}
    result = run(
        "act_playcounts",
        artists=[(1, "Bo Kim"), (2, "Ann Lee"), (3, "ANN LEE"), (4, "Cy"), (5, "Di")],
        lastfm_track_stats=[
            (artist_id, artist_id, 1, count)
            for artist_id, count in plays_by_artist.items()
        ],
    )
    assert collect_sorted(result) == [
        (1, "Bo Kim", 1, 50, 50, 1, 2),
        (2, "Ann Lee", 2, 30, 60, 2, 1),
        (3, "ANN LEE", 2, 30, 60, 2, 1),
        (4, "Cy", 4, None, None, None, None),
        (5, "Di", 5, -1, -1, 4, 3),
    ]
