"""Test that the models beat their baselines on held-out rows, without data leakage."""

from collections import Counter, defaultdict
from difflib import SequenceMatcher

import numpy as np
import pytest
from pyspark.ml.regression import GeneralizedLinearRegressionModel
from pyspark.sql.functions import col, when

from chartlab.models import (
    act_plays,
    audience,
    identities,
    related_artists,
    segments,
)
from chartlab.schemas import (
    ARTISTS,
    CHART_ENTRIES,
    SEARCH_RESPONSES,
    SONGS,
    TRACK_STATS,
)
from chartlab.sources.tables import read_published, read_table, read_tables
from chartlab.sources.versions import list_current_versions
from chartlab.statements import expand_includes
from tests.helpers import assert_same_rows, run_sql, collect_sorted, write_tables
from tests.made_up import make_archive_rows, make_search_body, make_search_response

SONGS_WITH_STATS_SQL = "FROM songs JOIN {{scatter_points}} USING (song_id)"


def query(sql, data_dir):
    return run_sql(expand_includes(sql), data_dir)[1]


def mean_absolute_error(predicted, actual):
    return np.abs(np.subtract(predicted, actual)).mean()


@pytest.fixture(scope="module")
def runs(small_dir):
    """Return the ranks by date for each (chart, title, artist), and the dates for each chart."""
    ranks, dates = defaultdict(dict), defaultdict(set)
    for chart, chart_date, title, artist, rank, _ in query(
        "FROM {{weekly_chart}}", small_dir
    ):
        ranks[chart, title, artist][chart_date] = rank
        dates[chart].add(chart_date)
    return ranks, dates


def test_playcount_model_beats_linear_baseline(spark, small_dir, tmp_path):
    rows = collect_sorted(
        audience.predict_playcount_job(spark, small_dir, str(tmp_path))
    )
    ids, x, y = np.array(
        query(f"SELECT song_id, x, y {SONGS_WITH_STATS_SQL} ORDER BY 1", small_dir)
    ).T
    held_out = ids % 5 == 0
    predicted = np.array([row[3] for row in rows])
    assert_same_rows([row[:3] for row in rows], zip(ids.astype(int), held_out, y))
    baseline = np.poly1d(np.polyfit(x[~held_out], y[~held_out], 1))(x)
    actual = y[held_out]
    assert mean_absolute_error(
        predicted[held_out], actual
    ) <= 0.9 * mean_absolute_error(baseline[held_out], actual)
    (model_version,) = list_current_versions(spark, str(tmp_path / "playcount"))
    assert GeneralizedLinearRegressionModel.load(model_version.path).numFeatures > 1


def test_imputed_popularity_beats_mean_baseline(spark, small_dir):
    sql = f"SELECT song_id, spotify_track_popularity {SONGS_WITH_STATS_SQL}"
    popularity = dict(query(sql, small_dir))
    train_labels = {
        song_id: value
        for song_id, value in popularity.items()
        if value is not None and song_id % 5
    }
    rows = collect_sorted(audience.impute_popularity_job(spark, small_dir))
    assert [row[:3] for row in rows] == [
        (song_id, "missing" if value is None else "held_out", value)
        for song_id, value in sorted(popularity.items())
        if song_id not in train_labels
    ]
    assert all(0 <= row[3] <= 100 for row in rows)
    actual, predicted = zip(*(row[2:] for row in rows if row[1] == "held_out"))
    baseline = np.mean(list(train_labels.values()))
    assert mean_absolute_error(predicted, actual) <= 0.7 * mean_absolute_error(
        baseline, actual
    )


def test_held_out_labels_do_not_leak_into_predictions(spark, tiny_dir):
    def perturb_held_out(df, column):
        held_out = col("song_id") % 5 == 0
        return df.withColumn(column, col(column) * when(held_out, 3).otherwise(1))

    def collect_predictions(predict_fn, *dfs):
        return predict_fn(*dfs).select("song_id", "predicted").collect()

    songs, stats = read_tables(spark, tiny_dir, SONGS, TRACK_STATS)
    assert_same_rows(
        collect_predictions(
            audience.predict_playcount, songs, perturb_held_out(stats, "playcount")
        ),
        collect_predictions(audience.predict_playcount, songs, stats),
    )
    perturbed_songs = perturb_held_out(songs, "spotify_track_popularity")
    assert_same_rows(
        collect_predictions(audience.impute_popularity, perturbed_songs, stats),
        collect_predictions(audience.impute_popularity, songs, stats),
    )


def test_segments_are_compact(spark, small_dir, tmp_path):
    sql = f"""
        SELECT song_id, x, y - x, spotify_track_popularity, log10(spotify_duration_ms)
        {SONGS_WITH_STATS_SQL}
        WHERE spotify_track_popularity IS NOT NULL AND spotify_duration_ms > 0 ORDER BY 1"""
    data = np.array(query(sql, small_dir))
    features = (data[:, 1:] - data[:, 1:].mean(0)) / data[:, 1:].std(0)
    rows = collect_sorted(segments.song_segments_job(spark, small_dir, str(tmp_path)))
    ids, segment, distance = map(np.array, zip(*rows))
    centroids = np.array(
        [features[segment == segment_id].mean(0) for segment_id in range(6)]
    )
    distances = np.linalg.norm(features[:, None] - centroids, axis=2)
    assert list(ids) == list(data[:, 0]) and set(segment) == set(range(6))
    assert distance == pytest.approx(distances[np.arange(len(ids)), segment])
    assert (
        np.mean(distances.argmin(1) == segment) >= 0.95 and np.mean(distance**2) <= 1.9
    )
    profiles = [(n, int(sum(segment == n)), *centroids[n]) for n in range(6)]
    assert_same_rows(
        read_published(spark, str(tmp_path), "segment_profiles").collect(), profiles
    )


def test_related_artists_agree_on_held_out_genre(spark, small_dir):
    sql = """SELECT artist, split_part(chart, '-', 2), count(DISTINCT chart)
             FROM {{complete_entries}} GROUP BY ALL ORDER BY 3, 2"""
    primary_genre = {artist: genre for artist, genre, _ in query(sql, small_dir)}
    rows = related_artists.related_artists_job(spark, small_dir).collect()
    assert Counter(row.artist for row in rows) == dict.fromkeys(primary_genre, 10)
    assert all(row.artist != row.related_artist for row in rows)
    agreement = np.mean(
        [primary_genre[row.artist] == primary_genre[row.related_artist] for row in rows]
    )
    chance_agreement = sum(
        (n / len(primary_genre)) ** 2 for n in Counter(primary_genre.values()).values()
    )
    assert agreement >= 3 * chance_agreement


def test_resolves_identities_of_synthetic_acts(spark, tmp_path):
    credits = {
        "Ann Lee": [
            "Ann Lee",
            "ANN LEE FEAT. Bo Kim",
            "Ann LeeAndBo Kim",
            "Ann Lée",
            "Ann Leee",
        ],
        "Bo Kim": ["Bo Kim", "Bo Kim x Newcomer"],
        "Without Ed": ["Without Ed", "Without Ed With Bo Kim"],
        "Hale, The Elder": ["Hale, The Elder"],
        "Bo Kim x Ann Lee": ["Bo Kim x Ann Lee"],
        "Bo Kin": ["Bo Kin"],
    }
    act_by_name = {
        "& out Ed": "Without Ed",
        "Hale": "Hale, The Elder",
        "Bo Kim x Ann Lee": None,
    }
    act_by_name = {name: act or name for name, act in act_by_name.items()} | {
        "ann lee": "Ann Lee"
    }
    entries = [
        (1, f"Song of {act}", line) for act, lines in credits.items() for line in lines
    ]
    data_dir = write_tables(
        tmp_path,
        chart_entries=make_archive_rows(1, *entries),
        artists=list(enumerate(act_by_name)),
        songs=[(n, 1, "One", n) for n in range(len(act_by_name))],
        search_responses=[
            make_search_response(
                n, "One", name, make_search_body(artists=[{"name": act}])
            )
            for n, (name, act) in enumerate(act_by_name.items())
            if act != "Without Ed"
        ],
    )
    resolved = identities.resolve_artist_identities_job(spark, data_dir)
    expected = [
        ("credit_line", line, act) for act, lines in credits.items() for line in lines
    ]
    expected += [("stored_name", *item) for item in act_by_name.items()]
    assert_same_rows(resolved.select("source", "text", "act_name").collect(), expected)


def test_truncated_name_resolves_to_one_act_and_short_names_link_normally(
    spark, tmp_path
):
    credits = {
        "Bill": ["Bill"],
        "Bill Withers": ["Bill Withers", "BILL WITHERS", "Bill Withers With Zed"],
        "Bill Witherspoon": ["Bill Witherspoon"],
        "Hale, The Elder": ["Hale, The Elder", "Hale, The Elder, Bo Kim & Zed"],
        "Hale, The Younger": ["Hale, The Younger"],
        "Bo Kim": ["Bo Kim"],
        "Zed": ["Zed", "Zed & Cy", "Zid", "zedwithnewcomer"],
    }
    entries = [
        (1, f"Song of {act}", line) for act, lines in credits.items() for line in lines
    ]
    guest_credits = ["Zed x Bo Kim", "Zed, Bo Kim", "Zed x Stranger"]
    truncated_acts = [
        ("Bill Withers", 1),
        ("Hale, The Elder", 2),
        ("Hale, The Younger", 2),
    ]
    songs = [
        (n, 1, f"Song of {act}", artist_id)
        for n, (act, artist_id) in enumerate(truncated_acts)
    ]
    data_dir = write_tables(
        tmp_path,
        chart_entries=make_archive_rows(
            1, *entries, *((1, line, line) for line in guest_credits)
        ),
        artists=[(1, "Bill"), (2, "Hale"), (3, "Zed")],
        songs=[*songs, (9, 1, "Zed x Stranger", 3)],
    )
    credits["Zed"] += guest_credits
    expected = [
        ("credit_line", line, act) for act, lines in credits.items() for line in lines
    ]
    expected += [("stored_name", "Bill", "Bill Withers"), ("stored_name", "Zed", "Zed")]
    expected += [("stored_name", "Hale", "Hale, The Younger")]
    resolved = identities.resolve_artist_identities_job(spark, data_dir)
    assert_same_rows(resolved.select("source", "text", "act_name").collect(), expected)


def test_acts_merge_similar_names_sharing_a_recording_with_few_false_positives(
    spark, data_root, tmp_path
):
    data_dir = str(data_root / "sf0.1")
    rows = act_plays.act_playcounts_job(spark, data_dir, str(tmp_path)).collect()
    act_ids = {row.artist_id: row.act_id for row in rows}
    sql = """SELECT artist_id_a, artist_id_b,
                    EXISTS (FROM songs a JOIN songs b USING (title, spotify_track_id)
                            WHERE a.artist_id = artist_id_a AND b.artist_id = artist_id_b)
             FROM {{similar_artist_names}}"""
    pairs = query(sql, data_dir)
    assert (
        np.mean(
            [
                act_ids[a] == act_ids[b]
                for a, b, same_recording in pairs
                if same_recording
            ]
        )
        >= 0.9
    )
    matched_artists = {
        artist for a, b, _ in pairs if act_ids[a] == act_ids[b] for artist in (a, b)
    }
    act_sizes = Counter(act_ids.values())
    assert (
        np.mean(
            [
                artist in matched_artists
                for artist in act_ids
                if act_sizes[act_ids[artist]] > 1
            ]
        )
        >= 0.9
    )
    top_acts = collect_sorted(read_published(spark, str(tmp_path), "leading_acts"))
    assert len(top_acts) == 15 and top_acts[0][-1] == max(
        row.act_playcount or 0 for row in rows
    )


def test_chart_only_identities_agree_with_held_out_search_results(spark, data_root):
    # The search API often echoes a misspelled name. Treat two names as the same act when a query
    # for one returns the other, and as different acts when the returned names are dissimilar.
    data_dir = str(data_root / "sf0.1")
    artists, songs, entries, responses = read_tables(
        spark, data_dir, ARTISTS, SONGS, CHART_ENTRIES, SEARCH_RESPONSES
    )
    resolved = identities.resolve_artist_identities(
        artists, songs, entries, responses.limit(0)
    )
    act_ids = dict(
        resolved.filter("source = 'stored_name'").select("text", "act_id").collect()
    )
    sql = """SELECT DISTINCT artist, artist_names[1]
             FROM {{named_songs}} JOIN {{parsed_searches}} USING (query)
             WHERE track_name = title AND artist <> ''
               AND artist_names[1] IN (SELECT name FROM artists)"""
    name_pairs = query(sql, data_dir)

    same_act = [
        act_ids[queried] == act_ids[returned]
        for queried, returned in name_pairs
        if queried != returned
    ]
    assert same_act and np.mean(same_act) >= 0.8
    returned_names_by_act = defaultdict(set)
    for queried, returned in name_pairs:
        returned_names_by_act[act_ids[queried]].add(returned.lower())
    for names in returned_names_by_act.values():
        assert SequenceMatcher(None, min(names), max(names)).ratio() >= 0.8
