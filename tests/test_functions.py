"""Tests for column expressions, using synthetic and deliberately malformed text."""

import random

import pytest
from pyspark.sql.functions import col

from chartlab.functions import credits, measures, text, tracks
from tests import brute_force


@pytest.fixture
def check(spark):
    def apply_and_compare(function, expected, data_type="string"):
        input_df = spark.createDataFrame(
            [(value,) for value in expected], f"value {data_type}"
        )
        results = [row[0] for row in input_df.select(function(col("value"))).collect()]
        assert dict(zip(expected, results)) == expected

    return apply_and_compare


def test_main_artist_parses_known_credit_lines(check):
    expected = {
        None: None,
        "": "",
        "   ": "",
        "  Solo   Act ": "Solo Act",
        "Ann\u00a0Lee": "Ann Lee",
        "Ann Featuring Bo": "Ann",
        "AnnFeaturingBo": "Ann",
        "Ann feat. Bo": "Ann",
        "Ann With Bo": "Ann",
        "Ann, Bo & Cy": "Ann",
        "CREW/Q: Ann, Bo & Cy": "CREW",
        ": Ann": "",
        "Crew: Ann\nBo": "Crew: Ann Bo",
        "Crew: Ann\n ": "Crew",
        "Al Withering": "Al",
        "Within Reach": "& in Reach",
        "Mean Feat": "Mean &",
        "Ann FEAT. Bo": "Ann FEAT. Bo",
        "Ann x Bo": "Ann x Bo",
        "AnnAnd Bo": "Ann And Bo",
        "Jo McKay": "Jo McKay",
        "Jo McKayAnd Bo": "Jo McKayAnd Bo",
    }
    check(credits.main_artist, expected)


def test_main_artist_matches_brute_force_on_random_credit_lines(check):
    rng = random.Random(1)
    tokens = [*credits.SEPARATORS, "And", "Andy", "Mc", "ab", *"Cé.: \n\r\t\u2003\x85"]
    lines = {"".join(rng.choices(tokens, k=rng.randrange(9))) for _ in range(5000)}
    check(credits.main_artist, {line: brute_force.main_artist(line) for line in lines})


def test_credited_artists_are_distinct_and_in_billing_order(check):
    expected = {
        "Cy feat. Ann, Bo & Ann": ["Cy", "Ann", "Bo"],
        "Without Ed": ["out Ed"],
        "Ann,,/ann": ["Ann", "ann"],
        "Ann x Bo And Cy": ["Ann x Bo And Cy"],
        " & ": [],
    }
    check(credits.credited_artists, expected)


def test_first_credit_label_skips_numbers_badges_and_single_letters(check):
    expected = {
        ("12", "New", "re-\nentry", "𝕏", "", "Ann", "Bo"): "Ann",
        ("١٢",): "١٢",
        ("311", "V"): None,
        (): None,
    }
    check(credits.first_credit_label, expected, "array<string>")


def test_parse_digits(check):
    invalid_cases = dict.fromkeys(["-1", "+1", "1\n", " 1", "١", "", "9" * 19])
    check(text.parse_digits, {"007": 7, str(2**63 - 1): 2**63 - 1, **invalid_cases})


def test_parse_count(check):
    invalid_cases = dict.fromkeys(["1,204", "3.5", "2e4", "1_0", "", "- 1", str(2**63)])
    check(text.parse_count, {" +12 ": 12, "-3": -3, "0": 0, **invalid_cases})


def test_plain_number_round_trips(check):
    expected = {
        3.0: "3.0",
        1e7: "10000000.0",
        12345678.123456789: "12345678.12345679",
        None: None,
    }
    check(text.plain_number, expected | {1e-5: "1.0E-5", 1e30: "1.0E30"}, "double")


def test_title_and_accent_normalization(check):
    check(text.fold_title, {" Café\u00a0\tNOIR ": "café noir"})
    check(text.strip_accents, {"pløbe lée le\u0301e й": "plobe lee lee й"})


def test_release_year_and_decade(check):
    expected_years = {
        "1994-10-28": 1994,
        "1994": 1994,
        "0000": 0,
        "87": 87,
        "19xx": None,
        "": None,
    }
    check(tracks.release_year, expected_years)
    check(tracks.decade, {1959: 1950, 1960: 1960, 0: 0, -1: -10, None: None}, "bigint")


def test_search_key_can_map_to_multiple_songs(check):
    expected = {
        "track:One artist:Ann": [("One", "Ann")],
        "track: artist:": [("", "")],
        "track:A artist:B artist:C": [("A", "B artist:C"), ("A artist:B", "C")],
        "track:One": [],
        "One artist:Ann": None,
    }
    check(tracks.songs_of_search_key, expected)


def test_explicit_labels(check):
    check(
        tracks.explicit_label,
        {0: "Non-Explicit", 1: "Explicit", None: "Unknown"},
        "bigint",
    )
    check(
        lambda flag: tracks.explicit_label(flag, legacy=True),
        {None: "Explicit"},
        "bigint",
    )


def test_clamp_preserves_null(check):
    expected = {-1.0: 0.0, 0.5: 0.5, 7.0: 1.0, None: None}
    check(lambda value: measures.clamp(value, 0.0, 1.0), expected, "double")
