"""Tests for response parsing, using synthetic bodies that are mostly invalid by design."""

from chartlab.sources.responses import parse_search, parse_stats
from tests.made_up import make_search_body, make_stats_body

VALID_BODY = make_stats_body("12", 340)

# Suffixes that spoof the sentinel the parser uses to detect the end of a body.
SPOOFED_END_MARKERS = [
    f',{{"end_of_body":{marker}}}] junk'
    for marker in ("1", "true", '"0123456789abcdef"')
]


def parse(spark, parser, bodies, *columns, status=200):
    rows = [(index, status, body) for index, body in enumerate(bodies)]
    responses = spark.createDataFrame(
        rows, "response_id bigint, http_status int, body string"
    )
    parsed = parser(responses).orderBy("response_id").select(*columns).collect()
    return dict(zip(bodies, map(tuple, parsed)))


def test_stats_outcomes(spark):
    malformed = [
        *[
            None,
            "",
            "null",
            "[]",
            "7",
            f"[{VALID_BODY}]",
            VALID_BODY[:-1],
            VALID_BODY.replace('"', "'"),
        ],
        *[
            VALID_BODY + suffix
            for suffix in ("x", "]", "}", ",", VALID_BODY, f",{VALID_BODY}", ",null]")
        ],
        *[VALID_BODY + suffix for suffix in SPOOFED_END_MARKERS],
        *['{"track":NaN}', '{"track":"a\tb"}', '{"track":01}', '{"track":{},}'],
    ]
    not_found = [
        "{}",
        '{"track":null}',
        '{"track":[]}',
        '{"track":"{}"}',
        VALID_BODY.title(),
    ]
    incomplete = [
        *[
            make_stats_body(invalid, 1)
            for invalid in (None, "", "1,204", 3.0, 2e40, 2**63, True, [1], {})
        ],
        '{"track":{"artist":{"listeners":1,"playcount":1}}}',
    ]
    expected = {
        VALID_BODY: ("hit", 12, 340),
        f"\n {VALID_BODY} \n": ("hit", 12, 340),
        make_stats_body(" +0 ", -(2**63)): ("hit", 0, -(2**63)),
        r'{"a":1,"a":2,"track":{"\u006cisteners":"\u0031","playcount":2}}': (
            "hit",
            1,
            2,
        ),
        **dict.fromkeys(malformed, ("malformed", None, None)),
        **dict.fromkeys(not_found, ("not_found", None, None)),
        **dict.fromkeys(incomplete, ("incomplete", None, None)),
    }
    assert (
        parse(spark, parse_stats, expected, "outcome", "listeners", "playcount")
        == expected
    )


def test_error_status_overrides_valid_body(spark):
    for status in (400, None):
        parsed = parse(
            spark, parse_stats, [VALID_BODY], "outcome", "playcount", status=status
        )
        assert parsed == {VALID_BODY: ("failed", None)}


def test_search_outcomes(spark):
    expected = {
        make_search_body(): ("hit", "t1"),
        make_search_body(track=""): ("hit", ""),
        make_search_body()[:-3] + ',{"id":"t2"}]}}': ("hit", "t1"),
        make_search_body(track=None): ("incomplete", None),
        make_search_body(album=None): ("incomplete", None),
        '{"tracks":{"items":[null]}}': ("incomplete", None),
        '{"tracks":{"items":[{"id":"t1","album":"a1"}]}}': ("incomplete", None),
        '{"tracks":{"items":[]}}': ("not_found", None),
        '{"tracks":{"items":{"id":"t1"}}}': ("not_found", None),
        '{"tracks":[]}': ("not_found", None),
        make_search_body()[:-1]: ("malformed", None),
        **{
            make_search_body() + suffix: ("malformed", None)
            for suffix in SPOOFED_END_MARKERS
        },
    }
    assert (
        parse(spark, parse_search, expected, "outcome", "spotify_track_id") == expected
    )


def test_invalid_search_field_does_not_affect_other_fields(spark):
    expected = {
        make_search_body(): (50, 1000, 1, 1999),
        make_search_body(popularity="61"): (None, 1000, 1, 1999),
        make_search_body(popularity=61.0): (None, 1000, 1, 1999),
        make_search_body(duration_ms=2**63): (50, None, 1, 1999),
        make_search_body(explicit="true"): (50, 1000, 0, 1999),
        make_search_body(explicit=1): (50, 1000, 0, 1999),
        make_search_body(explicit=None): (50, 1000, 0, 1999),
        make_search_body(released="soon", artists="Ann"): (50, 1000, 1, None),
    }
    columns = ["track_popularity", "duration_ms", "explicit", "release_year"]
    assert (
        parse(spark, parse_search, expected, *(f"spotify_{c}" for c in columns))
        == expected
    )
