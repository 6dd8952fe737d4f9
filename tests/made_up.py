"""Synthetic pages, API responses and tables for tests.

``make_edge_case_tables`` samples from small pools of deliberately corrupted values, so that ties,
duplicates, key collisions and dangling references are common.
"""

from __future__ import annotations

import html
import json
import random
from datetime import date, datetime, timedelta

# Daylight saving time starts the next day in the test time zone.
BASE_DATE = date(2024, 3, 9)
BASE_TIMESTAMP = datetime(2024, 3, 9, 12)

NAMES = [
    "Ann Lee",
    "ANN LEE",
    "Ann Leee",
    "Ann Lée",
    "Bo Kim",
    "Cy",
    'Di "Doc" Roe',
    "𝕏avier",
    "ｘavier",
    "& out Ed",
    "Fay artist:Gus",
    "Gus",
    "",
]
CREDITS = [
    *NAMES,
    None,
    " ",
    "Ann LeeFeaturingBo Kim",
    "Bo Kim, Cy & Cy / Hal",
    "Hal With Ivy",
    "Jo feat. Kit",
    "Without Ed",
    "Cy: Ann, Bo",
    "Ann\u00a0Lee",
]
TITLES = [
    "One",
    "one",
    " One",
    'Two, "Too"',
    "Line\nbreak",
    "Cr\rlf\r\n",
    "NULL",
    "a\\",
    "007",
]


def make_entry_html(rank, title, credit):
    return (
        '<div class="o-chart-results-list-row-container">'
        f"<span>{rank}</span><div><h3>{html.escape(title or '')}</h3>"
        f'<span class="c-label">{html.escape(credit or "")}</span></div></div>'
    )


def page(page_id, *entries, status=200):
    markup = "".join(make_entry_html(*entry) for entry in entries)
    return (
        page_id,
        "pop",
        BASE_DATE,
        BASE_TIMESTAMP,
        status,
        f"<html><body>{markup}</body></html>",
    )


def make_archive_rows(page_id, *entries, chart="pop", days=0, hours=0):
    """Build the rows of one archived page, with chart date and fetch time offset from ``BASE_DATE``."""
    page_fields = (
        chart,
        BASE_DATE + timedelta(days),
        BASE_TIMESTAMP + timedelta(days, hours=hours),
    )
    return [(page_id, pos, *page_fields, *entry) for pos, entry in enumerate(entries)]


def make_stats_body(listeners, playcount):
    return json.dumps({"track": {"listeners": listeners, "playcount": playcount}})


def make_stats_response(response_id, artist, title, playcount=None, hours=0):
    """Build a stats response with ten listeners, or a not-found response if ``playcount`` is None."""
    body = '{"error":6}' if playcount is None else make_stats_body("10", str(playcount))
    return (
        response_id,
        artist,
        title,
        BASE_TIMESTAMP + timedelta(hours=hours),
        200,
        body,
    )


def make_search_body(
    track="t1", album="a1", album_name="Album", released="1999-12", **overrides
):
    item = {
        "id": track,
        "name": "One",
        "popularity": 50,
        "duration_ms": 1000,
        "explicit": True,
        "album": {"id": album, "name": album_name, "release_date": released},
    }
    return json.dumps({"tracks": {"items": [item | overrides]}})


def make_search_response(response_id, title, artist, body='{"tracks":{"items":[]}}'):
    return response_id, f"track:{title} artist:{artist}", BASE_TIMESTAMP, 200, body


def make_edge_case_tables(seed=0):
    """Generate edge-case rows for all eight tables, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_timestamp():
        return BASE_TIMESTAMP + timedelta(
            hours=12 * rng.randrange(-2, 40), microseconds=choice([0, 0, 500])
        )

    def random_status():
        return choice([200] * 12 + [304, 400, None])

    def maybe_corrupt(body):
        return choice([body] * 16 + [None, "", "[]", "{}", body[:-1], body + "x"])

    def random_entry():
        rank = choice([1, 2, 2, 3, 10, 11, 100, 101, 0, None])
        return (
            rank,
            choice([*TITLES[:4], *TITLES, "", None]),
            choice([*CREDITS, *["Ann Lee"] * 12]),
        )

    def add_duplicates_and_shuffle(rows):
        rows = rows + rng.sample(rows, len(rows) // 8)
        return rng.sample(rows, len(rows))

    def random_metadata():
        pools = (
            [None, None, None, "t1", *(f"s{n}" for n in rng.sample(range(40), 4))],
            [None, 0, 50, 50, 100],
            [None, 0, 180_000, 200_000, 9_000_000],
            [None, 1, 2, 3, 4, 70],
            [None, 0, 1],
            [None, 0, 1959, 1960, 2024],
        )
        return choice([[None] * 6, *[[choice(pool) for pool in pools]] * 4])

    def random_stored_counts():
        return choice([0, 1, 9, 999, 1000]), choice([-1, 9, 12, 2**40])

    def random_raw_count():
        return choice(
            ["7", 7, " +12 ", "0", -3, 2**33, "40", 900, "1,204", "3.5", 2**63, None]
        )

    def random_search_body():
        return make_search_body(
            choice(["t1", "t2", "t3", "t4", None]),
            choice(["a1", "A1", "a5", "a6", "a7", "a8", None]),
            choice(["Hits", "Other", None]),
            choice(["1994-10-28", "0000", "87", "", "n.d.", None]),
            name=choice([*TITLES, "One (Live)", None]),
            popularity=choice([10, 10, 10, 11, "11", None]),
            explicit=choice([True, False, None, "true"]),
            artists=choice([None, [{"name": choice(CREDITS)}, {"name": "ann lee"}]]),
        )

    artist_ids = [-4, *range(2, 2 * len(NAMES), 2)]
    song_keys = rng.sample(
        [(title, n) for title in TITLES for n in [*artist_ids[1:], 90]], 60
    )
    entries = [
        row
        for page_id in range(-3, 60)
        for row in make_archive_rows(
            page_id,
            *(random_entry() for _ in range(rng.randrange(16))),
            chart=choice(["pop", "pop", "rock"]),
            days=choice([-70, 0, 7, 10, 21, 28, 35, 42, 63, 70, 77]),
            hours=choice([0, 0, 5]),
        )
    ]
    return {
        "artists": list(zip(artist_ids, NAMES[1:] + NAMES[:1])),
        "albums": [
            (1, "a1", "Hits"),
            (2, "a2", "Hits"),
            (3, "a3", None),
            (4, "a4", ""),
            (9, "a9"),
        ],
        "songs": [
            (3 * n, choice([1, 10, 11, 40, 100, 101]), *key, *random_metadata())
            for n, key in enumerate(song_keys)
        ],
        "lastfm_track_stats": [
            (n, choice([2, 2, 4, *artist_ids, 95]), *random_stored_counts())
            for n in [*rng.sample(range(0, 180, 3), 40), 1, 180]
        ],
        "chart_entries": add_duplicates_and_shuffle(entries),
        "chart_pages": [
            page(
                n,
                *(random_entry() for _ in range(rng.randrange(25))),
                status=random_status(),
            )
            for n in rng.sample(range(100), 14)
        ],
        "stats_responses": add_duplicates_and_shuffle(
            [
                (
                    n,
                    choice([*NAMES, "Hal", None]),
                    choice([*TITLES, None]),
                    random_timestamp(),
                    random_status(),
                    body,
                )
                for n in range(700)
                for body in [
                    maybe_corrupt(
                        make_stats_body(random_raw_count(), random_raw_count())
                    )
                ]
            ]
        ),
        "search_responses": add_duplicates_and_shuffle(
            [
                (
                    n,
                    choice([query] * 9 + [None]),
                    random_timestamp(),
                    random_status(),
                    maybe_corrupt(random_search_body()),
                )
                for n in range(400)
                for query in [
                    f"track:{choice(TITLES)} artist:{choice([*NAMES, 'Hal'])}"
                ]
            ]
        ),
    }
