"""Naive reference implementations of page extraction and the store, for jobs SQL cannot express."""

from __future__ import annotations

import json
import re
from html.parser import HTMLParser
from xml.etree.ElementTree import Element, SubElement

from chartlab.functions.credits import SEPARATORS, STATUS_BADGES
from chartlab.schemas import METADATA_COLUMNS, STORE_TABLES, TRACK_ATTRIBUTES
from chartlab.sources.markup import ENTRY_CLASS, LABEL_CLASS, VOID_ELEMENTS
from tests.helpers import load_rows


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.path = [Element("page")]

    def handle_starttag(self, tag, attrs):
        node = SubElement(self.path[-1], tag, {"class": dict(attrs).get("class") or ""})
        if tag not in VOID_ELEMENTS:
            self.path.append(node)

    def handle_endtag(self, tag):
        self.handle_comment("")
        depths = [depth for depth, node in enumerate(self.path) if node.tag == tag]
        self.path = self.path[: max(depths, default=None)]

    def handle_comment(self, data):
        SubElement(self.path[-1], "break")

    def handle_data(self, data):
        parent = self.path[-1]
        if len(parent):
            parent[-1].tail = (parent[-1].tail or "") + data
        elif parent.tag not in ("script", "style"):
            parent.text = (parent.text or "") + data


def extract_entry_texts(html):
    """Return each entry's rank text, title, labels near the title and all labels, using a full DOM."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    root = builder.path[0]
    parents = {child: node for node in root.iter() for child in node}

    def get_text(node):
        return (
            None
            if node is None
            else "".join(fragment.strip() for fragment in node.itertext())
        )

    def find_by_class(node, tag, css_class):
        return [
            element
            for element in node.findall(f".//{tag}")
            if css_class in element.get("class").split()
        ]

    def get_labels(node):
        return (
            []
            if node is None
            else [get_text(span) for span in find_by_class(node, "span", LABEL_CLASS)]
        )

    return [
        (
            get_text(entry.find(".//span")),
            get_text(heading),
            get_labels(parents.get(heading)),
            get_labels(entry),
        )
        for entry in find_by_class(root, "div", ENTRY_CLASS)
        for heading in [entry.find(".//h3")]
    ]


def parse_page_entries(data_dir):
    """Yield ``(page_id, pos, rank, title, credit, used_fallback)`` for successfully fetched pages."""

    def filter_credits(labels):
        candidates = [
            text for text in labels if not re.fullmatch("[0-9]+|.?", text, re.DOTALL)
        ]
        return [text for text in candidates if text.upper() not in STATUS_BADGES]

    for page in sorted(
        load_rows(data_dir, "chart_pages"), key=lambda row: row["page_id"]
    ):
        if _is_http_success(page):
            for pos, (rank, title, nearby_labels, all_labels) in enumerate(
                extract_entry_texts(page["html"] or "")
            ):
                credit = next(iter(filter_credits(nearby_labels + all_labels)), None)
                used_fallback = not filter_credits(nearby_labels)
                yield page["page_id"], pos, _parse_integer(
                    rank, "[0-9]+"
                ), title, credit, used_fallback


def load_page_entries(data_dir):
    return [entry[:5] for entry in parse_page_entries(data_dir) if all(entry[2:5])]


def load_archive_entries(data_dir):
    columns = ("page_id", "pos", "rank", "title", "raw_artist")
    rows = {
        tuple(map(row.get, columns)) for row in load_rows(data_dir, "chart_entries")
    }
    return sorted(row for row in rows if all(row[2:]) and row[2] > 0)


def main_artist(credit):
    """Extract the main artist by tokenizing the credit in a single left-to-right pass."""
    earlier_lines, newline, last_line = credit.strip().rpartition("\n")
    parts = re.split(
        "|".join(map(re.escape, SEPARATORS)),
        earlier_lines + newline + last_line.partition(":")[0],
    )
    tokens = re.findall("[a-z][A-Z][a-z]+|.", " & ".join(parts), re.DOTALL)
    words = "".join(f"{t[0]} {t[1:]}" if t[1:4] == "And" else t for t in tokens).split()
    return " ".join(words).partition(" & ")[0]


class MemoryStore:
    """In-memory store that holds the four tables as id-to-row dictionaries, updated row by row.

    The ingest and enrich methods return ``(title, artist, stored)`` for each item they process.
    """

    def __init__(self, folder, seeded=True, avoid_stats_ids=False):
        self.folder = folder
        self.artists, self.songs, self.albums, self.stats = (
            {row[spec.key[0]]: row for row in load_rows(folder, spec.name) if seeded}
            for spec in STORE_TABLES
        )
        self.id_holders = [self.artists, self.songs, self.albums] + [
            self.stats
        ] * avoid_stats_ids

    def ingest(self, entries, limit=None):
        existing_keys = {key for key, _ in self._named_songs()}
        candidates = [
            ((title, main_artist(credit)), rank)
            for _, _, rank, title, credit in entries
        ]
        processed = []
        for key, rank in [item for item in candidates if item[0] not in existing_keys][
            :limit
        ]:
            processed.append((*key, key not in existing_keys))
            if key not in existing_keys:
                existing_keys.add(key)
                artist_id = self._find_or_add(
                    self.artists, "artist_id", "name", {"name": key[1]}
                )
                song = {"rank": rank, "title": key[0], "artist_id": artist_id}
                self._add(self.songs, "song_id", song | dict.fromkeys(METADATA_COLUMNS))
        return processed

    def enrich_stats(self, limit=None, first_hit=False):
        responses = self._answers(
            "stats_responses", ("title", "artist"), _parse_counts, first_hit
        )
        pending = [
            item for item in self._named_songs() if item[1]["song_id"] not in self.stats
        ]
        for key, song in pending[:limit]:
            if responses.get(key):
                ids = {"song_id": song["song_id"], "artist_id": song["artist_id"]}
                self.stats[song["song_id"]] = ids | responses[key]
        return [(*key, bool(responses.get(key))) for key, _ in pending[:limit]]

    def enrich_metadata(self, limit=None, first_hit=False):
        responses = self._answers(
            "search_responses", ("query",), _parse_track, first_hit
        )
        pending = [
            item for item in self._named_songs() if item[1]["spotify_track_id"] is None
        ]
        processed = []
        for key, song in pending[:limit]:
            hit = responses.get(("track:{} artist:{}".format(*key),))
            processed.append((*key, bool(hit)))
            if hit:
                album_id = self._find_or_add(
                    self.albums, "album_id", "spotify_album_id", hit
                )
                song.update(
                    {name: hit[name] for name in TRACK_ATTRIBUTES}, album_id=album_id
                )
            elif not first_hit:
                song.update(dict.fromkeys(METADATA_COLUMNS))
        return processed

    def details(self, columns):
        """Return the given columns for every song, joined with its artist, album and statistics."""
        rows = (
            self.albums.get(song["album_id"], {})
            | self.stats.get(song["song_id"], {})
            | {"artist": self.artists.get(song["artist_id"], {}).get("name")}
            | song
            for song in self.songs.values()
        )
        return [tuple(map(row.get, columns)) for row in rows]

    def tables(self):
        """Return each table's rows as tuples, keyed by table name."""
        tables = self.artists, self.songs, self.albums, self.stats
        return {
            spec.name: [tuple(map(row.get, spec.columns)) for row in table.values()]
            for spec, table in zip(STORE_TABLES, tables)
        }

    def _named_songs(self):
        return [
            ((song["title"], self.artists[song["artist_id"]]["name"]), song)
            for _, song in sorted(self.songs.items())
            if song["artist_id"] in self.artists
        ]

    def _add(self, table, id_column, row):
        used_ids = (
            existing.get(id_column)
            for id_table in self.id_holders
            for existing in id_table.values()
        )
        new_id = max((value for value in used_ids if value is not None), default=0) + 1
        table[new_id] = {id_column: new_id, **row}
        return new_id

    def _find_or_add(self, table, id_column, key_column, row):
        matching_ids = [
            row_id
            for row_id, existing in table.items()
            if existing[key_column] == row[key_column]
        ]
        return matching_ids[0] if matching_ids else self._add(table, id_column, row)

    def _answers(self, table_name, key_columns, parse_body, first_hit):
        responses = {}
        for row in sorted(
            load_rows(self.folder, table_name), key=lambda row: row["response_id"]
        ):
            key = tuple(map(row.get, key_columns))
            if not (first_hit and responses.get(key)):
                try:
                    responses[key] = _is_http_success(row) and parse_body(
                        json.loads(row["body"])
                    )
                except (ValueError, TypeError, LookupError):
                    responses[key] = None
        return responses


def _is_http_success(row):
    return row["http_status"] is not None and row["http_status"] < 400


def _parse_integer(text, pattern):
    matches = text is not None and re.fullmatch(pattern, text)
    return int(text) if matches and -(2**63) <= int(text) < 2**63 else None


def _parse_counts(document):
    counts = {
        name: _parse_integer(str(document["track"][name]), " *[+-]?[0-9]+ *")
        for name in ("listeners", "playcount")
    }
    return None if None in counts.values() else counts


def _parse_track(document):
    item = document["tracks"]["items"][0]
    if item["id"] is None or item["album"]["id"] is None:
        return None
    return {
        "spotify_track_id": item["id"],
        "spotify_album_id": item["album"]["id"],
        "album_name": item["album"].get("name"),
        "spotify_track_popularity": _parse_integer(
            repr(item.get("popularity")), "-?[0-9]+"
        ),
        "spotify_duration_ms": _parse_integer(
            repr(item.get("duration_ms")), "-?[0-9]+"
        ),
        "spotify_explicit": int(item.get("explicit") is True),
        "spotify_release_year": _parse_integer(
            (item["album"].get("release_date") or "")[:4], "[0-9]+"
        ),
    }
