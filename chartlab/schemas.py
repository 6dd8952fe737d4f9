"""Schemas for the raw input tables and the store tables.

Column names match the existing data, which is why some include the name of the source
service.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
INT = IntegerType()
TEXT = StringType()
TIMESTAMP = TimestampNTZType()


@dataclass(frozen=True)
class TableSpec:
    """Table definition: name, ordered columns and upsert key.

    ``unique_key`` is false when a key identifies a set of rows that is replaced as a unit.
    ``shared`` lists the non-key columns that are constant within such a row set.
    """

    name: str
    columns: dict[str, DataType]
    key: tuple[str, ...] = ()
    unique_key: bool = True
    shared: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, dtype) for name, dtype in self.columns.items()]
        )


CHART_PAGES = TableSpec(
    "chart_pages",
    {
        "page_id": BIGINT,
        "chart": TEXT,
        "chart_date": DATE,
        "fetched_at": TIMESTAMP,
        "http_status": INT,
        "html": TEXT,
    },
)

CHART_ENTRIES = TableSpec(
    "chart_entries",
    {
        "page_id": BIGINT,
        "pos": INT,
        "chart": TEXT,
        "chart_date": DATE,
        "fetched_at": TIMESTAMP,
        "rank": BIGINT,
        "title": TEXT,
        "raw_artist": TEXT,
    },
)

STATS_RESPONSES = TableSpec(
    "stats_responses",
    {
        "response_id": BIGINT,
        "artist": TEXT,
        "title": TEXT,
        "fetched_at": TIMESTAMP,
        "http_status": INT,
        "body": TEXT,
    },
)

SEARCH_RESPONSES = TableSpec(
    "search_responses",
    {
        "response_id": BIGINT,
        "query": TEXT,
        "fetched_at": TIMESTAMP,
        "http_status": INT,
        "body": TEXT,
    },
)

# Song columns populated by the track search. A null track id means enrichment is pending.
METADATA_COLUMNS = {
    "spotify_track_id": TEXT,
    "spotify_track_popularity": BIGINT,
    "spotify_duration_ms": BIGINT,
    "album_id": BIGINT,
    "spotify_explicit": BIGINT,
    "spotify_release_year": BIGINT,
}

# Metadata taken directly from a search hit; ``album_id`` is a surrogate key assigned by the store.
TRACK_ATTRIBUTES = {
    name: dtype for name, dtype in METADATA_COLUMNS.items() if name != "album_id"
}

ARTISTS = TableSpec("artists", {"artist_id": BIGINT, "name": TEXT}, key=("artist_id",))

SONGS = TableSpec(
    "songs",
    {
        "song_id": BIGINT,
        "rank": BIGINT,
        "title": TEXT,
        "artist_id": BIGINT,
        **METADATA_COLUMNS,
    },
    key=("song_id",),
)

ALBUMS = TableSpec(
    "albums",
    {"album_id": BIGINT, "spotify_album_id": TEXT, "album_name": TEXT},
    key=("album_id",),
)

TRACK_STATS = TableSpec(
    "lastfm_track_stats",
    {"song_id": BIGINT, "artist_id": BIGINT, "listeners": BIGINT, "playcount": BIGINT},
    key=("song_id",),
)

RAW_TABLES = (CHART_PAGES, CHART_ENTRIES, STATS_RESPONSES, SEARCH_RESPONSES)
STORE_TABLES = (ARTISTS, SONGS, ALBUMS, TRACK_STATS)
