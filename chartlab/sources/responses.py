"""Parse raw responses from the listening-statistics and track-search APIs.

Each response is classified as one of ``OUTCOMES``; malformed bodies never raise an error. Parsing
runs in the JVM before any shuffle, so bodies are never sent over the network. The parsers do not
deduplicate, so they also work on streaming DataFrames.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    coalesce,
    col,
    concat,
    get,
    lit,
    lower,
    struct,
    transform,
    try_parse_json,
    when,
)

from chartlab.functions.barrier import optimizer_barrier
from chartlab.functions.json_values import (
    parse_json_count,
    parse_json_flag,
    parse_json_integer,
    parse_json_string,
)
from chartlab.functions.tracks import release_year
from chartlab.schemas import SEARCH_RESPONSES, STATS_RESPONSES
from chartlab.sources.tables import read_table

OUTCOMES = ("hit", "failed", "malformed", "not_found", "incomplete")

SEARCH_FIELDS = (
    "spotify_track_id",
    "track_name",
    "spotify_album_id",
    "album_name",
    "spotify_track_popularity",
    "spotify_duration_ms",
    "spotify_explicit",
    "spotify_release_year",
)

# JSON fields read from each API. A field with a mismatched type is read as null.
_COUNT_FIELDS_DDL = "listeners: variant, playcount: variant"
_TAG_FIELDS_DDL = "toptags: struct<tag: array<struct<name: variant>>>"
_SEARCH_FIELDS_DDL = """
    tracks: struct<items: array<struct<
        id: string, name: string, popularity: variant, duration_ms: variant, explicit: variant,
        artists: array<struct<name: string>>,
        album: struct<id: string, name: string, release_date: string>>>>"""


def is_hit() -> Column:
    """Return a predicate for parsed responses that contain a usable result."""
    return col("outcome") == "hit"


def parse_stats(responses: DataFrame, with_genres: bool = False) -> DataFrame:
    """Parse ``http_status`` and ``body`` into ``outcome``, ``listeners`` and ``playcount``.

    Both counts are null unless the outcome is a hit. Zero and negative counts are still hits.
    With ``with_genres``, hits also get ``genres``, their distinct lowercase tag names.
    """
    track = col("document.track")
    count_cols = ("listeners", "playcount")
    ddl_parts = [_COUNT_FIELDS_DDL]
    fields = [parse_json_count(track[name]).alias(name) for name in count_cols]
    if with_genres:
        tag_names = transform(
            track["toptags"]["tag"], lambda tag: lower(parse_json_string(tag["name"]))
        )
        ddl_parts.append(_TAG_FIELDS_DDL)
        fields.append(
            array_distinct(F.filter(tag_names, lambda name: name != "")).alias("genres")
        )
    schema_ddl = f"track: struct<{', '.join(ddl_parts)}>"
    return _parse_responses(
        responses, schema_ddl, track.isNotNull(), struct(*fields), count_cols
    )


def parse_search(responses: DataFrame) -> DataFrame:
    """Parse ``http_status`` and ``body`` into ``outcome``, ``SEARCH_FIELDS`` and ``artist_names``.

    Only the first result is used, and it is not validated against the query. It is a hit if it has
    a track id and an album id; any other invalid field becomes null without affecting the rest.
    """
    items = col("document.tracks.items")
    item = get(items, 0)
    fields = struct(
        item["id"].alias("spotify_track_id"),
        item["name"].alias("track_name"),
        item["album"]["id"].alias("spotify_album_id"),
        item["album"]["name"].alias("album_name"),
        parse_json_integer(item["popularity"]).alias("spotify_track_popularity"),
        parse_json_integer(item["duration_ms"]).alias("spotify_duration_ms"),
        parse_json_flag(item["explicit"]).alias("spotify_explicit"),
        release_year(item["album"]["release_date"]).alias("spotify_release_year"),
        item["artists"]["name"].alias("artist_names"),
    )
    required = ("spotify_track_id", "spotify_album_id")
    return _parse_responses(
        responses, _SEARCH_FIELDS_DDL, array_size(items) > 0, fields, required
    )


def parse_stats_hits(responses: DataFrame, with_genres: bool = False) -> DataFrame:
    """Parse statistics responses and keep the hits with a non-null artist and title."""
    keyed_df = responses.dropna(subset=["artist", "title"])
    return parse_stats(keyed_df, with_genres).filter(is_hit()).drop("outcome")


def parse_search_hits(responses: DataFrame) -> DataFrame:
    """Parse search responses and keep only the hits."""
    return parse_search(responses).filter(is_hit()).drop("outcome")


def parse_track_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each statistics response and extract listener and play counts from the hits."""
    parsed_df = parse_stats(read_table(spark, data_dir, STATS_RESPONSES))
    return parsed_df.drop("fetched_at").distinct()


def parse_track_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each search response and extract the first track and its album from the hits."""
    parsed_df = parse_search(read_table(spark, data_dir, SEARCH_RESPONSES))
    return parsed_df.select("response_id", "outcome", *SEARCH_FIELDS).distinct()


def _parse_responses(
    responses: DataFrame,
    schema_ddl: str,
    has_result: Column,
    fields: Column,
    required: tuple[str, str],
) -> DataFrame:
    """Parse and classify responses. ``has_result`` and ``fields`` are based on ``document``."""
    has_first_field, has_second_field = (
        col("fields")[name].isNotNull() for name in required
    )
    outcome = (
        when(~_is_http_success(), "failed")
        .when(col("document").isNull(), "malformed")
        .when(has_first_field & has_second_field, "hit")
        .when(has_result, "incomplete")
        .otherwise("not_found")
    )
    passthrough_cols = [
        name for name in responses.columns if name not in ("http_status", "body")
    ]
    return (
        _with_parsed_json(responses, schema_ddl)
        .withColumn("fields", optimizer_barrier(fields))
        .withColumn("outcome", outcome)
        .withColumn("fields", when(is_hit(), col("fields")))
        .select(*passthrough_cols, "outcome", "fields.*")
    )


def _is_http_success() -> Column:
    return coalesce(col("http_status") < 400, lit(False))


def _with_parsed_json(responses: DataFrame, schema_ddl: str) -> DataFrame:
    """Add ``document``: the body parsed with ``schema_ddl``, or null unless it is one JSON object.

    Spark's JSON parsers stop after the first value and ignore trailing content. To detect it, the
    body is wrapped in an array whose second element must be a sentinel. The sentinel is generated
    randomly on each call, so no response body can spoof it.
    """
    sentinel = secrets.token_hex(8)
    wrapped_body = concat(
        lit("["), col("body"), lit(f',{{"end_of_body":"{sentinel}"}}]')
    )
    elements = try_parse_json(wrapped_body).try_cast(
        f"array<struct<{schema_ddl}, end_of_body: string>>"
    )
    is_single_value = get("elements", 1)["end_of_body"] == sentinel
    return responses.withColumn(
        "elements", optimizer_barrier(when(_is_http_success(), elements))
    ).withColumn("document", when(is_single_value, get("elements", 0)))
