"""Match quality audit for the top search result, which enrichment accepts without validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, exists, lit, lower, when

from chartlab.functions.credits import main_artist
from chartlab.operators.picking import last_per_key
from chartlab.plans.lookups import with_search_key
from chartlab.schemas import ARTISTS, SEARCH_RESPONSES, SONGS
from chartlab.sources.responses import is_hit, parse_search
from chartlab.sources.tables import read_tables


def score_search_matches(
    songs: DataFrame, artists: DataFrame, responses: DataFrame
) -> DataFrame:
    """Score the title and artist match for each song whose latest response is a hit."""
    parsed = parse_search(responses).select(
        "query", "response_id", "outcome", "track_name", "artist_names"
    )
    latest_hits = last_per_key(parsed, ["query"], ["response_id"]).filter(is_hit())
    result_title = lower("track_name")
    query_title = lower("title")
    title_match = (
        when(col("track_name") == col("title"), "exact")
        .when(result_title == query_title, "case")
        .when(result_title.startswith(query_title), "prefix")
        .otherwise("different")
    )
    artist_match = exists(
        "artist_names", lambda name: lower(main_artist(name)) == lower("artist")
    )
    return (
        with_search_key(songs, artists)
        .join(latest_hits, "query")
        .select(
            "song_id",
            "response_id",
            "track_name",
            title_match.alias("title_match"),
            coalesce(artist_match, lit(False)).alias("artist_match"),
        )
    )


def audit_search_matches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each song's search hit against the queried title and artist."""
    return score_search_matches(
        *read_tables(spark, data_dir, SONGS, ARTISTS, SEARCH_RESPONSES)
    )
