"""Build queues of songs pending a lookup and summarize their lookup history.

This library makes no remote calls. External fetchers read the queues written here and land the
results in ``stats_responses`` and ``search_responses``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, lit, max_by

from chartlab.functions.tracks import build_search_key
from chartlab.operators.joins import materialize_and_check_broadcast
from chartlab.runtime import run_in_parallel, create_scratch_dir
from chartlab.schemas import (
    ARTISTS,
    SEARCH_RESPONSES,
    SONGS,
    STATS_RESPONSES,
    TRACK_STATS,
)
from chartlab.sources.entries import SONG_KEY
from chartlab.sources.responses import is_hit, parse_search, parse_stats
from chartlab.sources.store import with_artist_name
from chartlab.sources.tables import publish, read_tables

# After this many responses without a hit, further retries are unlikely to succeed.
STUCK_AFTER_ATTEMPTS = 3


def with_search_key(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Return songs that have a matching artist, adding ``artist`` and the search ``query``."""
    songs_with_artist = with_artist_name(songs, artists)
    return songs_with_artist.withColumn(
        "query", build_search_key(col("title"), col("artist"))
    )


def get_songs_missing_stats(
    songs: DataFrame, artists: DataFrame, track_stats: DataFrame
) -> DataFrame:
    """Return songs with no statistics row, adding ``artist``. Earlier misses are retried."""
    return with_artist_name(songs.join(track_stats, "song_id", "left_anti"), artists)


def get_songs_missing_metadata(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Return songs with no track id, adding ``artist`` and ``query``. Earlier misses are retried."""
    return with_search_key(songs.filter(col("spotify_track_id").isNull()), artists)


def build_lookup_queues(
    songs: DataFrame, artists: DataFrame, track_stats: DataFrame
) -> dict[str, DataFrame]:
    """Return the pending songs for each service. Only the search service needs a ``query``."""
    null_query = lit(None).cast("string")
    pending_by_service = {
        "stats": get_songs_missing_stats(songs, artists, track_stats).withColumn(
            "query", null_query
        ),
        "search": get_songs_missing_metadata(songs, artists),
    }
    columns = ["song_id", "artist_id", *SONG_KEY, "query"]
    return {
        service: df.select(lit(service).alias("service"), *columns)
        for service, df in pending_by_service.items()
    }


def get_pending_batch(
    pending_songs: DataFrame,
    responses: DataFrame,
    keys: list[str],
    limit: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the pending songs, or the ``limit`` with the lowest ids, and candidate responses.

    If the batch is small enough to broadcast, unrelated responses are filtered out during the
    scan, before any body is parsed. Otherwise all responses are returned.
    """
    if limit is not None:
        pending_songs = pending_songs.orderBy("song_id").limit(limit)
    songs, can_broadcast = materialize_and_check_broadcast(pending_songs)
    candidate_responses = (
        responses.join(broadcast(songs), keys, "left_semi")
        if can_broadcast
        else responses
    )
    return songs, candidate_responses


def lookup_attempts(
    work_list: DataFrame,
    responses: DataFrame,
    parse: Callable[[DataFrame], DataFrame],
    keys: list[str],
) -> DataFrame:
    """Summarize the response outcomes for each song in ``work_list``, joining on ``keys``."""
    work_list, responses = get_pending_batch(work_list, responses, keys)
    outcomes = parse(responses).select(*keys, "response_id", "outcome").distinct()
    history = outcomes.groupBy(*keys).agg(
        count("*").alias("attempts"),
        count_if(is_hit()).alias("hits"),
        F.max("response_id").alias("last_response_id"),
        max_by("outcome", "response_id").alias("last_outcome"),
    )
    is_stuck = (col("attempts") >= STUCK_AFTER_ATTEMPTS) & (col("hits") == 0)
    return (
        work_list.join(history, keys, "left")
        .select(
            "service", "song_id", "attempts", "hits", "last_response_id", "last_outcome"
        )
        .fillna({"attempts": 0, "hits": 0, "last_outcome": "no_response"})
        .withColumn("stuck", is_stuck)
    )


def pending_lookups_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish one lookup queue per service, listing the songs missing statistics or metadata."""
    output_dir = output_dir or create_scratch_dir(spark, "output")
    queues = build_lookup_queues(
        *read_tables(spark, data_dir, SONGS, ARTISTS, TRACK_STATS)
    )
    write_tasks = (
        partial(publish, df, output_dir, f"pending_{service}")
        for service, df in queues.items()
    )
    stats_queue, search_queue = run_in_parallel(spark, *write_tasks)
    return stats_queue.unionByName(search_queue)


def lookup_responses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join pending songs to their responses and flag repeated misses that block a capped queue."""
    queues = build_lookup_queues(
        *read_tables(spark, data_dir, SONGS, ARTISTS, TRACK_STATS)
    )
    stats_responses, search_responses = read_tables(
        spark, data_dir, STATS_RESPONSES, SEARCH_RESPONSES
    )
    stats_attempts, search_attempts = run_in_parallel(
        spark,
        partial(
            lookup_attempts, queues["stats"], stats_responses, parse_stats, SONG_KEY
        ),
        partial(
            lookup_attempts, queues["search"], search_responses, parse_search, ["query"]
        ),
    )
    return stats_attempts.unionByName(search_attempts)
