"""Monitoring for the lookup services: daily outcome counts and enrichment latency of new songs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, lit, when

from chartlab.functions.measures import microseconds_between
from chartlab.schemas import (
    BIGINT,
    BOOLEAN,
    CHART_ENTRIES,
    DATE,
    SEARCH_RESPONSES,
    STATS_RESPONSES,
    TEXT,
    TIMESTAMP,
    TableSpec,
)
from chartlab.sources.entries import SONG_KEY, complete_entries, with_main_artist
from chartlab.sources.responses import (
    OUTCOMES,
    parse_search,
    parse_stats,
    parse_stats_hits,
)
from chartlab.sources.tables import Table
from chartlab.streaming.counters import increment_counts, deduplicate_stream
from chartlab.streaming.runner import (
    get_checkpoint_dir,
    read_landing_stream,
    run_stream,
)

# Below this many responses per day, the sample is too small to flag an outage.
MIN_RESPONSES_FOR_OUTAGE = 5

LOOKUP_HEALTH = TableSpec(
    "lookup_health",
    {
        "service": TEXT,
        "fetch_date": DATE,
        "responses": BIGINT,
        **dict.fromkeys(OUTCOMES, BIGINT),
        "outage": BOOLEAN,
        "batch_id": BIGINT,
    },
    key=("service", "fetch_date"),
)
ENRICHMENT_DELAY = TableSpec(
    "enrichment_delay",
    {
        "title": TEXT,
        "artist": TEXT,
        "first_seen": TIMESTAMP,
        "first_hit": TIMESTAMP,
        "wait_seconds": BIGINT,
    },
    key=("title", "artist"),
)


def get_lookup_outcomes(stats: DataFrame, searches: DataFrame) -> DataFrame:
    """Return the service, id, fetch date and outcome of every stats and search response."""
    columns = [
        "response_id",
        col("fetched_at").cast("date").alias("fetch_date"),
        "outcome",
    ]
    stats_outcomes = parse_stats(stats).select(lit("stats").alias("service"), *columns)
    return stats_outcomes.union(parse_search(searches).select(lit("search"), *columns))


def count_outcomes(health: Table, outcomes: DataFrame, batch_id: int) -> None:
    """Add new responses to the daily counts, flagging an outage if at least half of them failed."""
    counts = outcomes.groupBy("service", "fetch_date").agg(
        count("*").alias("responses"),
        *(count_if(col("outcome") == outcome).alias(outcome) for outcome in OUTCOMES),
    )
    response_count = col("responses")
    is_outage = (response_count >= MIN_RESPONSES_FOR_OUTAGE) & (
        2 * col("failed") >= response_count
    )
    increment_counts(health, counts, batch_id, derived={"outage": is_outage})


def enrichment_delay(entries: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each charted song's first-seen time, first-hit time and the delay between them.

    The two inputs are matched by aggregating their union. The streaming state is then two
    timestamps per song, whereas a stream-stream join without a watermark would retain every row.
    """
    appearances = with_main_artist(complete_entries(entries)).select(
        *SONG_KEY, col("fetched_at").alias("seen_at")
    )
    hits = parse_stats_hits(responses).select(
        *SONG_KEY, col("fetched_at").alias("hit_at")
    )
    first_seen = col("first_seen")
    first_hit = col("first_hit")
    delay_seconds = floor(microseconds_between(first_seen, first_hit) / 1_000_000)
    return (
        appearances.unionByName(hits, allowMissingColumns=True)
        .groupBy(*SONG_KEY)
        .agg(F.min("seen_at").alias("first_seen"), F.min("hit_at").alias("first_hit"))
        .filter(first_seen.isNotNull())
        .withColumn(
            "wait_seconds", when(first_hit < first_seen, 0).otherwise(delay_seconds)
        )
    )


def stream_lookup_health_job(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    files_per_batch: int | None = None,
    single_batch: bool = False,
) -> DataFrame:
    """Count lookup outcomes per service and day, and flag outages."""
    health = Table(spark, output_dir, LOOKUP_HEALTH)
    stats = read_landing_stream(spark, landing_dir, STATS_RESPONSES, files_per_batch)
    searches = read_landing_stream(
        spark, landing_dir, SEARCH_RESPONSES, files_per_batch
    )
    run_stream(
        deduplicate_stream(get_lookup_outcomes(stats, searches)),
        partial(count_outcomes, health),
        get_checkpoint_dir(output_dir, "stream_lookup_health"),
        single_batch,
        stateful=True,
    )
    return health.read().drop("batch_id")


def stream_enrichment_delay_job(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    files_per_batch: int | None = None,
    single_batch: bool = False,
) -> DataFrame:
    """Measure the delay from each song's first chart appearance to its first successful lookup."""
    delay_table = Table(spark, output_dir, ENRICHMENT_DELAY)
    entries = read_landing_stream(spark, landing_dir, CHART_ENTRIES, files_per_batch)
    responses = read_landing_stream(
        spark, landing_dir, STATS_RESPONSES, files_per_batch
    )
    run_stream(
        enrichment_delay(entries, responses),
        lambda song_delays, _: delay_table.upsert(song_delays),
        get_checkpoint_dir(output_dir, "stream_enrichment_delay"),
        single_batch,
        stateful=True,
    )
    return delay_table.read()
