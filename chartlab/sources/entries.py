"""Validate scraped chart entries and parse their artist credits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from chartlab.functions.barrier import optimizer_barrier
from chartlab.functions.credits import credited_artists, main_artist
from chartlab.schemas import CHART_ENTRIES
from chartlab.sources.tables import read_table

# Natural key of a song, used to identify it outside the store.
SONG_KEY = ["title", "artist"]


def is_complete() -> Column:
    """Return a predicate for entries with a positive rank, a title and an artist credit."""
    return (col("rank") > 0) & (col("title") != "") & (col("raw_artist") != "")


def complete_entries(entries_df: DataFrame) -> DataFrame:
    """Filter out entries that are missing a positive rank, a title or an artist credit."""
    return entries_df.filter(is_complete())


def with_main_artist(entries_df: DataFrame) -> DataFrame:
    """Add an ``artist`` column with the main artist parsed from ``raw_artist``."""
    return entries_df.withColumn(
        "artist", optimizer_barrier(main_artist(col("raw_artist")))
    )


def get_distinct_credits(entries_df: DataFrame) -> DataFrame:
    """Return the distinct non-null artist credits, which are far fewer than the entries."""
    return entries_df.select("raw_artist").dropna().distinct()


def build_main_artist_lookup(entries_df: DataFrame) -> DataFrame:
    """Build a lookup table from artist credit to main artist."""
    return with_main_artist(get_distinct_credits(entries_df))


def split_artist_credits(entries_df: DataFrame) -> DataFrame:
    """Explode each distinct credit into one row per artist, with a 1-based billing ``position``."""
    exploded_artists = posexplode(credited_artists(col("raw_artist"))).alias(
        "index", "artist"
    )
    return (
        get_distinct_credits(entries_df)
        .select("raw_artist", exploded_artists)
        .select("raw_artist", (col("index") + 1).alias("position"), "artist")
    )


def main_artist_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each archived artist credit to the main artist its songs are stored under."""
    return build_main_artist_lookup(read_table(spark, data_dir, CHART_ENTRIES))


def split_artist_credits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all artists in each archived artist credit, including featured artists."""
    return split_artist_credits(read_table(spark, data_dir, CHART_ENTRIES))
