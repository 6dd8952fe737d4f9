"""Store audits: referential integrity, consistency and enrichment coverage."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    least,
    lit,
    when,
    zeroifnull,
)

from chartlab.functions.measures import percentage
from chartlab.functions.tracks import has_metadata
from chartlab.schemas import SONGS, STORE_TABLES, TRACK_STATS
from chartlab.sources.tables import publish, read_tables

log = logging.getLogger(__name__)

RULES = (
    "song_without_artist",
    "song_without_album",
    "metadata_without_track",
    "stats_without_song",
    "stats_without_artist",
    "stats_artist_differs",
    "negative_count",
    "fewer_plays_than_listeners",
    "unused_artist",
    "unused_album",
)


def integrity_violations(
    artists: DataFrame, songs: DataFrame, albums: DataFrame, track_stats: DataFrame
) -> DataFrame:
    """Return one ``(rule, row_id)`` row for each violation of ``RULES``.

    All rules for a table are evaluated in a single pass.
    """
    joined_songs = add_exists_flag(songs, artists, "artist_id", "has_artist")
    joined_songs = add_exists_flag(joined_songs, albums, "album_id", "has_album")
    song_artists = songs.select("song_id", col("artist_id").alias("song_artist_id"))
    joined_stats = add_exists_flag(
        track_stats.join(song_artists, "song_id", "left"),
        artists,
        "artist_id",
        "has_artist",
    )
    violations = [
        _find_rule_violations(
            joined_songs,
            "song_id",
            song_without_artist=~col("has_artist"),
            song_without_album=col("album_id").isNotNull() & ~col("has_album"),
            metadata_without_track=col("spotify_track_id").isNull() & has_metadata(),
        ),
        _find_rule_violations(
            joined_stats,
            "song_id",
            stats_without_song=col("song_artist_id").isNull(),
            stats_without_artist=~col("has_artist"),
            stats_artist_differs=col("song_artist_id") != col("artist_id"),
            negative_count=least("listeners", "playcount") < 0,
            fewer_plays_than_listeners=col("playcount") < col("listeners"),
        ),
        _find_unreferenced_rows(artists, songs, "artist_id", "unused_artist"),
        _find_unreferenced_rows(albums, songs, "album_id", "unused_album"),
    ]
    return reduce(DataFrame.union, violations)


def count_violations_by_rule(violations: DataFrame) -> dict[str, int]:
    """Count the violations per rule, including rules with none."""
    return dict.fromkeys(RULES, 0) | dict(violations.groupBy("rule").count().collect())


def compute_enrichment_coverage(songs: DataFrame, track_stats: DataFrame) -> DataFrame:
    """Count songs with statistics, metadata, both or neither, per rank band and for ``all``."""
    rank = col("rank")
    band = (
        when(rank <= 10, "top_10")
        .when(rank <= 40, "11_40")
        .when(rank <= 100, "41_100")
        .otherwise("over_100")
    )
    has_stats = col("has_stats")
    has_track = col("spotify_track_id").isNotNull()
    conditions = {
        "songs": lit(True),
        "with_stats": has_stats,
        "with_metadata": has_track,
        "with_both": has_stats & has_track,
        "with_neither": ~has_stats & ~has_track,
    }
    band_counts = (
        add_exists_flag(songs, track_stats, "song_id", "has_stats")
        .groupBy(band.alias("band"))
        .agg(
            *(count_if(condition).alias(name) for name, condition in conditions.items())
        )
    )
    totals = band_counts.select(
        lit("all"), *(zeroifnull(F.sum(name)) for name in conditions)
    )
    complete_pct = percentage(col("with_both"), col("songs"))
    return band_counts.union(totals).withColumn("complete_pct", complete_pct)


def audit_store_integrity_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the store's referential integrity and consistency violations."""
    violations = integrity_violations(*read_tables(spark, data_dir, *STORE_TABLES))
    published = publish(violations, output_dir, "integrity_violations")
    for rule, row_count in count_violations_by_rule(published).items():
        log.info("%s: %d rows", rule, row_count)
    return published


def enrichment_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the store's enrichment coverage per rank band."""
    return compute_enrichment_coverage(
        *read_tables(spark, data_dir, SONGS, TRACK_STATS)
    )


def add_exists_flag(
    df: DataFrame, lookup_df: DataFrame, key: str, flag_column: str
) -> DataFrame:
    """Flag whether each row's ``key`` exists in ``lookup_df``, whose keys must be unique."""
    lookup_keys = lookup_df.select(key, lit(True).alias(flag_column))
    return df.join(lookup_keys, key, "left").fillna({flag_column: False})


def _find_rule_violations(df: DataFrame, id_column: str, **rules: Column) -> DataFrame:
    violated = array(*(when(condition, rule) for rule, condition in rules.items()))
    return df.select(
        explode(violated).alias("rule"), col(id_column).alias("row_id")
    ).dropna()


def _find_unreferenced_rows(
    df: DataFrame, songs: DataFrame, key: str, rule: str
) -> DataFrame:
    return df.join(songs.select(key).distinct(), key, "left_anti").select(
        lit(rule), key
    )
