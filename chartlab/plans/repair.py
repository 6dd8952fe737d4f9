"""Repair a store's referential integrity and quarantine rows that cannot be repaired.

The original rows are quarantined first, then statistics are written, and songs last. A rerun after
an interruption therefore computes the same remaining repairs, and no original row is lost.
"""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, least, lit, when

from chartlab.audits.integrity import (
    count_violations_by_rule,
    integrity_violations,
    add_exists_flag,
)
from chartlab.functions.tracks import has_metadata
from chartlab.runtime import run_in_parallel, materialize_with_metrics
from chartlab.schemas import (
    METADATA_COLUMNS,
    SONGS,
    STORE_TABLES,
    TEXT,
    TRACK_STATS,
    TableSpec,
)
from chartlab.sources.store import Store, open_store
from chartlab.sources.tables import Table

log = logging.getLogger(__name__)

KEPT, REMOVED, RESET, REKEYED = ACTIONS = ("kept", "removed", "reset", "rekeyed")

# Integrity rules that a repaired store may still violate.
WARNING_ONLY_RULES = ("unused_artist", "unused_album", "fewer_plays_than_listeners")


def plan_song_repairs(
    songs: DataFrame, artists: DataFrame, albums: DataFrame
) -> DataFrame:
    """Add an ``action`` to each song: removed if it has no artist, reset if metadata is invalid."""
    flagged_df = add_exists_flag(songs, artists, "artist_id", "has_artist")
    flagged_df = add_exists_flag(flagged_df, albums, "album_id", "has_album")
    is_album_missing = col("album_id").isNotNull() & ~col("has_album")
    is_track_id_missing = col("spotify_track_id").isNull() & has_metadata()
    action = when(~col("has_artist"), REMOVED).when(
        is_album_missing | is_track_id_missing, RESET
    )
    return flagged_df.select(*songs.columns, action.otherwise(KEPT).alias("action"))


def plan_stats_repairs(track_stats: DataFrame, remaining_songs: DataFrame) -> DataFrame:
    """Add an ``action`` to each statistics row, along with its song's artist id as ``owner_id``."""
    song_artists = remaining_songs.select("song_id", col("artist_id").alias("owner_id"))
    is_invalid = col("owner_id").isNull() | (least("listeners", "playcount") < 0)
    action = when(is_invalid, REMOVED).when(
        col("owner_id") != col("artist_id"), REKEYED
    )
    return track_stats.join(song_artists, "song_id", "left").withColumn(
        "action", action.otherwise(KEPT)
    )


def get_quarantine_table(table: Table, quarantine_dir: str) -> Table:
    """Return the table holding each repaired row's state before its last repair and the ``action``."""
    name = f"quarantined_{table.spec.name}"
    columns = table.spec.columns | {"action": TEXT}
    return Table(table.spark, quarantine_dir, TableSpec(name, columns, table.spec.key))


def repair_store(store: Store, quarantine_dir: str) -> None:
    """Repair songs and statistics, and raise if any non-warning integrity violations remain."""
    stored_dfs = store.songs.read(), store.artists.read(), store.albums.read()
    song_plan, has_song_changes = _materialize_actions(
        SONGS, plan_song_repairs(*stored_dfs)
    )
    remaining_songs = song_plan.filter(~_has_action(REMOVED))
    stats_plan, has_stats_changes = _materialize_actions(
        TRACK_STATS, plan_stats_repairs(store.track_stats.read(), remaining_songs)
    )

    metadata_resets = {
        name: when(~_has_action(RESET), col(name)) for name in METADATA_COLUMNS
    }
    repairs = (
        [(store.track_stats, stats_plan, {"artist_id": col("owner_id")})]
        if has_stats_changes
        else []
    )
    repairs += [(store.songs, song_plan, metadata_resets)] if has_song_changes else []
    quarantine_tasks = (
        partial(
            get_quarantine_table(table, quarantine_dir).upsert,
            plan_df.filter(~_has_action(KEPT)),
        )
        for table, plan_df, _ in repairs
    )
    run_in_parallel(store.spark, *quarantine_tasks)
    for table, plan_df, column_updates in repairs:
        table.replace(plan_df.filter(~_has_action(REMOVED)).withColumns(column_updates))

    violations = integrity_violations(
        *(store.table(spec).read() for spec in STORE_TABLES)
    )
    violation_counts = count_violations_by_rule(
        violations.filter(~col("rule").isin(*WARNING_ONLY_RULES))
    )
    if any(violation_counts.values()):
        raise RuntimeError(f"The repaired store still breaks rules: {violation_counts}")


def repair_store_job(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    quarantine_dir: str | None = None,
) -> DataFrame:
    """Repair broken references, quarantine unrepairable rows and requeue songs with bad metadata.

    ``quarantine_dir`` defaults to the store directory. Returns every stored or quarantined song
    and statistics row, with the action taken on it.
    """
    store = open_store(spark, store_dir, seed_dir=data_dir)
    quarantine_dir = quarantine_dir or store.folder
    repair_store(store, quarantine_dir)
    return _build_repair_report(store.songs, quarantine_dir).union(
        _build_repair_report(store.track_stats, quarantine_dir)
    )


def _has_action(action: str) -> Column:
    return col("action") == action


def _materialize_actions(spec: TableSpec, plan_df: DataFrame) -> tuple[DataFrame, bool]:
    """Materialize a repair plan and log its action counts; return it and whether any row changes."""
    plan_df, *action_counts = materialize_with_metrics(
        plan_df, *(count_if(_has_action(name)) for name in ACTIONS)
    )
    log.info("Actions on %s: %s", spec.name, dict(zip(ACTIONS, action_counts)))
    return plan_df, any(action_counts[1:])


def _build_repair_report(table: Table, quarantine_dir: str) -> DataFrame:
    actions = (
        get_quarantine_table(table, quarantine_dir).read().select("song_id", "action")
    )
    value_columns = (
        (col(name) if name in table.spec.columns else lit(None))
        .cast("bigint")
        .alias(name)
        for name in ("artist_id", "album_id", "playcount")
    )
    # If a stored row is listed as removed in quarantine, it is a newer row with the same id.
    action_applies = col("artist_id").isNull() | ~_has_action(REMOVED)
    action = when(action_applies, col("action")).otherwise(KEPT).alias("action")
    joined_df = table.read().join(actions, "song_id", "full")
    return joined_df.select(
        lit(table.spec.name).alias("table_name"), "song_id", action, *value_columns
    )
