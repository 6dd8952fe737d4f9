"""Play count rankings by resolved act, compared with rankings by stored artist name."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from chartlab.analytics.scorecards import rank_play_totals, sum_plays_by_artist
from chartlab.models.identities import resolve_artist_identities_job
from chartlab.operators.joins import join_aggregate
from chartlab.operators.picking import top_k
from chartlab.runtime import run_in_parallel, materialize
from chartlab.schemas import ARTISTS, TRACK_STATS
from chartlab.sources.tables import publish, read_tables

TOP_ACTS_LIMIT = 15


def act_playcounts(
    artists: DataFrame, track_stats: DataFrame, identities: DataFrame
) -> DataFrame:
    """Return each artist's play count and rank, both by stored name and by resolved act.

    ``identities`` is the output of ``resolve_artist_identities``. An act's id is its lowest artist
    id. Totals and ranks are null when there are no track statistics.
    """
    resolved = identities.filter("source = 'stored_name'").select(
        "text", "act_id", "act_name"
    )
    name_totals = materialize(
        artists.join(resolved.toDF("name", "act", "act_name"), "name").join(
            sum_plays_by_artist(track_stats), "artist_id", "left"
        )
    )
    act_totals = materialize(
        name_totals.groupBy("act").agg(
            F.min("artist_id").alias("act_id"),
            F.sum("total_playcount").alias("total_playcount"),
        )
    )
    name_totals, act_totals = run_in_parallel(
        artists.sparkSession,
        partial(_with_rank, name_totals, "name"),
        partial(_with_rank, act_totals, "act"),
    )
    return join_aggregate(name_totals, act_totals, ["act"]).select(
        "artist_id",
        col("name").alias("artist"),
        "act_id",
        "act_name",
        "name_playcount",
        "act_playcount",
        "name_rank",
        "act_rank",
    )


def leading_acts(playcounts: DataFrame, k: int = TOP_ACTS_LIMIT) -> DataFrame:
    """Return the ``k`` most played acts, with names and totals, from ``act_playcounts`` output."""
    acts = playcounts.filter("artist_id = act_id").select(
        "act_id", "act_name", "act_playcount"
    )
    return top_k(acts.dropna(), [desc("act_playcount"), desc("act_name"), "act_id"], k)


def act_playcounts_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank plays by act and by stored name, to show how misspellings distort the leaderboard.

    The 15 most played acts are published as ``leading_acts``.
    """
    tables = read_tables(spark, data_dir, ARTISTS, TRACK_STATS)
    playcounts = materialize(
        act_playcounts(*tables, resolve_artist_identities_job(spark, data_dir))
    )
    publish(leading_acts(playcounts), output_dir, "leading_acts")
    return playcounts.drop("act_name")


def _with_rank(totals: DataFrame, prefix: str) -> DataFrame:
    ranks = rank_play_totals(totals.dropna(subset="total_playcount"))
    return totals.join(ranks, "total_playcount", "left").withColumnsRenamed(
        {"total_playcount": f"{prefix}_playcount", "play_rank": f"{prefix}_rank"}
    )
