"""Artist genres derived from the song tags returned by the statistics service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, row_number

from chartlab.functions.measures import percentage
from chartlab.operators.joins import join_aggregate
from chartlab.operators.picking import last_per_key
from chartlab.runtime import materialize
from chartlab.schemas import STATS_RESPONSES
from chartlab.sources.entries import SONG_KEY
from chartlab.sources.responses import parse_stats_hits
from chartlab.sources.tables import read_table


def artist_genres(responses: DataFrame) -> DataFrame:
    """Compute song count, total plays and share of the genre's plays per artist and genre.

    Only the latest lookup hit for each song is used, and it counts in full toward each of its
    genres. ``is_main`` flags the artist's genre with the most songs, with ties broken by name.
    Plays are summed as exact decimals, and a total that overflows bigint is null.
    """
    hits = parse_stats_hits(responses, with_genres=True).drop("listeners")
    latest_hits = last_per_key(hits, SONG_KEY, ["fetched_at", "response_id"])
    total_plays = F.sum(col("playcount").cast("decimal(28, 0)")).alias("plays")
    song_genres = latest_hits.select(
        "artist", explode("genres").alias("genre"), "playcount"
    )
    totals = materialize(
        song_genres.groupBy("artist", "genre").agg(
            count("*").alias("songs"), total_plays
        )
    )

    genre_totals = totals.groupBy("genre").agg(F.sum("plays").alias("genre_plays"))
    genre_rank_window = Window.partitionBy("artist").orderBy(desc("songs"), "genre")
    return join_aggregate(totals, genre_totals, ["genre"]).select(
        "artist",
        "genre",
        "songs",
        col("plays").try_cast("bigint").alias("total_playcount"),
        percentage(col("plays"), col("genre_plays")).alias("share_pct"),
        (row_number().over(genre_rank_window) == 1).alias("is_main"),
    )


def artist_genres_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each artist's genres and the artist's share of each genre's plays."""
    return artist_genres(read_table(spark, data_dir, STATS_RESPONSES))
