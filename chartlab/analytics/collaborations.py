"""Artist collaboration graph built from shared song credits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    posexplode,
    size,
    sort_array,
)

from chartlab.functions.barrier import optimizer_barrier
from chartlab.functions.credits import credited_artists
from chartlab.operators.components import connected_components
from chartlab.operators.pagerank import symmetrize_edges, pagerank
from chartlab.runtime import materialize
from chartlab.schemas import CHART_ENTRIES
from chartlab.sources.entries import SONG_KEY, complete_entries, with_main_artist
from chartlab.sources.tables import read_table


def collaboration_pairs(entries: DataFrame) -> DataFrame:
    """Return each co-credited artist pair with its song count, best rank and first chart date.

    Entries are first aggregated to one row per title and credit line. Pairs are then generated by
    exploding the names in each credit line, which avoids a self-join.
    """
    credits = (
        complete_entries(entries)
        .groupBy("title", "raw_artist")
        .agg(F.min("rank").alias("rank"), F.min("chart_date").alias("chart_date"))
        .withColumn(
            "names", optimizer_barrier(sort_array(credited_artists(col("raw_artist"))))
        )
        .filter(size("names") > 1)
    )
    remaining_names = F.slice("names", col("index") + 2, size("names"))
    return (
        with_main_artist(credits)
        .select("*", posexplode("names").alias("index", "artist_a"))
        .withColumn("artist_b", explode(remaining_names))
        .groupBy("artist_a", "artist_b")
        .agg(
            count_distinct(*SONG_KEY).alias("songs"),
            F.min("rank").alias("best_rank"),
            F.min("chart_date").alias("first_date"),
        )
    )


def find_collaboration_components(pairs: DataFrame) -> DataFrame:
    """Return each artist's connected component, labelled by its minimum name, and node degree."""
    edges = materialize(_pairs_to_edges(pairs).drop("weight"))
    degrees = symmetrize_edges(edges).groupBy(col("source").alias("node")).count()
    components = connected_components(edges).join(degrees, "node")
    return components.toDF("artist", "component", "component_size", "partners")


def compute_artist_pagerank(pairs: DataFrame) -> DataFrame:
    """Compute each artist's PageRank, with edges weighted by the number of shared songs."""
    return pagerank(_pairs_to_edges(pairs)).toDF("artist", "strength", "influence")


def collaboration_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the charted songs on which each pair of artists is credited together."""
    return collaboration_pairs(read_table(spark, data_dir, CHART_ENTRIES))


def collaboration_components_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group artists into connected components of the collaboration graph."""
    return find_collaboration_components(collaboration_pairs_job(spark, data_dir))


def artist_influence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each artist's centrality in the collaboration graph."""
    return compute_artist_pagerank(collaboration_pairs_job(spark, data_dir))


def _pairs_to_edges(pairs: DataFrame) -> DataFrame:
    return pairs.select("artist_a", "artist_b", "songs").toDF(
        "source", "target", "weight"
    )
