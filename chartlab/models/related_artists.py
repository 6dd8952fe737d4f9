"""Artist similarity based on chart appearances.

Counting co-occurrences would require every pair of artists on a chart, and would miss artists who
chart in the same genre in different regions. Instead, each artist gets a low-dimensional embedding
learned from the full artist-by-chart matrix, which treats charts with similar artists as related.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct, log1p

from chartlab.operators.embedding import embed_rows
from chartlab.operators.neighbours import nearest_neighbours
from chartlab.operators.ordering import number_rows
from chartlab.runtime import materialize
from chartlab.schemas import CHART_ENTRIES
from chartlab.sources.entries import complete_entries, with_main_artist
from chartlab.sources.tables import read_table

NUM_RELATED_ARTISTS = 10

# Should be a little above the number of genres or scenes that the charts cover.
EMBEDDING_DIMENSIONS = 12


def count_artist_songs_per_chart(entries: DataFrame) -> DataFrame:
    """Count distinct ``songs`` per artist and chart."""
    distinct_entries = (
        complete_entries(entries).select("chart", "title", "raw_artist").distinct()
    )
    by_artist_and_chart = with_main_artist(distinct_entries).groupBy("artist", "chart")
    return by_artist_and_chart.agg(count_distinct("title").alias("songs"))


def find_related_artists(
    song_counts: DataFrame,
    k: int = NUM_RELATED_ARTISTS,
    dimensions: int = EMBEDDING_DIMENSIONS,
) -> DataFrame:
    """Return each artist's ``k`` nearest neighbours by embedding similarity.

    ``song_counts`` is the output of ``count_artist_songs_per_chart``.
    """
    matrix_entries = song_counts.select("artist", "chart", log1p("songs")).toDF(
        "row", "column", "weight"
    )
    embeddings = number_rows(
        embed_rows(materialize(matrix_entries), dimensions), ["row"], "id"
    ).rows
    artist_names = embeddings.select("id", "row")
    return (
        nearest_neighbours(embeddings, k)
        .join(artist_names.toDF("id", "artist"), "id")
        .join(artist_names.toDF("neighbour", "related_artist"), "neighbour")
        .select("artist", "position", "related_artist", "similarity")
    )


def related_artists_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten most similar artists for each artist, based on chart appearances."""
    return find_related_artists(
        count_artist_songs_per_chart(read_table(spark, data_dir, CHART_ENTRIES))
    )
