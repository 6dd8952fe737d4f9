"""Single-pass profiling of the archive and the store using mergeable sketches and counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    map_from_arrays,
    trunc,
    xxhash64,
)

from chartlab.runtime import materialize
from chartlab.schemas import CHART_ENTRIES, SONGS, TRACK_STATS
from chartlab.sources.entries import SONG_KEY, complete_entries, with_main_artist
from chartlab.sources.tables import publish, read_table, read_tables

# HyperLogLog with 2^14 registers has a standard error of 0.8% and takes 16 kB.
DISTINCT_SKETCH_BITS = 14

# A KLL sketch of this size has a rank error of about 0.02% and is exact for fewer values than this.
QUANTILE_SKETCH_SIZE = 16_384

PERCENTILES = (1, 10, 25, 50, 75, 90, 99)
SONG_METRICS = {
    "duration": "spotify_duration_ms",
    "popularity": "spotify_track_popularity",
}
STATS_METRICS = {"listeners": "listeners", "playcount": "playcount"}

# An artist is frequent (a heavy hitter) if it accounts for at least 1/N of the archive's entries.
FREQUENCY_THRESHOLD_DENOMINATOR = 500


def monthly_sketches(entries: DataFrame) -> DataFrame:
    """Build mergeable HyperLogLog sketches of the distinct songs and artists charted per month."""
    by_month = with_main_artist(complete_entries(entries)).groupBy(
        trunc("chart_date", "month").alias("month")
    )
    return by_month.agg(
        hll_sketch_agg(xxhash64(*SONG_KEY), DISTINCT_SKETCH_BITS).alias("songs"),
        hll_sketch_agg(xxhash64("artist"), DISTINCT_SKETCH_BITS).alias("artists"),
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct song and artist counts per month, per year and overall (``all``)."""
    month = date_format("month", "yyyy-MM")
    year = date_format("month", "yyyy")
    periods = array(month, year, lit("all"))
    estimates = (
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in ("songs", "artists")
    )
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(*estimates)
    )


def estimate_metric_quantiles(
    songs: DataFrame, track_stats: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles for each metric with non-null values, without interpolation."""
    values = _unpivot_metrics(songs, SONG_METRICS).union(
        _unpivot_metrics(track_stats, STATS_METRICS)
    )
    sketch = kll_sketch_agg_bigint("value", QUANTILE_SKETCH_SIZE)
    quantiles = kll_sketch_get_quantile_bigint(
        sketch, lit([p / 100 for p in percentiles])
    )
    by_percentile = map_from_arrays(lit(list(percentiles)), "quantiles")
    return (
        values.groupBy("metric")
        .agg(quantiles.alias("quantiles"), count("*").alias("n"))
        .select("metric", explode(by_percentile).alias("percentile", "value"), "n")
    )


def find_frequent_artists(
    entries: DataFrame, denominator: int = FREQUENCY_THRESHOLD_DENOMINATOR
) -> DataFrame:
    """Return the artists that account for at least ``1 / denominator`` of all complete entries.

    Counts are exact. No sketch is needed because each task shuffles only one partial count per
    credit line.
    """
    by_credit = with_main_artist(
        complete_entries(entries).groupBy("raw_artist").count()
    )
    by_artist = materialize(
        by_credit.groupBy("artist").agg(F.sum("count").alias("entries"))
    )
    with_total = by_artist.withColumn(
        "total_entries", by_artist.agg(F.sum("entries")).scalar()
    )
    return with_total.filter(col("entries") * denominator >= col("total_entries"))


def approx_distinct_charted_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate how many distinct songs and artists charted per month, per year and overall.

    The monthly sketches are published, so other periods can be derived without another scan.
    """
    sketches = monthly_sketches(read_table(spark, data_dir, CHART_ENTRIES))
    return estimate_distinct_counts(publish(sketches, output_dir, "monthly_sketches"))


def approx_metric_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of duration, popularity, listeners and plays."""
    return estimate_metric_quantiles(*read_tables(spark, data_dir, SONGS, TRACK_STATS))


def approx_frequent_artists_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the artists that account for at least 0.2% of archived chart entries."""
    return find_frequent_artists(read_table(spark, data_dir, CHART_ENTRIES))


def _unpivot_metrics(df: DataFrame, metrics: Mapping[str, str]) -> DataFrame:
    columns = [col(column).alias(metric) for metric, column in metrics.items()]
    return df.unpivot([], columns, "metric", "value").dropna(subset="value")
