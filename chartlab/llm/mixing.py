"""Mixing sources to target weights using weighted sampling without replacement.

Every document in a source is included once per full epoch in that source's target. To fill the
remainder, each document gets an exponential sampling key scaled by its quality, and the lowest keys
are selected until the target is met (Efraimidis and Spirakis, "Weighted random sampling with a
reservoir", 2006). The prefix sums use range partitioning, so a very large source is split across
partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    col,
    count_if,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from chartlab.llm.tables import DOCUMENTS, quote_columns, deduplicate_by_key
from chartlab.llm.text_statistics import compute_text_statistics
from chartlab.operators.joins import broadcast_if_small
from chartlab.operators.ordering import number_rows, with_running_totals
from chartlab.runtime import materialize, materialize_with_metrics
from chartlab.sources.tables import read_table

WEIGHT_CYCLE = (3, 1, 2)
TARGET_SIZE_RATIO = 1.5
MAX_EPOCHS = 2

# Floor for null or lower quality values: such documents are sampled last but remain eligible.
MIN_QUALITY = 1e-6


def compute_document_metrics(documents: DataFrame) -> DataFrame:
    """Return one row per ``doc_id`` with its ``source``, ``size`` in words and ``quality``.

    Quality is the fraction of the text that is not capitals, symbols or repetition, raised to a
    power to separate low-quality text more clearly. A null text has zero words.
    """
    with_stats = deduplicate_by_key(documents, "doc_id", "text", "source").withColumn(
        "text", compute_text_statistics("text")
    )
    stats = col("text")
    non_repeated_ratio = (1 - stats.stuttered_words) * (1 - stats.reused_lines)
    prose_ratio = non_repeated_ratio * (1 - stats.capitals - stats.symbols)
    return materialize(
        with_stats.select(
            "doc_id",
            "source",
            stats.n_words.alias("size"),
            (prose_ratio**4).alias("quality"),
        )
    )


def assign_cyclic_weights(
    df: DataFrame, cycle: Sequence[float] = WEIGHT_CYCLE
) -> DataFrame:
    """Assign each ``source`` a ``weight`` by repeating ``cycle`` in code point order, nulls last."""
    sources = number_rows(
        df.select("source").distinct(), [asc_nulls_last("source")], "number"
    )
    weight = lit(list(cycle))[((col("number") - 1) % len(cycle)).cast("int")]
    return sources.rows.select("source", weight.alias("weight"))


def plan_mix(
    metrics: DataFrame,
    weights: DataFrame,
    total_share: float = TARGET_SIZE_RATIO,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` to include.

    ``metrics`` has the schema returned by ``compute_document_metrics``, with any quality measure,
    and ``weights`` maps each ``source`` to its ``weight``. A budget of ``total_share`` times the
    total size is divided among the sources. Each target is capped at ``max_epochs`` times its
    source's size, and the excess is redistributed to the other sources by weight. Each source ends
    up within half a document of its target, and the plan is deterministic.

    A null source is treated like any other. A source with no positive weight or no words
    contributes nothing. A null size defaults to 0 and a null quality to ``MIN_QUALITY``.
    """
    keyed = metrics.select(
        "doc_id",
        _null_safe_source_key(),
        zeroifnull("size").alias("size"),
        (_sample_exponential(seed) / greatest("quality", lit(MIN_QUALITY))).alias(
            "draw"
        ),
    )
    sources = broadcast_if_small(
        _compute_source_targets(keyed, weights, total_share, max_epochs)
    )
    cumulative = with_running_totals(
        keyed, ["key", "draw", "doc_id"], {"reached": col("size")}
    )

    epochs = zeroifnull(floor(try_divide("target", "source_size")))
    midpoint = col("reached") - col("sources_before") - col("size") / 2
    is_sampled = midpoint < col("target") - epochs * col("source_size")
    copies = (epochs + is_sampled.cast("int")).alias("copies")
    return cumulative.join(sources, "key").select(
        "doc_id", "key.source", "size", "source_size", "target", copies
    )


def apply_mix_plan(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each document according to the plan's ``copies``, preserving all columns."""
    other_cols = documents.drop("doc_id", "text", "source").columns
    deduplicated = deduplicate_by_key(
        documents, "doc_id", "text", "source", *other_cols
    )
    selected = broadcast_if_small(plan.filter("copies > 0").select("doc_id", "copies"))
    row_struct = struct(*quote_columns(documents.columns)).alias("row")
    joined = deduplicated.select("doc_id", row_struct).join(selected, "doc_id")
    return joined.select(inline(array_repeat("row", col("copies").cast("int"))))


def source_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a mix of 150% of the total word count, cycling source weights through 3, 1 and 2."""
    metrics = compute_document_metrics(read_table(spark, data_dir, DOCUMENTS))
    sampled_size = (col("copies") * col("size")).alias("taken")
    plan = plan_mix(metrics, assign_cyclic_weights(metrics))
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_size, "source", "copies"
    )


def _null_safe_source_key() -> Column:
    """Wrap ``source`` in a struct to make it a null-safe join key."""
    return struct("source").alias("key")


def _sample_exponential(seed: int) -> Column:
    return -log((shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 11) + 1) / 2.0**53)


def _compute_source_targets(
    df: DataFrame, weights: DataFrame, total_share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``source_size``, ``target`` and cumulative offset ``sources_before``."""
    weight = greatest(col("weight").cast("double"), lit(0.0))
    source_weights = weights.groupBy(_null_safe_source_key()).agg(
        F.max("weight").alias("weight")
    )
    source_sizes = (
        df.groupBy("key")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "key", "left")
    )
    sources, total_size = materialize_with_metrics(
        with_running_totals(source_sizes, ["key"], {"reached": col("source_size")}),
        zeroifnull(F.sum("source_size")),
    )

    # Water-filling: raise the words per unit of weight until no additional source hits its cap.
    cap = max_epochs * col("source_size")
    rate = 0.0
    prev_num_capped = -1
    while True:
        is_capped = rate * weight >= cap
        num_capped, capped_size, uncapped_weight = sources.agg(
            count_if(is_capped),
            zeroifnull(F.sum(when(is_capped, cap))),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            break
        prev_num_capped = num_capped
        rate = max(rate, (total_share * total_size - capped_size) / uncapped_weight)
    return sources.select(
        "key",
        "source_size",
        least(rate * weight, cap).alias("target"),
        (col("reached") - col("source_size")).alias("sources_before"),
    )
