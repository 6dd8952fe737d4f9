"""Document quality scoring with hierarchical empirical Bayes.

A classifier scores each text independently. The scores are aggregated per path and per host, and
each group is shrunk toward its parent level with a prior strength estimated from the data. A
document's posterior odds are the classifier's likelihood ratio times the prior odds of its path.
As a result, the prior dominates for ambiguous texts but not for confidently classified ones, and a
site with few documents has little effect.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    exp,
    greatest,
    isnull,
    least,
    lit,
    log,
    log10,
    shiftrightunsigned,
    sqrt,
    xxhash64,
)

from chartlab.llm.tables import (
    DOCUMENTS,
    LABELS,
    is_held_out,
    get_known_labels,
    deduplicate_by_key,
)
from chartlab.llm.text_statistics import RATIO_FIELDS, compute_text_statistics
from chartlab.operators.joins import broadcast_if_small, join_aggregate
from chartlab.runtime import materialize, materialize_with_metrics
from chartlab.sources.tables import read_tables

NUM_FOLDS = 4
MAX_TRAINING_ROWS = 100_000

# Bounds on prior strength, expressed as a pseudo-count of documents.
_WEAKEST, _STRONGEST = 2.0, 1e9
_RIDGE_PENALTY = 0.1
_NEWTON_STEPS = 25


class QualityClassifier(NamedTuple):
    """Logistic regression coefficients and the positive label rate of the training sample."""

    intercept: float
    weights: list[float]
    base_rate: float


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    host_col: str = "host",
    path_col: str = "path",
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Return one row per ``doc_id`` with estimated probabilities that its ``quality`` label is 1.

    ``text_score`` uses only the text, ``host_prior`` and ``path_prior`` use the other documents on
    the same host and path, and ``score`` combines text and priors. ``host_col`` and ``path_col``
    name the grouping columns; a path should be a section of a site rather than a single page. The
    classifier is trained on at most ``max_training_rows`` labelled documents, sampled by hash. The
    priors are computed over all documents.

    Null hosts are grouped as one host and null paths as one path. A null text is treated as empty.
    Null labels are ignored, and with no labels every probability is 0.5. Rows with a null id are
    dropped, and duplicate ids are deduplicated.
    """
    host_key = xxhash64(isnull(host_col), host_col)
    path_key = xxhash64(host_key, isnull(path_col), path_col)
    keyed = documents.select(
        "doc_id", "text", host_key.alias("host"), path_key.alias("path")
    )
    with_stats = materialize(
        deduplicate_by_key(keyed, *keyed.columns).withColumn(
            "text", compute_text_statistics("text")
        )
    )
    features = _build_features(col("text"))
    examples = with_stats.join(get_known_labels(labels, "quality"), "doc_id")
    model = _fit_classifier(examples, features, max_training_rows)

    margin = sum((w * x for w, x in zip(model.weights, features)), lit(model.intercept))
    scored = with_stats.select("doc_id", "host", "path", margin.alias("margin"))
    with_priors = add_site_priors(
        scored.withColumn("text_score", _sigmoid(col("margin")))
    )
    log_likelihood_ratio = col("margin") - _logit(lit(model.base_rate))
    score = _sigmoid(log_likelihood_ratio + _logit(col("path_prior"))).alias("score")
    return with_priors.select("doc_id", "text_score", "host_prior", "path_prior", score)


def add_site_priors(scored: DataFrame) -> DataFrame:
    """Add the posterior mean of ``text_score`` for each row's ``host`` and ``path``.

    ``path`` must be unique across hosts. To avoid double counting, the host posterior excludes the
    row's path, and the path posterior excludes the row itself.
    """
    score = col("text_score")
    path_stats = materialize(
        scored.groupBy("host", "path").agg(
            count("*").cast("double").alias("path_size"),
            F.sum(score).alias("path_sum"),
            F.sum(score * score).alias("squares"),
        )
    )
    host_stats = path_stats.groupBy("host").agg(
        F.sum("path_size").alias("host_size"), F.sum("path_sum").alias("host_sum")
    )
    site_stats = broadcast_if_small(
        join_aggregate(path_stats, host_stats, ["host"]).drop("host")
    )
    mean, host_strength, path_strength = _estimate_priors(site_stats)

    def shrink(
        total: Column, size: Column, prior: Column | float, strength: float
    ) -> Column:
        return (total + strength * prior) / (size + strength)

    path_size = col("path_size")
    path_sum = col("path_sum")
    host_prior = shrink(
        col("host_sum") - path_sum, col("host_size") - path_size, mean, host_strength
    )
    path_prior = shrink(path_sum - score, path_size - 1, host_prior, path_strength)
    return scored.join(site_stats, "path").select(
        *scored.columns, host_prior.alias("host_prior"), path_prior.alias("path_prior")
    )


def document_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, with its source as the host and its language as the path."""
    documents, labels = read_tables(spark, data_dir, DOCUMENTS, LABELS)
    scored = score_quality(
        documents, labels.filter(~is_held_out(NUM_FOLDS)), "source", "lang"
    )
    return scored.withColumns(
        {"held_out": is_held_out(NUM_FOLDS), "kept": col("score") >= 0.5}
    )


def _build_features(statistics: Column) -> list[Column]:
    """Build length and ratio features. Square roots let the model penalise both ratio extremes."""
    ratios = [statistics[name] for name in RATIO_FIELDS]
    length = statistics["n_words"] + 1
    return [log10(length), 1 / sqrt(length), *ratios, *map(sqrt, ratios)]


def _fit_classifier(
    examples: DataFrame, features: list[Column], max_rows: int
) -> QualityClassifier:
    """Fit a ridge logistic regression with Newton's method on at most ``max_rows`` sampled rows."""
    sample_key = shiftrightunsigned(xxhash64("doc_id"), 11) / 2.0**53
    train_df, num_rows = materialize_with_metrics(
        examples.select(
            sample_key.alias("draw"), col("label").cast("double"), array(*features)
        ),
        count("*"),
    )
    sample = (
        train_df.filter(col("draw") * num_rows < max_rows)
        .orderBy("draw")
        .limit(max_rows)
        .toArrow()
    )
    targets = sample["label"].to_numpy()
    inputs = sample[2].combine_chunks().flatten().to_numpy().reshape(-1, len(features))
    inputs = np.pad(inputs, ((0, 0), (1, 0)), constant_values=1)

    weights = np.zeros(inputs.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(inputs @ weights / 2)) / 2
        gradient = inputs.T @ (probs - targets) + _RIDGE_PENALTY * weights
        hessian = (inputs.T * probs * (1 - probs)) @ inputs + _RIDGE_PENALTY * np.eye(
            len(weights)
        )
        weights -= np.linalg.solve(hessian, gradient)
    intercept, *coefficients = weights.tolist()
    return QualityClassifier(
        intercept, coefficients, float(targets.sum() + 1) / (len(targets) + 2)
    )


def _estimate_priors(site_stats: DataFrame) -> tuple[float, float, float]:
    """Estimate the global mean and the host and path prior strengths, as document pseudo-counts.

    A nested ANOVA decomposes the score variance into between-host, between-path (within a host)
    and within-path components. The lower a level's variance, the stronger its prior.
    """
    sums = site_stats.selectExpr(
        "sum(path_size) AS size",
        "sum(path_sum) AS total",
        "count(*) AS paths",
        "round(sum(path_size / host_size)) AS hosts",
        "sum(squares) AS by_row",
        "sum(path_sum * path_sum / path_size) AS by_path",
        "sum(path_sum * host_sum / host_size) AS by_host",
        "sum(path_size * path_size) AS path_pairs",
        "sum(path_size * host_size) AS host_pairs",
        "sum(path_size * path_size / host_size) AS overlap",
    ).first()
    if not sums.size:
        return 0.5, _STRONGEST, _STRONGEST

    def estimate_variance(sum_squares: float, dof: float) -> float:
        return max(sum_squares / dof, 0.0) if dof > 0.5 else 0.0

    residual_var = estimate_variance(sums.by_row - sums.by_path, sums.size - sums.paths)
    path_var = estimate_variance(
        sums.by_path - sums.by_host - (sums.paths - sums.hosts) * residual_var,
        sums.size - sums.overlap,
    )
    noise = (sums.hosts - 1) * residual_var + (
        sums.overlap - sums.path_pairs / sums.size
    ) * path_var
    host_var = estimate_variance(
        sums.by_host - sums.total**2 / sums.size - noise,
        sums.size - sums.host_pairs / sums.size,
    )

    def estimate_strength(within_var: float, between_var: float) -> float:
        return (
            min(max(within_var / between_var, _WEAKEST), _STRONGEST)
            if between_var
            else _STRONGEST
        )

    mean = sums.total / sums.size
    return (
        mean,
        estimate_strength(residual_var + path_var, host_var),
        estimate_strength(residual_var, path_var),
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _logit(probability: Column) -> Column:
    clipped = least(greatest(probability, lit(1e-6)), lit(1 - 1e-6))
    return log(clipped / (1 - clipped))
