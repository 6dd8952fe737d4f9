"""Toxicity scoring with a weighted lexicon, using Aho-Corasick matching on normalized text.

The sum of the matched term weights is normalized by text length, so a single insult does not flag a
long document. Terms and weights are learned from labelled documents, starting from a short English
seed list. A term is a word, a phrase or a stem such as ``scumbag*``, which also matches inflected
forms missing from the training data. Scoring is map-only and needs no shuffle.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_distinct,
    explode,
    floor,
    greatest,
    isnull,
    least,
    left,
    lit,
    log2,
    struct,
    when,
    zeroifnull,
)

from chartlab.llm.arrays import make_struct_array
from chartlab.llm.folding import fold, normalize_homoglyphs, normalize_leetspeak
from chartlab.llm.tables import (
    DOCUMENTS,
    LABELS,
    is_held_out,
    get_known_labels,
    materialize_to_parquet,
)
from chartlab.llm.terms import SUFFIX_WILDCARD, MAX_SUFFIX_LENGTH, TermMatcher
from chartlab.llm.texts import map_texts, iter_text_chunks, encode_utf8
from chartlab.operators.joins import broadcast_if_small
from chartlab.sources.tables import read_tables

TOXICITY_THRESHOLD = 0.3
NUM_FOLDS = 4

# Common English insults and their prior weights, which training adjusts.
INSULT_WEIGHTS = {
    **dict.fromkeys("asshole bastard bitch cretin dickhead dumbass fuck".split(), 1.0),
    **dict.fromkeys("idiot imbecile moron scum scumbag shithead wanker".split(), 1.0),
    **dict.fromkeys(
        "asshole* dickhead* fuck* idiots morons scumbag* wanker*".split(), 1.0
    ),
    **dict.fromkeys(
        "disgusting jerk loser pathetic stupid vermin worthless".split(), 0.8
    ),
    **dict.fromkeys("clown dumb filth fool freak garbage trash ugly".split(), 0.6),
}

# Harmless phrases that contain one of the insults.
ALLOWED_PHRASES = (
    "april fool",
    "bastard sword",
    "circus clown",
    "clown fish",
    "freak accident",
    "garbage collection",
    "idiot-proof",
    "jerk chicken",
    "knee-jerk",
    "pond scum",
    "soap scum",
    "trash bag",
    "trash can",
    "ugly duckling",
)

# Smoothing term added to every word count, so that one word cannot dominate a short text.
LENGTH_PRIOR = 200

# Strength of a term's prior weight, as an equivalent number of labelled documents.
_PRIOR_DOCUMENTS = 2
_MIN_TOXIC_DOCUMENTS = 3
_MIN_WEIGHT = 0.5
_MIN_STEM_LENGTH = 4
_CANDIDATES_PER_DOCUMENT = 5
_BINS_PER_DOUBLING = 16

_WORD_PATTERN = re.compile(r"[^\W_]+")


class Lexicon(NamedTuple):
    """Term weights, allowlisted phrases, and the density that scores ``TOXICITY_THRESHOLD``."""

    weights: Mapping[str, float] = INSULT_WEIGHTS
    exceptions: Sequence[str] = ALLOWED_PHRASES
    toxic_density: float = 1.2 / LENGTH_PRIOR


def score_toxicity(documents: DataFrame, lexicon: Lexicon = Lexicon()) -> DataFrame:
    """Add ``toxicity``, from 0 to 1, and ``toxic_terms``, the normalized terms found in ``text``.

    Each row is scored independently, and a null or empty text scores 0.
    """
    matched = documents.withColumn("toxic_terms", _match_lexicon(lexicon))
    odds = (
        TOXICITY_THRESHOLD
        / (1 - TOXICITY_THRESHOLD)
        * (col("toxic_terms.density") / lexicon.toxic_density) ** 2
    )
    return matched.withColumns(
        {"toxicity": odds / (1 + odds), "toxic_terms": col("toxic_terms.terms")}
    )


def drop_toxic(documents: DataFrame, lexicon: Lexicon = Lexicon()) -> DataFrame:
    """Return the rows that score below ``TOXICITY_THRESHOLD``, preserving the input schema."""
    scored = score_toxicity(documents.select("text", struct("*").alias("row")), lexicon)
    return scored.filter(col("toxicity") < TOXICITY_THRESHOLD).select("row.*")


def learn_lexicon(
    documents: DataFrame,
    labels: DataFrame,
    base_lexicon: Lexicon = Lexicon(),
    max_terms: int = 20_000,
) -> Lexicon:
    """Extend and reweight ``base_lexicon`` using all documents that have a ``toxic`` label.

    A term's weight measures how much it raises the probability that a document is toxic. Each toxic
    document contributes only its best-supported terms; otherwise every rare word in a heavily
    duplicated text would be selected. ``max_terms`` caps the model size. Finally, the density that
    scores ``TOXICITY_THRESHOLD`` is calibrated to the point where that fraction of the labelled
    documents is toxic.

    Null labels and ids are ignored. Returns ``base_lexicon`` unless there are both toxic and
    non-toxic examples.
    """
    known_labels = broadcast_if_small(get_known_labels(labels, "toxic"))
    examples = materialize_to_parquet(
        documents.select("doc_id", "text").join(known_labels, "doc_id").drop("doc_id")
    )
    class_counts = dict(examples.groupBy("label").count().collect())
    if len(class_counts) < 2:
        return base_lexicon

    prior_weights = {
        fold(term): weight for term, weight in base_lexicon.weights.items()
    }
    candidates = _compute_term_weights(
        examples,
        prior_weights,
        class_counts[True] / sum(class_counts.values()),
        max_terms,
    )
    strong_candidates = {
        term: weight for term, weight in candidates.items() if weight >= _MIN_WEIGHT
    }
    top_terms = F.slice(
        _match_lexicon(base_lexicon._replace(weights=strong_candidates))["terms"],
        1,
        _CANDIDATES_PER_DOCUMENT,
    ).alias("terms")
    selected_terms = (
        examples.filter("label").select(top_terms).select(explode("terms")).distinct()
    )
    terms = sorted(
        {term for (term,) in selected_terms.collect()} | prior_weights.keys()
    )
    weights = prior_weights | candidates
    return _calibrate_threshold(
        base_lexicon._replace(weights={term: weights[term] for term in terms}), examples
    )


def learn_lexicon_from_training_split(
    documents: DataFrame, labels: DataFrame
) -> Lexicon:
    """Learn a lexicon from 75% of the labels, holding out the rest for evaluation."""
    return learn_lexicon(documents, labels.filter(~is_held_out(NUM_FOLDS)))


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, using a lexicon learned from 75% of the labels."""
    documents, labels = read_tables(spark, data_dir, DOCUMENTS, LABELS)
    return score_toxicity(
        documents, learn_lexicon_from_training_split(documents, labels)
    ).select(
        "doc_id",
        is_held_out(NUM_FOLDS).alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def _match_lexicon(lexicon: Lexicon) -> Column:
    """Return a struct of each text's ``density`` and distinct ``terms``, in lexicon order."""
    match_fn = partial(_match_texts, lexicon=lexicon)
    return map_texts(match_fn, "struct<density: double, terms: array<string>>", "text")


def _match_texts(texts: Sequence[bytes], lexicon: Lexicon) -> pa.Array:
    weights = {fold(term): weight for term, weight in lexicon.weights.items()}
    term_order = {term: index for index, term in enumerate(weights)}
    exceptions = set(map(fold, lexicon.exceptions))
    matcher = TermMatcher([*weights, *exceptions], str.isalnum)

    def match_sort_key(match: tuple[int, int, str]) -> tuple:
        start, end, term = match
        return start, -end, -math.inf if term in exceptions else -weights[term]

    densities, matched_terms = [], []
    for text in texts:
        normalized = normalize_homoglyphs(text.decode(errors="replace"))
        matches = matcher.find(normalized, normalize_leetspeak(normalized))
        best_term_by_span, exception_end = {}, 0
        for start, end, term in sorted(matches, key=match_sort_key):
            if term in exceptions:
                exception_end = max(exception_end, end)
            elif end > exception_end and not normalized[start:end].isdigit():
                best_term_by_span.setdefault((start, end), term)
        term_counts = Counter(best_term_by_span.values())
        total_weight = sum(weights[term] * count for term, count in term_counts.items())
        densities.append(total_weight / (normalized.count(" ") + 1 + LENGTH_PRIOR))
        matched_terms.append(sorted(term_counts, key=term_order.get))
    return make_struct_array(
        density=np.array(densities),
        terms=pa.array(matched_terms, pa.list_(pa.string())),
    )


def _compute_term_weights(
    examples: DataFrame,
    prior_weights: Mapping[str, float],
    base_rate: float,
    max_terms: int,
) -> dict[str, float]:
    """Compute weights for the seed terms and for new toxic candidates, best-supported first.

    A stem must qualify both by its occurrences and by its distinct word forms. The first check
    rejects stems with a common harmless form, and the second rejects stems with a single, heavily
    duplicated toxic form.
    """

    def smoothed_weight(toxic_col: str, total_col: str) -> Column:
        excess = (col(toxic_col) - base_rate * col(total_col)) / (1 - base_rate)
        evidence = greatest(excess + _PRIOR_DOCUMENTS * zeroifnull("prior"), lit(0))
        return evidence / (col(total_col) + _PRIOR_DOCUMENTS)

    priors = examples.sparkSession.createDataFrame(
        pa.table(
            [
                pa.array(prior_weights, pa.string()),
                pa.array(prior_weights.values(), pa.float64()),
            ],
            ["k", "v"],
        )
    ).toDF("term", "prior")
    word_counts = materialize_to_parquet(_count_words(examples))
    stem_counts = _count_stems(word_counts, priors.select("term"))
    weight = least(
        smoothed_weight("toxic", "seen"), smoothed_weight("toxic_forms", "forms")
    )
    support = coalesce("witnesses", "toxic")
    is_candidate = (support >= _MIN_TOXIC_DOCUMENTS) & (weight >= _MIN_WEIGHT)
    selected_terms = (
        word_counts.unionByName(stem_counts, allowMissingColumns=True)
        .join(priors, "term", "left")
        .filter(is_candidate | col("prior").isNotNull())
        .orderBy(isnull("prior"), (support * weight).desc(), "term")
        .limit(max_terms)
    )
    return dict(selected_terms.select("term", weight).collect())


def _count_words(examples: DataFrame) -> DataFrame:
    """Compute each normalized word's document frequency in ``toxic`` texts and overall (``seen``).

    ``witness`` is the minimum checksum of those toxic texts, so duplicates yield the same value.
    """
    sums = [F.sum(name).alias(name) for name in ("toxic", "seen")]
    return (
        examples.select("label", encode_utf8("text").alias("text"))
        .mapInArrow(
            _count_words_in_chunks,
            "term string, toxic bigint, seen bigint, witness bigint",
        )
        .groupBy("term")
        .agg(*sums, F.min("witness").alias("witness"))
    )


def _count_stems(word_counts: DataFrame, seed_terms: DataFrame) -> DataFrame:
    """Count toxic occurrences and word forms for seed stems and stems with enough support.

    Support (``witnesses``) is computed only from words in toxic texts, so most stems are never
    shuffled.
    """
    stem_lengths = [
        F.length("term") - suffix_length
        for suffix_length in range(1, MAX_SUFFIX_LENGTH + 1)
    ]
    stems = [
        when(
            length >= _MIN_STEM_LENGTH,
            concat(left("term", length), lit(SUFFIX_WILDCARD)),
        )
        for length in stem_lengths
    ]
    forms = word_counts.withColumn("term", explode(array(*stems))).dropna(subset="term")
    stem_support = (
        forms.dropna().groupBy("term").agg(count_distinct("witness").alias("witnesses"))
    )
    candidate_stems = stem_support.filter(
        col("witnesses") >= _MIN_TOXIC_DOCUMENTS
    ).join(seed_terms, "term", "full")
    return (
        forms.join(broadcast_if_small(candidate_stems), "term")
        .groupBy("term", "witnesses")
        .agg(
            F.sum("toxic").alias("toxic"),
            F.sum("seen").alias("seen"),
            F.round(F.sum(col("toxic") / col("seen")), 9).alias("toxic_forms"),
            F.count("*").alias("forms"),
        )
    )


def _count_words_in_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_text_chunks(batch["text"]):
            toxic_counts = Counter()
            total_counts = Counter()
            min_checksums = {}
            for row in sorted(
                batch[chunk].to_pylist(), key=lambda row: -zlib.crc32(row["text"])
            ):
                tokens = _WORD_PATTERN.findall(
                    normalize_homoglyphs(row["text"].decode(errors="replace"))
                )
                words = set(normalize_leetspeak(" ".join(tokens)).split())
                total_counts.update(words)
                if row["label"]:
                    toxic_counts.update(words)
                    min_checksums |= dict.fromkeys(words, zlib.crc32(row["text"]))
            yield pa.record_batch(
                {
                    "term": pa.array(total_counts, pa.string()),
                    "toxic": pa.array(
                        map(toxic_counts.get, total_counts), pa.int64()
                    ).fill_null(0),
                    "seen": pa.array(total_counts.values(), pa.int64()),
                    "witness": pa.array(
                        map(min_checksums.get, total_counts), pa.int64()
                    ),
                }
            )


def _calibrate_threshold(lexicon: Lexicon, examples: DataFrame) -> Lexicon:
    """Adjust ``toxic_density`` by the smallest amount that minimizes misclassification cost.

    A false positive costs ``TOXICITY_THRESHOLD`` and a false negative ``1 - TOXICITY_THRESHOLD``,
    so flagging a document is optimal at or above that probability.
    """
    densities = examples.select(
        "label", _match_lexicon(lexicon)["density"].alias("density")
    )
    bin_index = floor(_BINS_PER_DOUBLING * log2(col("density") / lexicon.toxic_density))
    histogram = (
        densities.filter("density > 0").groupBy(bin_index, "label").count().collect()
    )

    def cost(cutoff: int) -> float:
        misclassified = [
            (is_toxic, count)
            for bin_index, is_toxic, count in histogram
            if (bin_index >= cutoff) != is_toxic
        ]
        return round(
            sum(
                abs(is_toxic - TOXICITY_THRESHOLD) * count
                for is_toxic, count in misclassified
            ),
            6,
        )

    cutoffs = {
        0,
        *(bin_index + offset for bin_index, _, _ in histogram for offset in (0, 1)),
    }
    best_cutoff = min(cutoffs, key=lambda cutoff: (cost(cutoff), abs(cutoff), cutoff))
    factor = math.exp2(best_cutoff / _BINS_PER_DOUBLING)
    return lexicon._replace(toxic_density=lexicon.toxic_density * factor)
