"""Document scoring with a unigram subword language model, marginalised over all segmentations.

A text is tokenized into lower-cased words, each prefixed with a space, followed by an end token.
No piece spans two words, so a text's lattice is the concatenation of its word lattices: each
distinct word is scored once, and a document's score is the sum of its token scores. The most
frequent words are sent to the tasks in a bounded lookup table. Only rare and overlong words are
joined, so no text is shuffled. If an overlong word is frequent, adaptive query execution splits
the skewed join partition.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, explode, length, lit, log10, zeroifnull

from chartlab.llm.arrays import (
    columns_to_numpy,
    expand_ranges,
    make_list_array,
    make_struct_array,
)
from chartlab.llm.lattice import Lattice, PieceTrie
from chartlab.llm.subwords import Vocabulary, load_vocabulary
from chartlab.llm.tables import (
    DOCUMENTS,
    is_held_out,
    deduplicate_by_key,
    materialize_to_parquet,
)
from chartlab.llm.texts import map_texts, split_words, iter_text_chunks, encode_utf8
from chartlab.sources.tables import read_table

NUM_FOLDS = 7
ADAPTATION_STEPS = 2
MAX_COMMON_WORDS = 250_000

# Total pseudo-count given to the vocabulary's original scores when they are used as a prior.
PRIOR_PIECE_COUNT = 10_000

_MAX_COMMON_WORD_BYTES = 64
_MAX_LATTICE_BYTES = 128 * 1024
_END_TOKEN = b""
_METRIC_COLUMNS = ("n_known", "base_score", "score")

Batches = Iterator[pa.RecordBatch]


def score_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    held_out: Column,
    num_steps: int = ADAPTATION_STEPS,
    common_words: int = MAX_COMMON_WORDS,
) -> DataFrame:
    """Return one row per ``doc_id`` with the log10 probability of its text under two models.

    ``score`` is the marginal probability under ``vocabulary``. The pieces are fixed, but their
    scores are first adapted to the training documents (those not ``held_out``) with ``num_steps``
    steps of expectation-maximisation. ``base_score`` comes from a word-level unigram model of the
    same documents with add-one smoothing. ``n_tokens`` counts the words plus the end token,
    ``n_known`` counts those seen in training, and ``train_tokens`` is the training token total.

    A null or empty text has only the end token. A null ``held_out`` is treated as false. Rows with
    a null id are dropped, and duplicate ids are deduplicated.
    """
    flagged = documents.select(
        "doc_id", "text", held_out.eqNullSafe(True).alias("held_out")
    )
    texts = deduplicate_by_key(flagged, *flagged.columns)
    counts = materialize_to_parquet(count_tokens(texts))
    sum_cols = ["seen", "count", (F.col("count") > 0).cast("int")]
    n_total, n_train, n_distinct = counts.agg(
        *(zeroifnull(F.sum(col)) for col in sum_cols)
    ).first()

    trie = PieceTrie(vocabulary.pieces)
    scores = adapt_scores(vocabulary, trie, counts, num_steps)
    score_fn = partial(_score_tokens, trie=trie, scores=scores)
    tokens = materialize_to_parquet(
        counts.select(
            "token",
            "seen",
            (F.col("count") > 0).cast("double").alias("n_known"),
            log10((F.col("count") + 1) / (n_train + n_distinct + 1)).alias(
                "base_score"
            ),
            map_texts(
                score_fn, "double", "token", chunk_bytes=_MAX_LATTICE_BYTES
            ).alias("score"),
        )
    )
    return _sum_token_metrics(
        texts, tokens, _collect_common_tokens(tokens, n_total, common_words)
    ).select(
        "doc_id",
        "held_out",
        "n_tokens",
        F.col("n_known").cast("bigint"),
        lit(n_train).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def count_tokens(texts: DataFrame) -> DataFrame:
    """Count occurrences of each ``token`` in training (``count``) and in all texts (``seen``).

    A token is the bytes of a word, or the empty byte string for the end of a text.
    """
    return (
        texts.select(encode_utf8("text").alias("text"), "held_out")
        .mapInArrow(_count_tokens_in_chunks, "token binary, count bigint, seen bigint")
        .groupBy("token")
        .agg(F.sum("count").alias("count"), F.sum("seen").alias("seen"))
    )


def adapt_scores(
    vocabulary: Vocabulary, trie: PieceTrie, counts: DataFrame, num_steps: int
) -> np.ndarray:
    """Re-estimate the vocabulary's scores from expected piece counts in the training tokens."""
    scores = vocabulary.scores
    train_counts = counts.filter("count > 0").select("token", "count")
    for _ in range(num_steps):
        e_step = partial(_compute_expected_counts, trie=trie, scores=scores)
        expected_df = (
            train_counts.mapInArrow(e_step, "piece bigint, uses double")
            .groupBy("piece")
            .sum("uses")
        )
        piece_ids, piece_counts = columns_to_numpy(
            expected_df.toDF("piece", "uses").toArrow(), "piece", "uses"
        )
        weights = np.bincount(
            piece_ids, piece_counts, len(scores)
        ) + PRIOR_PIECE_COUNT * np.exp(vocabulary.scores)
        scores = np.log(weights / weights.sum())
    return scores


def language_model_scores_job(
    spark: SparkSession, data_dir: str, vocabulary_file: str | None = None
) -> DataFrame:
    """Score every document with a subword model adapted on six of seven folds."""
    documents = read_table(spark, data_dir, DOCUMENTS)
    return score_documents(
        documents, load_vocabulary(vocabulary_file), is_held_out(NUM_FOLDS)
    )


def _collect_common_tokens(tokens: DataFrame, n_total: int, limit: int) -> pa.Table:
    """Collect up to ``limit`` short, frequent tokens. At most ``16 * limit`` pass the filter."""
    is_common = (F.col("seen") >= n_total / (16 * limit)) & (
        length("token") <= _MAX_COMMON_WORD_BYTES
    )
    common = tokens.filter(is_common).orderBy(desc("seen"), "token").limit(limit)
    return common.drop("seen").toArrow().combine_chunks()


def _sum_token_metrics(
    texts: DataFrame, tokens: DataFrame, common: pa.Table
) -> DataFrame:
    """Compute ``n_tokens`` and the sum of each token metric per document."""
    metric_fields = ", ".join(f"{name}: double" for name in _METRIC_COLUMNS)
    schema = f"struct<n_tokens: bigint, {metric_fields}, rare: array<binary>>"
    sums = map_texts(
        partial(_sum_common_token_metrics, common=common), schema, "text"
    ).alias("sums")
    common_sums = materialize_to_parquet(
        texts.select("*", sums).select("doc_id", "held_out", "sums.*")
    )
    rare_sums = (
        common_sums.select("doc_id", explode("rare").alias("token"))
        .join(tokens, "token")
        .groupBy("doc_id")
        .agg(*(F.sum(name).alias(f"rare_{name}") for name in _METRIC_COLUMNS))
    )
    totals = {
        name: F.col(name) + zeroifnull(f"rare_{name}") for name in _METRIC_COLUMNS
    }
    return common_sums.join(rare_sums, "doc_id", "left").withColumns(totals)


def _tokenize(texts: Sequence[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Return all words followed by one end token per text, and each token's text index."""
    words = split_words(texts)
    _, text_indices = expand_ranges(0, np.diff(words.offsets))
    tokens = pa.concat_arrays([words.values, pa.repeat(_END_TOKEN, len(texts))])
    return tokens, np.append(text_indices, np.arange(len(texts)))


def _count_tokens_in_chunks(batches: Batches) -> Batches:
    for batch in batches:
        for chunk in iter_text_chunks(batch["text"]):
            tokens, text_indices = _tokenize(batch["text"][chunk].to_pylist())
            encoded = tokens.dictionary_encode()
            codes, (held_out,) = encoded.indices.to_numpy(), columns_to_numpy(
                batch[chunk], "held_out"
            )
            total_counts = np.bincount(codes)
            train_counts = total_counts - np.bincount(
                codes[held_out[text_indices]], minlength=len(total_counts)
            )
            yield pa.record_batch(
                {
                    "token": encoded.dictionary,
                    "count": train_counts,
                    "seen": total_counts,
                }
            )


def _compute_expected_counts(
    batches: Batches, trie: PieceTrie, scores: np.ndarray
) -> Batches:
    piece_counts = np.zeros(len(scores))
    for batch in batches:
        is_end = pc.equal(batch["token"], _END_TOKEN)
        piece_counts[-1] += batch["count"].filter(is_end).to_numpy().sum()
        words = batch.filter(pc.invert(is_end))
        for chunk in iter_text_chunks(words["token"], _MAX_LATTICE_BYTES):
            lattice = _build_lattice(words["token"][chunk].to_pylist(), trie)
            piece_counts += lattice.expected_uses(
                scores, words["count"][chunk].to_numpy()
            )
    yield pa.record_batch(
        {"piece": np.flatnonzero(piece_counts), "uses": piece_counts[piece_counts != 0]}
    )


def _score_tokens(
    tokens: Sequence[bytes], trie: PieceTrie, scores: np.ndarray
) -> pa.Array:
    word_log_probs = _build_lattice(tokens, trie).log_probabilities(scores)
    is_end = [token == _END_TOKEN for token in tokens]
    return pa.array(np.where(is_end, scores[-1], word_log_probs) / math.log(10))


def _build_lattice(words: Sequence[bytes], trie: PieceTrie) -> Lattice:
    return Lattice([b" " + word for word in words], trie)


def _sum_common_token_metrics(texts: Sequence[bytes], common: pa.Table) -> pa.Array:
    tokens, text_indices = _tokenize(texts)
    lookup_indices = pc.index_in(tokens, common["token"]).fill_null(-1).to_numpy()
    sums = {
        name: np.bincount(
            text_indices, np.append(common[name].to_numpy(), 0.0)[lookup_indices]
        )
        for name in _METRIC_COLUMNS
    }
    rare_indices = np.flatnonzero(lookup_indices < 0)
    rare_indices = rare_indices[np.argsort(text_indices[rare_indices], kind="stable")]
    rare_tokens = make_list_array(
        tokens.take(rare_indices), text_indices[rare_indices], len(texts)
    )
    return make_struct_array(
        n_tokens=np.bincount(text_indices), **sums, rare=rare_tokens
    )
