import functools
import math
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when

from chartlab.llm.language_model import language_model_scores_job, score_documents
from chartlab.llm.lattice import SEGMENT_BYTES, Lattice, PieceTrie
from chartlab.llm.subwords import load_vocabulary, build_vocabulary
from tests.helpers import load_rows
from tests.llm.corpora import collect_by_id, documents, make_edge_case_texts

PIECES = [b"a", b"b", b"ab", b"bab", b"aaaa", b" ", b" ka", b"ro", b"mi", b"xx"]
VOCABULARY = build_vocabulary(
    (piece, -1 - rank / 2) for rank, piece in enumerate(PIECES)
)
SCORES = dict(zip(*VOCABULARY))
TRIE = PieceTrie(VOCABULARY.pieces)


def enumerate_segmentations(word):
    if not word:
        yield []
    for end in range(1, len(word) + 1):
        if word[:end] in SCORES:
            yield from (
                [word[:end], *rest] for rest in enumerate_segmentations(word[end:])
            )


@functools.cache
def log_probability(word):
    prefix_log_probs = [0.0]
    for end in range(1, len(word) + 1):
        starts = [
            start for start in range(max(end - 4, 0), end) if word[start:end] in SCORES
        ]
        prefix_log_probs.append(
            np.logaddexp.reduce(
                [prefix_log_probs[s] + SCORES[word[s:end]] for s in starts]
            )
        )
    return prefix_log_probs[-1]


@pytest.mark.parametrize("stretch", [1, 3, SEGMENT_BYTES])
@settings(deadline=None)
@given(
    st.lists(
        st.text("abé", min_size=1, max_size=8).map(str.encode), min_size=1, max_size=5
    )
)
def test_lattice_sums_over_all_segmentations(stretch, words):
    word_probs, expected_counts = [], Counter()
    for count, word in enumerate(words, start=1):
        segmentations = [
            (math.exp(sum(map(SCORES.get, pieces))), pieces)
            for pieces in enumerate_segmentations(word)
        ]
        word_probs.append(sum(prob for prob, _ in segmentations))
        for prob, pieces in segmentations:
            for piece in pieces:
                expected_counts[piece] += count * prob / word_probs[-1]
    lattice = Lattice(words, TRIE, stretch)
    assert lattice.log_probabilities(VOCABULARY.scores) == pytest.approx(
        np.log(word_probs)
    )
    actual_counts = lattice.expected_uses(
        VOCABULARY.scores, np.arange(1, len(words) + 1)
    )
    assert actual_counts[:-1] == pytest.approx(
        [expected_counts[piece] for piece in VOCABULARY.pieces]
    )


def test_long_word_is_scored_without_truncation_in_bounded_memory():
    word = b"abaaaab" * 20_000
    tracemalloc.start()
    lattice = Lattice([word], TRIE)
    piece_counts = lattice.expected_uses(VOCABULARY.scores, np.array([2]))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 50 * len(word)
    assert piece_counts[:-1] @ list(map(len, VOCABULARY.pieces)) == pytest.approx(
        2 * len(word)
    )
    assert lattice.log_probabilities(VOCABULARY.scores) == pytest.approx(
        [log_probability(word)]
    )


def test_edge_cases_match_brute_force(spark):
    texts = make_edge_case_texts() | {30: "ab" * 2 * SEGMENT_BYTES}
    held_out = when(col("doc_id") > 0, col("doc_id") % 3 == 2)
    scored_df = score_documents(
        documents(spark, texts), VOCABULARY, held_out, 0, common_words=5
    )
    tokens = {
        k: [*(text or "").encode().lower().split(), None] for k, text in texts.items()
    }
    is_held_out = {k: k > 0 and k % 3 == 2 for k in texts}
    counts = Counter(token for k in texts if not is_held_out[k] for token in tokens[k])
    total = counts.total()

    result = collect_by_id(scored_df)
    assert result.keys() == texts.keys()
    for k, row in result.items():
        baseline_score = sum(
            math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens[k]
        )
        score = VOCABULARY.scores[-1] + sum(
            log_probability(b" " + t) for t in tokens[k][:-1]
        )
        known_count = sum(token in counts for token in tokens[k])
        assert row[1:5] == (is_held_out[k], len(tokens[k]), known_count, total)
        assert row[5:] == pytest.approx((baseline_score, score / math.log(10)))


def test_adaptation_improves_held_out_likelihood(spark, tiny_dir):
    vocabulary = load_vocabulary()
    assert np.exp(vocabulary.scores).sum() == pytest.approx(1)
    result = collect_by_id(
        language_model_scores_job(spark, tiny_dir).filter("held_out")
    )
    texts = [
        row["text"]
        for row in load_rows(tiny_dir, "documents")
        if row["doc_id"] in result
    ]
    words = [b" " + word for word in " ".join(texts).encode().lower().split()]
    initial_log_probs = Lattice(words, PieceTrie(vocabulary.pieces)).log_probabilities(
        vocabulary.scores
    )
    assert (
        0.8 * initial_log_probs.sum() / math.log(10)
        < sum(row.score for row in result.values())
        < 0
    )


@pytest.mark.parametrize("texts", [{1: "ab"}, {}], ids=["all_held_out", "empty"])
def test_vocabulary_is_unchanged_without_training_data(spark, texts):
    result = score_documents(
        documents(spark, texts), VOCABULARY, lit(True), 1
    ).collect()
    score = (log_probability(b" ab") + VOCABULARY.scores[-1]) / math.log(10)
    assert result == [(k, True, 2, 0, 0, 0.0, pytest.approx(score)) for k in texts]
