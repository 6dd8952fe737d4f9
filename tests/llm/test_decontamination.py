import re

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chartlab.llm.decontamination import decontamination_job, find_contamination
from chartlab.llm.fm_index import FMIndex, build_suffix_array
from chartlab.statements import load_statement
from tests.helpers import assert_same_rows
from tests.llm.corpora import documents, make_edge_case_texts, make_random_text

BENCHMARK_SCHEMA = "item_id bigint, text string"
QUESTION = "a b c d e f g h i j k l"
BENCHMARK_ITEMS = [
    (9, QUESTION),
    (10, QUESTION),
    (10, QUESTION),
    (2, "Two, WORDS!"),
    (3, None),
    (4, "?!"),
]
BENCHMARK_ITEMS += [(None, "one"), (5, "la " * 10), (6, "ÀÉ")]

symbol_lists = st.lists(st.integers(1, 3), max_size=60)


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def expected_contamination(text):
    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in BENCHMARK_ITEMS:
        item_words = tokenize(item_text)
        n = min(len(item_words), 10)
        ngrams = [item_words[i : i + n] for i in range(len(item_words) - n + 1)]
        for start in range(len(words) if item_words else 0):
            if words[start : start + n] in ngrams:
                matched_positions.update(range(start, start + n))
                matched_ids.add(item_id)
    return len(words), len(matched_positions), sorted(map(str, matched_ids - {None}))


@settings(deadline=None)
@given(
    symbol_lists, st.lists(symbol_lists.filter(len).map(lambda s: s[:4]), min_size=1)
)
def test_fm_index_locates_all_occurrences(symbols, patterns):
    text = [*symbols, 1, 2, 3, 0]
    assert build_suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:]
    )
    index = FMIndex(np.array(text))
    lengths = np.array([len(pattern) for pattern in patterns])
    match_ranges = index.search(
        np.concatenate(patterns), np.cumsum(lengths) - lengths, lengths
    )
    for pattern, first_row, count in zip(patterns, *match_ranges):
        expected_starts = [
            i for i in range(len(text)) if text[i : i + len(pattern)] == pattern
        ]
        assert (
            sorted(index.locate(np.arange(first_row, first_row + count)))
            == expected_starts
        )


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 40, "block_bytes": 40}], ids=str)
def test_edge_cases_match_brute_force(spark, sizes):
    texts = make_edge_case_texts() | {
        50: "é: A-b c;d e f g\nh i j k, and so on",
        51: "a b c d e",
        52: "f g h i j k l",
        53: "la " * 25,
        54: f"{make_random_text(1, 2000)} {QUESTION} two words",
    }
    docs = documents(spark, texts)
    result = find_contamination(
        docs, spark.createDataFrame(BENCHMARK_ITEMS, BENCHMARK_SCHEMA), **sizes
    ).collect()
    assert len(result) == len(texts) + 3
    for row in result:
        assert (row.n_words, row.n_hit, row["items"]) == expected_contamination(
            row.text
        )
        assert (
            len(tokenize(row.clean_text)) == row.n_words - row.n_hit
            and row.row == "clash"
        )
    assert {row.doc_id: row.clean_text for row in result}[50] == "é: , and so on"


def test_empty_tables(spark):
    empty_df, benchmark_df = (
        spark.createDataFrame(rows, BENCHMARK_SCHEMA) for rows in ([], BENCHMARK_ITEMS)
    )
    assert not find_contamination(documents(spark, {}), benchmark_df).collect()
    result = find_contamination(documents(spark, {1: QUESTION}), empty_df).collect()
    assert {row.n_hit for row in result} == {0}


def test_job_matches_reference_sql(spark, small_dir):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.read_parquet(f"{small_dir}/{name}.parquet").create_view(name)
        expected = conn.sql(load_statement("benchmark_overlap")).fetchall()
    assert any(row[-1] for row in expected)
    assert_same_rows(decontamination_job(spark, small_dir).collect(), expected)
