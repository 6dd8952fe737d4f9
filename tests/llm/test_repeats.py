import hashlib
import os.path
import random
import re

import numpy as np
import pytest

from chartlab.llm.collection_bwt import SYMBOL_BYTES, StringCollection
from chartlab.llm.repeats import remove_repeated_spans, repeated_passages_job
from tests.helpers import load_rows
from tests.llm.corpora import (
    collect_by_id,
    documents,
    make_edge_case_texts,
    make_random_text,
)


def expected_removals(texts, window):
    """Map each document ID to its size in bytes, repeated spans and retained bytes."""
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removal_mask[start : start + window] = b"x" * window
            seen.add(data[start : start + window])
        retained = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results[doc_id] = (
            len(data),
            [run.span() for run in re.finditer(b"x+", removal_mask)],
            retained,
        )
    return results


@pytest.mark.parametrize("block_rows", [3, 1000])
@pytest.mark.parametrize("seed", range(4))
def test_suffix_array_lcp_and_bwt_match_brute_force(tmp_path, seed, block_rows):
    count, length = 1 + 6 * seed, 4
    strings = (
        np.random.default_rng(seed).random((count, length * SYMBOL_BYTES)) < 0.04
    ).view("u1")
    collection = StringCollection(strings)
    rows = collection.sorted_suffixes(tmp_path.as_uri(), block_rows)

    offsets = [
        (length - suffix_length) * SYMBOL_BYTES for suffix_length in range(length + 1)
    ]
    suffixes = [
        (bytes(row[offset:]), bytes(row[:offset]))
        for offset in offsets
        for row in strings
    ]
    assert rows.suffix.tolist() == sorted(
        range(len(suffixes)), key=lambda i: suffixes[i][0]
    )
    previous_suffix = b""
    for symbol, lcp, suffix_id in zip(*rows):
        suffix, prefix = suffixes[suffix_id]
        assert lcp == len(os.path.commonprefix([previous_suffix, suffix]))
        assert (bytes(collection.alphabet[symbol]) if symbol else b"") == prefix[
            -SYMBOL_BYTES:
        ]
        previous_suffix = suffix
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(("window", "part_pieces"), [(100, 40), (17, 10_000)])
def test_edge_cases_and_frequent_passages_match_brute_force(spark, window, part_pieces):
    rng = random.Random(0)
    passage = make_random_text("passage", 60)
    texts = make_edge_case_texts() | {
        20: passage[:80],
        21: passage[80:160],
        22: "ab" * 300,
        23: "\0" * 300,
    }
    for doc_id in range(100, 250):
        start = rng.randrange(100)
        shared_span = passage[start : start + rng.randint(60, 260)]
        texts[doc_id] = (
            make_random_text(doc_id, rng.randrange(20))
            + shared_span
            + make_random_text(-doc_id, 9)
        )
    texts[300] = texts[10][-5000:-4000]
    result = collect_by_id(
        remove_repeated_spans(documents(spark, texts), window, part_pieces)
    )
    assert {k: row[1:] for k, row in result.items()} == expected_removals(texts, window)


def test_job_matches_brute_force(spark, tiny_dir):
    texts = {row["doc_id"]: row["text"] for row in load_rows(tiny_dir, "documents")}
    expected = {
        k: (
            k,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for k, (size, spans, retained) in expected_removals(texts, 100).items()
    }
    assert collect_by_id(repeated_passages_job(spark, tiny_dir)) == expected


def test_empty_input(spark):
    assert not remove_repeated_spans(documents(spark, {})).collect()
