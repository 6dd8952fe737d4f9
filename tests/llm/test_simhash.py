import itertools
import random
import re

import numpy as np
import pytest
import xxhash

from chartlab.llm import pigeonhole
from chartlab.llm.hamming import find_hamming_edges
from chartlab.llm.simhash import find_near_duplicates, simhash_duplicates_job
from tests.helpers import load_rows
from tests.llm.corpora import (
    collect_by_id,
    documents,
    make_edge_case_texts,
    make_random_text,
    brute_force_components,
)


def fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def is_near(first, second):
    return ((first ^ second) % 2**64).bit_count() <= 3


def expected_groups(texts):
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in texts.items()}
    components = brute_force_components(
        fingerprints, lambda a, b: is_near(fingerprints[a], fingerprints[b])
    )
    return {doc_id: (fingerprints[doc_id], components[doc_id]) for doc_id in texts}


def test_job_matches_brute_force(spark, tiny_dir):
    texts = {row["doc_id"]: row["text"] for row in load_rows(tiny_dir, "documents")}
    groups = expected_groups(texts)
    expected = {
        k: (k, f"{simhash:016x}", component_id)
        for k, (simhash, component_id) in groups.items()
    }
    assert collect_by_id(simhash_duplicates_job(spark, tiny_dir)) == expected


def test_edge_cases_and_near_duplicates_match_brute_force(spark):
    texts = make_edge_case_texts() | {
        100 + i: f"{make_random_text('base', 900)} {make_random_text(i, 2)}"
        for i in range(20)
    }
    result = collect_by_id(find_near_duplicates(documents(spark, texts)))
    assert {
        k: (r.fingerprint % 2**64, r.component_id) for k, r in result.items()
    } == (expected_groups(texts))
    assert len({row.component_id for row in result.values()}) < len(
        {row.fingerprint for row in result.values()}
    )


def test_empty_input(spark):
    assert not find_near_duplicates(documents(spark, {})).collect()


@pytest.mark.parametrize("partition_count", [2, 3, 5])
def test_components_match_brute_force_across_bit_partitions_and_bucket_splits(
    spark, partition_count
):
    rng = random.Random(partition_count)
    values = [rng.getrandbits(64) for _ in range(60)]
    for _ in range(400):
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([1, 3, 3, 4]))
        )
        values.append(rng.choice([values[0], rng.choice(values)]) ^ flip_mask)
    values = {value - 2**63 for value in values}
    df = spark.createDataFrame([(value,) for value in values], "v bigint").coalesce(2)
    edges = set(
        map(
            frozenset,
            find_hamming_edges(df, "v", 3, partition_count, part_rows=16).collect(),
        )
    )
    components = brute_force_components(values, lambda a, b: frozenset((a, b)) in edges)
    assert components == brute_force_components(values, is_near)


def test_thresholds_minimize_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(0).random((3, 5, 50)).cumsum(axis=1)
    feasible = [
        t for t in itertools.product(range(-1, 4), repeat=3) if sum(t) == 3 - 3 + 1
    ]
    for query, thresholds in enumerate(pigeonhole.allocate_thresholds(costs).T):
        optimal = min(
            feasible, key=lambda t: costs[range(3), np.add(t, 1), query].sum()
        )
        assert tuple(thresholds) == optimal


def test_correlated_bits_share_a_partition():
    bits = np.tile(np.random.default_rng(0).integers(0, 2, (500, 4)), 16)
    partitions = pigeonhole.group_correlated_bits(bits.T @ bits, len(bits), 4)
    assert sorted(map(sorted, partitions)) == [
        list(range(first, 64, 4)) for first in range(4)
    ]


def test_counts_candidates_by_hamming_distance():
    histogram = np.random.default_rng(0).integers(0, 9, 32)
    counts = pigeonhole.count_by_distance(histogram, 3)
    for distance, value in itertools.product(range(4), range(32)):
        neighbors = [
            other for other in range(32) if (other ^ value).bit_count() == distance
        ]
        assert counts[distance, value] == histogram[neighbors].sum()


def test_partition_count_decreases_with_corpus_size():
    assert [pigeonhole.choose_partition_count(10**e, 3) for e in (5, 8, 10)] == [
        4,
        3,
        2,
    ]
