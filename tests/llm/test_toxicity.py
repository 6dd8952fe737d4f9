"""Tests for toxicity scoring. All insults in this module are synthetic test data."""

from statistics import mean

import pytest

from chartlab.llm.folding import fold
from chartlab.llm.toxicity import (
    TOXICITY_THRESHOLD,
    Lexicon,
    drop_toxic,
    learn_lexicon,
    score_toxicity,
    toxicity_job,
)
from tests.helpers import load_rows
from tests.llm.corpora import (
    collect_by_id,
    documents,
    make_edge_case_texts,
    make_random_text,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"

TOXIC_TEXTS = [
    "You idiot, you MORON!!",
    "you 1d10t, you m0r0n",
    "$cum and 1mbec1le",
    "\N{CYRILLIC SMALL LETTER DZE}cum and m\N{GREEK SMALL LETTER OMICRON}ron",
    "\N{FULLWIDTH LATIN SMALL LETTER I}diot and mo\N{ZERO WIDTH SPACE}ron",
    "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}DIOT and sc\N{COMBINING LONG STROKE OVERLAY}um",
    "pond scum, but also scum and an idiot",
]
NON_TOXIC_TEXTS = [
    "an oxymoron about idiotypes and scumbling",
    "Pond\n scum and soap scum in the idiot-proof trash can",
    f"idiot {make_random_text(0, 3000)} moron",
    "one idiot",
]


def test_detects_obfuscated_terms_and_respects_allowlist(spark):
    df = spark.createDataFrame(
        [(text,) for text in TOXIC_TEXTS + NON_TOXIC_TEXTS], "text string"
    )
    scored_rows = score_toxicity(df.coalesce(1)).collect()
    assert [
        row.text for row in scored_rows if row.toxicity >= TOXICITY_THRESHOLD
    ] == TOXIC_TEXTS
    assert all(0 <= row.toxicity < 1 for row in scored_rows)


@pytest.mark.parametrize("texts", [make_edge_case_texts(), {}], ids=["odd", "empty"])
def test_non_toxic_rows_pass_through_unchanged(spark, texts):
    docs = documents(spark, texts).withColumnRenamed("score", "toxicity")
    assert drop_toxic(docs).collect() == docs.collect()
    assert {row.toxicity for row in score_toxicity(docs).collect()} <= {0.0}


def test_labels_add_terms_and_override_default_weights(spark):
    texts = {i: f"{make_random_text(i, 40)} clown" for i in range(100, 300)}
    texts |= {i: f"zorq {make_random_text(i, 40)} zorq" for i in range(300, 320)}
    rare_words = " ".join(f"w{'x' * length}" for length in range(50))
    texts |= {i: f"zorq {rare_words} zorq" for i in range(320, 330)}
    labels = [(doc_id, int(doc_id >= 300)) for doc_id in texts] + [
        (300, 0),
        (None, 1),
        (0, None),
    ]
    lexicon = learn_lexicon(
        documents(spark, texts | make_edge_case_texts()),
        spark.createDataFrame(labels, LABELS_SCHEMA),
    )
    assert lexicon.weights["zorq"] > 0.9 and lexicon.weights["ciown"] < 0.1
    assert sum(term.startswith("wx") for term in lexicon.weights) < 5


def test_word_matches_only_highest_weighted_term(spark):
    lexicon = Lexicon(
        {"zorq*": 0.5, "zorqa*": 0.7, "zorqas": 0.6, "zorqo": 0.9}, ["zorqid"]
    )
    expected = {
        "z0rqen!": ["zorq*"],
        "zorqas": ["zorqa*"],
        "zorqo": ["zorqo"],
        "zorq azorqa zorqenenen zorqid": [],
    }
    df = spark.createDataFrame([(text,) for text in expected], "text string").coalesce(
        1
    )
    assert (
        dict(score_toxicity(df, lexicon).select("text", "toxic_terms").collect())
        == expected
    )


def test_learns_stems_from_distinct_texts_not_duplicates(spark):
    suffixes = "a en os ut ar em ix".split()
    clean_texts = [
        f"{make_random_text(i, 40)} murk{suffixes[i % 7] if i < 30 else ''} drana"
        for i in range(200)
    ]
    toxic_texts = [
        f"{make_random_text(suffix, 40)} zorq{suffix} dran{suffix}"
        for suffix in suffixes
    ]
    toxic_texts += ["idiot murky vebna vebnb vebnc"] * 60 + [
        "idiot murked",
        "idiot murkop",
    ]
    texts = dict(enumerate(clean_texts + toxic_texts))
    labels_df = spark.createDataFrame(
        [(i, int(i >= len(clean_texts))) for i in texts], LABELS_SCHEMA
    )
    learned_weights = learn_lexicon(documents(spark, texts), labels_df).weights
    new_terms = learned_weights.keys() - map(fold, Lexicon().weights)
    assert {term for term in new_terms if term.endswith("*")} == {"zorq*"}


def test_default_lexicon_is_unchanged_without_labels(spark):
    labels_df = spark.createDataFrame([], LABELS_SCHEMA)
    assert learn_lexicon(documents(spark, {}), labels_df) == Lexicon()


def test_held_out_precision_and_recall(spark, data_root):
    data_dir = data_root / "sf0.1"
    result = collect_by_id(toxicity_job(spark, str(data_dir)).filter("held_out"))
    labels = [row for row in load_rows(data_dir, "labels") if row["doc_id"] in result]
    assert (
        mean(row["toxic"] for row in labels if result[row["doc_id"]].predicted) >= 0.98
    )
    assert (
        mean(result[row["doc_id"]].predicted for row in labels if row["toxic"]) >= 0.95
    )
    # Low-quality text can be labeled toxic even when no insults remain, so require higher recall on prose.
    toxic_prose_ids = [
        row["doc_id"] for row in labels if row["toxic"] and row["quality"]
    ]
    assert mean(result[doc_id].predicted for doc_id in toxic_prose_ids) >= 0.98
