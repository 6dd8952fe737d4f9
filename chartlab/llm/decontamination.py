"""Detect benchmark contamination in training documents, using one FM-index per shard.

A shard is a few megabytes of consecutive documents, indexed at word level in the task that reads
them. The benchmark is sent to the tasks in blocks of bounded size, so the corpus is never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    length,
    lit,
    pmod,
    sha2,
    size,
    struct,
    xxhash64,
    zeroifnull,
)

from chartlab.llm.arrays import (
    expand_ranges,
    make_list_array,
    lengths_to_offsets,
    runs,
    make_struct_array,
)
from chartlab.llm.fm_index import FMIndex
from chartlab.llm.tables import BENCHMARK, DOCUMENTS, materialize_to_parquet
from chartlab.llm.texts import (
    CHUNK_BYTES,
    TokenizedTexts,
    map_texts,
    split_words,
    encode_utf8,
    remove_spans,
)
from chartlab.sources.tables import read_tables

WINDOW_WORDS = 10
BLOCK_BYTES = 16 * 1024 * 1024

# Words are split on every non-alphanumeric ASCII character.
SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())

_END_OF_SHARD, _END_OF_TEXT, _FIRST_WORD = range(3)
_FINDINGS_SCHEMA = (
    "struct<n_words: bigint, n_hit: bigint, items: array<string>,"
    " spans: array<struct<start: bigint, end: bigint>>>"
)


class _PhraseBlock(NamedTuple):
    """The n-grams of a block of benchmark items, stored as ranges into ``words``."""

    words: pa.DictionaryArray
    starts: np.ndarray
    lengths: np.ndarray
    items: pa.DictionaryArray


def find_contamination(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = CHUNK_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Annotate each document with the n-gram overlap between its ``text`` and the benchmark.

    ``benchmark_df`` has the columns ``item_id`` and ``text``. An n-gram is ``window_words``
    consecutive words of an item, or the whole item if it is shorter. A document word is a hit if
    it lies within a matching n-gram. Adds the columns ``n_words``, ``n_hit``, ``items`` (the IDs of
    the matching items, as sorted strings), ``spans`` (the byte ranges of consecutive hits) and
    ``clean_text`` (the text with those spans removed).

    A null or empty text has no words. Duplicate items count once, and an item with a null ID
    produces hits but is not listed. Each ``block_bytes`` of the benchmark costs one pass over the
    documents.
    """
    empty_findings = struct(lit(0), lit(0), array(), array()).cast(_FINDINGS_SCHEMA)
    df = documents_df.withColumn("spans", empty_findings)
    for block_idx, phrases in enumerate(
        _iter_phrase_blocks(benchmark_df, window_words, block_bytes)
    ):
        search_fn = partial(_search_shard, phrases=phrases)
        findings = map_texts(
            search_fn, _FINDINGS_SCHEMA, "text", "spans", chunk_bytes=shard_bytes
        )
        df = (materialize_to_parquet(df) if block_idx else df).withColumn(
            "spans", findings
        )

    field_names = ("n_words", "n_hit", "items", "spans")
    df = df.withColumns({name: col("spans")[name] for name in field_names})
    return df.withColumn(
        "clean_text", remove_spans("text", col("spans")).cast("string")
    )


def drop_contaminated(documents_df: DataFrame, benchmark_df: DataFrame) -> DataFrame:
    """Return the documents that contain no benchmark n-gram, with their columns unchanged.

    The whole document is dropped because the text around a test question often leaks its answer.
    """
    annotated_df = find_contamination(
        documents_df.select("text", struct("*").alias("row")), benchmark_df
    )
    return annotated_df.filter("n_hit = 0").select("row.*")


def decontamination_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a benchmark 10-gram."""
    return find_contamination(
        *read_tables(spark, data_dir, DOCUMENTS, BENCHMARK)
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("bigint").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def _iter_phrase_blocks(
    benchmark_df: DataFrame, window: int, block_bytes: int
) -> Iterator[_PhraseBlock]:
    """Yield n-grams for about ``block_bytes`` of the benchmark at a time, in at least one block."""
    items_df = benchmark_df.select(
        col("item_id").cast("string"), encode_utf8("text").alias("text")
    ).distinct()
    total_bytes = items_df.agg(
        F.sum(length("text") + zeroifnull(length("item_id")))
    ).first()[0]
    num_blocks = math.ceil((total_bytes or 1) / block_bytes)
    for block_idx in range(num_blocks):
        block = items_df.filter(
            pmod(xxhash64("item_id", "text"), num_blocks) == block_idx
        ).toArrow()
        words = split_words(block["text"].to_pylist(), SEPARATORS)
        word_counts = np.diff(words.offsets)
        lengths = np.minimum(word_counts, window)
        starts, item_indices = expand_ranges(
            words.offsets[:-1], np.where(word_counts, word_counts - lengths + 1, 0)
        )
        item_ids = block["item_id"].combine_chunks().dictionary_encode()
        yield _PhraseBlock(
            words.values.dictionary_encode(),
            starts,
            lengths[item_indices],
            item_ids.take(item_indices),
        )


def _search_shard(
    texts: Sequence[bytes], earlier: pa.StructArray, phrases: _PhraseBlock
) -> pa.Array:
    """Search a shard for ``phrases`` and merge the matches with the ``earlier`` blocks' findings."""
    words = split_words(texts, SEPARATORS)
    _, word_to_text = expand_ranges(0, np.diff(words.offsets))
    occurrences, matches = _find_occurrences(words, phrases)
    starts = occurrences["start"].to_numpy()
    lengths = occurrences["length"].to_numpy()

    text_matches = pa.table(
        {"text": word_to_text[starts], "match": occurrences["match"]}
    )
    text_matches = (
        _drop_duplicate_rows(text_matches)
        .join(matches, "match", use_threads=False)
        .select(["text", "item"])
    )
    previous_items = earlier.field("items")
    previous_matches = pa.table(
        [pc.list_parent_indices(previous_items), previous_items.flatten()],
        text_matches.schema,
    )
    items = _drop_duplicate_rows(
        pa.concat_tables([previous_matches, text_matches.drop_null()])
    )
    items = items.sort_by([("text", "ascending"), ("item", "ascending")])

    is_hit = _mask_words_in_spans(words, earlier.field("spans"))
    for offset in range(lengths.max(initial=0)):
        is_hit[starts[lengths > offset] + offset] = True
    hits = np.flatnonzero(is_hit)
    run_starts, run_lengths = runs(hits - np.arange(len(hits)), word_to_text[hits])
    spans = make_struct_array(
        start=words.starts[hits[run_starts]],
        end=words.ends[hits[run_starts] + run_lengths - 1],
    )
    return make_struct_array(
        n_words=np.diff(words.offsets),
        n_hit=np.diff(np.searchsorted(hits, words.offsets)),
        items=make_list_array(
            items["item"].combine_chunks(), items["text"].to_numpy(), len(texts)
        ),
        spans=make_list_array(spans, word_to_text[hits[run_starts]], len(texts)),
    )


def _find_occurrences(
    words: TokenizedTexts, phrases: _PhraseBlock
) -> tuple[pa.Table, pa.Table]:
    """Build an FM-index over ``words`` and search it for ``phrases``.

    Returns the tables ``(match, start, length)`` and ``(match, item)``. Identical phrases share a
    match ID and are located only once, regardless of how many items contain them.
    """
    encoded = words.values.dictionary_encode()
    text = np.insert(
        encoded.indices.to_numpy() + _FIRST_WORD, words.offsets[1:], _END_OF_TEXT
    )
    index = FMIndex(np.append(text, np.int32(_END_OF_SHARD)))

    codes = (
        pc.index_in(phrases.words.dictionary, encoded.dictionary)
        .fill_null(-1)
        .to_numpy()
    )
    symbols = codes[phrases.words.indices.to_numpy()] + _FIRST_WORD
    unknown_cumsum = lengths_to_offsets(symbols < _FIRST_WORD)
    candidates = np.flatnonzero(
        unknown_cumsum[phrases.starts]
        == unknown_cumsum[phrases.starts + phrases.lengths]
    )
    first_rows, counts = index.search(
        symbols, phrases.starts[candidates], phrases.lengths[candidates]
    )
    matched = candidates[counts > 0]
    first_rows = first_rows[counts > 0]
    counts = counts[counts > 0]

    lengths = phrases.lengths[matched]
    match_ids = lengths * (len(text) + 1) + first_rows
    _, unique_indices = np.unique(match_ids, return_index=True)
    rows, match_indices = expand_ranges(
        first_rows[unique_indices], counts[unique_indices]
    )
    positions = index.locate(rows)
    occurrences = {
        "match": match_ids[unique_indices][match_indices],
        "start": positions
        - np.searchsorted(np.flatnonzero(text == _END_OF_TEXT), positions),
        "length": lengths[unique_indices][match_indices],
    }
    items = phrases.items.take(matched).dictionary_decode()
    return pa.table(occurrences), _drop_duplicate_rows(
        pa.table({"match": match_ids, "item": items})
    )


def _mask_words_in_spans(words: TokenizedTexts, spans: pa.ListArray) -> np.ndarray:
    mask = np.zeros(len(words.values), bool)
    for text_idx, span in zip(
        pc.list_parent_indices(spans).to_pylist(), spans.flatten().to_pylist()
    ):
        word_slice = slice(*words.offsets[text_idx : text_idx + 2])
        mask[word_slice][
            slice(
                *np.searchsorted(words.starts[word_slice], [span["start"], span["end"]])
            )
        ] = True
    return mask


def _drop_duplicate_rows(table: pa.Table) -> pa.Table:
    return table.group_by(table.column_names, use_threads=False).aggregate([])
