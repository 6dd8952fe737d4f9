"""Exact substring deduplication: remove spans that occur earlier in the corpus, by suffix sorting.

A single suffix array over the whole corpus cannot be built in parallel, so the corpus is
partitioned into string collections such that identical byte windows always land in the same one:

1. ``anchors`` splits every text into pieces. Only their locations are shuffled, and a piece whose
   anchor is unique cannot contain a duplicate.
2. The remaining pieces are fetched and shuffled by anchor. Each task sorts its suffixes with
   ``collection_bwt`` to find identical windows. All but the first occurrence are duplicates.
3. Skewed anchors are salted. The first occurrences within each salted group are regrouped by a
   longer anchor, and finally by the whole window, until no group is skewed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    inline,
    lag,
    least,
    length,
    lit,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from chartlab import filesystem
from chartlab.llm import anchors
from chartlab.llm.arrays import (
    columns_to_numpy,
    expand_ranges,
    lengths_to_offsets,
    runs,
    rebatch_by_group,
)
from chartlab.llm.collection_bwt import SYMBOL_BYTES, StringCollection
from chartlab.llm.crowding import salt_skewed_groups
from chartlab.llm.tables import DOCUMENTS, deduplicate_by_key, materialize_to_parquet
from chartlab.llm.texts import text_digest, encode_utf8, remove_spans
from chartlab.operators.joins import broadcast_if_small, join_aggregate
from chartlab.runtime import materialize, create_scratch_dir
from chartlab.sources.tables import read_table

WINDOW_BYTES = 100
MAX_WINDOW_BYTES = 4096
PIECES_PER_SALT = 2500

# The pieces of a long text are fetched in groups, by start offset, in segments of this many bytes.
_SEGMENT_BYTES = 256 * 1024
_RUN_SCHEMA = "doc_id bigint, start int, windows int, lead int, piece binary"


def remove_repeated_spans(
    documents: DataFrame,
    window: int = WINDOW_BYTES,
    pieces_per_salt: int = PIECES_PER_SALT,
) -> DataFrame:
    """Return one row per ``doc_id`` with ``n_bytes``, repeated ``spans`` and the bytes ``kept``.

    A byte of the UTF-8 text is repeated if it lies in a sequence of ``window`` bytes that also
    occurs earlier: in a document with a smaller id, or at a smaller offset in the same document.
    ``spans`` are the maximal runs of such bytes, with a ``start`` and an exclusive ``end``. They
    may split a multi-byte character, so ``kept`` is binary.

    A null text, or one shorter than the window, has no spans. Rows with a null id are dropped, and
    rows are deduplicated by id, so a document is never a duplicate of itself.
    """
    if not SYMBOL_BYTES <= window <= MAX_WINDOW_BYTES or pieces_per_salt < 2:
        raise ValueError(
            f"Need a window of {SYMBOL_BYTES} to {MAX_WINDOW_BYTES} bytes and parts of two or more"
        )
    texts = deduplicate_by_key(documents, "doc_id", "text").select(
        col("doc_id").cast("bigint"), encode_utf8("text").alias("text")
    )
    eligible_texts = texts.filter(length("text") >= window)
    duplicates = broadcast_if_small(_find_exact_duplicates(eligible_texts))
    repeated_runs = _find_repeated_windows(
        eligible_texts.join(duplicates, "doc_id", "left_anti"), window, pieces_per_salt
    )
    full_text_runs = duplicates.select("doc_id", lit(0), col("n_bytes") - window + 1)

    spans = coalesce("spans", array())
    return texts.join(
        _merge_spans(repeated_runs.union(full_text_runs), window), "doc_id", "left"
    ).select(
        "doc_id",
        length("text").cast("bigint").alias("n_bytes"),
        spans.alias("spans"),
        remove_spans("text", spans).alias("kept"),
    )


def repeated_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 100-byte substrings that occur earlier, and summarize the result per document."""
    removed_bytes = aggregate(
        "spans", lit(0), lambda acc, span: acc + span.end - span.start
    )
    return remove_repeated_spans(read_table(spark, data_dir, DOCUMENTS)).select(
        "doc_id",
        "n_bytes",
        removed_bytes.cast("bigint").alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def _find_exact_duplicates(texts: DataFrame) -> DataFrame:
    """Return the documents identical to an earlier one, so each distinct text is indexed once."""
    digest_columns = text_digest("text").alias("digest"), length("text").alias(
        "n_bytes"
    )
    digests = materialize(texts.select("doc_id", *digest_columns))
    first_ids = digests.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    duplicates = join_aggregate(digests, first_ids, ["digest"]).filter(
        "doc_id > first_id"
    )
    return duplicates.select("doc_id", "n_bytes")


def _find_repeated_windows(
    texts: DataFrame, window: int, pieces_per_salt: int
) -> DataFrame:
    """Return runs ``(doc_id, start, windows)`` of consecutive windows that also occur earlier."""
    spark = texts.sparkSession
    work_uri = filesystem.get_qualified_uri(
        spark, create_scratch_dir(spark, "suffixes")
    )
    detect_repeats = partial(
        _detect_repeats_in_pieces, window=window, work_uri=work_uri
    )
    locations = materialize_to_parquet(_find_shared_anchor_locations(texts, window))
    pieces = _fetch_pieces(locations, texts, window)
    repeated_run_dfs = []
    for stride in chain(
        [math.isqrt(window - anchors.get_anchor_length(window))], repeat(1)
    ):
        salted = salt_skewed_groups(
            pieces, ["anchor"], ["doc_id", "start"], pieces_per_salt, locations
        )
        partitioned = salted.repartition("anchor", "part").sortWithinPartitions(
            "anchor", "part"
        )
        classified = materialize_to_parquet(
            partitioned.mapInArrow(detect_repeats, _RUN_SCHEMA)
        )
        repeated_run_dfs.append(
            classified.filter("piece IS NULL").select("doc_id", "start", "windows")
        )
        unresolved = classified.filter("piece IS NOT NULL")
        if not unresolved.count():
            return reduce(DataFrame.union, repeated_run_dfs)
        pieces = locations = _lengthen_anchors(unresolved, window, stride)


def _find_shared_anchor_locations(texts: DataFrame, window: int) -> DataFrame:
    """Return the locations of the pieces whose anchor is not unique, without their bytes.

    To avoid skew, only one piece per anchor and chunk is partitioned by anchor, with the chunk's
    count. The others are already known to be shared and are distributed evenly. The texts are
    sorted first, so a task retried after an executor loss builds the same chunks and sends every
    piece to the same partition.
    """
    find_pieces = partial(anchors.find_pieces, window=window)
    partition_key = when(col("count") == 0, xxhash64("doc_id", "start")).otherwise(
        col("anchor")
    )
    total_count = F.sum("count").over(Window.partitionBy(partition_key))
    return (
        texts.sortWithinPartitions("doc_id")
        .mapInArrow(find_pieces, f"{anchors.PIECE_SCHEMA}, count int")
        .withColumn("count", total_count)
        .filter("count != 1")
        .drop("count")
    )


def _fetch_pieces(locations: DataFrame, texts: DataFrame, window: int) -> DataFrame:
    location_columns = locations.drop("doc_id").columns
    piece = substring("text", col("start") + 1, col("windows") + window - 1)
    return (
        locations.repartition("doc_id")
        .groupBy("doc_id", floor(col("start") / _SEGMENT_BYTES))
        .agg(collect_list(struct(*location_columns)).alias("places"))
        .join(texts, "doc_id")
        .select("doc_id", "text", inline("places"))
        .select("doc_id", *location_columns, piece.alias("piece"))
    )


def _lengthen_anchors(pieces: DataFrame, window: int, stride: int) -> DataFrame:
    """Split pieces into bands of ``stride`` windows, each anchored on the bytes its windows share.

    A window's band depends only on the offset of the original anchor within it, so identical
    windows still get the same anchor.
    """
    lead, band = col("lead"), col("band")
    bands = sequence(
        *((x / stride).cast("int") for x in (lead - col("windows") + 1, lead))
    )
    last_offset = lead - band * stride
    first_offset = greatest(last_offset - stride + 1, lit(0))
    num_windows = least(last_offset + 1, "windows") - first_offset
    return pieces.withColumn("band", explode(bands)).select(
        "doc_id",
        (col("start") + first_offset).alias("start"),
        num_windows.alias("windows"),
        (lead - first_offset).alias("lead"),
        xxhash64(band, substring("piece", last_offset + 1, window - stride + 1)).alias(
            "anchor"
        ),
        substring("piece", first_offset + 1, num_windows + window - 1).alias("piece"),
    )


def _merge_spans(repeated_runs: DataFrame, window: int) -> DataFrame:
    """Merge each document's runs into ``spans``. Runs share no windows, so their ends ascend too."""
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    is_span_start = coalesce(col("start") > lag("end").over(doc_window), lit(True))
    is_span_end = coalesce(col("end") < F.lead("start").over(doc_window), lit(True))
    boundaries = [
        sort_array(collect_list(name)).alias(name) for name in ("start", "end")
    ]
    return (
        repeated_runs.withColumn("end", col("start") + col("windows") + window - 1)
        .withColumns(
            {
                "start": when(is_span_start, col("start")),
                "end": when(is_span_end, col("end")),
            }
        )
        .groupBy("doc_id")
        .agg(*boundaries)
        .select("doc_id", arrays_zip("start", "end").alias("spans"))
    )


def _detect_repeats_in_pieces(
    batches: Iterator[pa.RecordBatch], window: int, work_uri: str
) -> Iterator[pa.RecordBatch]:
    """Yield runs of repeated windows, with a null ``piece``, and unresolved runs, with their bytes.

    A run is unresolved if it occurs first in its salted group but may occur earlier in another.
    """
    for table in rebatch_by_group(batches, ["anchor", "part"]):
        table = table.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        column_names = ("doc_id", "start", "windows", "lead", "parts")
        doc_ids, starts, window_counts, leads, salt_counts = columns_to_numpy(
            table, *column_names
        )
        pieces = table["piece"].to_pylist()
        is_first = _mark_first_occurrences(pieces, leads, window, work_uri)

        offsets, piece_ids = expand_ranges(0, window_counts)
        run_starts, run_lengths = runs(piece_ids, is_first)
        should_emit = ~is_first[run_starts] | (salt_counts[piece_ids[run_starts]] > 1)
        run_starts = run_starts[should_emit]
        run_lengths = run_lengths[should_emit].astype(np.int32)
        piece_ids = piece_ids[run_starts]
        offsets = offsets[run_starts].astype(np.int32)
        run_bytes = [None] * len(run_starts)
        for run in np.flatnonzero(is_first[run_starts]):
            run_bytes[run] = pieces[piece_ids[run]][offsets[run] :][
                : run_lengths[run] + window - 1
            ]
        columns = [
            doc_ids[piece_ids],
            starts[piece_ids] + offsets,
            run_lengths,
            leads[piece_ids] - offsets,
        ]
        yield pa.record_batch(
            [*columns, pa.array(run_bytes, pa.binary())], [*column_names[:-1], "piece"]
        )


def _mark_first_occurrences(
    pieces: list[bytes], leads: np.ndarray, window: int, work_uri: str
) -> np.ndarray:
    """Return a mask over all windows of the pieces, in order, that is true for first occurrences.

    The pieces are padded to align their anchors to a symbol boundary. Identical windows then have
    the same ``prefix_length`` bytes before their first whole symbol. Two windows are identical if
    and only if the suffixes from that symbol match for the rest of the window, and the preceding
    symbols end in the same bytes.
    """
    sizes = np.fromiter(map(len, pieces), np.int32)
    padding = -leads % SYMBOL_BYTES
    positions = np.arange(
        math.ceil((padding + sizes).max() / SYMBOL_BYTES) * SYMBOL_BYTES, dtype="i4"
    )
    is_data = (positions >= padding[:, None]) & (positions < (padding + sizes)[:, None])
    strings = np.zeros(is_data.shape, np.uint8)
    strings[is_data] = np.frombuffer(b"".join(pieces), np.uint8)
    collection = StringCollection(strings)
    suffixes = collection.sorted_suffixes(work_uri)

    window_offsets = lengths_to_offsets(sizes - window + 1)
    suffix_lengths, piece_ids = np.divmod(suffixes.suffix, len(pieces))
    suffix_starts = len(positions) - suffix_lengths * SYMBOL_BYTES - padding[piece_ids]
    offsets_from_last_window = suffix_starts - (sizes - window)[piece_ids]
    is_first = np.zeros(window_offsets[-1], bool)
    for prefix_length in range(SYMBOL_BYTES):
        selected = np.flatnonzero(
            (suffix_starts >= prefix_length)
            & (offsets_from_last_window <= prefix_length)
        )
        prefix_bytes = collection.alphabet[suffixes.symbol[selected]]
        prefix_bytes[:, : SYMBOL_BYTES - prefix_length] = 0
        keys = [
            np.cumsum(suffixes.common < window - prefix_length)[selected],
            *prefix_bytes.view(np.int64).T,
        ]
        key_names = [f"key_{index}" for index in range(len(keys))]
        table = pa.table(
            [*keys, window_offsets[piece_ids[selected]] + suffix_starts[selected]],
            [*key_names, "number"],
        )
        first_occurrences = table.group_by(key_names, use_threads=False).aggregate(
            [("number", "min")]
        )
        is_first[first_occurrences["number_min"].to_numpy() - prefix_length] = True
    return is_first
