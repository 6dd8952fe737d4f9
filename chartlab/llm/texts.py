"""Helpers for texts as UTF-8 bytes: Arrow UDFs over size-bounded chunks, and word tokenization."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, sha2, size, unhex, when

from chartlab.llm.arrays import iter_bounded_slices, lengths_to_offsets

CHUNK_BYTES = 4 * 1024 * 1024

# ASCII whitespace: tab, line feed, vertical tab, form feed, carriage return and space.
WHITESPACE_BYTES = b"\t\n\v\f\r "


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts, flattened in order.

    Text ``i`` has the words from ``offsets[i]`` to ``offsets[i + 1]``. ``starts`` and ``ends`` are
    byte offsets relative to the text that contains the word.
    """

    values: pa.Array
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def encode_utf8(text: Column | str) -> Column:
    """Return the UTF-8 bytes of a text, treating null as empty."""
    column = col(text) if isinstance(text, str) else text
    return coalesce(column.cast("binary"), lit(b""))


def text_digest(text: Column | str) -> Column:
    """Return the binary SHA-256 digest of a text, for use as a compact join or grouping key."""
    return unhex(sha2(encode_utf8(text), 256))


def map_texts(
    func: Callable[..., pa.Array],
    return_type: str,
    text: Column | str,
    *extra_columns: Column | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to one chunk of texts at a time as an Arrow UDF, without a shuffle.

    ``func`` receives a list of ``bytes`` and an Arrow array for each of ``extra_columns``, and
    returns one value per text.
    """

    def apply(texts: pa.Array, *columns: pa.Array) -> pa.Array:
        results = [
            func(texts[chunk].to_pylist(), *(column[chunk] for column in columns))
            for chunk in iter_text_chunks(texts, chunk_bytes)
        ]
        return pa.concat_arrays(results)

    # Marked nondeterministic only so Spark does not evaluate it again for a filter on its result.
    return arrow_udf(apply, return_type).asNondeterministic()(
        encode_utf8(text), *extra_columns
    )


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices of at most ``chunk_bytes`` covering the texts. A longer text gets its own."""
    return iter_bounded_slices(pc.binary_length(texts).to_numpy() + 1, chunk_bytes)


def split_words(
    texts: Sequence[bytes], separators: bytes = WHITESPACE_BYTES
) -> TokenizedTexts:
    """Split texts into words on ``separators`` and spaces, lowercasing A-Z."""
    translation_table = bytes.maketrans(separators, b" " * len(separators))
    data = np.frombuffer(
        b" ".join([b"", *texts, b""]).translate(translation_table.lower()), np.uint8
    )
    is_word_byte = data != ord(" ")
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    starts, ends = boundaries[0::2], boundaries[1::2]
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(ends - starts)),
        pa.py_buffer(data[is_word_byte]),
    ]
    values = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).cast(
        pa.binary()
    )

    text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
    offsets = np.searchsorted(starts, text_starts)
    base_offsets = np.repeat(text_starts[:-1], np.diff(offsets))
    return TokenizedTexts(values, offsets, starts - base_offsets, ends - base_offsets)


def remove_spans(text: Column | str, spans: Column) -> Column:
    """Return the bytes of a text with ``spans`` removed.

    ``spans`` must be sorted, non-overlapping structs of ``start`` and ``end``. Only texts with at
    least one span are sent from the JVM to Python.
    """
    has_spans = size(spans) > 0
    remaining_bytes = map_texts(
        _remove_spans_in_chunk, "binary", when(has_spans, encode_utf8(text)), spans
    )
    return when(has_spans, remaining_bytes).otherwise(encode_utf8(text))


def _remove_spans_in_chunk(texts: Sequence[bytes], spans: pa.Array) -> pa.Array:
    def remove_from_text(text: bytes, text_spans: list[dict[str, int]]) -> bytes:
        starts = [0, *(span["end"] for span in text_spans)]
        ends = [*(span["start"] for span in text_spans), len(text)]
        return b"".join(text[start:end] for start, end in zip(starts, ends))

    return pa.array(map(remove_from_text, texts, spans.to_pylist()), pa.binary())
