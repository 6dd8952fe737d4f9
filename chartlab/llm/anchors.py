"""Minimizer-based text splitting: identical byte windows map to pieces with the same anchor.

A window's anchor is its minimizer, the fixed-length substring with the lowest hash, so it depends
only on the window's content. A piece is a run of consecutive windows that share one occurrence of
an anchor (Roberts et al., "Reducing storage requirements for biological sequence comparison",
2004). Anchors only partition the pieces, so hash collisions affect performance, not correctness.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from chartlab.llm.arrays import lengths_to_offsets, runs
from chartlab.llm.texts import iter_text_chunks

# A piece has ``windows`` windows, the first at ``start``. ``lead`` is the anchor's offset from it.
PIECE_SCHEMA = "doc_id bigint, start int, windows int, lead int, anchor bigint"

_WINDOWS_PER_BATCH = 64 * 1024
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


def get_anchor_length(window: int) -> int:
    """Return the anchor length. Longer anchors match less often by chance but yield more pieces."""
    return window // 3


def find_pieces(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Split ``(doc_id, text)`` rows into pieces, pre-aggregating anchor counts per text chunk.

    ``count`` holds the anchor's frequency in the chunk on its first piece and zero on the rest.
    """
    for batch in batches:
        for chunk_slice in iter_text_chunks(batch["text"]):
            texts = batch["text"][chunk_slice].to_pylist()
            data = np.frombuffer(b"".join(texts), np.uint8)
            offsets = lengths_to_offsets([len(text) for text in texts])
            batch_starts = range(0, len(data) - window + 1, _WINDOWS_PER_BATCH)
            if not batch_starts:
                continue
            piece_batches = (
                _split_window_batch(data, offsets, start, window)
                for start in batch_starts
            )
            doc_indices, *span_columns, anchors = map(
                np.concatenate, zip(*piece_batches)
            )
            columns = [
                batch["doc_id"][chunk_slice].take(doc_indices),
                *(c.astype(np.int32) for c in span_columns),
            ]
            names = ["doc_id", "start", "windows", "lead", "anchor", "count"]
            yield pa.record_batch(
                [*columns, anchors, _count_at_first_occurrence(anchors)], names
            )


def _split_window_batch(
    data: np.ndarray, offsets: np.ndarray, batch_start: int, window: int
) -> tuple[np.ndarray, ...]:
    """Return each piece's document index, start, windows, lead and anchor for one window batch."""
    anchor_length = get_anchor_length(window)
    hashes = data[batch_start : batch_start + _WINDOWS_PER_BATCH + window - 1].astype(
        np.uint64
    )
    for shift in _iter_doubling_shifts(anchor_length):
        mixed = hashes[:-shift] * _ODD_MULTIPLIER
        hashes = (mixed ^ mixed >> np.uint64(29)) + hashes[shift:]

    # Pack the position into the low bits so that ties resolve to the leftmost hash.
    minima = hashes * _ODD_MULTIPLIER & ~_LOW_32_BITS_MASK | np.arange(
        len(hashes), dtype=np.uint64
    )
    for shift in _iter_doubling_shifts(window - anchor_length + 1):
        minima = np.minimum(minima[:-shift], minima[shift:])

    doc_starts = (
        offsets[(offsets > batch_start) & (offsets < batch_start + len(minima))]
        - batch_start
    )
    starts = np.sort(np.concatenate([runs(minima)[0], doc_starts]), kind="stable")
    doc_indices = np.searchsorted(offsets, batch_start + starts, "right") - 1
    ends = np.minimum(
        np.append(starts[1:], len(minima)),
        offsets[doc_indices + 1] - batch_start - window + 1,
    )
    starts, ends, doc_indices = (
        values[ends > starts] for values in (starts, ends, doc_indices)
    )
    anchor_positions = (minima[starts] & _LOW_32_BITS_MASK).astype(np.int64)
    starts_in_doc = batch_start + starts - offsets[doc_indices]
    return (
        doc_indices,
        starts_in_doc,
        ends - starts,
        anchor_positions - starts,
        hashes[anchor_positions].view(np.int64),
    )


def _iter_doubling_shifts(length: int) -> Iterator[int]:
    """Yield the doubling shifts that extend a sliding-window value from 1 to ``length`` bytes."""
    width = 1
    while width < length:
        yield (shift := min(width, length - width))
        width += shift


def _count_at_first_occurrence(anchors: np.ndarray) -> np.ndarray:
    codes = pa.array(anchors).dictionary_encode().indices.to_numpy()
    is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
    return (np.bincount(codes)[codes] * is_first).astype(np.int32)
