"""Load a pretrained SentencePiece vocabulary as a unigram distribution over byte strings."""

from __future__ import annotations

import os
from collections.abc import Iterable
from pathlib import Path
from typing import NamedTuple

import numpy as np
from sentencepiece import SentencePieceProcessor

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"

# The character SentencePiece uses to represent the space before a word.
_WORD_BOUNDARY_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"


class Vocabulary(NamedTuple):
    """Subword pieces and their natural log probabilities, with a final score for end-of-text."""

    pieces: list[bytes]
    scores: np.ndarray


def build_vocabulary(scored_pieces: Iterable[tuple[bytes, float]]) -> Vocabulary:
    """Build a normalized vocabulary from scored pieces, summing the probabilities of duplicates.

    Missing single bytes and end-of-text get the lowest given score, so any text can be segmented.
    """
    scores: dict[bytes, float] = {}
    for piece, score in scored_pieces:
        scores[piece] = np.logaddexp(scores.get(piece, -np.inf), score)
    min_score = min(scores.values(), default=0.0)
    scores = {bytes([code]): min_score for code in range(256)} | scores
    log_weights = np.array([*scores.values(), min_score])
    return Vocabulary(list(scores), log_weights - np.logaddexp.reduce(log_weights))


def load_vocabulary(model_file: str | None = None) -> Vocabulary:
    """Load a SentencePiece model, by default ``DEFAULT_MODEL_FILE`` in ``$TOKENIZER_DIR``.

    A unigram model stores log probabilities, which are used as is. A BPE model stores negated
    ranks, which are converted to probabilities using Zipf's law.
    """
    path = model_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
    model = SentencePieceProcessor(model_file=str(path))
    special_token_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    piece_ids = [
        i
        for i in range(model.get_piece_size())
        if not any(check(i) for check in special_token_checks)
    ]
    pieces = [
        model.id_to_piece(i).replace(_WORD_BOUNDARY_MARKER, " ").encode()
        for i in piece_ids
    ]
    scores = np.array([model.get_score(i) for i in piece_ids])
    if np.array_equal(scores, np.round(scores)):
        scores = -np.log1p(np.clip(-scores, 0, len(piece_ids)))
    return build_vocabulary(zip(pieces, scores))
