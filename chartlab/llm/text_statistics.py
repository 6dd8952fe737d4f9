"""Text statistics that separate prose from low-quality text in any space-delimited language."""

from __future__ import annotations

import operator
import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from chartlab.llm.arrays import make_struct_array
from chartlab.llm.texts import map_texts

_PUNCTUATION = ".,;:'\"?-()"

# ASCII character classes, each measured as a fraction of a text's bytes.
CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "punctuation": _PUNCTUATION,
    "symbols": "".join(char for char in string.punctuation if char not in _PUNCTUATION),
    "spaces": " \t",
    "line_breaks": "\n",
}
RATIO_FIELDS = (*CHARACTER_CLASSES, "stuttered_words", "reused_words", "reused_lines")


def compute_text_statistics(text: Column | str) -> Column:
    """Return a struct of ``n_words`` and the ``RATIO_FIELDS``, all 0 for a null or empty text.

    Words are split on ASCII whitespace. ``stuttered_words`` measures consecutive duplicate words,
    while ``reused_words`` and ``reused_lines`` measure duplicates of any earlier word or line.
    """
    ratio_schema = ", ".join(f"{name}: double" for name in RATIO_FIELDS)
    return map_texts(
        _compute_chunk_statistics, f"struct<n_words: bigint, {ratio_schema}>", text
    )


def _compute_chunk_statistics(texts: Sequence[bytes]) -> pa.Array:
    class_masks = np.zeros((len(CHARACTER_CLASSES), 256))
    for row, characters in zip(class_masks, CHARACTER_CLASSES.values()):
        row[list(characters.encode())] = 1

    word_counts = np.zeros(len(texts), np.int64)
    ratios = np.zeros((len(texts), len(RATIO_FIELDS)))
    for row, text in enumerate(texts):
        if words := text.split():
            lines = text.splitlines()
            word_counts[row] = len(words)
            ratios[row] = (
                *class_masks
                @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
                / len(text),
                sum(map(operator.eq, words, words[1:])) / len(words),
                1 - len(set(words)) / len(words),
                1 - sum(map(len, set(lines))) / sum(map(len, lines)),
            )
    return make_struct_array(n_words=word_counts, **dict(zip(RATIO_FIELDS, ratios.T)))
