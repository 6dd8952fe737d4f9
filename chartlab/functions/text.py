"""Column expressions for text normalization, parsing and formatting."""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lower, regexp_replace, translate, trim, when

# Unicode whitespace. Java's \s and Spark's trim both miss the non-breaking space.
WHITESPACE_PATTERN = r"[\t-\r\x1c-\x20\x85\p{Z}]"

# Maps accented lowercase letters in the Unicode Latin blocks to their ASCII base letters.
_ACCENTED_TO_ASCII = {
    letter: match[1].lower()
    for letter in map(chr, [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)])
    if (
        match := re.match(
            "LATIN SMALL LETTER ([A-Z]) WITH ", unicodedata.name(letter, "")
        )
    )
}


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace to a single space and trim both ends."""
    return trim(regexp_replace(text, f"{WHITESPACE_PATTERN}+", " "))


def fold_title(title: Column) -> Column:
    """Lowercase a title and normalize its whitespace, preserving accents and punctuation."""
    return normalize_whitespace(lower(title))


def strip_accents(lowered: Column) -> Column:
    """Remove precomposed and combining Latin accents from already lowercased text."""
    translated = translate(
        lowered, "".join(_ACCENTED_TO_ASCII), "".join(_ACCENTED_TO_ASCII.values())
    )
    return regexp_replace(translated, r"\p{InCombiningDiacriticalMarks}", "")


def is_digits(text: Column) -> Column:
    """Check whether the text is non-empty and contains only ASCII digits."""
    return text.rlike(r"\A[0-9]+\z")


def parse_digits(text: Column) -> Column:
    """Parse unsigned ASCII digits as a bigint; return null for other text or on overflow."""
    return when(is_digits(text), text.try_cast("bigint"))


def parse_count(text: Column) -> Column:
    """Parse optionally signed, space-padded ASCII digits as a bigint; otherwise return null."""
    return when(text.rlike(r"\A *[+-]?[0-9]+ *\z"), text.try_cast("bigint"))


def plain_number(value: Column) -> Column:
    """Format a number as a string that round-trips, expanding ``1.25E7`` to ``12500000.0``."""
    text = value.cast("string")
    fixed_point = when(
        text.rlike("E[0-9]"), text.try_cast("decimal(38, 12)").cast("string")
    )
    return coalesce(regexp_replace(fixed_point, r"(?<!\.)0+\z", ""), text)
