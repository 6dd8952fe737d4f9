"""Expressions that find the credit line in an entry's labels and parse its artists."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    get,
    lit,
    regexp_replace,
    replace,
    split,
    substring_index,
    when,
)

from chartlab.functions.text import WHITESPACE_PATTERN, normalize_whitespace

# Artist separators in a credit line, longest first. They also match inside words, because
# scraping concatenates hyperlinked names with the separator between them ("AnnFeaturingBo").
SEPARATORS = (
    "Featuring",
    "featuring",
    "Feat.",
    "feat.",
    "Feat",
    "feat",
    "With",
    "with",
    "&",
    ",",
    "/",
)

# Uppercased text of the badges that mark a new or re-entering song on a chart page.
STATUS_BADGES = ("NEW", "RE-ENTRY", "REENTRY", "RE ENTRY", "RE-\nENTRY")

# The lookahead keeps the regex engine from trying every alternative at every character.
_SEPARATOR_FIRST_CHARS = "".join(sorted({re.escape(sep[0]) for sep in SEPARATORS}))
_SEPARATOR_PATTERN = (
    f"(?=[{_SEPARATOR_FIRST_CHARS}])(?:{'|'.join(map(re.escape, SEPARATORS))})"
)
_MEMBER_LIST_PATTERN = rf"(?dm)^([^:\n]*+):[^\n]*+{WHITESPACE_PATTERN}*+\z"


def is_credit_label(label: Column) -> Column:
    """Check that a label can be a credit line: not a number, a badge or under two characters."""
    return ~label.rlike(rf"(?is)\A(?:[0-9]+|{'|'.join(STATUS_BADGES)}|.?)\z")


def first_credit_label(labels: Column) -> Column:
    """Return the first label in the array that can be a credit line, or null."""
    return get(F.filter(labels, is_credit_label), 0)


def normalize_credit(credit: Column) -> Column:
    """Remove any member list, replace separators with ``" & "`` and normalize whitespace.

    A member list is the text after a colon on the last line, as in ``"Crew: Ann, Bo"``.
    """
    without_members = when(
        credit.contains(":"), regexp_replace(credit, _MEMBER_LIST_PATTERN, "$1")
    ).otherwise(credit)
    delimited = regexp_replace(without_members, _SEPARATOR_PATTERN, " & ")
    return normalize_whitespace(
        when(credit.contains("And"), _split_concatenated_words(delimited)).otherwise(
            delimited
        )
    )


def main_artist(credit: Column) -> Column:
    """Return the first credited artist. This name is the artist's natural key, even if empty."""
    return substring_index(normalize_credit(credit), " & ", 1)


def credited_artists(credit: Column) -> Column:
    """Return an array of the distinct non-empty artists in a credit line, in billing order."""
    return array_distinct(array_remove(split(normalize_credit(credit), " ?& ?"), ""))


def _split_concatenated_words(text: Column) -> Column:
    """Convert ``"AnnAnd Bo"`` to ``"Ann And Bo"``.

    Camel-case boundaries are matched left to right without overlap, so in ``"McRaeAnd"`` only
    ``Rae`` is marked. A slash is a safe marker because the separators have already been replaced.
    """
    marked = regexp_replace(text, "([a-z])([A-Z][a-z]+)", "$1/$2")
    return replace(replace(marked, lit("/And"), lit(" And")), lit("/"))
