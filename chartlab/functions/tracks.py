"""Column expressions for track attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    col,
    concat,
    greatest,
    lit,
    pmod,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)

from chartlab.functions.text import parse_digits
from chartlab.schemas import METADATA_COLUMNS

# Field prefixes in the search service's query syntax.
_TITLE_FIELD = "track:"
_ARTIST_FIELD = " artist:"


def build_search_key(title: Column, artist: Column) -> Column:
    """Build the search query for a song. Values are not escaped or trimmed."""
    return concat(lit(_TITLE_FIELD), title, lit(_ARTIST_FIELD), artist)


def songs_of_search_key(query: Column) -> Column:
    """Invert ``build_search_key``, returning an array of all matching ``(title, artist)`` pairs.

    There are multiple pairs if the title or artist name itself contains the field delimiter.
    """
    parts = split(substr(query, lit(len(_TITLE_FIELD) + 1)), _ARTIST_FIELD)

    def split_at(_: Column, index: Column) -> Column:
        title = array_join(F.slice(parts, 1, index), _ARTIST_FIELD)
        artist = array_join(F.slice(parts, index + 1, size(parts)), _ARTIST_FIELD)
        return when(index > 0, struct(title.alias("title"), artist.alias("artist")))

    return when(
        query.startswith(_TITLE_FIELD), array_compact(transform(parts, split_at))
    )


def release_year(release_date: Column) -> Column:
    """Extract the year from a release date with day, month or year precision."""
    return parse_digits(substring(release_date, 1, 4))


def decade(year: Column) -> Column:
    """Round a year down to a multiple of ten."""
    return year - pmod(year, lit(10))


def explicit_label(flag: Column, legacy: bool = False) -> Column:
    """Return the display label for an explicit flag. Legacy mode labels nulls as explicit."""
    null_label = "Explicit" if legacy else "Unknown"
    return (
        when(flag.isNull(), null_label)
        .when(flag == 0, "Non-Explicit")
        .otherwise("Explicit")
    )


def has_metadata() -> Column:
    """Check whether any of a song's six metadata columns is non-null."""
    return greatest(*(col(name).isNotNull() for name in METADATA_COLUMNS))


def has_listeners_and_plays() -> Column:
    """Check whether listener and play counts are both positive, as log scales require."""
    return (col("listeners") > 0) & (col("playcount") > 0)
