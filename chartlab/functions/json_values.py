"""Strictly typed parsing of JSON values stored in VARIANT columns.

A plain cast would coerce ``"61"`` or ``61.5`` to an integer and ``"yes"`` to true.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import schema_of_variant, when

from chartlab.functions.text import parse_count


def parse_json_integer(value: Column) -> Column:
    """Parse a JSON integer that fits in a bigint; return null for any other value."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def parse_json_string(value: Column) -> Column:
    """Parse a JSON string; return null for any other value."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def parse_json_count(value: Column) -> Column:
    """Parse a JSON integer or integer string as a bigint; return null for any other value."""
    is_supported_type = schema_of_variant(value).isin("BIGINT", "STRING")
    return when(is_supported_type, parse_count(value.cast("string")))


def parse_json_flag(value: Column) -> Column:
    """Return 1 for JSON ``true`` and 0 for anything else, including a missing value."""
    is_true = (schema_of_variant(value) == "BOOLEAN") & value.try_cast("boolean")
    return when(is_true, 1).otherwise(0).cast("bigint")
