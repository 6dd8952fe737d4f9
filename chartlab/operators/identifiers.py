"""Consecutive, stable surrogate keys for tables without auto-increment."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from chartlab.operators.joins import join_aggregate
from chartlab.operators.ordering import NumberedRows, Order, number_rows
from chartlab.runtime import run_in_parallel, materialize
from chartlab.sources.tables import Table


def largest_id(id_column: str, tables: Sequence[DataFrame]) -> int:
    """Return the maximum id across ``tables``, or 0 if there are no ids."""
    ids = reduce(DataFrame.union, (table.select(id_column) for table in tables))
    return ids.agg(zeroifnull(F.max(id_column))).first()[0]


def get_max_ids(id_columns: Sequence[str], tables: Sequence[DataFrame]) -> DataFrame:
    """Return one row with the maximum of each id column across ``tables``, scanning each once.

    The result can replace those tables in ``assign_surrogate_keys`` until a larger id is written.
    """
    combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)
    return materialize(combined.agg(*(F.max(name).alias(name) for name in id_columns)))


def assign_surrogate_keys(
    df: DataFrame, order: Order, id_column: str, id_tables: Sequence[DataFrame]
) -> NumberedRows:
    """Assign consecutive ids in ``order``, starting above the maximum id in ``id_tables``.

    ``id_tables`` should include the tables that reference the id, so that an orphaned foreign key
    never ends up pointing at a new row.
    """
    numbered, max_id = run_in_parallel(
        df.sparkSession,
        partial(number_rows, df, order, id_column),
        partial(largest_id, id_column, id_tables),
    )
    return NumberedRows(
        numbered.rows.withColumn(id_column, col(id_column) + max_id), numbered.size
    )


def insert_missing_rows(
    table: Table,
    candidates: DataFrame,
    natural_key: str,
    order: Order,
    referenced_by: Sequence[DataFrame],
) -> int:
    """Append the candidates (one per natural key) missing from ``table`` and return their count."""
    (id_column,) = table.spec.key
    existing = table.read_matching(candidates.select(natural_key))
    missing = candidates.join(existing, natural_key, "left_anti")
    numbered = assign_surrogate_keys(
        missing, order, id_column, [table.read(), *referenced_by]
    )
    return table.append(numbered.rows) if numbered.size else 0


def lookup_surrogate_key(
    df: DataFrame, table: Table, natural_key: str, how: str = "inner"
) -> DataFrame:
    """Add each row's id from ``table`` by natural key, using the lowest if several match."""
    (id_column,) = table.spec.key
    existing = table.read_matching(df.select(natural_key))
    ids = existing.groupBy(natural_key).agg(F.min(id_column).alias(id_column))
    return join_aggregate(df, ids, [natural_key], how)
