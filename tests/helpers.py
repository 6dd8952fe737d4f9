"""Test helpers for building small tables and comparing results regardless of row order."""

from __future__ import annotations

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from chartlab.schemas import RAW_TABLES, STORE_TABLES

ALL_TABLES = {spec.name: spec for spec in RAW_TABLES + STORE_TABLES}

SPARK_TYPE_NAMES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def write_rows(path, spec, rows):
    """Write tuples to a single Parquet file, padding short tuples with nulls."""
    records = [dict(zip(spec.columns, row)) for row in rows]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(spec.schema)), path)


def write_tables(data_dir, **rows_by_table):
    """Write all eight tables to ``data_dir``; omitted tables are written empty."""
    for name, spec in ALL_TABLES.items():
        write_rows(
            Path(data_dir) / f"{name}.parquet", spec, rows_by_table.get(name, [])
        )
    return str(data_dir)


def load_rows(data_dir, table_name):
    """Load a table's rows as dictionaries."""
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def collect_sorted(df):
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=_row_sort_key)


def assert_same_rows(actual, expected):
    """Assert that two collections of rows are equal, ignoring order and float rounding error."""
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"


def run_sql(sql, data_dir):
    """Run SQL in DuckDB over the tables in ``data_dir``; return the result's dtypes and rows."""
    with duckdb.connect() as connection:
        for name in ALL_TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.sql(sql)
        types = [
            SPARK_TYPE_NAMES.get(str(dtype), str(dtype).lower())
            for dtype in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def assert_matches_sql(df, sql, data_dir):
    """Assert that a DataFrame has the same columns, types and rows as the SQL result."""
    expected_dtypes, expected_rows = run_sql(sql, data_dir)
    assert df.dtypes == expected_dtypes
    assert_same_rows(df.collect(), expected_rows)


@contextmanager
def settings(spark, values):
    """Override the session configuration for the duration of a ``with`` block."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def simulate_cluster(spark):
    """Temporarily spread small data over many partitions and disable automatic broadcast joins."""
    return settings(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "7",
        },
    )


def _row_sort_key(row):
    non_float_key = [
        (v is None, v) for v in (None if isinstance(v, float) else v for v in row)
    ]
    return non_float_key, [round(v, 6) for v in row if isinstance(v, float)]


def _values_match(got, wanted):
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
