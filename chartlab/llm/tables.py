"""Corpus table schemas, deduplication by key, and materialization of intermediate results."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, max_by, struct
from pyspark.sql.types import ArrayType, FloatType

from chartlab import filesystem
from chartlab.operators.joins import broadcast_if_small
from chartlab.runtime import create_scratch_dir
from chartlab.schemas import BIGINT, INT, TEXT, TableSpec

DOCUMENTS = TableSpec(
    "documents",
    {"doc_id": BIGINT, "text": TEXT, "lang": TEXT, "source": TEXT, "n_chars": BIGINT},
)
EMBEDDINGS = TableSpec(
    "embeddings", {"vec_id": BIGINT, "embedding": ArrayType(FloatType()), "label": INT}
)
PAGES = TableSpec("pages", {"page_id": BIGINT, "url": TEXT, "html": TEXT})
BENCHMARK = TableSpec("benchmark", {"item_id": BIGINT, "text": TEXT})
LABELS = TableSpec("labels", {"doc_id": BIGINT, "quality": INT, "toxic": INT})

HELD_OUT_FOLD = 2

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_UNORDERABLE_TYPE_PATTERN = re.compile(r"\bmap<|\bvariant\b(?!:)")


def is_held_out(num_folds: int) -> Column:
    """Return whether a row's ``doc_id`` hashes to the held-out fold, which no model trains on."""
    return crc32(col("doc_id").cast("string")) % num_folds == HELD_OUT_FOLD


def quote_columns(names: Iterable[str]) -> list[Column]:
    """Return backtick-quoted columns, so a dot in a name is not parsed as struct field access."""
    return [col("`" + name.replace("`", "``") + "`") for name in names]


def deduplicate_by_key(df: DataFrame, key: str, *columns: str) -> DataFrame:
    """Select ``key`` and ``columns``, with one row per non-null key.

    Among rows that share a key, the greatest by ``columns`` is kept, so non-null values take
    precedence over nulls. Maps and variants are compared as strings. Only rows with duplicate keys
    are shuffled, and finding them reads only the key column.
    """
    value_columns = quote_columns(columns)
    df = df.select(key, *value_columns).filter(col(key).isNotNull())
    duplicate_keys = broadcast_if_small(
        df.groupBy(key).count().filter("count > 1").select(key)
    )
    if duplicate_keys.isEmpty():
        return df
    sort_keys = [
        column.cast("string") if _UNORDERABLE_TYPE_PATTERN.search(dtype) else column
        for column, (_, dtype) in zip(value_columns, df.dtypes[1:])
    ]
    max_row = max_by(struct(*value_columns), struct(*sort_keys)).alias("row")
    deduplicated = (
        df.join(duplicate_keys, key, "left_semi")
        .groupBy(key)
        .agg(max_row)
        .select(key, "row.*")
    )
    return df.join(duplicate_keys, key, "left_anti").unionByName(deduplicated)


def get_known_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return ``doc_id`` and a boolean ``label`` for rows where ``label_col`` is not null.

    Conflicting labels for a document resolve to true.
    """
    non_null_labels = labels.select(
        "doc_id", (col(label_col).cast("int") > 0).alias("label")
    ).dropna()
    return non_null_labels.groupBy("doc_id").agg(F.max("label").alias("label"))


def materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Write a large DataFrame to Parquet in the shared scratch directory and read it back.

    Upstream shuffle files are deleted immediately instead of waiting for garbage collection,
    so a chain of such steps needs only the disk space of its largest step.
    """
    spark = df.sparkSession
    path = filesystem.join(create_scratch_dir(spark, "work"), "rows")
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)
