"""Versioned Parquet tables with explicit schemas, incremental appends and merge-on-read upserts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce
from operator import and_

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from chartlab import filesystem
from chartlab.operators.joins import broadcast_if_small, disable_broadcast, prefilter
from chartlab.runtime import create_scratch_dir
from chartlab.schemas import BIGINT, TEXT, TableSpec
from chartlab.session import apply_session_defaults
from chartlab.sources.versions import (
    APPEND,
    SNAPSHOT,
    UPSERT,
    Version,
    list_current_versions,
    write_version,
)

# A table with this many versions is compacted into one snapshot before the next append or upsert.
MAX_VERSIONS = 64

# Below this size on disk, joining the full table is cheaper than prefiltering it.
MIN_BYTES_TO_PREFILTER = 256 * 1024 * 1024

# A broadcast is about 10x the table's size on disk and is resent for every join.
MAX_FULL_BROADCAST_BYTES = 1024 * 1024

# Per-version index of row sets. The leading underscore makes Spark skip it when scanning data.
_KEY_INDEX_PATH = "_index/sets"


class Table:
    """A versioned table at ``<parent>/<name>`` whose appends and upserts write only changed rows.

    A plain ``<parent>/<name>.parquet`` written by another tool is treated as version 0; it is read
    in place and never modified. DataFrames returned by ``read`` are unaffected by later writes.
    """

    def __init__(self, spark: SparkSession, parent: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.folder = filesystem.join(parent, spec.name)
        self.plain_path = f"{self.folder}.parquet"

    def has_plain_file(self) -> bool:
        """Return whether a plain, unversioned Parquet file exists for this table."""
        return filesystem.exists(self.spark, self.plain_path)

    def versions(self) -> list[Version]:
        """Return the current versions, oldest first, or an empty list if the table is missing."""
        committed = list_current_versions(self.spark, self.folder)
        if committed and committed[0].kind == SNAPSHOT or not self.has_plain_file():
            return committed
        return [Version(0, SNAPSHOT, self.plain_path), *committed]

    def latest_version(self) -> int:
        """Return the latest version number, or 0 if nothing has been committed."""
        return max((version.number for version in self.versions()), default=0)

    def read(self) -> DataFrame:
        """Read the current rows. A missing table reads as empty and a missing column as null."""
        return self._read_with_origin().drop("version", "kind")

    def read_for_join(self) -> DataFrame:
        """Read the current rows, disabling broadcast joins unless the table is very small."""
        can_broadcast = self._size_on_disk() <= MAX_FULL_BROADCAST_BYTES
        return self.read() if can_broadcast else disable_broadcast(self.read())

    def read_matching(self, keys_df: DataFrame) -> DataFrame:
        """Read a superset of the current rows that match ``keys_df`` on all of its columns.

        Prefiltering avoids shuffling a large table to join it with a small batch. ``keys_df``
        may be evaluated an extra time, so materialize it first if it is expensive to compute.
        """
        if self._size_on_disk() < MIN_BYTES_TO_PREFILTER:
            return self.read_for_join()
        return prefilter(self.read(), keys_df)

    def read_written_since(self, version: int) -> DataFrame:
        """Read a superset of the current rows that were inserted or updated after ``version``."""
        return (
            self._read_with_origin()
            .filter(col("version") > version)
            .drop("version", "kind")
        )

    def read_marking_new(self, since_version: int) -> DataFrame:
        """Read the current rows, with ``is_new`` true if appended after ``since_version``."""
        is_new = (col("version") > since_version) & (col("kind") == APPEND)
        return (
            self._read_with_origin()
            .withColumn("is_new", is_new)
            .drop("version", "kind")
        )

    def read_sets(self) -> DataFrame:
        """Read the key, shared columns and approximate ``rows`` count of each current row set."""
        columns = [*self.spec.key, *self.spec.shared, "rows"]
        versions = self.versions()
        if not versions:
            return (
                self._no_rows().withColumn("rows", lit(0).cast(BIGINT)).select(*columns)
            )
        return self._set_history(versions).filter(~col("is_replaced")).select(*columns)

    def create(self) -> None:
        """Create an empty table with the declared schema, replacing any existing contents."""
        self.replace(self._no_rows())

    def replace(self, rows: DataFrame, sets: DataFrame | None = None) -> int:
        """Overwrite the table and return the number of rows written. See ``upsert`` on ``sets``."""
        return write_version(
            self._conform(rows), self.folder, SNAPSHOT, partial(_save, sets)
        )

    def append(self, rows: DataFrame) -> int:
        """Append ``rows`` and return their count. Their keys must not already be in the table."""
        return self._change(rows, APPEND)

    def upsert(self, rows: DataFrame, sets: DataFrame | None = None) -> int:
        """Upsert ``rows``, replacing all stored rows with the same keys, and return their count.

        If given, ``sets`` must list exactly the row sets in ``rows``, in the ``read_sets`` schema.
        This index is committed atomically with the data and saves readers a scan to rebuild it.
        """
        return self._change(rows, UPSERT, sets)

    def stored_columns(self) -> list[str]:
        """Return the columns on disk. An older schema may lack some of the declared columns."""
        versions = self.versions()
        return self.spark.read.parquet(versions[-1].path).columns if versions else []

    def add_missing_columns(self) -> list[str]:
        """Evolve the stored schema to the declared schema and return the added columns.

        Parquet resolves columns by name and reads missing ones as null, so one empty file with
        the new schema migrates a table of any size.
        """
        existing_cols = self.stored_columns()
        missing_cols = [name for name in self.spec.columns if name not in existing_cols]
        if missing_cols:
            write_version(self._no_rows(), self.folder, APPEND)
        return missing_cols

    def _size_on_disk(self) -> int:
        return sum(
            filesystem.get_directory_size(self.spark, v.path) for v in self.versions()
        )

    def _change(self, rows: DataFrame, kind: str, sets: DataFrame | None = None) -> int:
        if len(self.versions()) >= MAX_VERSIONS:
            self.replace(
                self.read(), None if self.spec.unique_key else self.read_sets()
            )
        save = partial(_save, sets)
        return write_version(
            self._conform(rows), self.folder, kind, save, keep_empty=False
        )

    def _conform(self, rows: DataFrame) -> DataFrame:
        return rows.select(*self.spec.columns).to(self.spec.schema)

    def _no_rows(self) -> DataFrame:
        null_cols = [
            lit(None).cast(dtype).alias(name)
            for name, dtype in self.spec.columns.items()
        ]
        return self.spark.range(1).select(*null_cols).limit(0)

    def _read_with_origin(self) -> DataFrame:
        versions = self.versions()
        if not versions:
            return self._no_rows().withColumns(
                {"version": lit(0), "kind": lit(SNAPSHOT)}
            )
        upserts = [version for version in versions[1:] if version.kind == UPSERT]
        rows = self._scan(versions)
        if upserts and not self.spec.unique_key:
            return self._without_superseded_sets(rows, versions)
        return self._without_superseded(rows, upserts) if upserts else rows

    def _scan(self, versions: list[Version]) -> DataFrame:
        scans = []
        if versions[0].number == 0:
            plain_df = self.spark.read.schema(self.spec.schema).parquet(self.plain_path)
            scans.append(
                plain_df.withColumns({"version": lit(0), "kind": lit(SNAPSHOT)})
            )
        if paths := [version.path for version in versions if version.number]:
            schema = self.spec.schema.add("version", BIGINT).add("kind", TEXT)
            reader = self.spark.read.schema(schema).option("basePath", self.folder)
            scans.append(reader.parquet(*paths))
        return reduce(DataFrame.union, scans)

    def _scan_sets(self, versions: list[Version]) -> DataFrame:
        """Read each version's row sets from its key index, or aggregate its rows if it has none."""
        columns = [*self.spec.key, *self.spec.shared, "version", "kind"]
        index_paths = {
            v: filesystem.join(v.path, _KEY_INDEX_PATH) for v in versions if v.number
        }
        existing_indexes = {
            v: path
            for v, path in index_paths.items()
            if filesystem.exists(self.spark, path)
        }
        scans = []
        if unindexed_versions := [
            version for version in versions if version not in existing_indexes
        ]:
            scans.append(
                self._scan(unindexed_versions)
                .groupBy(*columns)
                .agg(count("*").alias("rows"))
            )
        if existing_indexes:
            schema = (
                self.spec.schema.add("rows", BIGINT)
                .add("version", BIGINT)
                .add("kind", TEXT)
            )
            reader = self.spark.read.schema(schema).option("basePath", self.folder)
            scans.append(
                reader.parquet(*existing_indexes.values()).select(*columns, "rows")
            )
        return reduce(DataFrame.union, scans)

    def _set_history(self, versions: list[Version]) -> DataFrame:
        """Return each version's row sets with ``is_replaced``. Keys with a null replace nothing."""
        has_key = reduce(and_, (col(name).isNotNull() for name in self.spec.key))
        upsert_version = when(
            has_key & (col("kind") == UPSERT), col("version")
        ).otherwise(0)
        last_upsert = F.max(upsert_version).over(Window.partitionBy(*self.spec.key))
        return self._scan_sets(versions).withColumn(
            "is_replaced", col("version") < last_upsert
        )

    def _without_superseded(self, rows: DataFrame, upserts: list[Version]) -> DataFrame:
        """Drop superseded rows. Upserts are scanned separately so Spark can estimate their size."""
        key_cols = self.spec.key
        changes_df = self._scan(upserts).select(*key_cols, "version")
        changes_df = changes_df.toDF(
            *(f"changed_{name}" for name in changes_df.columns)
        )
        key_conditions = [col(name) == col(f"changed_{name}") for name in key_cols]
        is_older = col("version") < col("changed_version")
        return rows.join(changes_df, [*key_conditions, is_older], "left_anti")

    def _without_superseded_sets(
        self, rows: DataFrame, versions: list[Version]
    ) -> DataFrame:
        """Anti join against only the replaced row sets, which avoids a shuffle if there are few."""
        key_cols = self.spec.key
        replaced_df = (
            self._set_history(versions)
            .filter("is_replaced")
            .select(*key_cols, "version")
        )
        current_df = rows.join(
            broadcast_if_small(replaced_df), [*key_cols, "version"], "left_anti"
        )
        return current_df.select(*rows.columns)


def read_table(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """Read a versioned table from ``folder``, falling back to ``<folder>/<name>.parquet``."""
    apply_session_defaults(spark)
    table = Table(spark, folder, spec)
    if list_current_versions(spark, table.folder):
        return table.read()
    return spark.read.schema(spec.schema).parquet(table.plain_path)


def read_tables(spark: SparkSession, folder: str, *specs: TableSpec) -> list[DataFrame]:
    """Read multiple tables from the same directory."""
    return [read_table(spark, folder, spec) for spec in specs]


def publish(
    rows: DataFrame, output_dir: str | None, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a result as a new snapshot of ``<output_dir>/<name>`` and read it back."""
    spark = rows.sparkSession
    folder = filesystem.join(output_dir or create_scratch_dir(spark, "output"), name)
    write_version(
        rows,
        folder,
        SNAPSHOT,
        lambda writer, path: writer.partitionBy(*partition_by).parquet(path),
    )
    snapshot = list_current_versions(spark, folder)[-1]
    return spark.read.schema(rows.schema).parquet(snapshot.path).select(*rows.columns)


def read_published(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read the latest result published under ``name``."""
    folder = filesystem.join(output_dir, name)
    versions = list_current_versions(spark, folder)
    if not versions:
        raise FileNotFoundError(f"Nothing has been published in {folder}")
    return spark.read.parquet(versions[-1].path)


def _save(sets: DataFrame | None, writer: DataFrameWriter, path: str) -> None:
    writer.parquet(path)
    if sets is not None:
        sets.write.parquet(filesystem.join(path, _KEY_INDEX_PATH))
