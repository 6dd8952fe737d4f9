"""Helpers to read landing directories as streams and process all available data.

Fetchers write Parquet files to ``<landing_dir>/<table name>``, and a job processes them in order of
modification time. Its checkpoint is stored next to its output tables, so a rerun resumes from it.
An interrupted batch is replayed, so every batch function must be idempotent.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from chartlab import filesystem
from chartlab.runtime import materialize
from chartlab.schemas import TableSpec
from chartlab.session import apply_session_defaults, set_conf_if_unset

# There is no watermark, so state grows with the number of keys and must be kept off-heap.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_MAX_FILE_AGE_DAYS = 36_500


def read_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    spec: TableSpec,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a raw table's landing directory as a stream, including files of any age."""
    apply_session_defaults(spark)
    table_dir = filesystem.join(landing_dir, spec.name)
    filesystem.make_directory(spark, table_dir)
    reader = spark.readStream.schema(spec.schema).option(
        "maxFileAge", f"{_MAX_FILE_AGE_DAYS}d"
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(table_dir)


def get_checkpoint_dir(target_dir: str, job_name: str) -> str:
    """Return the checkpoint directory (offsets and state) of a job that writes to ``target_dir``."""
    return filesystem.join(target_dir, "_progress", job_name)


def run_stream(
    stream: DataFrame,
    apply_batch: Callable[[DataFrame, int], object],
    checkpoint_dir: str,
    single_batch: bool = False,
    stateful: bool = False,
) -> None:
    """Process all available data with ``apply_batch(batch_df, batch_id)``, then stop.

    With ``single_batch``, stop after one batch and leave the remaining data for the next run.
    A ``stateful`` stream is an aggregation run in update mode, so each batch contains the groups
    that received rows.
    """
    spark = stream.sparkSession
    set_conf_if_unset(spark, STATE_STORE_DEFAULTS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Computing a batch commits its state, so materialize a stateful batch to compute it only once.
        apply_batch(
            _rebind_to_session(spark, materialize(batch_df) if stateful else batch_df),
            batch_id,
        )

    writer = (
        stream.writeStream.outputMode("update" if stateful else "append")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(process_batch)
    )
    if single_batch:
        _run_one_batch(writer)
    else:
        writer.trigger(availableNow=True).start().awaitTermination()


def _run_one_batch(writer: DataStreamWriter) -> None:
    """Run a single micro-batch, then stop the query.

    The first trigger fires immediately and the interval is too long for a second, so stopping never
    interrupts a batch. ``trigger(once=True)`` would ignore ``maxFilesPerTrigger``.
    """
    query = writer.trigger(processingTime=f"{_MAX_FILE_AGE_DAYS} days").start()
    try:
        while not query.awaitTermination(0.02):
            if query.status["message"] == "Waiting for next trigger":
                break
    finally:
        query.stop()


def _rebind_to_session(spark: SparkSession, batch_df: DataFrame) -> DataFrame:
    """Rebind a batch to ``spark``, since the stream's own session disables adaptive execution."""
    return (
        spark.range(1).limit(0).select().unionByName(batch_df, allowMissingColumns=True)
    )
