"""Spark runtime helpers: a shared working directory, checkpointing and concurrent actions."""

from __future__ import annotations

import tempfile
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from types import ModuleType
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from chartlab import filesystem
from chartlab.session import is_local

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the shared directory, which all executors can access and which survives their loss.

    It must be configured on a cluster. Only a local session falls back to a temporary directory.
    """
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    temp_dir = filesystem.make_temp_directory(spark, tempfile.gettempdir(), "chartlab")
    spark.sparkContext.setCheckpointDir(temp_dir)
    return spark.sparkContext.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a temporary directory under the shared one, deleted when the application exits.

    Jobs write here when no target directory is given, which effectively makes the run a dry run.
    """
    return filesystem.make_temp_directory(
        spark, get_shared_dir(spark), f"chartlab-{label}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, truncating its lineage.

    The files are deleted when the application exits, or earlier if checkpoint cleanup is enabled.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_dir(df.sparkSession))
    # toDF assigns new expression ids to the columns. Spark can fail to analyse a join between a
    # checkpoint and its source DataFrame if they share expression ids.
    checkpointed_df = df.toDF(*df.columns).checkpoint()
    checkpoint_file = checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile()
    filesystem.delete_on_exit(df.sparkSession, checkpoint_file.get())
    return checkpointed_df


def materialize_with_metrics(df: DataFrame, *aggregates: Column) -> tuple[Any, ...]:
    """Return the materialized ``df`` followed by the ``aggregates`` values, computed in one pass."""
    observation = Observation()
    metrics = [
        aggregate.alias(f"measure_{index}")
        for index, aggregate in enumerate(aggregates)
    ]
    return materialize(df.observe(observation, *metrics)), *observation.get.values()


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order.

    The actions inherit the caller's job group. Any exception is raised after all have finished.
    """
    with ThreadPoolExecutor(max_workers=len(actions) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def register_pickle_by_value(module: ModuleType) -> None:
    """Serialize a module's code with the tasks that use it, so executors need not install it."""
    cloudpickle.register_pickle_by_value(module)
