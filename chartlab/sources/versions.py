"""Atomic, versioned writes to a directory.

Each write goes to a new subdirectory, such as ``version=7/kind=append``, and is committed once its
``_SUCCESS`` marker exists. Interrupted writes are therefore invisible to readers, a job can
overwrite a table it is still reading, and no rename is needed (renames are not atomic on object
stores). This module never deletes data: ``list_expired_versions`` returns what a retention policy
may remove. Only one writer per directory is supported at a time.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import count

from chartlab import filesystem

SNAPSHOT = "snapshot"
APPEND = "append"
UPSERT = "upsert"

_SUCCESS_MARKER = "_SUCCESS"
_OPENED_AT_ONCE = 32
_VERSION_PATH_PATTERN = re.compile(
    r"(?P<path>.*/version=(?P<number>\d+)/kind=(?P<kind>\w+))"
)


class Version(NamedTuple):
    """A single write. A snapshot supersedes all earlier versions; other kinds are deltas."""

    number: int
    kind: str
    path: str


def list_current_versions(spark: SparkSession, folder: str) -> list[Version]:
    """List the committed versions from the latest snapshot onward, oldest first.

    Versions are checked in batches from the newest back to a snapshot, so expired versions only
    add to the top-level directory listing.
    """
    numbers, committed = list(map(str, _list_version_numbers(spark, folder))), []
    while numbers and not any(version.kind == SNAPSHOT for version in committed):
        numbers, batch = numbers[:-_OPENED_AT_ONCE], numbers[-_OPENED_AT_ONCE:]
        committed = (
            _list_versions(
                spark, folder, _SUCCESS_MARKER, numbers=f"{{{','.join(batch)}}}"
            )
            + committed
        )
    snapshot_number = max(
        (v.number for v in committed if v.kind == SNAPSHOT), default=0
    )
    return [version for version in committed if version.number >= snapshot_number]


def list_expired_versions(spark: SparkSession, folder: str) -> list[Version]:
    """List the superseded and abandoned versions, which no new reader will open."""
    current = list_current_versions(spark, folder)
    latest_number = current[-1].number if current else 0
    return [
        v
        for v in _list_versions(spark, folder)
        if v.number < latest_number and v not in current
    ]


def begin_version(spark: SparkSession, folder: str, kind: str) -> str:
    """Return the output path for the next version in ``folder``."""
    next_number = max(_list_version_numbers(spark, folder), default=0) + 1
    return filesystem.join(folder, f"version={next_number}", f"kind={kind}")


def commit_version(spark: SparkSession, path: str) -> None:
    """Write the ``_SUCCESS`` marker that makes a fully written version visible to readers."""
    filesystem.touch(spark, filesystem.join(path, _SUCCESS_MARKER))


def write_version(
    rows: DataFrame,
    folder: str,
    kind: str,
    save: Callable[[DataFrameWriter, str], None] = DataFrameWriter.parquet,
    keep_empty: bool = True,
) -> int:
    """Write ``rows`` as the next version in ``folder`` and return the row count.

    If ``keep_empty`` is false, an empty write is not committed and leaves the table unchanged.
    """
    path = begin_version(rows.sparkSession, folder, kind)
    observation = Observation()
    writer = rows.observe(observation, count("*").alias("rows")).write
    save(
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"), path
    )
    row_count = observation.get["rows"]
    if row_count or keep_empty:
        commit_version(rows.sparkSession, path)
    return row_count


def _list_version_numbers(spark: SparkSession, folder: str) -> list[int]:
    paths = filesystem.glob(spark, filesystem.join(folder, "version=*"))
    return sorted(
        map(int, filter(str.isdigit, (path.rpartition("=")[2] for path in paths)))
    )


def _list_versions(
    spark: SparkSession, folder: str, *holding: str, numbers: str = "*"
) -> list[Version]:
    pattern = filesystem.join(folder, f"version={numbers}", "kind=*", *holding)
    paths = filesystem.glob(spark, pattern)
    matches = filter(None, map(_VERSION_PATH_PATTERN.match, paths))
    return sorted(Version(int(m["number"]), m["kind"], m["path"]) for m in matches)
