"""File system operations that DataFrame readers and writers do not provide.

These use the Hadoop FileSystem API, so paths may be local, on HDFS or in an object store.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def join(base_path: str, *parts: str) -> str:
    """Append path segments to a path or URI."""
    return "/".join([str(base_path).rstrip("/"), *parts])


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, so non-Spark readers resolve the same location."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def get_directory_size(spark: SparkSession, directory: str) -> int:
    """Return the total size in bytes of the files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    return fs.getContentSummary(hadoop_path).getLength()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()


def make_directory(spark: SparkSession, directory: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)


def make_temp_directory(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named temporary directory that is deleted on application exit."""
    temp_dir = join(parent, f"{prefix}-{uuid.uuid4().hex}")
    make_directory(spark, temp_dir)
    delete_on_exit(spark, temp_dir)
    return temp_dir


def delete_on_exit(spark: SparkSession, directory: str) -> None:
    """Mark a directory for deletion on application exit. The caller must have just created it."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    fs.deleteOnExit(hadoop_path)


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a hidden, uniquely named staging directory and delete it when the context exits."""
    staging_dir = make_temp_directory(spark, parent, "_staging")
    try:
        yield staging_dir
    finally:
        fs, hadoop_path = _resolve_hadoop_path(spark, staging_dir)
        fs.delete(hadoop_path, True)


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy a small file to ``target`` on the same file system, overwriting any existing file."""
    fs, source_path = _resolve_hadoop_path(spark, source)
    file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
    file_util.copy(
        fs, source_path, fs, _resolve_hadoop_path(spark, target)[1], False, fs.getConf()
    )


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
