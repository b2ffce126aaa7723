"""Hadoop file system helpers for operations the DataFrame API does not provide."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted entry names, or an empty list if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    entries = file_system.listStatus(path) if file_system.exists(path) else []
    return sorted(entry.getPath().getName() for entry in entries)


def create_marker(spark: SparkSession, file: str) -> None:
    """Atomically create an empty marker file. The file must not already exist."""
    file_system, path = _resolve_hadoop_path(spark, file)
    file_system.create(path, False).close()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether the file or folder exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def stored_bytes(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file or of a folder's contents."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.getContentSummary(path).getLength()


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Create a temporary folder under ``parent`` and delete it on exit."""
    folder = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    try:
        yield folder
    finally:
        file_system.delete(path, True)


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
