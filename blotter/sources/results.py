"""Readers and writers for job result tables."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from blotter.plans.overlap import map_concurrently
from blotter.sources.exports import write_csv
from blotter.sources.versioned import VersionedFolder

log = logging.getLogger(__name__)

RESULT_FORMATS = ("parquet", "csv")


def write_result(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write a table to a path that does not exist yet."""
    if fmt not in RESULT_FORMATS:
        raise ValueError(f"fmt must be one of {RESULT_FORMATS}, not {fmt!r}")
    if fmt == "csv":
        write_csv(df, path)
    else:
        df.write.parquet(path)


def write_results(
    spark: SparkSession, folder: str, tables: Mapping[str, DataFrame]
) -> None:
    """Write the tables concurrently, each to a new subfolder named after it."""
    map_concurrently(
        spark, lambda name: write_result(tables[name], f"{folder}/{name}"), tables
    )


def save_result(df: DataFrame, output_dir: str, fmt: str = "parquet") -> str:
    """Publish a table as the output folder's current version and return its path."""
    with VersionedFolder(df.sparkSession, output_dir).publish() as path:
        write_result(df, path, fmt)
    return path


def publish_results(
    spark: SparkSession, output_dir: str, tables: Mapping[str, DataFrame]
) -> None:
    """Atomically replace all tables in the output folder."""
    with VersionedFolder(spark, output_dir).publish() as folder:
        write_results(spark, folder, tables)
    log.info("published %s in %s", ", ".join(tables), folder)


def read_result(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read the named table from the latest completed run in the output folder."""
    return spark.read.parquet(f"{VersionedFolder(spark, output_dir).current()}/{name}")
