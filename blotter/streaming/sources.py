"""Streaming sources for landing directories and for replaying stored tables."""

import math
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from blotter.plans.workspace import scratch_folder
from blotter.session import STATE_STORE_SETTINGS
from blotter.sources.exports import read_records
from blotter.sources.files import stored_bytes

MAX_FILES_PER_BATCH = 4096
MIN_BATCHES = 3

# Target range for the on-disk input size per state partition.
_MIN_PARTITION_BYTES = 512 * 1024
_MAX_PARTITION_BYTES = 32 * 1024 * 1024


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream rows from Parquet files as they arrive in a directory."""
    return _create_stream_reader(spark, files_per_batch).schema(schema).parquet(path)


def read_export_stream(
    spark: SparkSession, path: str, files_per_batch: int = MAX_FILES_PER_BATCH
) -> DataFrame:
    """Stream typed records from CSV exports arriving in a directory, adding ``source_file``."""
    reader_factory = partial(_create_stream_reader, spark, files_per_batch)
    return read_records(
        spark, path, reader_factory, source_file=col("_metadata.file_path")
    )


def compute_files_per_batch(num_files: int, batches: int = MIN_BATCHES) -> int:
    """Return a per-batch file limit that gives at least ``batches`` batches, given enough files."""
    return max(1, min(num_files // batches, MAX_FILES_PER_BATCH))


def replay_table(
    spark: SparkSession, path: str, schema: StructType, batches: int = MIN_BATCHES
) -> DataFrame:
    """Replay a Parquet table as several micro-batches to backfill a streaming job.

    A table with enough files is streamed in place. Otherwise it is first copied into more files so
    that every batch is read by several tasks. The stream uses its own session, with the number of
    state partitions based on the table size.
    """
    df = spark.read.schema(schema).parquet(path)
    num_partitions = _estimate_state_partitions(spark, stored_bytes(spark, path))
    if len(df.inputFiles()) < batches:
        path = scratch_folder(spark, "replay")
        rows_per_file = math.ceil(df.count() / (batches * num_partitions))
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
        df = spark.read.schema(schema).parquet(path)
    session = _clone_session(
        spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
    )
    return read_parquet_stream(
        session, path, schema, compute_files_per_batch(len(df.inputFiles()), batches)
    )


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def _clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    session = spark.newSession()
    runtime_conf = dict(spark.conf.getAll.items() - session.conf.getAll.items())
    for key, value in {**STATE_STORE_SETTINGS, **runtime_conf, **overrides}.items():
        session.conf.set(key, value)
    return session


def _estimate_state_partitions(spark: SparkSession, input_bytes: int) -> int:
    # State partitions are fixed for the query's lifetime, and each writes files in every batch.
    parallelism = min(
        spark.sparkContext.defaultParallelism, input_bytes / _MIN_PARTITION_BYTES
    )
    return math.ceil(max(1, parallelism, input_bytes / _MAX_PARTITION_BYTES))
