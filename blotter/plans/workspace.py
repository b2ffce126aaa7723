"""Checkpoints and shared storage for intermediate results that must survive executor loss."""

import itertools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from blotter.sources.files import temporary_folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

Store = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Small row groups and frequent size checks limit reader memory, even with multi-megabyte values.
_TABLE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(16 * 1024 * 1024),
    "parquet.page.size.row.check.min": "2",
}


def shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, setting it on the SparkContext if unset.

    If none is configured, use a temporary directory in local mode and raise on a cluster.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="blotter-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/blotter-{purpose}-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_summary(summary: DataFrame) -> DataFrame:
    """Checkpoint a frequently reused and often small aggregate, such as counts per category.

    A small result has one partition. ``coalesce(1)`` exposes that to the planner, so subsequent
    aggregations and sorts avoid a shuffle. Larger results keep their partitioning.
    """
    df = checkpointed(summary)
    return df.coalesce(1) if df.rdd.getNumPartitions() == 1 else df


def stored(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet, clean up its shuffle files and read it back.

    ``path`` defaults to a unique path under the shared directory. Unlike a checkpoint, Parquet
    supports columnar compression and partial reads.
    """
    spark = df.sparkSession
    path = path or scratch_folder(spark, "table")
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        df.write.options(**_TABLE_OPTIONS).parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def working_tables(spark: SparkSession, purpose: str) -> Iterator[Store]:
    """Yield a :func:`stored` wrapper for intermediate tables that are deleted on context exit."""
    table_ids = itertools.count()
    with temporary_folder(
        spark, shared_folder(spark), f"blotter-{purpose}"
    ) as temp_dir:
        yield lambda df: stored(df, f"{temp_dir}/{next(table_ids)}")


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` until the context exits; lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
