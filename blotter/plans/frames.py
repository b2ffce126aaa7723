"""Helpers for creating and combining DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, least, lit, sequence
from pyspark.sql.types import StructType

from blotter.plans.skew import shuffle_partitions

_RANGE_CHUNK_SIZE = 100_000


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so Spark knows its size and needs no Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    rows = list(rows)
    table = pa.table(
        {name: [row[i] for row in rows] for i, name in enumerate(schema.names)}
    )
    return spark.createDataFrame(table, schema)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def explode_range(
    df: DataFrame, first: Column, last: Column, output_col: str
) -> DataFrame:
    """Explode each row over the integers ``first`` to ``last`` inclusive, into ``output_col``.

    Long ranges are generated in chunks spread across tasks, so no task materializes a full range.
    """
    start, last = col(output_col), last.cast("long")
    chunks = df.withColumn(
        output_col, explode(sequence(first.cast("long"), last, lit(_RANGE_CHUNK_SIZE)))
    )
    # Fix the partition count to prevent AQE coalescing: chunks are small but expensive to expand.
    repartitioned = chunks.repartition(
        shuffle_partitions(df.sparkSession), *chunks.columns
    )
    return repartitioned.withColumn(
        output_col, explode(sequence(start, least(start + _RANGE_CHUNK_SIZE - 1, last)))
    )
