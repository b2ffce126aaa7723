"""Helpers to read a data folder's Parquet tables and register temporary views."""

from pyspark.sql import DataFrame, SparkSession

from blotter.functions.names import quote_identifier
from blotter.schema import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Return the named table's path, which may be a single Parquet file or a folder."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def register_temp_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as the temporary view ``name`` and return the view."""
    df.createOrReplaceTempView(quote_identifier(name))
    return df.sparkSession.table(quote_identifier(name))
