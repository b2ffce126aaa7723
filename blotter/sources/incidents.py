"""Incident readers for all supported input sources."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from blotter.operators.revisions import newest_versions
from blotter.schema import HEADER_NAMES, INCIDENT_SCHEMA
from blotter.sources.exports import read_by_header
from blotter.sources.layout import conform_to_schema
from blotter.sources.upserts import UpsertTable
from blotter.sources.versioned import VersionedFolder
from blotter.sources.yearly import YearlyTable, is_yearly_table

SOURCE_FORMATS = ("csv", "parquet")


def incident_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return an upsert table that keeps the latest version of each incident."""
    return UpsertTable(spark, path, ["incident_id"], newest_versions)


def read_incidents(
    spark: SparkSession,
    path: str,
    fmt: str = "csv",
    roles: Mapping[str, str] | None = None,
    required: Sequence[str] = (),
    date_format: str | None = None,
) -> DataFrame:
    """Read incidents from CSV or Parquet files on any Hadoop file system, or a versioned table.

    Columns are matched by name (for CSV, using each file's own header), so order does not matter
    and extra columns are ignored. See :func:`blotter.sources.layout.conform_to_schema` for
    ``roles`` and ``required``. If ``date_format`` (a Spark datetime pattern) is given, dates are
    converted from that format to the canonical one.
    """
    if fmt not in SOURCE_FORMATS:
        raise ValueError(f"fmt must be one of {SOURCE_FORMATS}, not {fmt!r}")
    if fmt == "parquet":
        source_df = _read_parquet(spark, path)
    else:
        candidate_cols = [
            *HEADER_NAMES,
            *HEADER_NAMES.values(),
            *(roles or {}).values(),
        ]
        source_df = read_by_header(spark, path, dict.fromkeys(candidate_cols))
    return conform_to_schema(source_df, roles, required, date_format=date_format)


def _read_parquet(spark: SparkSession, path: str) -> DataFrame:
    folder = VersionedFolder(spark, path)
    if is_yearly_table(folder):
        return YearlyTable(spark, path, INCIDENT_SCHEMA).read()
    return (
        incident_table(spark, path).read()
        if folder.live()
        else spark.read.parquet(path)
    )
