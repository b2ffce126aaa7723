"""Incident load and export jobs: CSV ingestion, CSV export and the year-partitioned table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when
from pyspark.sql.types import StructType

from blotter.operators.export_checks import NON_RECORD_VERDICTS, validate_lines
from blotter.operators.prepare import with_model_columns
from blotter.schema import EXPORT_SCHEMA, INCIDENT_SCHEMA, TABLE_SCHEMAS
from blotter.sources.exports import read_csv, read_inferred, write_csv
from blotter.sources.results import save_result
from blotter.sources.versioned import VersionedFolder
from blotter.sources.yearly import YearlyTable

log = logging.getLogger(__name__)

PUBLISHED_SCHEMA = (
    StructType([*INCIDENT_SCHEMA])
    .add("event_hour", "integer")
    .add("label", "integer")
    .add("domestic_text", "string")
)

_VALIDATED_SCHEMA = (
    StructType([*TABLE_SCHEMAS["export_lines"], *INCIDENT_SCHEMA])
    .add("source_file", "string")
    .add("verdict", "string")
    .add("destination", "string")
)


class ValidatedLoad:
    """Loads valid export lines into a table and quarantines the rejected ones."""

    def __init__(self, spark: SparkSession, output: str):
        self.folder = VersionedFolder(spark, output)

    def run(self, lines: DataFrame) -> None:
        """Validate each line once and write all destinations in one pass, without a shuffle."""
        verdict = col("verdict")
        is_accepted = verdict == "accepted"
        destination = (
            when(is_accepted, "accepted")
            .when(verdict.isin(*NON_RECORD_VERDICTS), "ignored")
            .otherwise("quarantine")
        )
        routed_df = validate_lines(lines).withColumns(
            {
                "line_text": when(~is_accepted, col("line_text")),
                **{
                    name: when(is_accepted, col(name)) for name in INCIDENT_SCHEMA.names
                },
                "destination": destination,
            }
        )
        with self.folder.publish() as path:
            routed_df.write.partitionBy("destination").parquet(path)

    def accepted(self) -> DataFrame:
        """Return the valid records with the incident schema."""
        return (
            self._read()
            .filter(col("destination") == "accepted")
            .select(INCIDENT_SCHEMA.names)
        )

    def quarantine(self) -> DataFrame:
        """Return the raw rejected lines with their file, line number and rejection reason."""
        rejected_df = self._read().filter(col("destination") == "quarantine")
        return rejected_df.select(
            "file_id", "line_no", "verdict", "line_text", "source_file"
        )

    def verdict_counts(self) -> DataFrame:
        """Count the lines per file and verdict in the written output."""
        grouped = self._read().groupBy("file_id", "verdict")
        return grouped.agg(
            count("*").alias("line_count"), F.min("line_no").alias("first_line_no")
        )

    def _read(self) -> DataFrame:
        return self.folder.spark.read.schema(_VALIDATED_SCHEMA).parquet(
            self.folder.current()
        )


def load_with_inferred_schema(spark: SparkSession, path: str, output: str) -> DataFrame:
    """Load CSV files that share a header into a table with an inferred schema, and return it."""
    typed_df = read_inferred(spark, path)
    if typed_df.columns:
        typed_df = spark.read.schema(typed_df.schema).parquet(
            save_result(typed_df, output)
        )
    log.info(
        "read %d rows with schema %s", typed_df.count(), typed_df.schema.simpleString()
    )
    return typed_df


def export_incidents(incidents: DataFrame, output: str) -> DataFrame:
    """Publish incidents as CSV files with the export header, and return the data read back."""
    spark = incidents.sparkSession
    with VersionedFolder(spark, output).publish() as path:
        write_csv(
            incidents.select(INCIDENT_SCHEMA.names).toDF(*EXPORT_SCHEMA.names), path
        )
    return read_csv(spark, path, EXPORT_SCHEMA).toDF(*INCIDENT_SCHEMA.names)


def get_published_table(spark: SparkSession, path: str) -> YearlyTable:
    """Return the table maintained by :func:`publish_incidents` and :func:`republish_year`."""
    return YearlyTable(spark, path, PUBLISHED_SCHEMA)


def publish_incidents(incidents: DataFrame, path: str) -> None:
    """Write all incidents with their model columns, partitioned by year."""
    get_published_table(incidents.sparkSession, path).load(
        with_model_columns(incidents)
    )


def republish_year(incidents: DataFrame, path: str, year: int | None) -> None:
    """Overwrite one year's partition of the published table, leaving the others untouched."""
    get_published_table(incidents.sparkSession, path).reload_year(
        with_model_columns(incidents), year
    )


def count_published_by_year(published_df: DataFrame) -> DataFrame:
    """Count rows, rows with a non-null hour and arrests for each year of the published table."""
    return published_df.groupBy("report_year").agg(
        count("*").alias("records"),
        count("event_hour").alias("timed_records"),
        count_if("arrest").alias("arrests"),
    )
