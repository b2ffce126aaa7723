"""Queries that read, validate and write CSV exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from blotter.jobs.loading import (
    ValidatedLoad,
    export_incidents,
    load_with_inferred_schema,
)
from blotter.operators.export_checks import naive_split_differences
from blotter.plans.workspace import scratch_folder
from blotter.queries.inputs import stage_exports
from blotter.schema import HEADER_NAMES
from blotter.sources.exports import infer_types, read_exports, read_text_fields
from blotter.sources.tables import read_table


def csv_read_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV exports with the incident schema. Values that fail to cast become null."""
    return read_exports(spark, stage_exports(spark, data_dir))


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the narrowest data type of each CSV column from all of its values."""
    return infer_types(read_text_fields(spark, stage_exports(spark, data_dir)))


def csv_read_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV exports with an inferred schema, then cast every column to string."""
    typed_df = load_with_inferred_schema(
        spark, stage_exports(spark, data_dir), scratch_folder(spark, "inferred")
    )
    columns = (
        typed_df[name] if name in typed_df.columns else lit(None)
        for name in HEADER_NAMES.values()
    )
    return typed_df.select(*(column.cast("string") for column in columns)).toDF(
        *HEADER_NAMES
    )


def csv_validated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid records, quarantine the rest, and count lines by file and validation status."""
    job = ValidatedLoad(spark, scratch_folder(spark, "load"))
    job.run(read_table(spark, data_dir, "export_lines"))
    return job.verdict_counts()


def csv_export_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the incidents to CSV and read them back."""
    incidents = read_table(spark, data_dir, "incidents")
    return export_incidents(incidents, scratch_folder(spark, "export"))


def naive_split_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile location counts from a naive comma split against quote-aware CSV parsing."""
    lines = read_table(spark, data_dir, "export_lines")
    differences = naive_split_differences(lines, "Location Description")
    return differences.withColumnRenamed("value", "location_key").drop("rel_delta")
