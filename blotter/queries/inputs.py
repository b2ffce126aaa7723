"""Shared helpers for loading query inputs from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from blotter.plans.workspace import scratch_folder
from blotter.sources.archive import write_combined_exports
from blotter.sources.tables import read_table


def stage_exports(spark: SparkSession, data_dir: str) -> str:
    """Write the archived export lines as CSV files with headers and return the staging path."""
    lines = read_table(spark, data_dir, "export_lines")
    return write_combined_exports(lines, scratch_folder(spark, "exports"))


def read_history_and_feed(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the historical incidents and their change feed of inserts and updates."""
    return read_table(spark, data_dir, "incidents"), read_table(
        spark, data_dir, "incident_feed"
    )


def read_scored_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the scored records with the column names the evaluation operators expect."""
    return read_table(spark, data_dir, "scored_records").withColumnRenamed(
        "arrest_label", "label"
    )
