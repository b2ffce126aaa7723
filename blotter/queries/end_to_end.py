"""Run the command-line jobs end to end on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from blotter.jobs.classifiers import run_classifiers
from blotter.jobs.handover import publish_forest_model
from blotter.jobs.report import republish_report, run_report
from blotter.jobs.study import run_study
from blotter.plans.workspace import scratch_folder
from blotter.queries.exports import csv_read_typed
from blotter.queries.inputs import read_history_and_feed
from blotter.sources.tables import read_table


def incident_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report top types and locations, yearly counts and arrest rates from the CSV exports."""
    return run_report(csv_read_typed(spark, data_dir), scratch_folder(spark, "report"))


def arrest_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train three classifiers on a 5% CSV export sample; report test metrics and the best model."""
    results = run_classifiers(
        csv_read_typed(spark, data_dir), scratch_folder(spark, "classifiers")
    )
    return results.drop("train_seconds")


def full_study_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report, three classifiers and feature importances from the incident history."""
    return run_study(
        read_table(spark, data_dir, "incidents"), scratch_folder(spark, "study")
    )


def report_republish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare report metrics before and after merging the feed into the incident table."""
    table_path = scratch_folder(spark, "merge")
    output_dir = scratch_folder(spark, "report")
    return republish_report(
        *read_history_and_feed(spark, data_dir), table_path, output_dir
    )


def classifier_forest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a binary random forest and return its arrest probability per feature combination."""
    incidents = read_table(spark, data_dir, "incidents")
    return publish_forest_model(incidents, scratch_folder(spark, "handover"))
