"""Queries for table maintenance and reconciliation against the legacy system."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.jobs import corrections, loading
from blotter.jobs.migration import reconcile_legacy
from blotter.operators.revisions import arrest_delays, outcome_changes
from blotter.plans.workspace import scratch_folder
from blotter.queries.inputs import read_history_and_feed
from blotter.sources.tables import read_table, register_temp_view


def publish_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write incidents partitioned by year, overwrite the latest year, and return yearly counts.

    The table remains registered as the temporary view ``published_incidents``.
    """
    incidents = read_table(spark, data_dir, "incidents")
    path = scratch_folder(spark, "published")
    loading.publish_incidents(incidents, path)
    latest_year = incidents.agg(F.max("report_year")).first()[0]
    if latest_year is not None:
        loading.republish_year(incidents, path, latest_year)
    published_df = register_temp_view(
        loading.get_published_table(spark, path).read(), "published_incidents"
    )
    return loading.count_published_by_year(published_df)


def merge_feed_into_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the incidents table and return each row with its latest message ID."""
    path = scratch_folder(spark, "merge")
    return corrections.merge_feed(*read_history_and_feed(spark, data_dir), path).drop(
        "updated_at"
    )


def incremental_report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh counts and arrest rates per year and type from monthly feed batches."""
    path = scratch_folder(spark, "summary")
    return corrections.refresh_report(*read_history_and_feed(spark, data_dir), path)


def arrest_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed messages that changed an incident's arrest flag."""
    return outcome_changes(*read_history_and_feed(spark, data_dir))


def arrest_delay_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure label delay by tracking the arrest rate of new incidents by days elapsed."""
    return arrest_delays(*read_history_and_feed(spark, data_dir))


def legacy_reconcile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the legacy system's four reports against recomputed counts for each key."""
    legacy_counts = read_table(spark, data_dir, "legacy_tallies")
    incidents = read_table(spark, data_dir, "incidents")
    return reconcile_legacy(
        legacy_counts, incidents, scratch_folder(spark, "reconcile")
    )
