"""Descriptive report of incident counts and arrest rates by type, location and time."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from blotter.jobs.corrections import merge_feed, get_or_create_incident_table
from blotter.operators.report import SECTIONS, report_sections
from blotter.plans.frames import create_local_df
from blotter.plans.workspace import checkpoint_summary
from blotter.sources.results import publish_results, read_result
from blotter.sources.tables import register_temp_view
from blotter.sources.versioned import VersionedFolder

log = logging.getLogger(__name__)

VIEW_NAME = "incident_records"
REPORT_COLUMNS = ("primary_type", "location_description", "arrest")

_METRIC_COLUMNS = ("place", "records", "arrests", "rate")


def build_report_tables(incidents: DataFrame) -> dict[str, DataFrame]:
    """Build the combined ``report``, one table per section, ``yearly_series`` and ``input``.

    The incidents remain registered as the temp view ``incident_records``.
    """
    spark = incidents.sparkSession
    register_temp_view(incidents, VIEW_NAME)
    report = checkpoint_summary(report_sections(spark, VIEW_NAME))
    sections = {
        name: report.filter(col("section") == name).drop("section") for name in SECTIONS
    }
    yearly_counts = sections["years"].select(
        col("item").try_cast("int").alias("report_year"),
        col("records").alias("incident_count"),
    )
    input_summary = sections["overall"].first().records, incidents.schema.simpleString()
    log.info("read %d rows with schema %s", *input_summary)
    return {
        "report": report,
        **sections,
        "yearly_series": yearly_counts.filter(col("report_year").isNotNull()),
        "input": create_local_df(spark, [input_summary], "records long, schema string"),
    }


def run_report(incidents: DataFrame, output: str) -> DataFrame:
    """Publish the tables from :func:`build_report_tables` and return ``report``."""
    spark = incidents.sparkSession
    publish_results(spark, output, build_report_tables(incidents))
    return read_result(spark, output, "report")


def republish_report(
    incidents: DataFrame, feed: DataFrame, table: str, output: str
) -> DataFrame:
    """Merge the feed into the stored ``table`` and publish a new version of its report.

    If no report exists yet, the pre-merge report is published first. Returns the old and new
    metrics for every item in either version.
    """
    spark = incidents.sparkSession
    if not VersionedFolder(spark, output).live():
        run_report(get_or_create_incident_table(incidents, table).read(), output)
    old = read_result(spark, output, "report")
    new = run_report(merge_feed(incidents, feed, table), output)
    key = struct("section", "item").alias("key")
    old, new = (
        report.select(
            key, *(col(name).alias(f"{prefix}_{name}") for name in _METRIC_COLUMNS)
        )
        for prefix, report in (("old", old), ("new", new))
    )
    return old.join(new, "key", "full").select(
        "key.*", *old.columns[1:], *new.columns[1:]
    )
