"""Migration validation: reconcile a legacy system's reports against recomputed counts."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from blotter.operators.facets import facet_counts
from blotter.operators.reconcile import reconcile
from blotter.plans.workspace import checkpoint_summary
from blotter.sources.results import publish_results, read_result

log = logging.getLogger(__name__)

# Maps each legacy report to the incident column it groups by.
LEGACY_REPORTS = {
    "type": "primary_type",
    "location": "location_description",
    "year": "report_year",
    "arrest": "arrest",
}


def reconcile_legacy(
    legacy_counts: DataFrame, incidents: DataFrame, output: str
) -> DataFrame:
    """Publish ``status_counts`` and the returned ``comparison`` (one row per report and key)."""
    spark = incidents.sparkSession
    recomputed_counts = facet_counts(
        incidents, LEGACY_REPORTS, [count("*").alias("tally")]
    )
    comparison_df = checkpoint_summary(
        reconcile(
            old=legacy_counts.filter(col("report").isin(*LEGACY_REPORTS)),
            new=recomputed_counts.toDF("report", "group_key", "tally"),
            keys=["report", "group_key"],
            measure="tally",
        )
    )
    status_counts = comparison_df.groupBy("report", "status").agg(
        count("*").alias("key_count")
    )
    publish_results(
        spark, output, {"comparison": comparison_df, "status_counts": status_counts}
    )
    if log.isEnabledFor(logging.INFO):
        for report, status, key_count in sorted(status_counts.collect()):
            log.info("report %s: %d keys with status %s", report, key_count, status)
    return read_result(spark, output, "comparison")
