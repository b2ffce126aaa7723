"""Approximate queries with documented error that avoid the large shuffles of exact results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from blotter.operators import score_estimates, sketches
from blotter.plans.skew import frequent_values
from blotter.queries.evaluation import PER_RUN
from blotter.queries.inputs import read_scored_records
from blotter.sources.tables import read_table

CUT_OFF_PERCENTS = (1, 10, 25, 50, 75, 90, 99)
HOT_BLOCK_SHARE = 0.001


def approx_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's ROC AUC to within 0.0012."""
    return score_estimates.estimated_auc(read_scored_records(spark, data_dir), PER_RUN)


def bootstrap_auc_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's AUC and 95% confidence interval from 200 reproducible bootstrap samples."""
    return score_estimates.auc_interval(read_scored_records(spark, data_dir), PER_RUN)


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's score percentiles, as thresholds that flag a given share of incidents."""
    predictions = read_scored_records(spark, data_dir)
    return score_estimates.score_percentiles(predictions, PER_RUN, CUT_OFF_PERCENTS)


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each incident column, with about 1% error."""
    return sketches.column_cardinality(read_table(spark, data_dir, "incidents"))


def approx_distinct_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct blocks and cases by type and year, by type and overall (about 1% error)."""
    keys = ["primary_type", "report_year"]
    distinct_cols = {"block_estimate": "block_address", "case_estimate": "case_number"}
    rollup = sketches.distinct_rollup(
        read_table(spark, data_dir, "incidents"), keys, distinct_cols
    )
    grouped_by = lit(["all", "type", "type_year"])[col("depth")]
    return rollup.select(
        grouped_by.alias("grouped_by"), *keys, "records", *distinct_cols
    )


def approx_hot_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the street blocks estimated to account for more than 0.1% of incidents."""
    incidents = read_table(spark, data_dir, "incidents")
    return frequent_values(incidents, "block_address", HOT_BLOCK_SHARE)
