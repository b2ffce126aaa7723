"""Descriptive statistics for the incident history: counts, arrest rates and locations.

Rows are not deduplicated unless a query says otherwise, and string comparisons are exact.
"""

from pyspark.sql import DataFrame, SparkSession

from blotter.operators import explore, places, rates
from blotter.operators.prepare import complete_incidents
from blotter.sources.tables import read_table, register_temp_view

CUBE_DIMENSIONS = ("primary_type", "location_description", "district", "report_year")

# Maps feature names to columns: the four model features plus two unused candidates.
CANDIDATE_FEATURES = {
    "hour": "event_hour",
    "primary_type": "primary_type",
    "district": "district",
    "domestic": "domestic",
    "location_description": "location_description",
    "report_year": "report_year",
}


def type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incident count and share per offence type, most frequent first."""
    return explore.category_distribution(
        read_table(spark, data_dir, "incidents"), "primary_type"
    )


def location_hotspots_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten location types by incident count, using Spark SQL."""
    register_temp_view(read_table(spark, data_dir, "incidents"), "incident_history")
    return explore.hotspots_sql(spark, "incident_history", "location_description")


def block_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten street blocks citywide by incident count."""
    return explore.hotspots(read_table(spark, data_dir, "incidents"), "block_address")


def yearly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incident count and share per report year; null years form their own group."""
    return explore.yearly_trend(read_table(spark, data_dir, "incidents"))


def yearly_trend_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled yearly counts with year-over-year changes, for a trend chart."""
    return explore.trend_series(read_table(spark, data_dir, "incidents"))


def overall_arrest_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of incidents with an arrest; null outcomes count as no arrest."""
    return explore.overall_rate(read_table(spark, data_dir, "incidents"))


def arrest_rate_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank offence types with at least 100 records by arrest rate among known outcomes."""
    return explore.rate_by_category(
        read_table(spark, data_dir, "incidents"), "primary_type"
    )


def hourly_arrest_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incident counts and arrest rates by hour of day and domestic flag."""
    return rates.hourly_profile(read_table(spark, data_dir, "incidents"))


def arrest_rate_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and arrest rates by type, location, district and year, with all subtotals."""
    return rates.rate_cube(read_table(spark, data_dir, "incidents"), CUBE_DIMENSIONS)


def type_mix_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each offence type's yearly share and arrest rate, with prior-year values."""
    return rates.distribution_by_year(read_table(spark, data_dir, "incidents"))


def arrest_rate_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split offence types into high and low arrest-rate groups."""
    return rates.rate_regimes(read_table(spark, data_dir, "incidents"))


def feature_gini_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank candidate features by univariate Gini gain for arrests among complete incidents."""
    incidents = complete_incidents(read_table(spark, data_dir, "incidents"))
    return rates.gini_gain(incidents, CANDIDATE_FEATURES)


def district_adjusted_arrest_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed and expected arrests per district, adjusting for offence type and year."""
    return rates.adjusted_rate(read_table(spark, data_dir, "incidents"))


def district_block_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten street blocks by incident count for each district and year."""
    incidents = read_table(spark, data_dir, "incidents")
    return places.top_values_per_group(
        incidents, ["district", "report_year"], "block_address"
    )


def block_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank street blocks by descending count, with cumulative shares of blocks and incidents."""
    return places.concentration(
        read_table(spark, data_dir, "incidents"), "block_address"
    )


def repeat_block_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recency and frequency of prior same-block incidents for each distinct incident."""
    return places.repeat_incident_stats(read_table(spark, data_dir, "incidents"))


def daily_district_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratio of each district's daily count to its mean over the preceding four weeks."""
    return places.daily_spikes(read_table(spark, data_dir, "incidents"))
