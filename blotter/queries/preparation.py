"""Queries that validate, clean, sample and split incidents for modelling."""

from pyspark.sql import DataFrame, SparkSession

from blotter.operators import prepare, quality, sampling, spellings
from blotter.sources.tables import read_table

# Maps the model features and label to their column names.
MONITORED_FEATURES = {
    "hour": "event_hour",
    "primary_type": "primary_type",
    "district": "district",
    "domestic": "domestic",
    "arrest": "arrest",
}


def derive_model_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each incident's hour, binary label and domestic flag string (null if unknown)."""
    derived_df = prepare.with_model_columns(read_table(spark, data_dir, "incidents"))
    return derived_df.select("incident_id", "event_hour", "label", "domestic_text")


def drop_incomplete_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep incidents with a valid date and non-null type, district, domestic and arrest values."""
    return prepare.complete_incidents(read_table(spark, data_dir, "incidents")).select(
        "incident_id",
        "primary_type",
        "district",
        "event_hour",
        "domestic_text",
        "label",
    )


def missing_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and blank values in each column of the incidents table."""
    return quality.audit_missing_values(read_table(spark, data_dir, "incidents"))


def incident_rule_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality violations: invalid dates or codes, year mismatches and duplicate IDs."""
    return quality.rule_violations(read_table(spark, data_dir, "incidents"))


def category_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find case and whitespace variants of more frequent offence and location type spellings."""
    incidents = read_table(spark, data_dir, "incidents")
    return spellings.spelling_variants(
        incidents, ["primary_type", "location_description"]
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-feature drift (PSI) between historical incidents and the deduplicated feed."""
    history = prepare.with_model_columns(read_table(spark, data_dir, "incidents"))
    feed = prepare.with_model_columns(read_table(spark, data_dir, "incident_feed"))
    messages = feed.select("message_id", *MONITORED_FEATURES.values()).distinct()
    return quality.population_stability_index(history, messages, MONITORED_FEATURES)


def bernoulli_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a seeded 5% Bernoulli sample, selecting each row independently."""
    return sampling.random_sample(read_table(spark, data_dir, "incidents"))


def keyed_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 5% sample by incident ID hash, stable across clusters and as the table grows."""
    return sampling.hash_sample(read_table(spark, data_dir, "incidents"))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the complete incidents 80/20 by incident ID hash."""
    split_df = sampling.split_incidents(read_table(spark, data_dir, "incidents"))
    return split_df.select("incident_id", "split_name", "label")


def random_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the complete incidents 80/20 by seeded random assignment of each row."""
    complete_df = prepare.complete_incidents(read_table(spark, data_dir, "incidents"))
    return sampling.random_split(complete_df).select(
        "incident_id", "split_name", "label"
    )


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and arrests in the full, complete, sampled, train, test and scored sets."""
    return sampling.stage_sizes(read_table(spark, data_dir, "incidents"))


def sample_balance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the hash sample's offence type distribution and arrest rates to the full table."""
    return sampling.sample_balance(read_table(spark, data_dir, "incidents"))
