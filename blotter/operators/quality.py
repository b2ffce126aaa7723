"""Data quality checks to run before analysis: missing values, rule violations and drift."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    log,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import StringType

from blotter.functions.csv_fields import is_blank
from blotter.functions.dates import event_year
from blotter.functions.measures import total, totals
from blotter.functions.names import quote_identifier
from blotter.operators.facets import facet_counts
from blotter.plans.frames import union_all

# Inclusive range of valid district codes.
FIRST_DISTRICT, LAST_DISTRICT = 1, 25

# Added to every count so the PSI stays finite when a value is missing from one dataset.
_PSI_SMOOTHING = 0.5


def audit_missing_values(df: DataFrame) -> DataFrame:
    """Return one row per column with its null and blank counts, computed in a single scan."""
    audits = []
    for field in df.schema:
        column = col(quote_identifier(field.name))
        blank = (
            is_blank(column) if isinstance(field.dataType, StringType) else lit(False)
        )
        audits.append(
            struct(
                lit(field.name).alias("column_name"),
                F.count("*").alias("records"),
                count_if(column.isNull()).alias("null_count"),
                count_if(blank).alias("blank_count"),
            )
        )
    column_stats = df.agg(array(*audits).alias("audits")).select(inline("audits"))
    return column_stats.withColumn("null_share", try_divide("null_count", "records"))


def rule_violations(incidents: DataFrame) -> DataFrame:
    """Return one row per rule with its violation count and the smallest violating incident ID.

    Rules are evaluated during the scan, so only IDs and flags are shuffled to find duplicate IDs.
    """
    year = col("event_year")
    offence = col("primary_type")
    rules = {
        "bad_date": col("date_text").isNotNull() & year.isNull(),
        "year_mismatch": year != col("report_year"),
        "district_range": ~col("district").between(FIRST_DISTRICT, LAST_DISTRICT),
        "padded_type": offence.startswith(" ") | offence.endswith(" "),
    }
    per_incident = (
        incidents.withColumn("event_year", event_year("date_text"))
        .groupBy("incident_id")
        .agg(
            *(count_if(is_violated).alias(name) for name, is_violated in rules.items()),
            (F.count("*") - 1).alias("repeated_id"),
        )
    )
    findings = [
        struct(
            lit(name).alias("rule_name"),
            total(name).alias("violations"),
            F.min(when(col(name) > 0, col("incident_id"))).alias("first_incident_id"),
        )
        for name in (*rules, "repeated_id")
    ]
    return per_incident.agg(array(*findings).alias("findings")).select(
        inline("findings")
    )


def population_stability_index(
    history: DataFrame, recent: DataFrame, features: Mapping[str, str]
) -> DataFrame:
    """Compute each feature's population stability index (PSI) between two datasets.

    ``features`` maps feature names to columns. Null is treated as its own category.
    """
    datasets = {"in_history": history, "in_recent": recent}
    counts = union_all(
        facet_counts(df, features, [F.count("*").alias(name)])
        for name, df in datasets.items()
    )
    value_counts = counts.groupBy(col("facet").alias("feature"), "value").agg(
        *totals(datasets)
    )
    smoothed = {name: col(name) + _PSI_SMOOTHING for name in datasets}
    expected, actual = (
        count / F.sum(count).over(Window.partitionBy("feature"))
        for count in smoothed.values()
    )
    return (
        value_counts.withColumn("shift", (actual - expected) * log(actual / expected))
        .groupBy("feature")
        .agg(
            F.count("*").alias("value_count"),
            count_if(col("in_history") == 0).alias("new_values"),
            F.sum("shift").alias("stability_index"),
        )
    )
