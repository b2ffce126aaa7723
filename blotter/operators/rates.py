"""Arrest rate breakdowns by hour, offence type, location, district and year.

Incidents are aggregated by their grouping keys first, so all windows run over aggregated counts.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    grouping_id,
    least,
    try_divide,
    when,
    zeroifnull,
)

from blotter.functions.dates import event_hour
from blotter.functions.measures import (
    OUTCOME_COUNTS,
    arrest_rate,
    outcome_counts,
    position_in,
    share_of_total,
    totals,
    to_decimal,
)
from blotter.operators.explore import MIN_RECORDS, with_rank, rate_by_category
from blotter.operators.facets import facet_counts
from blotter.operators.prepare import drop_missing

# Values that agree to this many digits are treated as tied, to ignore floating-point error.
_TIE_DIGITS = 12


def hourly_profile(incidents: DataFrame, by: str = "domestic") -> DataFrame:
    """Return counts and arrest rate per hour of day, with each hour's share within ``by``."""
    hour = event_hour("date_text").alias("event_hour")
    counts = incidents.groupBy(by, hour).agg(*outcome_counts())
    return counts.withColumns(
        {"arrest_rate": arrest_rate(), "share": share_of_total("records", [by])}
    )


def rate_cube(incidents: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return counts and arrest rate for every subset of the dimensions.

    ``rolled_up`` is the grouping ID: a bitmask of rolled-up dimensions, with the last in the lowest
    bit. The cube runs on pre-aggregated counts to avoid replicating incidents per grouping set.
    """
    base_counts = incidents.groupBy(*dimensions).agg(*outcome_counts())
    cube = base_counts.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rolled_up"), *totals(OUTCOME_COUNTS)
    )
    rate = arrest_rate().alias("arrest_rate")
    return cube.select("rolled_up", *dimensions, *OUTCOME_COUNTS, rate)


def distribution_by_year(incidents: DataFrame, key: str = "primary_type") -> DataFrame:
    """Return each value's yearly share and arrest rate alongside the previous calendar year's.

    ``previous_share`` is 0 if the value is absent that year, and null if that year has no rows.
    """
    counts = (
        drop_missing(incidents, ["report_year"])
        .groupBy("report_year", key)
        .agg(*outcome_counts())
        .withColumn("arrest_rate", arrest_rate())
    )
    year = col("report_year").cast("long")
    prev_year_window = Window.orderBy(year).rangeBetween(-1, -1)
    prev_year_key_window = prev_year_window.partitionBy(key)
    prev_records = zeroifnull(F.sum("records").over(prev_year_key_window))
    return counts.select(
        "report_year",
        key,
        "records",
        share_of_total("records", ["report_year"]).alias("share"),
        "arrest_rate",
        (prev_records / F.sum("records").over(prev_year_window)).alias(
            "previous_share"
        ),
        F.max("arrest_rate").over(prev_year_key_window).alias("previous_arrest_rate"),
    )


def rate_regimes(
    incidents: DataFrame, key: str = "primary_type", min_records: int = MIN_RECORDS
) -> DataFrame:
    """Split the values of ``key`` into low and high arrest rate regimes (Otsu's method).

    The threshold minimises weighted variance within regimes, which maximises it between them.
    Cumulative sums ordered by rate evaluate all thresholds at once; ties go to the lowest.
    """
    rate = col("arrest_rate")
    rates = rate_by_category(incidents, key, min_records=min_records).filter(
        rate.isNotNull()
    )
    cumulative_window = Window.orderBy(rate)
    global_window = Window.partitionBy()
    low_rows, low_arrests, total_rows, total_arrests = (
        F.sum(count_col).over(window)
        for window in (cumulative_window, global_window)
        for count_col in ("labelled", "arrests")
    )
    imbalance = (
        to_decimal(low_arrests) * to_decimal(total_rows)
        - to_decimal(total_arrests) * to_decimal(low_rows)
    ).cast("double")
    separation = try_divide(
        imbalance * imbalance, low_rows.cast("double") * (total_rows - low_rows)
    )
    is_best = col("separation") >= F.max("separation").over(global_window) * (
        1 - 10**-_TIE_DIGITS
    )
    threshold = F.min(when(col("is_best"), rate)).over(global_window)
    regime_window = Window.partitionBy("regime")
    pooled_rate = F.sum("arrests").over(regime_window) / F.sum("labelled").over(
        regime_window
    )
    return (
        rates.withColumn("separation", separation)
        .withColumn("is_best", is_best)
        .withColumn("regime", when(rate > threshold, "high").otherwise("low"))
        .select(
            key, "labelled", "arrest_rate", "regime", pooled_rate.alias("regime_rate")
        )
    )


def adjusted_rate(
    incidents: DataFrame,
    key: str = "district",
    strata: Sequence[str] = ("primary_type", "report_year"),
) -> DataFrame:
    """Compare observed arrests per ``key`` with those expected from each stratum's pooled rate."""
    counts = (
        drop_missing(incidents, [key, "arrest"])
        .groupBy(key, *strata)
        .agg(*outcome_counts())
    )
    stratum_window = Window.partitionBy(*strata)
    pooled_rate = F.sum("arrests").over(stratum_window) / F.sum("records").over(
        stratum_window
    )
    return (
        counts.withColumn("expected_arrests", col("records") * pooled_rate)
        .groupBy(key)
        .agg(*totals(["records", "arrests", "expected_arrests"]))
        .withColumn("arrest_ratio", try_divide("arrests", "expected_arrests"))
    )


def gini_gain(labelled: DataFrame, features: Mapping[str, str]) -> DataFrame:
    """Rank features by Gini gain, with the impurity of ``arrest`` before and after each split.

    ``features`` maps feature names to columns; its order breaks ties.
    """
    counts = facet_counts(labelled, features, outcome_counts())
    n_labelled = col("labelled")
    arrests = col("arrests")
    rate = F.sum(arrests) / F.sum(n_labelled)
    gini_before = 2 * rate * (1 - rate)
    gini_after = F.sum(
        2 * arrests * try_divide(n_labelled - arrests, n_labelled)
    ) / F.sum(n_labelled)
    gains = counts.groupBy(col("facet").alias("feature")).agg(
        count("*").alias("value_count"),
        gini_before.alias("impurity_before"),
        least(gini_before, gini_after).alias("impurity_after"),
    )
    return with_rank(
        gains, F.round("impurity_after", _TIE_DIGITS), position_in(features, "feature")
    )
