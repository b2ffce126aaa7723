"""Exploratory analysis of an incident table: distributions, hotspots, trends and arrest rates.

Each query is one scan of the columns it needs and one aggregation with map-side combining, so key
skew adds no cost. Ties are always broken by key, in UTF-8 byte order with nulls first.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    desc_nulls_last,
    lag,
    lead,
    try_divide,
    when,
)

from blotter.functions.measures import (
    arrest_rate,
    outcome_counts,
    place,
    share_of_total,
)
from blotter.functions.names import quote_identifier
from blotter.plans.frames import explode_range

# A rate from fewer records than this is too noisy to rank.
MIN_RECORDS = 100

_HOTSPOTS_SQL = """
SELECT hotspot, records, row_number() OVER (ORDER BY records DESC, hotspot) AS place
FROM (
    SELECT hotspot, count(*) AS records
    FROM (SELECT IDENTIFIER(:key) AS hotspot FROM IDENTIFIER(:view))
    WHERE hotspot IS NOT NULL
    GROUP BY hotspot
    ORDER BY records DESC, hotspot
    LIMIT :k
)
"""


def with_rank(
    summary: DataFrame, *order_by: Column | str, k: int | None = None
) -> DataFrame:
    """Add each summary row's rank as ``place``. With ``k``, each task emits only its top k rows."""
    if k is not None:
        summary = summary.orderBy(*order_by).limit(k)
    return summary.withColumn("place", place(*order_by))


def category_distribution(
    df: DataFrame, key: str, k: int | None = None, keep_null_keys: bool = True
) -> DataFrame:
    """Count rows per value of ``key`` with their share of the total, most frequent first.

    For a key with millions of values, see :func:`blotter.operators.places.concentration`.
    """
    if not keep_null_keys:
        df = df.filter(col(quote_identifier(key)).isNotNull())
    return with_rank(
        _counts_with_share(df, key), desc("incident_count"), quote_identifier(key), k=k
    )


def hotspots(df: DataFrame, key: str, k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent non-null values of ``key``, at any cardinality."""
    values = df.select(col(quote_identifier(key)).alias("hotspot")).filter(
        col("hotspot").isNotNull()
    )
    counts = values.groupBy("hotspot").agg(F.count("*").alias("records"))
    return with_rank(counts, desc("records"), "hotspot", k=k)


def hotspots_sql(spark: SparkSession, view: str, key: str, k: int = 10) -> DataFrame:
    """Run the Spark SQL equivalent of :func:`hotspots` on a registered view."""
    return spark.sql(
        _HOTSPOTS_SQL,
        args={"view": quote_identifier(view), "key": quote_identifier(key), "k": k},
    )


def yearly_trend(
    df: DataFrame, year_col: str = "report_year", k: int | None = None
) -> DataFrame:
    """Count rows per year with their share of the total, ranked by ascending year, nulls first."""
    return with_rank(_counts_with_share(df, year_col), quote_identifier(year_col), k=k)


def trend_series(df: DataFrame, year_col: str = "report_year") -> DataFrame:
    """Count rows per year, filling gaps with zero, and add the year-over-year change."""
    years = df.select(
        col(quote_identifier(year_col)).cast("long").alias("seen")
    ).filter("seen IS NOT NULL")
    observed_year = col("seen")
    count = col("count")
    year = col("year")
    counts = years.groupBy(observed_year).count()
    year_window = Window.orderBy(observed_year)
    gap_before = observed_year - lag(observed_year).over(year_window) - 1
    year_ranges = counts.select(
        observed_year,
        count,
        when(gap_before == 0, lag(count).over(year_window))
        .when(gap_before > 0, 0)
        .alias("before"),
        coalesce(lead(observed_year).over(year_window) - 1, observed_year).alias(
            "until"
        ),
    )
    current = when(year == observed_year, count).otherwise(0)
    previous = (
        when(year == observed_year, col("before"))
        .when(year == observed_year + 1, count)
        .otherwise(0)
    )
    return explode_range(year_ranges, observed_year, col("until"), "year").select(
        year.cast("int").alias("report_year"),
        current.alias("incident_count"),
        (current - previous).alias("delta"),
        try_divide(current - previous, previous).alias("rel_delta"),
    )


def overall_rate(
    df: DataFrame, outcome_col: str = "arrest", null_outcome: str = "negative"
) -> DataFrame:
    """Return one row with the overall outcome counts and the rate as a percentage."""
    return df.agg(*outcome_counts(quote_identifier(outcome_col))).select(
        col("records").alias("total_records"),
        col("arrests").alias("arrest_records"),
        (col("records") - col("labelled")).alias("unknown_records"),
        (100 * arrest_rate(null_outcome)).alias("arrest_rate_pct"),
    )


def rate_by_category(
    df: DataFrame,
    key: str,
    outcome_col: str = "arrest",
    min_records: int = MIN_RECORDS,
    k: int | None = None,
    null_outcome: str = "ignore",
) -> DataFrame:
    """Rank the values of ``key`` with at least ``min_records`` rows by descending outcome rate."""
    rates = (
        df.groupBy(quote_identifier(key))
        .agg(*outcome_counts(quote_identifier(outcome_col)))
        .filter(col("records") >= min_records)
        .withColumn("arrest_rate", arrest_rate(null_outcome))
    )
    return with_rank(rates, desc_nulls_last("arrest_rate"), quote_identifier(key), k=k)


def _counts_with_share(df: DataFrame, key: str) -> DataFrame:
    counts = df.groupBy(quote_identifier(key)).agg(F.count("*").alias("incident_count"))
    return counts.withColumn("share", share_of_total("incident_count"))
