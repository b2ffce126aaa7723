"""Build the five sections of the descriptive report from a single scan."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, desc_nulls_last, lit

from blotter.functions.measures import OUTCOME_COUNTS, arrest_rate, totals
from blotter.functions.names import quote_identifier
from blotter.operators.explore import MIN_RECORDS, with_rank
from blotter.plans.frames import union_all
from blotter.plans.workspace import checkpoint_summary
from blotter.sources.tables import register_temp_view

SECTIONS = ("types", "locations", "years", "overall", "type_rates")

_GROUPED_COUNTS_SQL = """
SELECT CASE WHEN grouping(primary_type) = 0 THEN 'type'
            WHEN grouping(location_description) = 0 THEN 'location'
            ELSE 'year' END AS facet,
       coalesce(primary_type, location_description, string(report_year)) AS item,
       count(*) AS records, count(arrest) AS labelled, count_if(arrest) AS arrests
FROM IDENTIFIER(:view)
GROUP BY GROUPING SETS (primary_type, location_description, report_year)
"""

_TOP_LOCATIONS_SQL = """
SELECT *, row_number() OVER (ORDER BY records DESC, item) AS place
FROM (
    SELECT * FROM IDENTIFIER(:view)
    WHERE facet = 'location' AND item IS NOT NULL
    ORDER BY records DESC, item
    LIMIT :k
)
"""


def report_sections(
    spark: SparkSession,
    view: str,
    top_counts: int = 10,
    top_rates: int = 15,
    min_records: int = MIN_RECORDS,
) -> DataFrame:
    """Build the report for the incidents in ``view``, with one row per section and rank.

    ``types`` and ``locations`` rank by count and ``years`` lists all years. ``overall`` gives the
    arrest rate as a percentage of all records; ``type_rates`` as a fraction of known outcomes.
    """
    counts = checkpoint_summary(
        spark.sql(_GROUPED_COUNTS_SQL, args={"view": quote_identifier(view)})
    )
    register_temp_view(counts, f"{view}_tallies")
    types, years = (counts.filter(col("facet") == facet) for facet in ("type", "year"))
    rates = types.filter(col("records") >= min_records).withColumn(
        "rate", arrest_rate()
    )
    overall = years.agg(*totals(OUTCOME_COUNTS))
    sections = (
        with_rank(types, desc("records"), "item", k=top_counts),
        spark.sql(
            _TOP_LOCATIONS_SQL,
            args={"view": quote_identifier(f"{view}_tallies"), "k": top_counts},
        ),
        with_rank(years, col("item").try_cast("int")),
        overall.withColumns({"place": lit(1), "rate": 100 * arrest_rate("negative")}),
        with_rank(rates, desc_nulls_last("rate"), "item", k=top_rates),
    )
    named_sections = (
        df.withColumn("section", lit(name)) for name, df in zip(SECTIONS, sections)
    )
    return union_all(named_sections).select(
        "section", "place", "item", "records", "arrests", "rate"
    )
