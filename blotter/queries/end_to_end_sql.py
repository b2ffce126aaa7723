"""DuckDB reference SQL for the descriptive report."""

from blotter.queries.shared_sql import (
    CURRENT_INCIDENTS,
    EXPORT_RECORDS,
    OUTCOME_AGGREGATES,
)


def _build_report_sql(table: str) -> str:
    return f"""
    WITH source AS (FROM {table}),
    types AS (SELECT primary_type AS item, {OUTCOME_AGGREGATES} FROM source GROUP BY item),
    locations AS (SELECT location_description AS item, {OUTCOME_AGGREGATES} FROM source GROUP BY item),
    years AS (SELECT report_year, {OUTCOME_AGGREGATES} FROM source GROUP BY report_year)
    SELECT 'types' AS section,
           (row_number() OVER (ORDER BY records DESC, item NULLS FIRST))::INT AS place,
           item, records, arrests, NULL::DOUBLE AS rate
    FROM types QUALIFY place <= 10
    UNION ALL
    SELECT 'locations', (row_number() OVER (ORDER BY records DESC, item))::INT AS place,
           item, records, arrests, NULL
    FROM locations WHERE item IS NOT NULL QUALIFY place <= 10
    UNION ALL
    SELECT 'years', (row_number() OVER (ORDER BY report_year NULLS FIRST))::INT,
           report_year::VARCHAR, records, arrests, NULL
    FROM years
    UNION ALL
    SELECT 'overall', 1, NULL, records, arrests, 100 * arrests / nullif(records, 0)
    FROM (SELECT {OUTCOME_AGGREGATES} FROM source)
    UNION ALL
    SELECT 'type_rates',
           (row_number() OVER (ORDER BY arrest_rate DESC NULLS LAST, item NULLS FIRST))::INT
             AS place,
           item, records, arrests, arrest_rate
    FROM types WHERE records >= 100 QUALIFY place <= 15
    """


EXPORT_REPORT = _build_report_sql(EXPORT_RECORDS)

HISTORY_REPORT = _build_report_sql("incidents")

REPORT_EDITIONS = f"""
SELECT coalesce(earlier.section, later.section) AS section,
       coalesce(earlier.item, later.item) AS item, COLUMNS('^(old|new)_')
FROM ({_build_report_sql("(SELECT DISTINCT * FROM incidents)")})
     AS earlier (section, old_place, item, old_records, old_arrests, old_rate)
FULL JOIN ({_build_report_sql(CURRENT_INCIDENTS)})
     AS later (section, new_place, item, new_records, new_arrests, new_rate)
  ON earlier.section = later.section AND earlier.item IS NOT DISTINCT FROM later.item
"""
