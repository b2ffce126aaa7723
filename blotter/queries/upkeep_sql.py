"""DuckDB SQL implementations of the maintenance queries."""

from blotter.queries.shared_sql import (
    CURRENT_INCIDENTS,
    INCIDENT_COLUMNS,
    OUTCOME_AGGREGATES,
    TIMED_INCIDENTS,
)

PUBLISHED_COUNTS = f"""
SELECT report_year, count(*) AS records, count(event_time) AS timed_records,
       count(*) FILTER (arrest) AS arrests
FROM {TIMED_INCIDENTS}
GROUP BY report_year
"""

MERGED_INCIDENTS = f"SELECT {INCIDENT_COLUMNS}, message_id FROM {CURRENT_INCIDENTS}"

CURRENT_SUMMARY = f"""
SELECT report_year, primary_type, {OUTCOME_AGGREGATES}
FROM {CURRENT_INCIDENTS}
GROUP BY report_year, primary_type
"""

ARREST_STATUS_CHANGES = """
WITH flips AS (
    FROM (FROM incidents UNION BY NAME FROM incident_feed)
    WHERE arrest IS NOT NULL
    QUALIFY arrest <> lag(arrest) OVER (PARTITION BY incident_id
                                        ORDER BY updated_at NULLS FIRST, message_id)
)
SELECT message_id, incident_id,
       (row_number() OVER (PARTITION BY incident_id
                           ORDER BY updated_at, message_id))::INT AS change_no,
       updated_at, primary_type, arrest
FROM flips
"""

ARREST_DELAY_CURVE = """
WITH versions AS (
    SELECT incident_id, arrest, floor(epoch(updated_at)) AS saved, max(saved) OVER () AS last_saved
    FROM incident_feed
), lives AS (
    SELECT bool_or(arrest) AS arrested,
           floor((coalesce(min(saved) FILTER (arrest), max(last_saved)) - min(saved)) / 86400)
               ::BIGINT AS delay_days
    FROM versions ANTI JOIN incidents USING (incident_id)
    GROUP BY incident_id
), days AS (
    SELECT delay_days, (sum(count(life)) OVER (ORDER BY delay_days DESC))::BIGINT AS pending,
           count(*) FILTER (arrested) AS arrests
    FROM (SELECT unnest(generate_series(0, max(delay_days))) AS delay_days FROM lives)
    LEFT JOIN (SELECT *, 1 AS life FROM lives) USING (delay_days)
    GROUP BY delay_days
)
SELECT *, 1 - product(1 - arrests / pending) OVER (ORDER BY delay_days) AS arrested_share FROM days
"""

LEGACY_COMPARISON = """
WITH legacy AS (
    SELECT report, group_key, sum(coalesce(tally, 0))::BIGINT AS old_count
    FROM legacy_tallies WHERE report IN ('type', 'location', 'year', 'arrest')
    GROUP BY report, group_key
), fresh AS (
    SELECT report, group_key, count(*) AS new_count
    FROM (SELECT unnest(['type', 'location', 'year', 'arrest']) AS report,
                 unnest([primary_type, location_description, report_year::VARCHAR,
                         arrest::VARCHAR]) AS group_key
          FROM incidents)
    GROUP BY report, group_key
)
SELECT coalesce(legacy.report, fresh.report) AS report,
       coalesce(legacy.group_key, fresh.group_key) AS group_key, old_count, new_count,
       coalesce(new_count, 0) - coalesce(old_count, 0) AS delta,
       delta / nullif(old_count, 0) AS rel_delta,
       CASE WHEN new_count IS NULL THEN 'old_only' WHEN old_count IS NULL THEN 'new_only'
            WHEN delta = 0 THEN 'equal' ELSE 'differs' END AS status
FROM legacy FULL JOIN fresh
  ON legacy.report = fresh.report AND legacy.group_key IS NOT DISTINCT FROM fresh.group_key
"""
