"""DuckDB SQL queries that reproduce the final results of the streaming jobs."""

from blotter.queries.shared_sql import (
    CONFUSION_AGGREGATES,
    EXPORT_RECORDS,
    INCIDENT_COLUMNS,
    IS_COMPLETE,
    MESSAGES,
    OUTCOME_AGGREGATES,
)

INGESTED_COUNTS = f"""
SELECT file_id, report_year, count(*) AS records,
       count(*) FILTER ({IS_COMPLETE}) AS complete_records, count(*) FILTER (arrest) AS arrests
FROM {EXPORT_RECORDS}
GROUP BY file_id, report_year
"""

MESSAGE_LOG = f"""
SELECT message_id, incident_id, primary_type, district, received_at,
       hour(event_time)::INT AS event_hour, arrest::INT AS label, domestic::VARCHAR AS domestic_text
FROM {MESSAGES}
"""

LATEST_MESSAGES = f"""
SELECT {INCIDENT_COLUMNS}, message_id, updated_at,
       count(*) OVER (PARTITION BY incident_id) AS version_count
FROM {MESSAGES}
QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY updated_at DESC, message_id DESC) = 1
"""

TYPE_ARREST_RATES = f"""
SELECT primary_type, {OUTCOME_AGGREGATES} FROM ({LATEST_MESSAGES}) GROUP BY primary_type
"""

WEEKLY_HOTSPOTS = f"""
SELECT window_start,
       (row_number() OVER (PARTITION BY window_start
                           ORDER BY count(DISTINCT incident_id) DESC, hotspot))::INT AS place,
       hotspot, count(DISTINCT incident_id) AS incident_count
FROM (SELECT event_time::DATE - unnest(range(7))::INT AS window_start,
             location_description AS hotspot, incident_id
      FROM {MESSAGES} WHERE event_time IS NOT NULL AND location_description IS NOT NULL)
GROUP BY window_start, hotspot
QUALIFY place <= 10
"""

DAILY_TIMELINESS = f"""
SELECT event_time::DATE AS event_day, district,
       count(*) FILTER (received_at BETWEEN event_time AND event_time + INTERVAL 7 DAY) AS on_time,
       count(*) FILTER (received_at > event_time + INTERVAL 7 DAY) AS late,
       count(*) FILTER (received_at < event_time) AS future_dated,
       count(*) FILTER (event_time IS NULL) AS undated
FROM {MESSAGES}
GROUP BY event_day, district
"""

BLOCK_BURSTS = f"""
WITH events AS (
    SELECT block_address, incident_id, event_time,
           event_time > lag(event_time) OVER (PARTITION BY block_address ORDER BY event_time)
                        + INTERVAL 24 HOUR AS after_pause
    FROM {MESSAGES} WHERE block_address IS NOT NULL AND event_time IS NOT NULL
)
SELECT block_address, min(event_time) AS first_time, max(event_time) AS last_time,
       count(DISTINCT incident_id) AS incident_count
FROM (SELECT *, count(*) FILTER (after_pause)
                OVER (PARTITION BY block_address ORDER BY event_time) AS burst
      FROM events)
GROUP BY block_address, burst
HAVING incident_count >= 2
"""

DAILY_MODEL_QUALITY = f"""
SELECT run_id, scored_at::DATE AS scored_day, model_name, {CONFUSION_AGGREGATES},
       count(*) - (tn + fp + fn + tp) AS n_skipped,
       (tn + tp) / nullif(tn + fp + fn + tp, 0) AS accuracy
FROM (SELECT DISTINCT * FROM scored_records) LEFT JOIN model_runs USING (run_id)
GROUP BY run_id, scored_day, model_name
"""
