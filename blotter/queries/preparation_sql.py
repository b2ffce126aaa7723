"""DuckDB SQL equivalents of the data preparation queries."""

from blotter.queries.shared_sql import (
    COMPLETE_INCIDENTS,
    INCIDENT_COLUMNS,
    MESSAGES,
    SAMPLE_BUCKET,
    TIMED_INCIDENTS,
)
from blotter.schema import INCIDENT_SCHEMA

MODEL_COLUMNS = f"""
SELECT incident_id, hour(event_time)::INT AS event_hour, arrest::INT AS label,
       domestic::VARCHAR AS domestic_text
FROM {TIMED_INCIDENTS}
"""

COMPLETE_MODEL_ROWS = f"""
SELECT incident_id, primary_type, district, event_hour, domestic_text, label
FROM {COMPLETE_INCIDENTS}
"""

MISSING_VALUE_AUDIT = "UNION ALL".join(f"""
    SELECT '{name}' AS column_name, count(*) AS records, count(*) - count({name}) AS null_count,
           count(*) FILTER (regexp_full_match({name}::VARCHAR, ' *')) AS blank_count,
           avg(({name} IS NULL)::INT) AS null_share
    FROM incidents
    """ for name in INCIDENT_SCHEMA.names)

INCIDENT_RULE_CHECKS = "UNION ALL".join(
    f"""
    SELECT '{name}' AS rule_name, count(*) AS violations, min(incident_id) AS first_incident_id
    FROM (SELECT *, row_number() OVER (PARTITION BY incident_id) AS copy_no FROM {TIMED_INCIDENTS})
    WHERE {violation_condition}
    """
    for name, violation_condition in {
        "bad_date": "date_text IS NOT NULL AND event_time IS NULL",
        "year_mismatch": "year(event_time) <> report_year",
        "district_range": "district < 1 OR district > 25",
        "padded_type": "primary_type LIKE ' %' OR primary_type LIKE '% '",
        "repeated_id": "copy_no > 1",
    }.items()
)

SPELLING_VARIANTS = r"""
SELECT column_name, spelling, count(*) AS records, first(spelling) OVER by_use AS usual_spelling,
       first(count(*)) OVER by_use AS usual_records
FROM (UNPIVOT incidents ON primary_type, location_description INTO NAME column_name VALUE spelling)
GROUP BY column_name, spelling
WINDOW by_use AS (
    PARTITION BY column_name,
                 nfc_normalize(lower(trim(regexp_replace(spelling, '[\s\p{Z}]+', ' ', 'g'))))
    ORDER BY count(*) DESC, spelling
)
QUALIFY spelling <> usual_spelling
"""

FEATURE_DRIFT = f"""
WITH feature_values AS (
    SELECT message_id IS NOT NULL AS from_feed,
           unnest(['hour', 'primary_type', 'district', 'domestic', 'arrest']) AS feature,
           unnest([hour(event_time)::VARCHAR, primary_type, district::VARCHAR, domestic::VARCHAR,
                   arrest::VARCHAR]) AS feature_value
    FROM (FROM {TIMED_INCIDENTS} UNION ALL BY NAME FROM {MESSAGES})
), counts AS (
    SELECT feature, count(*) FILTER (from_feed)::DOUBLE AS in_feed,
           count(*) FILTER (NOT from_feed)::DOUBLE AS in_history
    FROM feature_values GROUP BY feature, feature_value
), shares AS (
    SELECT *, (in_feed + 0.5) / (sum(in_feed) OVER w + 0.5 * count(*) OVER w) AS f,
           (in_history + 0.5) / (sum(in_history) OVER w + 0.5 * count(*) OVER w) AS h
    FROM counts WINDOW w AS (PARTITION BY feature)
)
SELECT feature, count(*) AS value_count, count(*) FILTER (in_history = 0) AS new_values,
       sum((f - h) * ln(f / h)) AS stability_index
FROM shares
GROUP BY feature
"""

KEYED_SAMPLE = f"SELECT {INCIDENT_COLUMNS} FROM incidents WHERE {SAMPLE_BUCKET} < 500"

TRAIN_TEST_SPLIT = f"SELECT incident_id, split_name, label FROM {COMPLETE_INCIDENTS}"

STAGE_ROW_COUNTS = f"""
WITH full_rows AS (FROM incidents),
complete_rows AS {COMPLETE_INCIDENTS},
sample_rows AS (FROM complete_rows WHERE {SAMPLE_BUCKET} < 500),
train_rows AS (FROM sample_rows WHERE split_name = 'train'),
test_rows AS (FROM sample_rows WHERE split_name = 'test'),
scored_rows AS (
    FROM test_rows
    WHERE primary_type IN (SELECT primary_type FROM train_rows)
      AND domestic IN (SELECT domestic FROM train_rows)
)
""" + "UNION ALL".join(
    f"""
    SELECT '{stage}' AS stage, count(*) AS records, count(*) FILTER (arrest) AS arrests
    FROM {stage}_rows
    """ for stage in ("full", "complete", "sample", "train", "test", "scored")
)

SAMPLE_BALANCE_REPORT = f"""
SELECT primary_type, count(*) AS full_records, count(*) FILTER (sampled) AS sample_records,
       full_records / sum(full_records) OVER () AS full_share,
       sample_records / nullif(sum(sample_records) OVER (), 0) AS sample_share,
       avg(arrest::INT) AS full_rate, avg(arrest::INT) FILTER (sampled) AS sample_rate
FROM (SELECT *, {SAMPLE_BUCKET} < 500 AS sampled FROM incidents)
GROUP BY primary_type
"""
