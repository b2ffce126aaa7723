"""DuckDB SQL expressions and subqueries shared across queries."""

EVENT_TIME = """
CASE WHEN regexp_full_match(
         date_text, '[0-9]{2}/[0-9]{2}/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] [AaPp][Mm]')
      AND substr(date_text, 7, 4) <> '0000'
     THEN try_strptime(upper(date_text), '%m/%d/%Y %I:%M:%S %p') END"""

SAMPLE_BUCKET = (
    "('0x' || substr(md5('42|sample|' || incident_id), 1, 8))::BIGINT % 10000"
)
SPLIT_BUCKET = "('0x' || substr(md5('42|split|' || incident_id), 1, 8))::BIGINT % 10000"

INCIDENT_COLUMNS = """incident_id, case_number, date_text, block_address, primary_type, description,
    location_description, arrest, domestic, district, report_year"""

OUTCOME_AGGREGATES = """count(*) AS records, count(arrest) AS labelled,
    count(*) FILTER (arrest) AS arrests, avg(arrest::INT) AS arrest_rate"""

IS_COMPLETE = """event_time IS NOT NULL AND primary_type IS NOT NULL AND district IS NOT NULL
    AND domestic IS NOT NULL AND arrest IS NOT NULL"""

TIMED_INCIDENTS = f"(SELECT *, {EVENT_TIME} AS event_time FROM incidents)"

MESSAGES = f"(SELECT DISTINCT *, {EVENT_TIME} AS event_time FROM incident_feed)"

COMPLETE_INCIDENTS = f"""(
    SELECT *, hour(event_time)::INT AS event_hour, arrest::INT AS label,
           domestic::VARCHAR AS domestic_text,
           CASE WHEN {SPLIT_BUCKET} < 8000 THEN 'train' ELSE 'test' END AS split_name
    FROM {TIMED_INCIDENTS}
    WHERE {IS_COMPLETE}
)"""

CURRENT_INCIDENTS = """(
    FROM (FROM incidents UNION ALL BY NAME FROM incident_feed)
    QUALIFY row_number() OVER (PARTITION BY incident_id
                               ORDER BY updated_at DESC NULLS LAST, message_id DESC) = 1
)"""

_INTEGER_CAST_TEMPLATE = (
    "CASE WHEN regexp_full_match({0}, '[+-]?[0-9]+') THEN try_cast({0} AS {1}) END"
)
_BOOLEAN_CAST_TEMPLATE = (
    "CASE lower({0}) WHEN 'true' THEN true WHEN 'false' THEN false END"
)

PARSED_LINES = f"""(
    SELECT *, {_INTEGER_CAST_TEMPLATE.format("fields[1]", "BIGINT")} AS incident_id, fields[2] AS case_number,
           fields[3] AS date_text, fields[4] AS block_address, fields[5] AS primary_type,
           fields[6] AS description, fields[7] AS location_description,
           {_BOOLEAN_CAST_TEMPLATE.format("fields[8]")} AS arrest, {_BOOLEAN_CAST_TEMPLATE.format("fields[9]")} AS domestic,
           {_INTEGER_CAST_TEMPLATE.format("fields[10]", "INT")} AS district,
           {_INTEGER_CAST_TEMPLATE.format("fields[11]", "INT")} AS report_year, {EVENT_TIME} AS event_time
    FROM (
        SELECT *, regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"?|[^,]*)', 1) AS pieces,
               [nullif(CASE WHEN starts_with(piece, '"')
                            THEN replace(regexp_extract(piece, '^"((?:[^"]|"")*)', 1), '""', '"')
                            ELSE piece END, '') FOR piece IN pieces] AS fields
        FROM export_lines
    )
)"""

EXPORT_RECORDS = (
    f"(FROM {PARSED_LINES} WHERE line_no > 1 AND trim(line_text, ' ') <> '')"
)

HAS_VALID_LABEL_AND_PREDICTION = "arrest_label IN (0, 1) AND prediction IN (0, 1)"
HAS_VALID_LABEL_AND_SCORE = "arrest_label IN (0, 1) AND NOT isnan(score)"

CONFUSION_AGGREGATES = """count(*) FILTER (arrest_label = 0 AND prediction = 0) AS tn,
    count(*) FILTER (arrest_label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (arrest_label = 1 AND prediction = 0) AS fn,
    count(*) FILTER (arrest_label = 1 AND prediction = 1) AS tp"""


def rank_sum_auc(table: str, group_key: str) -> str:
    """Build SQL for ROC AUC per ``group_key`` from the positive rows' midranks (Mann-Whitney U)."""
    return f"""
    SELECT {group_key}, count(*) FILTER (usable AND arrest_label = 1) AS positives,
           count(*) FILTER (usable AND arrest_label = 0) AS negatives,
           (sum(mid_rank) FILTER (usable AND arrest_label = 1) - positives * (positives + 1) / 2)
             / nullif(positives * negatives, 0) AS auc
    FROM (
        SELECT *, rank() OVER (PARTITION BY {group_key}, usable ORDER BY score)
                    + (count(*) OVER (PARTITION BY {group_key}, usable, score) - 1) / 2 AS mid_rank
        FROM (SELECT *, {HAS_VALID_LABEL_AND_SCORE} AS usable FROM {table})
    )
    GROUP BY {group_key}
    """
