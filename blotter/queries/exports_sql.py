"""DuckDB SQL equivalents of the CSV export queries."""

from pyspark.sql.types import StringType

from blotter.queries.shared_sql import (
    EXPORT_RECORDS,
    INCIDENT_COLUMNS,
    IS_COMPLETE,
    PARSED_LINES,
)
from blotter.schema import INCIDENT_SCHEMA

TYPED_RECORDS = f"SELECT {INCIDENT_COLUMNS} FROM {EXPORT_RECORDS}"

INFERRED_TYPES = f"""
WITH header AS (
    SELECT DISTINCT generate_subscripts(fields, 1)::INT AS ordinal, unnest(fields) AS column_name
    FROM {PARSED_LINES} WHERE line_no = 1
), cells AS (
    SELECT *, regexp_full_match(cell, '[+-]?[0-9]+') AS is_whole
    FROM (SELECT generate_subscripts(fields, 1) AS position, unnest(fields) AS cell
          FROM {EXPORT_RECORDS})
    WHERE cell IS NOT NULL
)
SELECT ordinal, column_name,
       CASE WHEN bool_and(lower(cell) IN ('true', 'false')) THEN 'boolean'
            WHEN bool_and(is_whole AND try_cast(cell AS INT) IS NOT NULL) THEN 'int'
            WHEN bool_and(is_whole AND try_cast(cell AS BIGINT) IS NOT NULL) THEN 'bigint'
            WHEN bool_and(regexp_full_match(
                cell, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(cell) AS filled_cells
FROM header LEFT JOIN cells ON position = ordinal
GROUP BY ordinal, column_name
"""

_INFERRED_CAST_TEMPLATE = """CASE types[{0}]
    WHEN 'string' THEN fields[{0}] WHEN 'boolean' THEN lower(fields[{0}])
    WHEN 'double' THEN try_cast(fields[{0}] AS DOUBLE)::VARCHAR
    ELSE try_cast(fields[{0}] AS BIGINT)::VARCHAR END AS {1}"""

INFERRED_RECORDS = f"""
SELECT {", ".join(_INFERRED_CAST_TEMPLATE.format(*column) for column in enumerate(INCIDENT_SCHEMA.names, 1))}
FROM (SELECT fields FROM {EXPORT_RECORDS}),
     (SELECT list(inferred_type ORDER BY ordinal) AS types FROM ({INFERRED_TYPES}))
"""

VERDICT_COUNTS = f"""
SELECT file_id,
       CASE WHEN line_no = 1 THEN 'header'
            WHEN trim(line_text, ' ') = '' THEN 'blank'
            WHEN len(fields) <> 11 OR regexp_full_match(pieces[-1], '"([^"]|"")*') THEN 'bad_shape'
            WHEN list_count([fields[1], fields[8], fields[9], fields[10], fields[11]])
               > list_count([incident_id, arrest::INT, domestic::INT, district, report_year])
                THEN 'bad_cell'
            WHEN date_text IS NOT NULL AND event_time IS NULL THEN 'bad_date'
            WHEN NOT ({IS_COMPLETE}) THEN 'incomplete'
            ELSE 'accepted' END AS verdict,
       count(*) AS line_count, min(line_no) AS first_line_no
FROM {PARSED_LINES}
GROUP BY file_id, verdict
"""

_ROUND_TRIP_COLUMNS = ", ".join(
    (
        f"nullif({field.name}, '') AS {field.name}"
        if field.dataType == StringType()
        else field.name
    )
    for field in INCIDENT_SCHEMA
)

ROUND_TRIP_INCIDENTS = f"SELECT {_ROUND_TRIP_COLUMNS} FROM incidents"

NAIVE_SPLIT_DIFFERENCES = f"""
WITH naive AS (
    SELECT split_part(line_text, ',', 7) AS location_key, count(*) AS naive_count
    FROM {EXPORT_RECORDS} WHERE location_key <> '' GROUP BY location_key
), parsed AS (
    SELECT location_description AS location_key, count(*) AS parsed_count
    FROM {EXPORT_RECORDS} WHERE location_key IS NOT NULL GROUP BY location_key
)
SELECT location_key, naive_count, parsed_count,
       coalesce(parsed_count, 0) - coalesce(naive_count, 0) AS delta,
       CASE WHEN parsed_count IS NULL THEN 'naive_only' WHEN naive_count IS NULL THEN 'parsed_only'
            WHEN delta = 0 THEN 'equal' ELSE 'differs' END AS status
FROM naive FULL JOIN parsed USING (location_key)
"""
