"""DuckDB SQL equivalents of the modelling queries that do not fit a model."""

from blotter.queries.shared_sql import (
    COMPLETE_INCIDENTS,
    CONFUSION_AGGREGATES,
    MESSAGES,
    rank_sum_auc,
)

CATEGORY_VOCABULARY = f"""
SELECT feature, category, count(*) AS frequency,
       (row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, category) - 1)::INT
         AS category_index
FROM (SELECT unnest(['primary_type', 'domestic']) AS feature,
             unnest([primary_type, domestic_text]) AS category
      FROM {COMPLETE_INCIDENTS} WHERE split_name = 'train')
GROUP BY feature, category
"""


def _build_indexed_sql(table: str) -> str:
    return f"""(
    WITH vocabulary AS ({CATEGORY_VOCABULARY})
    SELECT source.*, types.category_index AS type_index, flags.category_index AS domestic_index
    FROM {table} AS source
    LEFT JOIN vocabulary AS types
           ON types.feature = 'primary_type' AND types.category = primary_type
    LEFT JOIN vocabulary AS flags
           ON flags.feature = 'domestic' AND flags.category = domestic::VARCHAR
    )"""


VECTOR_ROWS = f"""(
    SELECT *, [event_hour, type_index, district, domestic_index]::DOUBLE[] AS features
    FROM {_build_indexed_sql(COMPLETE_INCIDENTS)}
    WHERE type_index IS NOT NULL AND domestic_index IS NOT NULL
)"""

FEATURE_VECTORS = f"SELECT incident_id, split_name, features, label FROM {VECTOR_ROWS}"

FEATURE_PREVIEW = f"""
SELECT incident_id, event_hour, primary_type, district, domestic_text, label, type_index,
       domestic_index, features
FROM {VECTOR_ROWS}
WHERE split_name = 'train'
ORDER BY incident_id
LIMIT 5
"""

INDEXED_MESSAGES = f"""
SELECT message_id, incident_id, type_index, domestic_index,
       CASE WHEN primary_type IS NULL OR domestic IS NULL THEN 'missing'
            WHEN type_index IS NULL OR domestic_index IS NULL THEN 'unseen'
            ELSE 'indexed' END AS status
FROM {_build_indexed_sql(MESSAGES)}
"""

TYPE_RATE_BASELINE = f"""
WITH rated AS (
    SELECT *, label AS arrest_label, (score > 0.5)::INT AS prediction
    FROM {VECTOR_ROWS}
    JOIN (SELECT primary_type, avg(label) AS score FROM {COMPLETE_INCIDENTS}
          WHERE split_name = 'train' GROUP BY primary_type) USING (primary_type)
    WHERE split_name = 'test'
)
SELECT (SELECT count(*) FROM {COMPLETE_INCIDENTS} WHERE split_name = 'test') - count(*)
         AS n_skipped,
       {CONFUSION_AGGREGATES}, (tn + tp) / nullif(count(*), 0) AS accuracy,
       (SELECT auc FROM ({rank_sum_auc("rated", "split_name")})) AS auc
FROM rated
"""
