"""DuckDB SQL equivalents of the model evaluation queries."""

from blotter.queries.shared_sql import (
    CONFUSION_AGGREGATES,
    HAS_VALID_LABEL_AND_PREDICTION,
    HAS_VALID_LABEL_AND_SCORE,
    rank_sum_auc,
)

CONFUSION_COUNTS = f"""
SELECT run_id, {CONFUSION_AGGREGATES}, count(*) - (tn + fp + fn + tp) AS n_skipped
FROM scored_records
GROUP BY run_id
"""

CONFUSION_MATRIX = f"""
SELECT *, records / nullif(sum(records) OVER (PARTITION BY run_id, label), 0) AS label_share
FROM (SELECT run_id, unnest([0, 0, 1, 1]) AS label, unnest([0, 1, 0, 1]) AS prediction,
             unnest([tn, fp, fn, tp]) AS records
      FROM ({CONFUSION_COUNTS}))
"""

CLASSIFICATION_METRICS = f"""
WITH classes AS (
    SELECT *, tn + fp + fn + tp AS n_scored,
           (tn + fp) / nullif(n_scored, 0) AS w0, (fn + tp) / nullif(n_scored, 0) AS w1,
           coalesce(tn / nullif(tn + fn, 0), 0) AS p0, coalesce(tp / nullif(tp + fp, 0), 0) AS p1,
           coalesce(tn / nullif(tn + fp, 0), 0) AS r0, coalesce(tp / nullif(tp + fn, 0), 0) AS r1
    FROM ({CONFUSION_COUNTS})
)
SELECT run_id, n_scored, (tn + tp) / nullif(n_scored, 0) AS accuracy,
       w0 * coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0)
         + w1 * coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0) AS weighted_f1,
       w0 * p0 + w1 * p1 AS weighted_precision, w0 * r0 + w1 * r1 AS weighted_recall
FROM classes
"""

EXACT_AUC = rank_sum_auc("scored_records", "run_id")

MODEL_LEADERBOARD = f"""
WITH cells AS (
    SELECT submission, model_name, run_id,
           unnest(['auc', 'accuracy', 'weighted_f1', 'weighted_precision', 'weighted_recall',
                   'train_seconds']) AS metric,
           unnest([auc, accuracy, weighted_f1, weighted_precision, weighted_recall,
                   train_seconds]) AS cell
    FROM model_runs
    LEFT JOIN ({EXACT_AUC}) USING (run_id)
    LEFT JOIN ({CLASSIFICATION_METRICS}) USING (run_id)
)
SELECT submission, metric,
       arg_max_null(cell, run_id) FILTER (model_name = 'logistic') AS logistic,
       arg_max_null(cell, run_id) FILTER (model_name = 'forest') AS forest,
       arg_max_null(cell, run_id) FILTER (model_name = 'boosted') AS boosted
FROM cells
GROUP BY submission, metric
"""

BEST_MODEL_TRADEOFF = f"""
SELECT run_id, submission, model_name, auc, (row_number() OVER ranking)::INT AS place,
       first_value(auc) OVER ranking - auc AS auc_gap,
       train_seconds / nullif(first_value(train_seconds) OVER ranking, 0) AS time_ratio
FROM model_runs LEFT JOIN ({EXACT_AUC}) USING (run_id)
WINDOW ranking AS (PARTITION BY submission ORDER BY auc DESC NULLS LAST, run_id)
"""

_PLACEMENT = """CASE arrest_label
    WHEN 1 THEN (sum(1 - arrest_label) OVER (PARTITION BY run_id ORDER BY {0})
                   - sum(1 - arrest_label) OVER (PARTITION BY run_id, {0}) / 2)
                  / nullif(sum(1 - arrest_label) OVER (PARTITION BY run_id), 0)
    ELSE (sum(arrest_label) OVER (PARTITION BY run_id ORDER BY {0} DESC)
            - sum(arrest_label) OVER (PARTITION BY run_id, {0}) / 2)
           / nullif(sum(arrest_label) OVER (PARTITION BY run_id), 0) END"""

AUC_LEAD_SIGNIFICANCE = f"""
WITH rivals AS (
    SELECT run_id, first(run_id) OVER (PARTITION BY submission ORDER BY place) AS leader_id
    FROM ({BEST_MODEL_TRADEOFF}) QUALIFY run_id <> leader_id
), answers AS (
    SELECT DISTINCT record_id, arrest_label, run_id, score FROM scored_records WHERE {HAS_VALID_LABEL_AND_SCORE}
), placed AS (
    SELECT run_id, leader_id, arrest_label = 1 AS arrested, {_PLACEMENT.format("score")} AS own,
           {_PLACEMENT.format("leader_score")} AS leader
    FROM rivals JOIN answers USING (run_id)
    JOIN answers AS leaders (record_id, arrest_label, leader_id, leader_score)
        USING (record_id, arrest_label, leader_id)
)
SELECT run_id, leader_id, count(arrested) AS shared_records, avg(own) AS auc,
       avg(leader) AS leader_auc,
       sqrt(var_samp(leader - own) FILTER (arrested) / count(*) FILTER (arrested)
            + var_samp(leader - own) FILTER (NOT arrested) / count(*) FILTER (NOT arrested))
           AS standard_error,
       leader_auc - auc > 1.959963984540054 * standard_error AS is_behind
FROM rivals LEFT JOIN placed USING (run_id, leader_id)
GROUP BY run_id, leader_id
"""

ROC_CURVE = f"""
SELECT DISTINCT run_id, score AS threshold,
       (sum(arrest_label) OVER at_or_above)::BIGINT AS tp,
       (sum(1 - arrest_label) OVER at_or_above)::BIGINT AS fp,
       tp / nullif(sum(arrest_label) OVER run, 0) AS true_positive_rate,
       fp / nullif(sum(1 - arrest_label) OVER run, 0) AS false_positive_rate,
       tp / (tp + fp) AS arrest_precision
FROM scored_records
WHERE {HAS_VALID_LABEL_AND_SCORE}
WINDOW run AS (PARTITION BY run_id), at_or_above AS (PARTITION BY run_id ORDER BY score DESC)
"""

SCORE_GAINS = f"""
SELECT run_id, top_pct, threshold, tp + fp AS flagged, tp AS arrests,
       true_positive_rate AS arrest_share, arrest_precision / nullif(positives / scored, 0) AS lift
FROM (SELECT *, unnest([1, 5, 10, 25, 50]) AS top_pct, max(tp) OVER run AS positives,
             max(tp + fp) OVER run AS scored
      FROM ({ROC_CURVE}) WINDOW run AS (PARTITION BY run_id))
WHERE 100 * flagged >= top_pct * scored
QUALIFY row_number() OVER (PARTITION BY run_id, top_pct ORDER BY flagged) = 1
"""

THRESHOLD_SWEEP = f"""
WITH predicted AS (
    SELECT run_id, arrest_label, threshold_pct, (score > threshold_pct / 100)::INT AS prediction
    FROM (SELECT *, unnest(range(101))::INT AS threshold_pct FROM scored_records WHERE {HAS_VALID_LABEL_AND_SCORE})
), counts AS (
    SELECT run_id, threshold_pct, {CONFUSION_AGGREGATES},
           coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS arrest_f1
    FROM predicted GROUP BY run_id, threshold_pct
)
SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY arrest_f1 DESC, threshold_pct) = 1
          AS is_best
FROM counts
"""

SLICE_METRICS = f"""
WITH members AS (
    SELECT *, {{'run_id': run_id, 'slice_by': slice_by, 'slice_value': slice_value}} AS part
    FROM (SELECT *, unnest(['primary_type', 'district']) AS slice_by,
                 unnest([primary_type, district::VARCHAR]) AS slice_value
          FROM scored_records WHERE {HAS_VALID_LABEL_AND_PREDICTION})
)
SELECT unnest(part), tn, fp, fn, tp, fp / nullif(fp + tn, 0) AS false_positive_rate,
       fn / nullif(fn + tp, 0) AS false_negative_rate, auc
FROM (SELECT part, {CONFUSION_AGGREGATES} FROM members GROUP BY part)
JOIN ({rank_sum_auc("members", "part")}) USING (part)
"""

SCORE_CALIBRATION = f"""
SELECT run_id, least(floor(10 * score), 9)::INT AS score_bin, count(*) AS records,
       avg(score) AS mean_score, avg(arrest_label) AS arrest_rate,
       avg((score - arrest_label) ^ 2) AS mean_squared_error
FROM scored_records
WHERE {HAS_VALID_LABEL_AND_SCORE} AND score BETWEEN 0 AND 1
GROUP BY run_id, score_bin
"""

RUN_AGREEMENT = """
WITH answers AS (SELECT DISTINCT record_id, run_id, prediction, score FROM scored_records),
pairs AS (
    SELECT a.run_id AS run_a, b.run_id AS run_b, model_name
    FROM model_runs AS a JOIN model_runs AS b USING (model_name) WHERE a.run_id < b.run_id
), matched AS (
    SELECT run_a, run_b, a.run_id AS in_a, b.run_id AS in_b,
           a.prediction IS DISTINCT FROM b.prediction AS differs,
           CASE WHEN isfinite(a.score) AND isfinite(b.score) THEN abs(a.score - b.score) END AS gap
    FROM (FROM pairs JOIN answers ON run_id = run_a) AS a
    FULL JOIN (FROM pairs JOIN answers ON run_id = run_b) AS b USING (run_a, run_b, record_id)
)
SELECT run_a, run_b, model_name, count(in_a + in_b) AS shared_records,
       count(in_a) - shared_records AS only_a, count(in_b) - shared_records AS only_b,
       count(in_a + in_b) FILTER (differs) AS prediction_differs, max(gap) AS max_score_gap
FROM pairs LEFT JOIN matched USING (run_a, run_b)
GROUP BY run_a, run_b, model_name
"""
