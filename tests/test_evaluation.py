import random

import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)
from pyspark.sql.functions import col, exp

from blotter.operators import evaluate, leads, roc
from blotter.plans.frames import create_local_df
from blotter.queries import evaluation as queries
from blotter.queries import evaluation_sql as sql
from tests.helpers import (
    assert_matches_sql,
    by_query_name,
    pairwise_auc,
    get_physical_plan,
)


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.confusion_counts, sql.CONFUSION_COUNTS),
        (queries.confusion_matrix, sql.CONFUSION_MATRIX),
        (queries.classification_metrics, sql.CLASSIFICATION_METRICS),
        (queries.exact_auc, sql.EXACT_AUC),
        (queries.model_leaderboard, sql.MODEL_LEADERBOARD),
        (queries.best_model_tradeoff, sql.BEST_MODEL_TRADEOFF),
        (queries.auc_lead_significance, sql.AUC_LEAD_SIGNIFICANCE),
        (queries.roc_curve, sql.ROC_CURVE),
        (queries.score_gains, sql.SCORE_GAINS),
        (queries.threshold_sweep, sql.THRESHOLD_SWEEP),
        (queries.slice_metrics, sql.SLICE_METRICS),
        (queries.score_calibration, sql.SCORE_CALIBRATION),
        (queries.run_agreement, sql.RUN_AGREEMENT),
    ],
    ids=by_query_name,
)
def test_query_matches_sql(spark, data_dir, query, statement):
    assert_matches_sql(query(spark, data_dir), data_dir, statement)


@pytest.fixture
def answers():
    rng = random.Random(5)
    scores = [round(rng.random(), rng.choice([1, 9])) for _ in range(3000)]
    return [(int(rng.random() < score), score, float(score > 0.7)) for score in scores]


@pytest.fixture
def scored(spark, answers):
    return create_local_df(spark, answers, "label int, score double, prediction double")


def test_metrics_match_mllib(scored, many_partitions):
    actual = evaluate.evaluate(scored).first()
    expected_auc = BinaryClassificationEvaluator(
        rawPredictionCol="score", numBins=0
    ).evaluate(scored)
    assert actual.auc == pytest.approx(expected_auc, abs=1e-12)
    mllib_names = ("accuracy", "f1", "weightedPrecision", "weightedRecall")
    for metric, name in zip(evaluate.METRICS, mllib_names):
        expected = MulticlassClassificationEvaluator(metricName=name).evaluate(scored)
        assert actual[metric] == pytest.approx(expected, abs=1e-12)


def test_auc_depends_only_on_score_ranking(answers, scored, many_partitions):
    def compute_auc(score):
        return roc.auc(scored.withColumn("score", score)).first().auc

    expected = pairwise_auc(record[:2] for record in answers)
    assert compute_auc(col("score")) == compute_auc(exp(col("score") * 50)) == expected
    assert compute_auc(-col("score")) == pytest.approx(1 - expected)


def test_paired_auc_test_flags_noisier_run_but_not_rescaled_run(spark, answers):
    rng = random.Random(6)
    transforms = {
        1: float,
        2: lambda score: score + rng.random(),
        3: lambda score: 2 * score,
    }
    records = [
        (record_id, run_id, label, transform(score))
        for run_id, transform in transforms.items()
        for record_id, (label, score, _) in enumerate(answers)
    ]
    scored = create_local_df(
        spark, records, "record_id long, run_id long, label int, score double"
    )
    run_pairs = create_local_df(spark, [(2, 1), (3, 1)], "run_id long, leader_id long")
    noisier, rescaled = sorted(leads.paired_auc_test(scored, run_pairs).collect())
    assert noisier.leader_auc == pytest.approx(
        pairwise_auc(record[:2] for record in answers)
    )
    assert noisier.is_behind and noisier.standard_error > 0
    assert not rescaled.is_behind and rescaled.standard_error == 0


def test_pair_counts_beyond_64_bits_do_not_overflow(spark):
    trillion = 10**12
    counts = [(0, 0.1, 3 * trillion), (0, 0.9, trillion), (1, 0.9, trillion)]
    weighted = create_local_df(spark, counts, "label int, score double, records long")
    expected_auc = pytest.approx(0.875, abs=1e-15)
    assert roc.auc(weighted, weight="records").first() == (
        trillion,
        4 * trillion,
        expected_auc,
    )


# Worked examples: (tn, fp, fn, tp) and the expected accuracy and weighted F1, precision and recall.
@pytest.mark.parametrize(
    "cells, metrics",
    [
        ((5549, 93, 2030, 133), (0.7280, 0.6376, 0.6923, 0.7280)),
        ((5641, 1, 1438, 725), (0.8156, 0.7802, 0.8528, 0.8156)),
        ((5553, 89, 1082, 1081), (0.8500, 0.8337, 0.8610, 0.8500)),
    ],
)
def test_computes_metrics_from_confusion_counts(spark, cells, metrics):
    counts = create_local_df(spark, [cells], "tn long, fp long, fn long, tp long")
    actual = evaluate.with_metrics(counts).select(*evaluate.METRICS).first()
    assert tuple(actual) == pytest.approx(metrics, abs=5e-5)


def test_leaderboard_scans_scored_records_once(spark, tiny_dir):
    assert (
        get_physical_plan(queries.model_leaderboard(spark, tiny_dir)).count(
            "scored_records.parquet"
        )
        == 1
    )
