"""Test that results are unaffected by executor loss or Spark session configuration."""

import pytest

from blotter.models.learners import Forest
from blotter.models.training import TrainingSet, count_profiles
from blotter.operators.prepare import complete_incidents
from blotter.queries import (
    descriptive,
    descriptive_sql,
    evaluation,
    evaluation_sql,
    exports,
    exports_sql,
    modelling,
    modelling_sql,
    upkeep,
    upkeep_sql,
)
from blotter.sources.tables import read_table
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    by_query_name,
    rows,
    settings,
)

# Queries that rely on sampled range boundaries, partition IDs or checkpoints.
parametrize_layout_sensitive_queries = pytest.mark.parametrize(
    "query, statement",
    [
        (descriptive.repeat_block_incidents, descriptive_sql.REPEAT_BLOCK_INCIDENTS),
        (evaluation.exact_auc, evaluation_sql.EXACT_AUC),
        (evaluation.roc_curve, evaluation_sql.ROC_CURVE),
        (exports.csv_read_typed, exports_sql.TYPED_RECORDS),
        (modelling.feature_vectors, modelling_sql.FEATURE_VECTORS),
        (upkeep.arrest_status_changes, upkeep_sql.ARREST_STATUS_CHANGES),
    ],
    ids=by_query_name,
)


def simulate_executor_loss(spark):
    """Discard all shuffle output and cached blocks, as Spark does when an executor is lost."""
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@parametrize_layout_sensitive_queries
def test_recomputed_stages_return_same_rows(
    spark, odd_dir, many_partitions, query, statement
):
    result = query(spark, odd_dir)
    result.collect()
    simulate_executor_loss(spark)
    assert_matches_sql(result, odd_dir, statement)


def test_forest_scores_are_unchanged_after_executor_loss(
    spark, odd_dir, many_partitions
):
    complete = complete_incidents(read_table(spark, odd_dir, "incidents"))
    training = TrainingSet.of(count_profiles(complete))
    scores_before = (
        Forest(trees=5).fit(training).score_known(complete, training.profiles)
    )
    simulate_executor_loss(spark)
    scores_after = (
        Forest(trees=5).fit(training).score_known(complete, training.profiles)
    )
    assert_same_rows(rows(scores_before), rows(scores_after))


@parametrize_layout_sensitive_queries
def test_non_default_session_config_returns_same_rows(spark, odd_dir, query, statement):
    conf_overrides = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.ansi.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.caseSensitive": "true",
        "spark.sql.files.maxPartitionBytes": "50000",
        "spark.sql.files.maxRecordsPerFile": "100",
        "spark.sql.shuffle.partitions": "13",
    }
    with settings(spark, conf_overrides):
        assert_matches_sql(query(spark, odd_dir), odd_dir, statement)
