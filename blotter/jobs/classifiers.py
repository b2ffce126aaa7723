"""Model comparison job: train three classifiers on a sample and compare their test metrics."""

import logging
import time
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from blotter.functions.buckets import SAMPLE_FRACTION
from blotter.functions.measures import position_in, total
from blotter.models.explain import feature_importances
from blotter.models.learners import LEARNERS, Learner
from blotter.models.studies import score_profiles
from blotter.models.training import TrainingSet, count_profiles, train_and_test
from blotter.operators.compare import LEADERBOARD_METRICS, leaderboard, rank_models
from blotter.operators.evaluate import CONFUSION_CELLS, METRICS, evaluate
from blotter.operators.prepare import complete_incidents
from blotter.operators.sampling import split_counts
from blotter.plans.frames import create_local_df, union_all
from blotter.plans.overlap import map_concurrently
from blotter.plans.workspace import checkpoint_summary
from blotter.sources.results import publish_results, read_result

log = logging.getLogger(__name__)


def build_model_tables(
    profiles: DataFrame, learners: Mapping[str, Learner] = LEARNERS
) -> dict[str, DataFrame]:
    """Train and evaluate the learners on profiles that have a ``split_name``.

    Returns ``models`` (one row each, with ``is_best`` on the highest AUC), ``comparison`` (metric
    by model) and the ``importances`` of the learner named ``forest``. The learners share the same
    category indexes and train concurrently, so their ``train_seconds`` overlap.
    """
    spark = profiles.sparkSession
    train_df, test_df = train_and_test(profiles)
    training_set = TrainingSet.of(train_df)

    def train_and_score(name: str):
        start_time = time.perf_counter()
        model = learners[name].fit(training_set)
        train_seconds = time.perf_counter() - start_time
        log.info(
            "trained the %s model on %d rows in %.1f s",
            name,
            training_set.rows,
            train_seconds,
        )
        return model, train_seconds, score_profiles(model, test_df, model_name=name)

    models, train_seconds, scores = zip(
        *map_concurrently(spark, train_and_score, learners)
    )
    count_columns = ["n_skipped", *CONFUSION_CELLS]
    metrics_df = (
        create_local_df(
            spark,
            zip(learners, train_seconds),
            "model_name string, train_seconds double",
        )
        .join(
            evaluate(union_all(scores), ["model_name"], "records"), "model_name", "left"
        )
        .fillna(0, count_columns)
    )
    ranked_df = rank_models(metrics_df, tie_break=position_in(learners, "model_name"))
    is_best = (col("place") == 1).alias("is_best")
    ranked_df = checkpoint_summary(
        ranked_df.select(
            "model_name", *count_columns, "auc", *METRICS, is_best, "train_seconds"
        )
    )
    comparison_df = leaderboard(ranked_df, list(learners))
    return {
        "models": ranked_df,
        "comparison": comparison_df.orderBy(position_in(LEADERBOARD_METRICS, "metric")),
        "importances": feature_importances(
            spark, dict(zip(learners, models))["forest"]
        ),
    }


def run_classifiers(
    incidents: DataFrame,
    output: str,
    fraction: float = SAMPLE_FRACTION,
    learners: Mapping[str, Learner] = LEARNERS,
) -> DataFrame:
    """Clean, sample, split, train and test in one scan; publish the tables and return ``models``.

    Exports may lack IDs, so sampling is per record, and is deterministic regardless of file layout.
    """
    spark = incidents.sparkSession
    profile_counts = count_profiles(complete_incidents(incidents))
    profiles = checkpoint_summary(split_counts(profile_counts, fraction))
    split = col("split_name")
    row_counts = profiles.agg(
        total("records").alias("n_complete"),
        total("records", split.isNotNull()).alias("n_sample"),
        total("records", split == "train").alias("n_train"),
        total("records", split == "test").alias("n_test"),
    )
    row_counts = row_counts.first().asDict()
    log.info("row counts: %s", row_counts)

    tables = build_model_tables(profiles, learners)
    count_columns = (
        lit(count).cast("long").alias(name) for name, count in row_counts.items()
    )
    name, *metric_columns = tables["models"].columns
    tables["models"] = tables["models"].select(name, *count_columns, *metric_columns)
    publish_results(spark, output, tables)
    return read_result(spark, output, "models")
