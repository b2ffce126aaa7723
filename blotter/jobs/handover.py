"""Publish a random forest with its metrics and precomputed scores for SQL-only consumers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, zeroifnull

from blotter.models.explain import feature_importances
from blotter.models.learners import ClassifierForest, Forest
from blotter.models.model import ArrestModel
from blotter.models.studies import score_profiles
from blotter.models.training import TrainingSet, count_profiles, train_and_test
from blotter.operators.evaluate import evaluate
from blotter.operators.features import SOURCE_COLUMNS
from blotter.operators.sampling import split_incidents
from blotter.plans.frames import explode_range
from blotter.sources.results import read_result, write_results
from blotter.sources.versioned import VersionedFolder


def publish_forest_model(
    incidents: DataFrame, output: str, learner: Forest = ClassifierForest()
) -> DataFrame:
    """Publish the ``model``, its test ``metrics``, its ``importances`` and its ``scores``.

    All four are replaced together. Returns ``scores``, built by :func:`build_score_table`.
    """
    spark = incidents.sparkSession
    train_df, test_df = train_and_test(
        count_profiles(split_incidents(incidents), "split_name")
    )
    training_set = TrainingSet.of(train_df)
    model = learner.fit(training_set)
    tables = {
        "scores": build_score_table(model, training_set),
        "metrics": evaluate(score_profiles(model, test_df), weight="records"),
        "importances": feature_importances(spark, model),
    }
    with VersionedFolder(spark, output).publish() as version_path:
        model.save(spark, f"{version_path}/model")
        write_results(spark, version_path, tables)
    return read_result(spark, output, "scores")


def build_score_table(model: ArrestModel, training_set: TrainingSet) -> DataFrame:
    """Score all 24 hours crossed with every type, district and domestic value seen in training."""
    grid = training_set.profiles.select("district").distinct()
    grid = explode_range(grid, lit(0), lit(23), "event_hour")
    for column, categories in zip(
        ("primary_type", "domestic_text"), training_set.categories
    ):
        grid = grid.withColumn(column, explode(lit(categories).cast("array<string>")))
    train_counts = training_set.profiles.groupBy(*SOURCE_COLUMNS).agg(
        F.sum("records").alias("records")
    )
    return model.score(grid.join(train_counts, list(SOURCE_COLUMNS), "left")).select(
        col("event_hour").cast("int"),
        "primary_type",
        "district",
        col("domestic_text").cast("boolean").alias("domestic"),
        zeroifnull("records").alias("train_records"),
        "probability",
        "prediction",
    )
