"""Evaluate past model runs from their scored records."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, first

from blotter.functions.measures import place
from blotter.models.learners import LEARNERS
from blotter.operators import compare, evaluate, leads, roc
from blotter.queries.inputs import read_scored_records
from blotter.sources.tables import read_table

PER_RUN = ("run_id",)
FOLLOW_UP_PERCENTS = (1, 5, 10, 25, 50)


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's true/false positives and negatives, and rows that cannot be evaluated."""
    return evaluate.compute_confusion_counts(
        read_scored_records(spark, data_dir), PER_RUN
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's confusion matrix as four rows, with shares normalized by true label."""
    return evaluate.confusion_cells(read_scored_records(spark, data_dir), PER_RUN)


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's accuracy and class-weighted F1, precision and recall."""
    return evaluate.classification_metrics(
        read_scored_records(spark, data_dir), PER_RUN
    )


def exact_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact ROC AUC, without binning scores."""
    return roc.auc(read_scored_records(spark, data_dir), PER_RUN)


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three models side by side per submission, using each model's latest run."""
    recency_rank = place(desc("run_id"), within=["submission", "model_name"])
    ranked_runs = read_table(spark, data_dir, "model_runs").withColumn(
        "recency", recency_rank
    )
    metrics = evaluate.evaluate(read_scored_records(spark, data_dir), PER_RUN)
    results = ranked_runs.filter(col("recency") == 1).join(metrics, "run_id", "left")
    return compare.leaderboard(results, list(LEARNERS), ["submission"])


def best_model_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each submission's runs by AUC and compare their AUC and training time to the best."""
    runs = read_table(spark, data_dir, "model_runs")
    results = runs.join(
        exact_auc(spark, data_dir).select("run_id", "auc"), "run_id", "left"
    )
    return compare.rank_models(results, "run_id", ["submission"]).drop("train_seconds")


def auc_lead_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each run's AUC is significantly below that of its submission's best run.

    The test is paired and uses only the records that both runs scored.
    """
    rank_window = Window.partitionBy("submission").orderBy("place")
    runs = best_model_tradeoff(spark, data_dir)
    challengers = runs.withColumn(
        "leader_id", first("run_id").over(rank_window)
    ).filter("place > 1")
    return leads.paired_auc_test(read_scored_records(spark, data_dir), challengers)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's ROC and precision-recall curves, with one point per distinct score."""
    return roc.roc_curve(read_scored_records(spark, data_dir), PER_RUN)


def score_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the arrests in each run's top 1%, 5%, 10%, 25% and 50% of records by score."""
    return roc.cumulative_gains(
        read_scored_records(spark, data_dir), PER_RUN, FOLLOW_UP_PERCENTS
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's confusion counts at thresholds from 0% to 100% and find the best by F1."""
    return roc.threshold_sweep(read_scored_records(spark, data_dir), PER_RUN)


def slice_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's error metrics and AUC per offence type and per district."""
    predictions = read_scored_records(spark, data_dir)
    return evaluate.slice_metrics(predictions, PER_RUN, ["primary_type", "district"])


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's mean score with the observed arrest rate in ten bins."""
    return roc.calibration(read_scored_records(spark, data_dir), PER_RUN)


def run_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure prediction agreement between runs of the same model on the same records."""
    runs = read_table(spark, data_dir, "model_runs")
    return compare.run_agreement(read_scored_records(spark, data_dir), runs)
