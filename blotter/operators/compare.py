"""Comparison of metrics and predictions across model runs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc_nulls_last,
    equal_null,
    first,
    greatest,
    row_number,
    try_divide,
    when,
)

from blotter.operators.evaluate import METRICS
from blotter.operators.prepare import drop_missing

LEADERBOARD_METRICS = ("auc", *METRICS, "train_seconds")


def leaderboard(
    results: DataFrame, models: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Pivot results to one row per group and metric, with one column per model.

    ``results`` has at most one row per group and ``model_name``, with the ``LEADERBOARD_METRICS``.
    """
    unpivoted = results.unpivot(
        [*group_cols, "model_name"], list(LEADERBOARD_METRICS), "metric", "value"
    )
    model_cols = (
        F.max(when(col("model_name") == model, col("value"))).alias(model)
        for model in models
    )
    return unpivoted.groupBy(*group_cols, "metric").agg(*model_cols)


def rank_models(
    results: DataFrame,
    tie_break: Column | str,
    group_cols: Sequence[str] = (),
    metric: str = "auc",
) -> DataFrame:
    """Add each result's rank by descending ``metric`` as ``place``, and compare it with the best.

    ``<metric>_gap`` is the gap to the best model; ``time_ratio`` is training time relative to it.
    """
    rank_window = Window.partitionBy(*group_cols).orderBy(
        desc_nulls_last(metric), tie_break
    )
    return results.withColumns(
        {
            "place": row_number().over(rank_window),
            f"{metric}_gap": first(metric).over(rank_window) - col(metric),
            "time_ratio": try_divide(
                "train_seconds", first("train_seconds").over(rank_window)
            ),
        }
    )


def run_agreement(scored: DataFrame, runs: DataFrame) -> DataFrame:
    """Report record overlap and prediction differences for each pair of runs of the same model.

    Predictions are deduplicated and joined on the record ID, and a record has at most one per run.
    The number of runs therefore bounds the join fan-out, regardless of run size or duplicate rows.
    """
    runs = runs.select("run_id", "model_name")
    # Apply the joins' implicit null filters up front so all branches reuse one scan and one shuffle.
    valid_df = drop_missing(scored, ["record_id", "run_id"])
    predictions = valid_df.select(
        "record_id", "run_id", "prediction", "score"
    ).distinct()
    predictions = predictions.join(runs, "run_id")
    run_sizes = runs.join(
        predictions.groupBy("run_id").agg(count("*").alias("size")), "run_id", "left"
    )

    # NaN sorts above infinity, so this also excludes NaN.
    are_finite = greatest(F.abs("score_a"), F.abs("score_b")) < float("inf")
    overlap_stats = (
        _join_run_pairs(predictions, ["model_name", "record_id"])
        .groupBy("run_a", "run_b")
        .agg(
            count("*").alias("shared_records"),
            count_if(~equal_null("prediction_a", "prediction_b")).alias(
                "prediction_differs"
            ),
            F.max(when(are_finite, F.abs(col("score_a") - col("score_b")))).alias(
                "gap"
            ),
        )
    )
    count_cols = ["size_a", "size_b", "shared_records", "prediction_differs"]
    pairs = _join_run_pairs(run_sizes, ["model_name"]).join(
        overlap_stats, ["run_a", "run_b"], "left"
    )
    return pairs.fillna(0, count_cols).select(
        "run_a",
        "run_b",
        "model_name",
        "shared_records",
        (col("size_a") - col("shared_records")).alias("only_a"),
        (col("size_b") - col("shared_records")).alias("only_b"),
        "prediction_differs",
        col("gap").alias("max_score_gap"),
    )


def _join_run_pairs(df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Self-join rows of different runs, suffixing the non-key columns with ``_a`` and ``_b``."""
    df = df.withColumnRenamed("run_id", "run")
    left, right = (
        df.toDF(
            *(name if name in join_keys else f"{name}_{suffix}" for name in df.columns)
        )
        for suffix in "ab"
    )
    return left.join(right, list(join_keys)).filter(col("run_a") < col("run_b"))
