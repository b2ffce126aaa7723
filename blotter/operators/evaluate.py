"""Binary classification evaluation: confusion counts and the metrics derived from them.

Input rows have a ``label`` and a ``prediction``, and are *valid* if both are 0 or 1. The optional
``weight`` column gives the number of identical rows that each row represents.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    struct,
    try_divide,
    zeroifnull,
)

from blotter.functions.measures import total
from blotter.operators import roc

# Maps each confusion matrix cell to its (label, prediction).
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}
METRICS = ("accuracy", "weighted_f1", "weighted_precision", "weighted_recall")


def has_valid_label_and_prediction() -> Column:
    """Return whether both the label and the prediction are 0 or 1; never null."""
    return (col("label").isin(0, 1) & col("prediction").isin(0, 1)).eqNullSafe(True)


def confusion_measures(weight: str | None = None) -> list[Column]:
    """Return aggregates for the four confusion counts and ``n_skipped``, the invalid row count."""
    row_weight = col(weight) if weight else lit(1)
    cell_counts = [
        total(
            row_weight, (col("label") == label) & (col("prediction") == prediction)
        ).alias(cell)
        for cell, (label, prediction) in CONFUSION_CELLS.items()
    ]
    return [
        *cell_counts,
        total(row_weight, ~has_valid_label_and_prediction()).alias("n_skipped"),
    ]


def compute_confusion_counts(
    scored: DataFrame, group_cols: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Return one row per group with ``tn``, ``fp``, ``fn``, ``tp`` and ``n_skipped``."""
    return scored.groupBy(*group_cols).agg(*confusion_measures(weight))


def confusion_cells(scored: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return the confusion matrix as four rows per group, with each cell's share of its label."""
    cells = [
        struct(
            lit(label).alias("label"),
            lit(prediction).alias("prediction"),
            col(cell).alias("records"),
            try_divide(cell, _label_support(label)).alias("label_share"),
        )
        for cell, (label, prediction) in CONFUSION_CELLS.items()
    ]
    return compute_confusion_counts(scored, group_cols).select(
        *group_cols, inline(array(*cells))
    )


def with_metrics(counts: DataFrame) -> DataFrame:
    """Add ``n_scored`` and the ``METRICS`` to confusion counts; metrics are null if no row is valid.

    Each class is weighted by its support, and a per-class 0/0 is treated as 0.
    """
    tn, fp, fn, tp = map(col, CONFUSION_CELLS)
    n_scored = tn + fp + fn + tp
    class_counts = [(tn, _label_support(0), tn + fn), (tp, _label_support(1), tp + fp)]

    def weighted_avg(metric_fn) -> Column:
        terms = (
            support * zeroifnull(metric_fn(correct, support, predicted))
            for correct, support, predicted in class_counts
        )
        return try_divide(sum(terms), n_scored)

    accuracy = try_divide(tn + tp, n_scored)
    return counts.withColumns(
        {
            "n_scored": n_scored,
            "accuracy": accuracy,
            "weighted_f1": weighted_avg(
                lambda correct, support, predicted: try_divide(
                    2 * correct, support + predicted
                )
            ),
            "weighted_precision": weighted_avg(
                lambda correct, _, predicted: try_divide(correct, predicted)
            ),
            # Weighting by support cancels each class's recall denominator, leaving accuracy.
            "weighted_recall": accuracy,
        }
    )


def classification_metrics(
    scored: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute accuracy and support-weighted F1, precision and recall per group."""
    return with_metrics(compute_confusion_counts(scored, group_cols)).select(
        *group_cols, "n_scored", *METRICS
    )


def evaluate(
    scored: DataFrame, group_cols: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Compute confusion counts, all metrics and the exact ``auc`` of ``score`` per group in one scan."""
    return with_metrics(roc.auc(scored, group_cols, weight, confusion_measures(weight)))


def slice_metrics(
    scored: DataFrame, group_cols: Sequence[str], slice_cols: Sequence[str]
) -> DataFrame:
    """Compute confusion counts, error rates and AUC per value of each column in ``slice_cols``."""
    slices = (
        struct(
            lit(name).alias("slice_by"), col(name).cast("string").alias("slice_value")
        )
        for name in slice_cols
    )
    exploded = scored.filter(has_valid_label_and_prediction()).select(
        "*", inline(array(*slices))
    )
    keys = [*group_cols, "slice_by", "slice_value"]
    return roc.auc(exploded, keys, measures=confusion_measures()).select(
        *keys,
        *CONFUSION_CELLS,
        try_divide("fp", _label_support(0)).alias("false_positive_rate"),
        try_divide("fn", _label_support(1)).alias("false_negative_rate"),
        "auc",
    )


def _label_support(label: int) -> Column:
    return col("fn") + col("tp") if label else col("tn") + col("fp")
