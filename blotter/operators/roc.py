"""Binary classification metrics: exact AUC, ROC curve, threshold selection and calibration.

Input rows have a ``label`` and a ``score``, and are *valid* if the label is 0 or 1 and the score
is neither null nor NaN. Rows are first aggregated by distinct score. The counts are then sorted in
slices, so the computation scales even when every score in a group is distinct.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    isnan,
    least,
    lit,
    rint,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from blotter.functions.measures import place, total, totals, to_decimal
from blotter.plans.ordered import (
    SLICE_COL,
    across_slices,
    with_ordered_slices,
    running_totals,
    repartition_by_slice,
    cumulative_frame,
    within_slice,
)

LABEL_COUNTS = ("positives", "negatives")


def has_score() -> Column:
    """Check that the score is neither null nor NaN."""
    return col("score").isNotNull() & ~isnan("score")


def has_valid_label_and_score() -> Column:
    """Check that a row has both a 0/1 label and a score."""
    return col("label").isin(0, 1) & has_score()


def label_counts(weight: str | None = None) -> list[Column]:
    """Return aggregates counting valid positives and negatives, weighted by ``weight`` if set."""
    row_weight = col(weight) if weight else lit(1)
    return [
        total(row_weight, has_score() & (col("label") == label)).alias(name)
        for name, label in zip(LABEL_COUNTS, (1, 0))
    ]


def score_counts(
    scored: DataFrame,
    by: Sequence[str] = (),
    weight: str | None = None,
    measures: Sequence[Column] = (),
) -> DataFrame:
    """Count labels per group and distinct score. Invalid rows are grouped under a null score."""
    per_score = scored.groupBy(
        *by, when(has_valid_label_and_score(), col("score")).alias("score")
    )
    return per_score.agg(*label_counts(weight), *measures)


def auc(
    scored: DataFrame,
    by: Sequence[str] = (),
    weight: str | None = None,
    measures: Sequence[Column] = (),
) -> DataFrame:
    """Return ``positives``, ``negatives`` and exact ``auc`` (null without both labels) per group.

    AUC is the fraction of concordant positive-negative pairs, with ties counting as half. Pairs
    are counted without being materialised, using a cumulative sum within each slice and slice
    totals across slices. Additive ``measures`` are aggregated in the same scan.
    """
    counts = score_counts(scored, by, weight, measures)
    sum_cols = counts.columns[len(by) + 1 :]
    positives = col("positives")
    negatives = col("negatives")
    twice_concordant = col("half_wins")

    running_negatives = F.sum(negatives).over(
        cumulative_frame(within_slice(by, ["score"]))
    )
    slice_totals = (
        repartition_by_slice(with_ordered_slices(counts, by, ["score"]))
        .withColumn(
            "half_wins",
            to_decimal(positives) * to_decimal(2 * running_negatives - negatives),
        )
        .groupBy(*by, SLICE_COL)
        .agg(*totals([*sum_cols, "half_wins"]))
    )
    prior_negatives = (
        F.sum(negatives).over(cumulative_frame(across_slices(by))) - negatives
    )
    group_totals = (
        slice_totals.withColumn(
            "half_wins",
            twice_concordant + to_decimal(positives) * to_decimal(2 * prior_negatives),
        )
        .groupBy(*by)
        .agg(*totals([*sum_cols, "half_wins"]))
    )
    roc_auc = try_divide(twice_concordant.cast("double"), 2.0 * positives * negatives)
    return group_totals.select(*by, *sum_cols, roc_auc.alias("auc"))


def roc_curve(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ROC counts and rates per distinct score, predicting 1 at or above that threshold."""
    counts = score_counts(scored.filter(has_valid_label_and_score()), by)
    tp = col("running_positives")
    fp = col("running_negatives")
    return running_totals(counts, by, [desc("score")], sums=LABEL_COUNTS).select(
        *by,
        col("score").alias("threshold"),
        tp.alias("tp"),
        fp.alias("fp"),
        try_divide(tp, "total_positives").alias("true_positive_rate"),
        try_divide(fp, "total_negatives").alias("false_positive_rate"),
        (tp / (tp + fp)).alias("arrest_precision"),
    )


def cumulative_gains(
    scored: DataFrame, by: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Compute cumulative gain and lift for the highest-scored ``top_pct`` percent of each group.

    Tied scores are included together, so ``flagged`` may exceed that share. ``lift`` is the
    arrest rate of the flagged rows divided by that of the group.
    """
    counts = score_counts(scored.filter(has_valid_label_and_score()), by)
    n_at_score, n_flagged, n_total = (
        col(f"{prefix}positives") + col(f"{prefix}negatives")
        for prefix in ("", "running_", "total_")
    )
    crossed_percents = F.filter(
        lit(list(percents)),
        lambda pct: (pct * n_total).between(
            100 * (n_flagged - n_at_score) + 1, 100 * n_flagged
        ),
    )
    recall = try_divide("running_positives", "total_positives")
    return running_totals(counts, by, [desc("score")], sums=LABEL_COUNTS).select(
        *by,
        explode(crossed_percents).alias("top_pct"),
        col("score").alias("threshold"),
        n_flagged.alias("flagged"),
        col("running_positives").alias("arrests"),
        recall.alias("arrest_share"),
        (recall * n_total / n_flagged).alias("lift"),
    )


def threshold_sweep(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute confusion counts and F1 for predicting 1 above each whole percent; flag the best.

    Rows are bucketed by how many thresholds they exceed, to avoid counting them per threshold.
    """
    score = col("score")
    nearest_pct = rint(greatest(lit(0.0), least(score, lit(1.0))) * 100)
    n_exceeded = nearest_pct.cast("int") + (score > nearest_pct / 100).cast("int")
    counts = (
        scored.filter(has_valid_label_and_score())
        .groupBy(*by, n_exceeded.alias("exceeded"))
        .agg(*label_counts())
    )

    predicted_positive = col("threshold_pct") < col("exceeded")
    tp, fp, fn = col("tp"), col("fp"), col("fn")
    return (
        counts.withColumn("threshold_pct", explode(sequence(lit(0), lit(100))))
        .groupBy(*by, "threshold_pct")
        .agg(
            total("negatives", ~predicted_positive).alias("tn"),
            total("negatives", predicted_positive).alias("fp"),
            total("positives", ~predicted_positive).alias("fn"),
            total("positives", predicted_positive).alias("tp"),
        )
        .withColumn("arrest_f1", zeroifnull(try_divide(2 * tp, 2 * tp + fp + fn)))
        .withColumn(
            "is_best", place(desc("arrest_f1"), "threshold_pct", within=by) == 1
        )
    )


def calibration(scored: DataFrame, by: Sequence[str] = (), bins: int = 10) -> DataFrame:
    """Compare mean score with observed rate in equal-width bins, ignoring scores outside [0, 1]."""
    score, label = col("score"), col("label")
    score_bin = least(floor(score * bins), lit(bins - 1)).cast("int")
    return (
        scored.filter(has_valid_label_and_score() & score.between(0, 1))
        .groupBy(*by, score_bin.alias("score_bin"))
        .agg(
            count("*").alias("records"),
            avg(score).alias("mean_score"),
            avg(label).alias("arrest_rate"),
            avg((score - label) * (score - label)).alias("mean_squared_error"),
        )
    )
