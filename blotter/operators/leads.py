"""Significance testing for the difference in ROC AUC between two models.

Models scored on the same records have correlated errors, so separate confidence intervals overstate
the uncertainty. This is the paired test of DeLong, DeLong and Clarke-Pearson (Biometrics, 1988).
"""

from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, sqrt, try_divide, when

from blotter.operators import roc
from blotter.plans.joins import lookup_join
from blotter.plans.ordered import running_totals
from blotter.plans.workspace import checkpointed

_SIDES = ("own", "leader")


def paired_auc_test(
    scored: DataFrame, run_pairs: DataFrame, confidence: float = 0.95
) -> DataFrame:
    """Compare each run's AUC with its leader's on distinct records both scored with the same label.

    ``run_pairs`` has one row per ``run_id``, with the ``leader_id`` to compare it with. If a pair
    shares no records, or only records of one label, the undefined statistics are null.
    """
    valid_scores = scored.filter(roc.has_valid_label_and_score()).select(
        "record_id", "label", "run_id", "score"
    )
    run_scores, leader_scores = (
        valid_scores.distinct().toDF("record_id", "label", id_col, side)
        for id_col, side in zip(("run_id", "leader_id"), _SIDES)
    )
    run_pairs = checkpointed(run_pairs.select("run_id", "leader_id"))
    challenger_scores = lookup_join(run_scores, run_pairs, ["run_id"])
    paired_scores = challenger_scores.join(
        leader_scores, ["record_id", "label", "leader_id"]
    )
    pair_counts = checkpointed(
        paired_scores.groupBy("run_id", "leader_id", "label", *_SIDES).count()
    )

    def weighted_avg(value: Column) -> Column:
        return F.sum(col("count") * value) / F.sum("count")

    diff = col("leader_placement") - col("own_placement")
    grouped = _with_placements(pair_counts).groupBy("run_id", "leader_id", "label")
    label_stats = grouped.agg(
        F.sum("count").alias("records"),
        *(weighted_avg(col(f"{side}_placement")).alias(side) for side in _SIDES),
        try_divide(
            F.abs(weighted_avg(diff * diff) - weighted_avg(diff) ** 2),
            F.sum("count") - 1,
        ).alias("variance"),
    )
    # The mean placement value of either label equals the AUC.
    run_stats = label_stats.groupBy("run_id", "leader_id").agg(
        F.sum("records").alias("shared_records"),
        avg("own").alias("auc"),
        avg("leader").alias("leader_auc"),
        when(count("variance") == 2, sqrt(F.sum("variance"))).alias("standard_error"),
    )
    run_stats = run_pairs.join(run_stats, run_pairs.columns, "left").fillna(
        0, ["shared_records"]
    )
    margin_of_error = NormalDist().inv_cdf((1 + confidence) / 2) * col("standard_error")
    return run_stats.withColumn(
        "is_behind", col("leader_auc") - col("auc") > margin_of_error
    )


def _with_placements(pair_counts: DataFrame) -> DataFrame:
    """Add both runs' placement values: the concordant fraction of a record's opposite-label pairs."""
    group_cols = ["run_id", "side"]
    scores = pair_counts.unpivot(
        ["run_id", "label", "count"], list(_SIDES), "side", "score"
    )
    counts = running_totals(
        roc.score_counts(scores, group_cols, "count"),
        group_cols,
        ["score"],
        roc.LABEL_COUNTS,
    )
    cdf_cols = (
        try_divide(col(f"running_{name}") - col(name) / 2, f"total_{name}").alias(name)
        for name in roc.LABEL_COUNTS
    )
    score_cdfs = checkpointed(counts.select(*group_cols, "score", *cdf_cols))
    placement = when(col("label") == 1, col("negatives")).otherwise(
        1 - col("positives")
    )
    for side in _SIDES:
        cdf_lookup = (
            score_cdfs.filter(col("side") == side)
            .drop("side")
            .withColumnRenamed("score", side)
        )
        pair_counts = lookup_join(pair_counts, cdf_lookup, ["run_id", side])
        pair_counts = pair_counts.withColumn(f"{side}_placement", placement).drop(
            *roc.LABEL_COUNTS
        )
    return pair_counts
