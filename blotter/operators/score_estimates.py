"""Sketch-based estimates of score percentiles and AUC, and bootstrap confidence intervals."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode_outer,
    expr,
    inline,
    least,
    lit,
    percentile,
    percentile_approx,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from blotter.functions.buckets import SEED
from blotter.functions.measures import place
from blotter.operators import roc
from blotter.plans.joins import lookup_join
from blotter.plans.ordered import (
    SLICE_COL,
    across_slices,
    with_ordered_slices,
    repartition_by_slice,
    cumulative_frame,
)
from blotter.plans.skew import sketch_merge_key
from blotter.plans.workspace import checkpointed

# Scores are summarised by this many evenly spaced quantiles, each with a relative rank error of
# 1 / _RANK_ACCURACY. The combined rank error is at most 1/2000 + 1/10000, or 0.0006.
_NUM_QUANTILES = 1000
_RANK_ACCURACY = 10_000

# A label with this many rows is missing from fewer than one resample in a trillion. Groups below
# this get extra resamples; even with one row per label, about 40% of resamples contain both.
_ALWAYS_SAMPLED_THRESHOLD = 28
_SPARE_FACTOR = 4
_SCORE_BATCH_SIZE = 2048


def score_percentiles(
    scored: DataFrame, by: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Estimate percentiles per group. Each is an observed score with rank error at most 0.0006."""
    quantiles = _quantile_points(scored.filter(roc.has_score()), by)
    window = Window.partitionBy(*by)
    rank = F.sum("records").over(window.orderBy("score")) / F.sum("records").over(
        window
    )
    estimates = (
        struct(
            lit(pct).alias("pct"),
            (F.sum("records") / _NUM_QUANTILES).cast("long").alias("n_scores"),
            F.min(when(col("rank") >= pct / 100, col("score"))).alias("score_estimate"),
        )
        for pct in percents
    )
    per_group = (
        quantiles.withColumn("rank", rank)
        .groupBy(*by)
        .agg(array(*estimates).alias("all"))
    )
    return per_group.select(*by, inline("all"))


def estimated_auc(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Estimate AUC to within 0.0012 without shuffling or sorting the raw scores.

    Each label's scores are replaced by their quantiles. The error bound is rank-based, so it
    holds regardless of ties or clustering in the scores.
    """
    masked = scored.withColumn(
        "score", when(roc.has_valid_label_and_score(), col("score"))
    )
    masked = masked.withColumn("label", when(col("score").isNotNull(), col("label")))
    group_auc = roc.auc(_quantile_points(masked, [*by, "label"]), by, weight="records")
    n_scored = ((col("positives") + col("negatives")) / _NUM_QUANTILES).cast("long")
    return group_auc.select(
        *by, n_scored.alias("n_scored"), col("auc").alias("auc_estimate")
    )


def auc_interval(
    scored: DataFrame,
    by: Sequence[str],
    resamples: int = 200,
    confidence: float = 0.95,
    seed: int = SEED,
) -> DataFrame:
    """Return the exact AUC and a percentile bootstrap interval; all null without both labels.

    Uses a Poisson bootstrap seeded by score, so results do not depend on the data layout. The
    distinct scores are sorted once, each slice is resampled independently, and the slice totals
    are combined into the exact AUC of each resample.
    Resamples missing either label are skipped.
    """
    keys = list(by)
    ci_quantiles = [(1 - confidence) / 2, (1 + confidence) / 2]
    scored = scored.select(struct(*keys).alias("group"), "label", "score")
    exact_auc = checkpointed(roc.auc(scored, ["group"]))
    has_rare_label = least(*roc.LABEL_COUNTS) < _ALWAYS_SAMPLED_THRESHOLD
    n_draws = (
        when(has_rare_label, _SPARE_FACTOR * resamples)
        .otherwise(resamples)
        .alias("draws")
    )
    counts = lookup_join(
        roc.score_counts(scored.filter(roc.has_valid_label_and_score()), ["group"]),
        exact_auc.filter(col("auc").isNotNull()).select("group", n_draws),
        ["group"],
    )
    seeded = counts.withColumn("seed", xxhash64(lit(seed), "group", "score"))
    slice_totals = _resampled_slices(
        repartition_by_slice(with_ordered_slices(seeded, ["group"], ["score"]))
    )

    positives, negatives = map(col, roc.LABEL_COUNTS)
    prior_negatives = (
        F.sum(negatives).over(cumulative_frame(across_slices(["group", "draw"])))
        - negatives
    )
    resample_auc = try_divide(F.sum("wins"), F.sum(positives) * F.sum(negatives))
    intervals = (
        slice_totals.withColumn("wins", col("wins") + positives * prior_negatives)
        .groupBy("group", "draw")
        .agg(resample_auc.alias("area"))
        .filter(col("area").isNotNull())
        .withColumn("number", place("draw", within=["group"]))
        .filter(col("number") <= resamples)
        .groupBy("group")
        .agg(percentile("area", ci_quantiles).alias("ends"))
    )
    low = col("ends")[0].alias("auc_low")
    high = col("ends")[1].alias("auc_high")
    return exact_auc.join(intervals, "group", "left").select(
        "group.*", "auc", low, high
    )


def _resampled_slices(counts: DataFrame) -> DataFrame:
    """Count resampled labels and concordant pairs (``wins``) per group, slice and ``draw``."""
    label_cols = roc.LABEL_COUNTS
    batch_size = _SCORE_BATCH_SIZE
    slice_col = SLICE_COL

    def resample(scores: pa.Table) -> pa.Table:
        n_draws = scores["draws"][0].as_py()
        positives, negatives, concordant = np.zeros((3, n_draws))
        for batch in scores.sort_by("score").to_batches(batch_size):
            seeds = batch["seed"].to_numpy().view(np.uint64)
            means = np.column_stack([batch[name].to_numpy() for name in label_cols])
            samples = [
                np.random.default_rng(s).poisson(m, (n_draws, 2))
                for s, m in zip(seeds, means)
            ]
            batch_pos, batch_neg = np.moveaxis(samples, 2, 0)
            concordant += np.sum(
                batch_pos * (negatives + batch_neg.cumsum(axis=0) - batch_neg / 2),
                axis=0,
            )
            positives = positives + batch_pos.sum(axis=0)
            negatives = negatives + batch_neg.sum(axis=0)
        key_arrays = scores.select(["group", slice_col]).take([0] * n_draws).columns
        columns = [*key_arrays, np.arange(n_draws), positives, negatives, concordant]
        return pa.table(columns, ["group", slice_col, "draw", *label_cols, "wins"])

    schema = StructType([counts.schema["group"], counts.schema[SLICE_COL]]).add(
        "draw", "long"
    )
    for name in (*label_cols, "wins"):
        schema.add(name, "double")
    return counts.groupBy("group", SLICE_COL).applyInArrow(resample, schema)


def _quantile_points(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Summarise each group's scores as quantiles, each weighted by ``records / _NUM_QUANTILES``."""
    midpoints = ", ".join(
        f"{(i + 0.5) / _NUM_QUANTILES}D" for i in range(_NUM_QUANTILES)
    )
    sketches = scored.groupBy(*by, sketch_merge_key()).agg(
        count("score").alias("records"),
        percentile_approx("score", expr(f"array({midpoints})"), _RANK_ACCURACY).alias(
            "points"
        ),
    )
    return sketches.select(*by, "records", explode_outer("points").alias("score"))
