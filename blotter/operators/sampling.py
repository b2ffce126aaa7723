"""Reproducible sampling and train/test splits, with row count and balance summaries."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bool_or,
    col,
    get,
    inline,
    lit,
    posexplode,
    rand,
    struct,
    try_divide,
    when,
    xxhash64,
)

from blotter.functions.buckets import (
    SAMPLE_FRACTION,
    SEED,
    TRAIN_FRACTION,
    validate_fraction,
    in_sample,
    split_name,
)
from blotter.functions.measures import outcome_counts, share_of_total, total
from blotter.operators.prepare import complete_incidents, is_complete


def random_sample(
    df: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SEED
) -> DataFrame:
    """Return a Bernoulli sample of the rows. Reproducible if the file layout is unchanged."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def random_split(
    df: DataFrame, train_fraction: float = TRAIN_FRACTION, seed: int = SEED
) -> DataFrame:
    """Assign each row a random ``split_name``. Reproducible if the file layout is unchanged.

    Unlike ``randomSplit``, this takes one scan and no sort. Duplicates may end up in both splits.
    """
    is_train = rand(seed) < validate_fraction(train_fraction)
    return df.withColumn("split_name", when(is_train, "train").otherwise("test"))


def hash_sample(
    df: DataFrame,
    keys: Sequence[str] = ("incident_id",),
    fraction: float = SAMPLE_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Sample rows by key hash. Key selection is stable across file layouts and as data grows."""
    return df.filter(in_sample(*keys, fraction=fraction, seed=seed))


def hash_split(
    df: DataFrame,
    keys: Sequence[str] = ("incident_id",),
    train_fraction: float = TRAIN_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split_name`` (``'train'`` or ``'test'``) by key hash, so no key is in both splits."""
    return df.withColumn(
        "split_name", split_name(*keys, train_fraction=train_fraction, seed=seed)
    )


def split_incidents(incidents: DataFrame) -> DataFrame:
    """Return the complete incidents with their model columns and ``split_name``."""
    return hash_split(complete_incidents(incidents))


def split_counts(
    counts: DataFrame,
    fraction: float = SAMPLE_FRACTION,
    train_fraction: float = TRAIN_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Sample and split pre-aggregated data with a ``records`` count per distinct row.

    A multinomial draw divides each count among the ``split_name`` values ``'train'``, ``'test'``
    and null (unsampled), equivalent to sampling each row independently. The draw is seeded by the
    row's values, so it needs no ID and does not depend on row order or file layout.
    """
    train_prob = validate_fraction(fraction) * validate_fraction(train_fraction)
    probs = [train_prob, fraction - train_prob, 1 - fraction]
    value_cols = [name for name in counts.columns if name != "records"]

    def sample_multinomial(seeds: pa.Array, records: pa.Array) -> pa.Array:
        rows = zip(seeds.to_numpy().view(np.uint64), records.to_numpy())
        return pa.array(
            np.random.default_rng(row_seed).multinomial(n, probs)
            for row_seed, n in rows
        )

    split_sizes = arrow_udf(sample_multinomial, "array<long>")(
        xxhash64(lit(seed), *value_cols), "records"
    )
    splits = counts.select(
        *value_cols, posexplode(split_sizes).alias("side", "records")
    )
    name = get(lit(["train", "test"]), "side").alias("split_name")
    return splits.filter("records > 0").select(*value_cols, name, "records")


def is_seen_in_training(is_train: Column) -> Column:
    """Check that a group's type and domestic values each occur in the training set.

    Intended for counts already grouped by ``primary_type`` and ``domestic``.
    """
    type_window, domestic_window = (
        Window.partitionBy(key) for key in ("primary_type", "domestic")
    )
    return bool_or(is_train).over(type_window) & bool_or(is_train).over(domestic_window)


def stage_sizes(incidents: DataFrame, fraction: float = SAMPLE_FRACTION) -> DataFrame:
    """Count rows and arrests per stage, from the full table to the scored test set, in one scan."""
    last_stage_expr = (
        when(~is_complete(), "full")
        .when(~in_sample("incident_id", fraction=fraction), "complete")
        .otherwise(split_name("incident_id"))
    )
    last_stage = col("reached")
    counts = (
        incidents.groupBy(last_stage_expr.alias("reached"), "primary_type", "domestic")
        .agg(*outcome_counts())
        .withColumn("known", is_seen_in_training(last_stage == "train"))
    )
    stage_conditions = {
        "full": lit(True),
        "complete": last_stage != "full",
        "sample": last_stage.isin("train", "test"),
        "train": last_stage == "train",
        "test": last_stage == "test",
        "scored": (last_stage == "test") & col("known"),
    }
    sizes = [
        struct(
            lit(stage).alias("stage"),
            total("records", condition).alias("records"),
            total("arrests", condition).alias("arrests"),
        )
        for stage, condition in stage_conditions.items()
    ]
    return counts.agg(array(*sizes).alias("sizes")).select(inline("sizes"))


def sample_balance(
    incidents: DataFrame, key: str = "primary_type", fraction: float = SAMPLE_FRACTION
) -> DataFrame:
    """Compare each value's count, share and arrest rate in the full table and its hash sample."""
    is_sampled = col("sampled")
    sample_rate = try_divide(
        total("arrests", is_sampled), total("labelled", is_sampled)
    )
    grouped = incidents.groupBy(
        key, in_sample("incident_id", fraction=fraction).alias("sampled")
    )
    counts = (
        grouped.agg(*outcome_counts())
        .groupBy(key)
        .agg(
            total("records").alias("full_records"),
            total("records", is_sampled).alias("sample_records"),
            try_divide(total("arrests"), total("labelled")).alias("full_rate"),
            sample_rate.alias("sample_rate"),
        )
    )
    return counts.select(
        key,
        "full_records",
        "sample_records",
        share_of_total("full_records").alias("full_share"),
        share_of_total("sample_records").alias("sample_share"),
        "full_rate",
        "sample_rate",
    )
