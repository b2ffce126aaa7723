"""Training data preparation.

The features have low cardinality: 24 hours, a few dozen types and districts, and a flag. A model
cannot distinguish incidents with identical feature values, so one scan aggregates them into
*profiles*, and all fitting and evaluation runs on those counts. Every row contributes, but the cost
of an iteration is negligible compared with that scan.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    ceil,
    col,
    count,
    explode,
    sqrt,
    struct,
)

from blotter.operators.facets import facet_counts
from blotter.operators.features import (
    FEATURES,
    Feature,
    categorical,
    source_columns,
    vector_inputs,
)
from blotter.operators.prepare import drop_missing
from blotter.plans.workspace import checkpoint_summary

_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


def count_profiles(
    df: DataFrame, *group_cols: Column | str, features: Sequence[Feature] = FEATURES
) -> DataFrame:
    """Count ``records`` by feature values, label and ``group_cols``, and checkpoint the result."""
    grouped = df.groupBy(*source_columns(features), "label", *group_cols)
    return checkpoint_summary(grouped.agg(count("*").alias("records")))


def train_and_test(split_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the train and test subsets according to the ``split_name`` column."""
    split_name = col("split_name")
    return split_df.filter(split_name == "train"), split_df.filter(split_name == "test")


def profile_arrests() -> Column:
    """Return an aggregate expression for the number of arrests across profiles."""
    return F.sum(col("records") * col("label"))


def profile_rate() -> Column:
    """Return an aggregate expression for the arrest rate across profiles."""
    return profile_arrests() / F.sum("records")


@dataclass(frozen=True)
class TrainingSet:
    """Training profiles with their categories and totals, computed once for all learners."""

    profiles: DataFrame
    features: tuple[Feature, ...]
    categories: list[list[str]]
    constant_columns: list[str]
    profile_count: int
    part_count: int
    rows: int
    arrests: int
    squared_rows: float

    @classmethod
    def of(
        cls, profiles: DataFrame, features: Sequence[Feature] = FEATURES
    ) -> "TrainingSet":
        """Build a training set from the profiles with no missing label or feature.

        Counts are summed over any other grouping columns. At least one feature must be categorical.
        """
        keys = [*source_columns(features), "label"]
        categorical_cols = source_columns(categorical(features))
        if not categorical_cols:
            raise ValueError("at least one feature must be categorical")
        agg_exprs = {
            "profile_count": count("*"),
            "part_count": F.sum(_num_parts(col("records"))),
            "rows": F.sum("records"),
            "arrests": profile_arrests(),
            "squared_rows": F.sum(F.pow("records", 2)),
        }
        min_max = struct(*(array(F.min(key), F.max(key)).alias(key) for key in keys))
        measures = [
            min_max.alias("extremes"),
            *(expr.alias(name) for name, expr in agg_exprs.items()),
        ]
        profiles = drop_missing(profiles, keys)
        distinct_profiles = profiles.groupBy(keys).agg(
            F.sum("records").alias("records")
        )
        # Collect one row per category of each feature, which an MLlib model has to hold anyway.
        stats = facet_counts(
            distinct_profiles, {source: source for source in categorical_cols}, measures
        ).collect()
        stats.sort(key=lambda row: (-row.rows, row.value))

        categories = [
            [row.value for row in stats if row.facet == source]
            for source in categorical_cols
        ]
        constant_cols = [
            key
            for key in keys
            if len({v for row in stats for v in row.extremes[key]}) < 2
        ]
        totals = {
            name: sum(row[name] for row in stats if row.facet == categorical_cols[0])
            for name in agg_exprs
        }
        return cls(profiles, tuple(features), categories, constant_cols, **totals)

    def indexer(self, invalid: str = "skip") -> StringIndexerModel:
        """Build the MLlib stage that maps categories to their indexes."""
        categorical_features = categorical(self.features)
        return StringIndexerModel.from_arrays_of_labels(
            self.categories,
            inputCols=[feature.source for feature in categorical_features],
            outputCols=[feature.name for feature in categorical_features],
            handleInvalid=invalid,
        )

    def feature_stages(self, invalid: str = "skip") -> PipelineModel:
        """Build the MLlib pipeline that converts model input columns to the ``features`` vector."""
        assembler = build_assembler(vector_inputs(self.features), invalid)
        return PipelineModel([self.indexer(invalid), assembler])

    def labelled_examples(
        self, rows_per_partition: int, in_parts: bool = False
    ) -> DataFrame:
        """Return one example per feature combination and 0/1 ``label``, with its count as ``weight``.

        With ``in_parts``, an example of n rows is split into ceil(sqrt(n)) equally weighted ones for
        bootstrap sampling. As when sampling the original rows, a larger n makes its weight more
        stable across trees and makes it less likely to be left out of a tree's sample.
        """
        examples = self._laid_out(
            [*source_columns(self.features), "label"], [], rows_per_partition, in_parts
        )
        return examples.withMetadata("label", _BINARY_LABEL_METADATA)

    def rate_examples(
        self, rows_per_partition: int, in_parts: bool = False
    ) -> DataFrame:
        """Like :meth:`labelled_examples`, with each feature combination's arrest rate as ``label``."""
        rate = profile_rate().alias("label")
        return self._laid_out(
            source_columns(self.features), [rate], rows_per_partition, in_parts
        )

    def _laid_out(
        self,
        keys: Sequence[str],
        measures: Sequence[Column],
        rows_per_partition: int,
        in_parts: bool,
    ) -> DataFrame:
        # Partition by the non-constant keys and sort, so a seeded fit gives the same model on any
        # cluster, after executor loss, and regardless of a constant feature's value.
        num_partitions = max(
            1,
            math.ceil(
                (self.part_count if in_parts else self.profile_count)
                / rows_per_partition
            ),
        )
        partition_keys = [
            key for key in keys if key not in self.constant_columns
        ] or keys
        grouped = self.profiles.repartition(num_partitions, *partition_keys).groupBy(
            *keys
        )
        examples = grouped.agg(*measures, F.sum("records").alias("weight"))
        examples = examples.sortWithinPartitions(*keys)
        if not in_parts:
            return examples
        weight = col("weight")
        num_parts = _num_parts(col("weight"))
        return examples.withColumn(
            "weight", explode(array_repeat(weight / num_parts, num_parts))
        )


def build_assembler(columns: Sequence[str], invalid: str = "keep") -> VectorAssembler:
    """Build the MLlib stage that assembles numeric columns into the ``features`` vector."""
    return VectorAssembler(
        inputCols=list(columns), outputCol="features", handleInvalid=invalid
    )


def _num_parts(row_count: Column) -> Column:
    return ceil(sqrt(row_count)).cast("int")
