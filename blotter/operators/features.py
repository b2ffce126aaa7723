"""Model features as plain DataFrame columns: category indexing and feature vector assembly."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    format_string,
    lit,
    raise_error,
    when,
)

from blotter.functions.measures import place
from blotter.operators.facets import facet_counts
from blotter.operators.prepare import has_values
from blotter.plans.joins import lookup_join
from blotter.plans.workspace import checkpoint_summary


@dataclass(frozen=True)
class Feature:
    """An element of the feature vector and its source column."""

    name: str
    source: str
    categorical: bool = False


def source_columns(features: Sequence[Feature]) -> tuple[str, ...]:
    """Return the source column name of each feature."""
    return tuple(feature.source for feature in features)


def categorical(features: Sequence[Feature]) -> tuple[Feature, ...]:
    """Return the categorical features, which require indexing."""
    return tuple(feature for feature in features if feature.categorical)


FEATURES = (
    Feature("hour", "event_hour"),
    Feature("type_index", "primary_type", categorical=True),
    Feature("district", "district"),
    Feature("domestic_index", "domestic_text", categorical=True),
)
CATEGORICAL_FEATURES = categorical(FEATURES)
SOURCE_COLUMNS = source_columns(FEATURES)

INVALID_POLICIES = ("skip", "keep", "error")


def build_vocabulary(
    train: DataFrame,
    features: Sequence[Feature] = CATEGORICAL_FEATURES,
    weight: str | None = None,
) -> DataFrame:
    """Index each feature's categories from 0 by descending frequency, then UTF-8 byte order."""
    frequency = (F.sum(weight) if weight else count("*")).alias("frequency")
    counts = facet_counts(train, {f.source: f.source for f in features}, [frequency])
    non_null = counts.toDF("feature", "category", "frequency").filter(
        col("category").isNotNull()
    )
    rank = place(desc("frequency"), "category", within=["feature"])
    return non_null.withColumn("category_index", rank - 1)


def apply_index(
    df: DataFrame,
    vocabulary: DataFrame,
    features: Sequence[Feature] = CATEGORICAL_FEATURES,
    invalid: str = "skip",
) -> DataFrame:
    """Add a category index column for each feature.

    A row whose category is null or not in the vocabulary is dropped (``'skip'``), gets a null
    index (``'keep'``) or fails the job (``'error'``).
    """
    if invalid not in INVALID_POLICIES:
        raise ValueError(f"invalid must be one of {INVALID_POLICIES}, not {invalid!r}")
    vocabulary = checkpoint_summary(vocabulary)
    for feature in features:
        index_lookup = vocabulary.filter(col("feature") == feature.source).select(
            col("category").alias(feature.source),
            col("category_index").alias(feature.name),
        )
        df = lookup_join(
            df, index_lookup, [feature.source], "inner" if invalid == "skip" else "left"
        )
        if invalid == "error":
            error_message = format_string(
                "unknown %s: %s", lit(feature.source), feature.source
            )
            df = df.withColumn(
                feature.name, coalesce(feature.name, raise_error(error_message))
            )
    return df


def index_status(features: Sequence[Feature] = CATEGORICAL_FEATURES) -> Column:
    """Flag rows indexed with ``'keep'`` as ``missing`` or ``unseen`` if scoring would skip them."""
    return (
        when(~has_values([feature.source for feature in features]), "missing")
        .when(~has_values([feature.name for feature in features]), "unseen")
        .otherwise("indexed")
    )


def vector_inputs(features: Sequence[Feature] = FEATURES) -> list[str]:
    """Return the columns of an indexed DataFrame that form the feature vector, in order."""
    return [
        feature.name if feature.categorical else feature.source for feature in features
    ]


def with_feature_vector(
    indexed: DataFrame, features: Sequence[Feature] = FEATURES
) -> DataFrame:
    """Add the unscaled feature vector as the array column ``features``."""
    input_cols = (col(name).cast("double") for name in vector_inputs(features))
    return indexed.withColumn("features", array(*input_cols))


def feature_preview(train: DataFrame, vocabulary: DataFrame, n: int = 5) -> DataFrame:
    """Preview the indexes and feature vectors of the ``n`` training rows with the smallest IDs."""
    sort_cols = ["incident_id", *SOURCE_COLUMNS, "label"]
    preview_df = train.select(sort_cols).orderBy(sort_cols).limit(n)
    output_cols = [
        *sort_cols,
        *(feature.name for feature in CATEGORICAL_FEATURES),
        "features",
    ]
    return with_feature_vector(apply_index(preview_df, vocabulary)).select(output_cols)
