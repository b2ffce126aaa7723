"""Detect and normalize spelling variants that split a category's counts.

Two strings are variants of one category if they differ only in case, whitespace or Unicode form.
The most frequent variant is canonical (``usual_spelling``), with ties broken by UTF-8 byte order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    collate,
    count,
    desc,
    first,
    regexp_replace,
    trim,
)

from blotter.operators.facets import facet_counts
from blotter.plans.joins import lookup_join
from blotter.plans.workspace import checkpoint_summary


def spelling_variants(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each non-canonical string in ``columns`` with its canonical form and both counts."""
    counts = facet_counts(
        df, {name: name for name in columns}, [count("*").alias("records")]
    )
    spellings = counts.toDF("column_name", "spelling", "records").dropna(
        subset=["spelling"]
    )
    category = collate(
        trim(regexp_replace("spelling", r"[\s\p{Z}]+", " ")), "UNICODE_CI"
    )
    window = Window.partitionBy("column_name", category).orderBy(
        desc("records"), "spelling"
    )
    canonical_cols = {
        f"usual_{name}": first(name).over(window) for name in ("spelling", "records")
    }
    return spellings.withColumns(canonical_cols).filter(
        col("spelling") != col("usual_spelling")
    )


def merge_spellings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each value in ``columns`` with its canonical spelling."""
    variants = checkpoint_summary(spelling_variants(df, columns))
    normalized = df
    for name in columns:
        column_variants = variants.filter(col("column_name") == name)
        replacements = column_variants.select(
            col("spelling").alias(name), "usual_spelling"
        )
        joined = lookup_join(normalized, replacements, [name], "left")
        normalized = joined.withColumn(name, coalesce("usual_spelling", name)).select(
            df.columns
        )
    return normalized
