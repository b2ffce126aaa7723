"""Approximate distinct counts using HyperLogLog sketches: one scan, no shuffle of raw values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from blotter.functions.measures import total
from blotter.functions.names import quote_identifier
from blotter.plans.skew import sketch_merge_key

# 2**14 registers give distinct counts a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def column_cardinality(df: DataFrame) -> DataFrame:
    """Return one row per column with its exact non-null count and approximate distinct count."""
    agg_exprs, estimates = [], []
    for i, name in enumerate(df.columns):
        agg_exprs += [
            count(quote_identifier(name)).alias(f"filled_{i}"),
            _build_hll_sketch(name).alias(f"seen_{i}"),
        ]
        estimates.append(
            struct(
                lit(name).alias("column_name"),
                total(f"filled_{i}").alias("filled_count"),
                _estimate_distinct_count(f"seen_{i}").alias("distinct_estimate"),
            )
        )
    sketches = df.groupBy(sketch_merge_key()).agg(*agg_exprs)
    return sketches.agg(array(*estimates).alias("estimates")).select(
        inline("estimates")
    )


def distinct_rollup(
    df: DataFrame, keys: Sequence[str], distinct_cols: Mapping[str, str]
) -> DataFrame:
    """Return row counts and approximate distinct counts for each rollup level of ``keys``.

    ``distinct_cols`` maps output names to input columns; ``depth`` is a row's number of grouping
    keys. Subtotals merge the group sketches, so a value that occurs in several groups counts once.
    """
    sketches = df.groupBy(*keys, sketch_merge_key()).agg(
        count("*").alias("records"),
        *(
            _build_hll_sketch(column).alias(name)
            for name, column in distinct_cols.items()
        ),
    )
    return sketches.rollup(*keys).agg(
        (len(keys) - bit_count(grouping_id())).alias("depth"),
        total("records").alias("records"),
        *(_estimate_distinct_count(name).alias(name) for name in distinct_cols),
    )


def _build_hll_sketch(col_name: str) -> Column:
    # Hash first to support all data types, and empty strings, which the sketch would ignore.
    column = col(quote_identifier(col_name))
    return hll_sketch_agg(when(column.isNotNull(), xxhash64(column)), _HLL_LG_CONFIG_K)


def _estimate_distinct_count(sketch_col: str) -> Column:
    # An unmerged sketch's estimate depends on insertion order. Union the sketch with itself so
    # that the estimate depends only on the set of values.
    merged = hll_union_agg(sketch_col)
    return hll_sketch_estimate(hll_union(merged, merged))
