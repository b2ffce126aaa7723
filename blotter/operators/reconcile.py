"""Reconcile two sets of grouped counts by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide, when, zeroifnull

from blotter.plans.frames import union_all


def reconcile(
    old: DataFrame, new: DataFrame, keys: Sequence[str], measure: str
) -> DataFrame:
    """Compare two DataFrames using :func:`compare_sides`, labelling them ``old`` and ``new``."""
    sides = {"old": old, "new": new}
    combined = union_all(
        df.select(*keys, measure, lit(side).alias("side")) for side, df in sides.items()
    )
    return compare_sides(combined, keys, measure, *sides)


def compare_sides(
    counts: DataFrame, keys: Sequence[str], measure: str, left: str, right: str
) -> DataFrame:
    """Compare per-key sums of ``measure`` between two values of the ``side`` column.

    A key missing from a side has a null count; null measures count as 0. ``delta`` is right minus
    left, ``rel_delta`` is ``delta`` divided by left, and ``status`` is ``equal``, ``differs`` or
    ``<side>_only``. Grouping instead of joining takes one shuffle and makes matching null-safe.
    """
    left_count = col(f"{left}_count")
    right_count = col(f"{right}_count")
    delta = zeroifnull(right_count) - zeroifnull(left_count)
    status = (
        when(right_count.isNull(), f"{left}_only")
        .when(left_count.isNull(), f"{right}_only")
        .when(delta == 0, "equal")
        .otherwise("differs")
    )
    sums = (
        F.sum(when(col("side") == side, zeroifnull(measure))).alias(f"{side}_count")
        for side in (left, right)
    )
    return (
        counts.groupBy(*keys)
        .agg(*sums)
        .withColumns(
            {
                "delta": delta,
                "rel_delta": try_divide(delta, left_count),
                "status": status,
            }
        )
    )
