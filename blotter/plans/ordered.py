"""Ordered window computations for groups that are too large for one task.

A window sends each group to a single task. These helpers instead range-partition the data into
*slices* of roughly equal size, regardless of group boundaries. Each slice is processed
independently, and a one-row summary per slice carries state forward to the following slices.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    spark_partition_id,
    zeroifnull,
)

from blotter.plans.skew import shuffle_partitions
from blotter.plans.workspace import checkpointed

SLICE_COL = "_slice"


def with_ordered_slices(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a ``SLICE_COL`` ID that is non-decreasing in ``group_by``, then ``order_by`` order.

    Range boundaries are sampled, so checkpoint the result if it is used more than once.
    """
    return df.repartitionByRange(*group_by, *order_by).withColumn(
        SLICE_COL, spark_partition_id()
    )


def repartition_by_slice(sliced: DataFrame) -> DataFrame:
    """Repartition by slice ID for use with :func:`within_slice`.

    The window's default hash partitioning would assign several slices to some tasks. Partitioning
    by ID maps each upstream task to one downstream task, which Spark can run on the same node.
    """
    return sliced.repartitionById(shuffle_partitions(sliced.sparkSession), SLICE_COL)


def within_slice(
    group_by: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    """Return a window over a group's rows within one slice."""
    return Window.partitionBy(*group_by, SLICE_COL).orderBy(*order_by)


def across_slices(group_by: Sequence[str]) -> WindowSpec:
    """Return a window over a group's slice summaries."""
    return Window.partitionBy(*group_by).orderBy(SLICE_COL)


def cumulative_frame(window: WindowSpec, offset: int = 0) -> WindowSpec:
    """Return a frame from the window's first row to the current row plus ``offset``."""
    return window.rowsBetween(Window.unboundedPreceding, offset)


def with_carry(
    sliced: DataFrame, carry: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    """Join per-slice values to groups that span multiple slices; other rows get nulls.

    ``carry`` has one row per group and slice. Only a slice's first and last groups can cross its
    boundaries, so at most two rows per slice are broadcast, regardless of the number of groups.
    """
    join_keys = [*group_by, SLICE_COL]
    spans_slices = count("*").over(Window.partitionBy(*group_by)) > 1
    carry = (
        carry.withColumn("_was_cut", spans_slices).filter("_was_cut").drop("_was_cut")
    )
    aliases = {key: f"_carry_{key}" for key in join_keys}
    join_condition = reduce(
        and_, (col(key).eqNullSafe(col(alias)) for key, alias in aliases.items())
    )
    joined = sliced.join(
        broadcast(carry.withColumnsRenamed(aliases)), join_condition, "left"
    )
    return joined.drop(*aliases.values())


def running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Add running aggregates per group, up to and including each row.

    A column ``c`` in ``sums`` (must be non-null) adds ``running_c`` and the group's ``total_c``;
    one in ``maxima`` adds ``running_c``. Ties in ``order_by`` are broken arbitrarily.
    """
    sliced = checkpointed(with_ordered_slices(df, group_by, order_by))
    summaries = sliced.groupBy(*group_by, SLICE_COL).agg(
        *(F.sum(name).alias(name) for name in sums),
        *(F.max(name).alias(name) for name in maxima),
    )
    preceding_window = cumulative_frame(across_slices(group_by), -1)
    group_window = Window.partitionBy(*group_by)
    running_window = cumulative_frame(within_slice(group_by, order_by))
    slice_window = Window.partitionBy(*group_by, SLICE_COL)

    carry_cols, output_cols = {}, {}
    for name in sums:
        carry_cols[f"_before_{name}"] = F.sum(name).over(preceding_window)
        carry_cols[f"_total_{name}"] = F.sum(name).over(group_window)
        output_cols[f"running_{name}"] = zeroifnull(f"_before_{name}") + F.sum(
            name
        ).over(running_window)
        output_cols[f"total_{name}"] = coalesce(
            f"_total_{name}", F.sum(name).over(slice_window)
        )
    for name in maxima:
        carry_cols[f"_before_{name}"] = F.max(name).over(preceding_window)
        output_cols[f"running_{name}"] = greatest(
            f"_before_{name}", F.max(name).over(running_window)
        )

    carry = summaries.withColumns(carry_cols).select(*group_by, SLICE_COL, *carry_cols)
    joined = with_carry(repartition_by_slice(sliced), carry, group_by)
    return joined.withColumns(output_cols).select(*df.columns, *output_cols)
