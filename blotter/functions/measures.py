"""Column expressions for counts, rates, shares and ranks.

``share_of_total`` and ``place`` are window functions, intended for aggregates with one row per
category (offence type, location type, district, year), whose size does not grow with the number of
incidents. Use :mod:`blotter.plans.ordered` to order results that grow with the input.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count_if,
    lit,
    row_number,
    try_divide,
    when,
)

OUTCOME_COUNTS = ("records", "labelled", "arrests")


def outcome_counts(outcome_column: str = "arrest") -> list[Column]:
    """Return aggregates that count all rows, non-null outcomes and true outcomes."""
    return [
        F.count("*").alias("records"),
        F.count(outcome_column).alias("labelled"),
        count_if(outcome_column).alias("arrests"),
    ]


def arrest_rate(null_outcome: str = "ignore") -> Column:
    """Compute the rate from outcome counts, ignoring nulls or treating them as ``'negative'``."""
    denominators = {"ignore": "labelled", "negative": "records"}
    if null_outcome not in denominators:
        raise ValueError(
            f"null_outcome must be one of {sorted(denominators)}, not {null_outcome!r}"
        )
    return try_divide("arrests", denominators[null_outcome])


def total(column: Column | str, condition: Column | None = None) -> Column:
    """Sum the column over rows matching ``condition``, returning 0 instead of null."""
    column = col(column) if isinstance(column, str) else column
    return coalesce(
        F.sum(column if condition is None else when(condition, column)), lit(0)
    )


def totals(columns: Iterable[str]) -> list[Column]:
    """Return the :func:`total` of each column, aliased to the column's name."""
    return [total(name).alias(name) for name in columns]


def to_decimal(count: Column | str) -> Column:
    """Cast a count to decimal so that the product of two counts is exact and cannot overflow."""
    return (col(count) if isinstance(count, str) else count).cast("decimal(18,0)")


def share_of_total(count_column: str, within: Sequence[str] = ()) -> Column:
    """Return an aggregated row's share of its group total, or null if that total is 0."""
    return try_divide(
        count_column, F.sum(count_column).over(Window.partitionBy(*within))
    )


def place(*order_by: Column | str, within: Sequence[str] = ()) -> Column:
    """Return an aggregated row's 1-based row number within its group."""
    return row_number().over(Window.partitionBy(*within).orderBy(*order_by))


def position_in(values: Iterable[str], column: str) -> Column:
    """Return the 1-based position of the column's value in ``values``, for use as a tie-breaker."""
    return array_position(lit(list(values)), col(column))
