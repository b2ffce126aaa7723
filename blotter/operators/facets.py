"""Multiple single-column aggregations in one scan, using grouping sets."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, grouping, when


def facet_counts(
    df: DataFrame,
    facets: Mapping[str, str],
    measures: Sequence[Column],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Aggregate ``measures`` by ``group_cols`` and each facet column separately.

    ``facets`` maps a facet's name to its column. The result has the ``group_cols``, ``facet``,
    ``value`` (cast to string, with null as its own group) and the measures.
    """
    facet_cols = list(facets.values())
    facet = coalesce(
        *(when(grouping(column) == 0, name) for name, column in facets.items())
    )
    grouping_sets = [[*group_cols, column] for column in facet_cols]
    grouped = df.groupingSets(grouping_sets, *group_cols, *facet_cols).agg(
        facet.alias("facet"), *measures
    )
    value = coalesce(*(col(column).cast("string") for column in facet_cols))
    return grouped.select(
        *group_cols, "facet", value.alias("value"), *grouped.columns[-len(measures) :]
    )
