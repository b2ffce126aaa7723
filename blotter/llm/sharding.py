"""Partition a table into shards of equal byte size, each covering a bounding box of its metadata.

A k-d tree is built level by level. Each node is split along its widest dimension at the weighted
median of its rows, or at the matching quantile for an odd number of shards. The medians are exact:
histograms computed for all nodes at once narrow each range until one value remains. Only histograms
are shuffled and collected, so driver-side work scales with the shard count, not the row count.
"""

import itertools
import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    get,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    struct,
    when,
    width_bucket,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import NumericType

from blotter.functions.measures import total
from blotter.functions.names import quote_identifier
from blotter.plans.frames import create_local_df
from blotter.plans.ordered import running_totals
from blotter.plans.workspace import stored, working_tables

# A row's split key along a dimension is its coordinate followed by a tie-breaking hash.
_COORDINATE_RANGE = 2**22
_TIE_BREAK_RANGE = 2**40
_HISTOGRAM_BINS = 2**14
_MIN_BINS_PER_NODE = 16
# A group is colocated in one shard if its size is at most this fraction of a shard's bytes.
_MAX_GROUP_SHARE = 0.05


class _Node(NamedTuple):
    """A k-d tree node covering ``shards`` consecutive shards, starting at id ``shard``."""

    shard: int
    shards: int


class _SplitSearch(NamedTuple):
    """A node's range of candidate split keys, and how many bytes in that range should go left."""

    shard: int
    dimension: int
    low: int
    high: int
    wanted: float


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[Column | str],
    size: Column | str,
    row_key: Column | str,
    target_bytes: int | None = None,
    shards: int | None = None,
    group: Column | str | None = None,
) -> DataFrame:
    """Add or replace ``shard``, a 0-based id that balances total ``size`` across shards.

    Pass either ``target_bytes`` per shard or the number of ``shards``. Numeric dimensions are
    min-max scaled, with null and non-finite values lowest; other dimensions are ordered by hash.
    Ties are broken by a hash of ``row_key``, so one value may span many shards, while duplicate
    rows share a shard. A null or negative size counts as 0.

    Rows with the same ``group`` take the coordinates of the group's first row, which colocates them
    in one shard. Oversized groups are split like any other tie. Shards may be empty when there are
    few rows or very large ones.
    """
    if (target_bytes is None) == (shards is None) or (target_bytes or shards or 0) < 1:
        raise ValueError("give either target_bytes or shards, as a positive number")
    dimension_values = struct(
        *(
            _to_column(dimension).alias(f"d{i}")
            for i, dimension in enumerate(dimensions)
        )
    )
    points = df.select(
        struct("*").alias("row"),
        dimension_values.alias("values"),
        greatest(_to_column(size).cast("long"), lit(0)).alias("size"),
        xxhash64(row_key).alias("tie_break"),
        xxhash64(row_key if group is None else group).alias("group"),
    )
    point, total_bytes = _scale_coordinates(points)
    shards = shards or max(math.ceil(total_bytes / target_bytes), 1)
    # All rows start in shard 0. A literal would be constant-folded, removing the first join's key.
    points = points.withColumns(
        {"point": point, "shard": least("size", lit(0)).cast("int")}
    )
    if group is not None:
        points = _colocate_groups(points, _MAX_GROUP_SHARE * total_bytes / shards)

    with working_tables(df.sparkSession, "sharding") as store:
        projected = store(points.select("point", "tie_break", "size", "shard"))
        nodes = [_Node(0, shards)]
        while nodes := [node for node in nodes if node.shards > 1]:
            splits = _find_median_splits(projected, nodes)
            projected, points = _assign_child_nodes(
                projected, splits
            ), _assign_child_nodes(points, splits)
            nodes = [child for node in nodes for child in _split_node(node)]
    input_cols = (
        f"row.{quote_identifier(name)}"
        for name in df.columns
        if name.lower() != "shard"
    )
    return points.select(*input_cols, "shard")


def with_slots(sharded: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add or replace ``slot``, the 0-based row number within each shard. Tie order is arbitrary."""
    keyed = sharded.select(
        "shard",
        struct(*order_by).alias("order"),
        struct("*").alias("row"),
        lit(1).alias("rows"),
    )
    numbered = running_totals(keyed, ["shard"], ["order"], sums=["rows"])
    input_cols = (
        f"row.{quote_identifier(name)}"
        for name in sharded.columns
        if name.lower() != "slot"
    )
    return numbered.select(*input_cols, (col("running_rows") - 1).alias("slot"))


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write a new Parquet table partitioned by shard. Large shards span multiple files."""
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(output_dir)


def _to_column(value: Column | str) -> Column:
    return col(quote_identifier(value)) if isinstance(value, str) else value


def _scale_coordinates(points: DataFrame) -> tuple[Column, int]:
    """Return an array of the dimensions scaled to a common integer range, and the total bytes."""
    schema = points.schema["values"].dataType
    numeric_cols = {
        field.name: col(f"values.{field.name}").cast("double")
        for field in schema
        if isinstance(field.dataType, NumericType)
    }
    numeric_cols = {
        name: when(F.abs(value) < math.inf, value)
        for name, value in numeric_cols.items()
    }
    extents = (
        array(F.min(value), F.max(value)).alias(name)
        for name, value in numeric_cols.items()
    )
    summary = points.agg(total("size").alias("bytes"), *extents).first()

    def to_coordinate(name: str) -> Column:
        if name not in numeric_cols:
            return pmod(xxhash64(f"values.{name}"), lit(_COORDINATE_RANGE))
        low, high = (lit(bound).cast("double") for bound in summary[name])
        return zeroifnull(
            width_bucket(numeric_cols[name], low, high, lit(_COORDINATE_RANGE - 2))
        )

    return array(*map(to_coordinate, schema.names)), summary.bytes


def _colocate_groups(points: DataFrame, max_bytes: float) -> DataFrame:
    representatives = (
        points.groupBy("group")
        .agg(
            F.min(struct("tie_break", "point")).alias("leader"),
            ((count("*") > 1) & (F.sum("size") <= max_bytes)).alias("is_gathered"),
        )
        .filter("is_gathered")
    )
    overrides = {
        name: coalesce(f"leader.{name}", name) for name in ("tie_break", "point")
    }
    return points.join(stored(representatives), "group", "left").withColumns(overrides)


def _split_node(node: _Node) -> tuple[_Node, _Node]:
    left_shards = node.shards // 2
    return _Node(node.shard, left_shards), _Node(
        node.shard + left_shards, node.shards - left_shards
    )


def _split_key() -> Column:
    tie_break = pmod("tie_break", lit(_TIE_BREAK_RANGE))
    return get("point", "dimension") * _TIE_BREAK_RANGE + tie_break


def _find_median_splits(points: DataFrame, nodes: list[_Node]) -> DataFrame:
    """Find each non-empty node's split: keys >= ``cut`` on ``dimension`` move to shard ``right``."""
    nodes_by_shard = {node.shard: node for node in nodes}
    searches = {}
    splits = []
    extents = (
        points.select("shard", "size", posexplode("point").alias("dimension", "value"))
        .groupBy("shard", "dimension")
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.sum("size").alias("size"),
        )
        .collect()
    )
    for shard, node_extents in itertools.groupby(
        sorted(extents), lambda row: row.shard
    ):
        if node := nodes_by_shard.get(shard):
            widest = max(node_extents, key=lambda row: row.high - row.low)
            key_range = (
                widest.low * _TIE_BREAK_RANGE,
                (widest.high + 1) * _TIE_BREAK_RANGE - 1,
            )
            target_left_bytes = widest.size * _split_node(node)[0].shards / node.shards
            searches[shard] = _SplitSearch(
                shard, widest.dimension, *key_range, target_left_bytes
            )

    while searches:
        histogram = _compute_histogram(points, list(searches.values()))
        for shard, bins in itertools.groupby(histogram, lambda row: row.shard):
            search, bin_bytes = _narrow_search(searches.pop(shard), list(bins))
            if search.low < search.high:
                searches[shard] = search
            else:
                threshold = search.low + (search.wanted >= bin_bytes / 2)
                splits.append(
                    (
                        shard,
                        search.dimension,
                        threshold,
                        _split_node(nodes_by_shard[shard])[1].shard,
                    )
                )
    return create_local_df(
        points.sparkSession, splits, "shard int, dimension int, cut long, right int"
    )


def _compute_histogram(points: DataFrame, searches: list[_SplitSearch]) -> list[Row]:
    """Return each search range's non-empty bins in order, with min key, max key and total size."""
    num_bins = max(_HISTOGRAM_BINS // len(searches), _MIN_BINS_PER_NODE)
    schema = "shard int, dimension int, low long, high long"
    return sorted(
        points.join(
            broadcast(create_local_df(points.sparkSession, searches, schema)), "shard"
        )
        .withColumn("key", _split_key())
        .filter("key BETWEEN low AND high")
        .groupBy("shard", expr(f"(key - low) div ((high - low) div {num_bins} + 1)"))
        .agg(
            F.min("key").alias("low"),
            F.max("key").alias("high"),
            F.sum("size").alias("size"),
        )
        .collect()
    )


def _narrow_search(search: _SplitSearch, bins: list[Row]) -> tuple[_SplitSearch, int]:
    """Return the search narrowed to the bin that reaches its target bytes, and that bin's size."""
    remaining_bytes = search.wanted
    for current_bin in bins:
        if remaining_bytes <= current_bin.size or current_bin is bins[-1]:
            break
        remaining_bytes -= current_bin.size
    return (
        search._replace(
            low=current_bin.low, high=current_bin.high, wanted=remaining_bytes
        ),
        current_bin.size,
    )


def _assign_child_nodes(points: DataFrame, splits: DataFrame) -> DataFrame:
    child_shard = when(_split_key() >= col("cut"), col("right")).otherwise(col("shard"))
    reassigned = points.join(broadcast(splits), "shard", "left").withColumn(
        "shard", child_shard
    )
    return reassigned.drop("dimension", "cut", "right")
