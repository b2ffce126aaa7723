import math
import random
import zlib
from collections import Counter, defaultdict

import pytest

from blotter.llm import queries
from blotter.llm.sharding import assign_shards, with_slots, write_shards
from blotter.plans.frames import create_local_df
from tests.helpers import assert_same_rows, get_physical_plan, rows
from tests.llm.texts import read_table_rows

POINT_SCHEMA = "id long, x double, y double, bytes long, tag string"


def shard_bytes(sharded_rows, size_col="bytes"):
    totals = Counter()
    for row in sharded_rows:
        totals[row.shard] += row[size_col]
    return totals


def build_reference_kd_tree(points, first_shard, num_shards):
    """Map point IDs to shards by recursively splitting the widest dimension to balance bytes."""
    if num_shards == 1:
        return {point[0]: first_shard for point in points}
    split_dim = max(
        (1, 2), key=lambda d: max(p[d] for p in points) - min(p[d] for p in points)
    )
    points, left_shards = (
        sorted(points, key=lambda point: point[split_dim]),
        num_shards // 2,
    )
    target_bytes = sum(point[3] for point in points) * left_shards / num_shards
    split_index = min(
        range(len(points)),
        key=lambda n: abs(sum(p[3] for p in points[:n]) - target_bytes),
    )
    right_assignments = build_reference_kd_tree(
        points[split_index:], first_shard + left_shards, num_shards - left_shards
    )
    return (
        build_reference_kd_tree(points[:split_index], first_shard, left_shards)
        | right_assignments
    )


def test_shard_assignments_match_reference_kd_tree(spark):
    rng = random.Random(0)
    points = [
        (n, rng.random(), rng.random() ** 3, rng.randrange(10**6), "")
        for n in range(500)
    ]
    points += [(500, 0.0, 0.0, 5, ""), (501, 1.0, 1.0, 5, "")]
    target_bytes = sum(point[3] for point in points) // 11 + 1
    sharded = assign_shards(
        create_local_df(spark, points, POINT_SCHEMA),
        ["x", "y"],
        "bytes",
        "id",
        target_bytes,
    )
    assert dict(rows(sharded.select("id", "shard"))) == build_reference_kd_tree(
        points, 0, 11
    )
    assert "NestedLoop" not in get_physical_plan(
        sharded
    ) and "hashpartitioning" not in get_physical_plan(sharded)


def test_splits_only_oversized_groups_across_shards(spark, many_partitions, tmp_path):
    points = [(n, 0.0, 0.0, 10, "heavy") for n in range(1000)]
    points += [(n, float(n), 0.0, 10, f"light {n % 1000}") for n in range(1000, 3000)]
    df = create_local_df(spark, points, POINT_SCHEMA)
    sharded = with_slots(
        assign_shards(df, ["x", "y"], "bytes", "id", None, 8, "tag"), ["id"]
    )
    assert all(
        abs(size - 3750) <= 20 for size in shard_bytes(sharded.collect()).values()
    )
    assert (
        sharded.filter("tag != 'heavy'").select("tag", "shard").distinct().count()
        == 1000
    )

    write_shards(sharded, str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(rows(written.select(sharded.columns)), rows(sharded))
    slots_by_shard = defaultdict(list)
    for row in written.orderBy("id").collect():
        slots_by_shard[row.shard].append(row.slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


def test_sharding_handles_edge_case_values_and_column_name_collisions(spark):
    points = [(None,) * 5, (1, math.nan, 1.0, -5, ""), (2, math.inf, 1.0, 9, "a")]
    df = create_local_df(spark, points * 2, POINT_SCHEMA).toDF(
        "row", "a.b", "point", "size", "shard"
    )
    sharded = with_slots(
        assign_shards(df, ["a.b", "point", "shard"], "size", "row", 2), ["row"]
    )
    assert sharded.columns == [*df.columns, "slot"]
    assert (
        len(set(rows(sharded.filter("shard BETWEEN 0 AND 8").select("shard", "slot"))))
        == 6
    )
    assert rows(assign_shards(df.limit(0), ["point"], "size", "row", shards=4)) == []


def test_requires_shard_count_or_target_size(spark):
    with pytest.raises(ValueError, match="either"):
        assign_shards(create_local_df(spark, [], POINT_SCHEMA), ["x"], "bytes", "id")


def test_query_balances_shard_bytes_without_python_udfs(spark, town_dir):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_table_rows(town_dir, "documents")
    }
    sharded = queries.document_shards(spark, town_dir)
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert_same_rows(rows(sharded.select("doc_id", "size", "text_crc32")), expected)
    shard_sizes = shard_bytes(sharded.collect(), "size")
    assert sorted(shard_sizes) == list(range(16))
    assert max(shard_sizes.values()) - min(shard_sizes.values()) <= max(
        map(len, texts.values())
    )
    assert "Python" not in get_physical_plan(sharded)
