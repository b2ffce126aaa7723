import random
from itertools import accumulate
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    row_number,
    spark_partition_id,
    when,
)

from blotter.plans import ordered, workspace
from blotter.plans.frames import create_local_df
from blotter.plans.joins import lookup_join, size_in_bytes
from blotter.plans.overlap import map_concurrently
from blotter.plans.skew import hot_keys
from blotter.plans.workspace import (
    cached,
    checkpoint_summary,
    scratch_folder,
    shared_folder,
)
from blotter.sources.files import exists
from tests.helpers import assert_same_rows, get_physical_plan, rows


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(
    "limit, join", [(10_000, "BroadcastHashJoin"), (0, "SortMergeJoin")]
)
def test_lookup_join_broadcasts_only_below_threshold(spark, how, limit, join):
    key = when(col("id") % 3 == 0, 0).when(col("id") % 7 != 0, col("id") % 5)
    facts = spark.range(0, 200, 1, 4).select(key.alias("key"), "id")
    lookup = create_local_df(
        spark, [(0, "hot"), (1, None), (9, "unused")], "key long, name string"
    )
    joined = lookup_join(facts, lookup, ["key"], how, max_broadcast_bytes=limit)
    assert join in get_physical_plan(joined)
    assert_same_rows(rows(joined), rows(facts.join(lookup, "key", how)))


def test_large_lookup_join_distributes_hot_key_across_partitions(
    spark, many_partitions
):
    key = when(col("id") % 2 == 0, 0).otherwise(col("id"))
    facts = spark.range(0, 8000, 1, 8).select(key.alias("key"))
    joined = lookup_join(
        facts, spark.range(8000).toDF("key"), ["key"], max_broadcast_bytes=0
    )
    per_partition = joined.groupBy(spark_partition_id()).agg(count_if(col("key") == 0))
    hot_key_counts = [count for _, count in rows(per_partition)]
    assert sum(hot_key_counts) == 4000 and max(hot_key_counts) <= 2000


def test_hot_keys_returns_only_skewed_keys(spark):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 100)
    assert rows(hot_keys(spark.range(9000).select(key.alias("key")), "key")) == [
        (-1, 3)
    ]


def test_size_in_bytes_accounts_for_long_strings(spark):
    assert (
        size_in_bytes(create_local_df(spark, [("é" * 5000,)], "name string")) > 10_000
    )


def test_running_totals_carry_across_slice_boundaries(spark, many_partitions):
    rng = random.Random(1)
    group_sizes = {
        "hot": 500,
        None: 150,
        "single": 1,
        **{f"g{i}": 9 for i in range(20)},
    }
    records, expected = [], []
    for group, size in group_sizes.items():
        amounts = [rng.randrange(-5, 9) for _ in range(size)]
        cumulative = zip(amounts, accumulate(amounts), accumulate(amounts, max))
        for i, (amount, running_sum, running_max) in enumerate(cumulative):
            records.append((group, -i, amount, amount))
            expected.append((*records[-1], running_sum, sum(amounts), running_max))
    df = create_local_df(spark, records, "name string, at int, amount long, peak long")
    totals = ordered.running_totals(df, ["name"], [desc("at")], ["amount"], ["peak"])
    assert_same_rows(rows(totals), expected)


def test_skewed_group_is_distributed_across_slices(spark, many_partitions):
    group_key = when(col("id") % 3 == 0, -1).otherwise(col("id"))
    df = spark.range(9000).withColumn("name", group_key)
    sizes = (
        ordered.with_ordered_slices(df, ["name"], ["id"])
        .groupBy("name", ordered.SLICE_COL)
        .count()
    )
    assert sizes.agg(F.max("count")).first()[0] < 2000


def test_each_slice_has_its_own_partition(spark, many_partitions):
    sliced = ordered.repartition_by_slice(
        ordered.with_ordered_slices(spark.range(9000), [], ["id"])
    )
    numbered = sliced.withColumn(
        "at", row_number().over(ordered.within_slice([], ["id"]))
    )
    partition_ids = rows(numbered.filter("at = 1").select(spark_partition_id()))
    assert len(set(partition_ids)) == len(partition_ids) == 8
    assert "hashpartitioning" not in get_physical_plan(numbered)


def test_map_concurrently_preserves_order_and_local_properties(spark):
    context = spark.sparkContext
    context.setLocalProperty("team", "records")
    try:
        results = map_concurrently(
            spark,
            lambda n: (spark.range(n).count(), context.getLocalProperty("team")),
            range(10),
        )
    finally:
        context.setLocalProperty("team", None)
    assert results == [(n, "records") for n in range(10)]


def test_cached_unpersists_on_exception(spark):
    df = spark.range(3)
    with pytest.raises(ZeroDivisionError), cached(df):
        assert df.storageLevel.useMemory
        raise ZeroDivisionError
    assert not df.storageLevel.useMemory


def test_only_single_partition_summary_aggregates_without_shuffle(spark):
    small, large = (
        checkpoint_summary(spark.range(0, 10, 1, partitions)) for partitions in (1, 4)
    )
    assert "Exchange" not in get_physical_plan(small.groupBy(col("id") % 2).count())
    assert large.rdd.getNumPartitions() == 4


def make_stub_session(master, configured_dir=None):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1] if checkpoint_dirs else None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": configured_dir}
    )


def test_scratch_folders_use_configured_checkpoint_dir():
    session = make_stub_session("yarn", "hdfs:///shared/")
    first = scratch_folder(session, "x")
    second = scratch_folder(session, "x")
    assert first != second and first.startswith("hdfs:///shared/blotter-x-")


def test_shared_folder_falls_back_to_temp_dir_only_in_local_mode():
    local_session = make_stub_session("local[2]")
    assert shared_folder(local_session) == shared_folder(local_session)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_stub_session("yarn"))


def test_working_tables_are_deleted_on_context_exit(spark):
    with workspace.working_tables(spark, "test") as materialise:
        intermediate = materialise(spark.range(5))
        files = intermediate.inputFiles()
        result = workspace.stored(intermediate)
    assert files and not any(exists(spark, file) for file in files)
    assert result.count() == 5
