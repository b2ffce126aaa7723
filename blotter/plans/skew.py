"""Detect hot keys with frequent-items sketches, without counting every key."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import ceil, col, count, expr, inline, spark_partition_id

from blotter.functions.measures import total
from blotter.functions.names import quote_identifier

# A frequent-items sketch overcounts by at most this factor times (row count / items tracked).
_FREQUENT_ITEMS_ERROR = 3.5
_MERGE_GROUPS = 64
# Lower bound on the default hot-key threshold (share of all rows), for any partition count.
_MIN_HOT_SHARE = 1e-4


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def sketch_merge_key() -> Column:
    """Return the grouping key for the first stage of a two-stage sketch merge.

    A large table has far too many scan tasks for one task to merge all their sketches.
    """
    return (spark_partition_id() % _MERGE_GROUPS).alias("merge_group")


def frequent_values(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Return the values of ``key`` that account for more than ``min_share`` of its non-null rows.

    There are no false negatives. ``records_estimate`` never undercounts, and overcounts by less
    than ``min_share * total_records / 2``, so the result has at most ``2 / min_share`` rows.
    """
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(_FREQUENT_ITEMS_ERROR * top_k)
    values = df.select(col(quote_identifier(key)).alias("value")).filter(
        col("value").isNotNull()
    )
    sketches = values.groupBy(sketch_merge_key()).agg(
        count("*").alias("records"),
        expr(f"approx_top_k_accumulate(value, {max_items_tracked})").alias("sketch"),
    )
    # Group by an always-true key: without a grouping, Spark fails on an empty partition.
    merged = sketches.groupBy(col("records") > 0).agg(
        total("records").alias("total_records"),
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
    )
    return (
        merged.select(
            inline(expr(f"approx_top_k_estimate(sketch, {top_k})")), "total_records"
        )
        .toDF(key, "records_estimate", "total_records")
        .filter(col("records_estimate") > min_share * col("total_records"))
    )


def hot_keys(df: DataFrame, key: str, min_share: float | None = None) -> DataFrame:
    """Return the skewed values of ``key`` with the number of ``tasks`` each one needs.

    The default threshold is half the rows of an average shuffle partition. The result is safe to
    collect or broadcast: it has at most ``2 / min_share`` rows, regardless of the input size.
    """
    num_partitions = shuffle_partitions(df.sparkSession)
    frequent_keys = frequent_values(
        df, key, min_share or max(0.5 / num_partitions, _MIN_HOT_SHARE)
    )
    num_tasks = ceil(
        col("records_estimate") / col("total_records") * num_partitions
    ).cast("int")
    return frequent_keys.select(quote_identifier(key), num_tasks.alias("tasks"))
