"""Incident hotspot analysis: top street blocks, repeat incidents and daily spikes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    desc,
    lit,
    try_divide,
    unix_date,
    zeroifnull,
)

from blotter.functions.dates import (
    from_epoch_seconds,
    is_valid_date,
    to_epoch_seconds,
    extract_date,
    extract_timestamp,
)
from blotter.functions.measures import place
from blotter.operators.prepare import drop_missing
from blotter.plans.frames import union_all
from blotter.plans.ordered import running_totals
from blotter.plans.skew import hot_keys

WEEK_SECONDS = 7 * 24 * 60 * 60


def top_values_per_group(
    df: DataFrame, by: Sequence[str], key: str, k: int = 10
) -> DataFrame:
    """Return the ``k`` most frequent values of ``key`` per group, with their share of the group.

    Rows with a null group or key are excluded. Group sizes are computed separately from the
    ranking, so Spark can keep only ``k`` values per group in each task before the shuffle.
    """
    counts = (
        drop_missing(df, [*by, key])
        .groupBy(*by, key)
        .agg(F.count("*").alias("records"))
    )
    group_sizes = counts.groupBy(*by).agg(F.sum("records").alias("group_records"))
    ranked = counts.withColumn("place", place(desc("records"), key, within=by))
    share = (col("records") / col("group_records")).alias("share")
    top_k = ranked.filter(col("place") <= k).join(group_sizes, list(by))
    return top_k.select(*by, "place", key, "records", share)


def concentration(df: DataFrame, key: str) -> DataFrame:
    """Rank the non-null values of ``key`` by descending count, with their cumulative row share.

    The ranking is computed in ordered slices, so it scales to high-cardinality keys.
    """
    counts = drop_missing(df, [key]).groupBy(key).agg(F.count("*").alias("records"))
    order_by = [desc("records"), key]
    sum_cols = ["records", "values"]
    return running_totals(
        counts.withColumn("values", lit(1)), [], order_by, sum_cols
    ).select(
        key,
        "records",
        col("running_values").alias("place"),
        (col("running_values") / col("total_values")).alias("place_share"),
        (col("running_records") / col("total_records")).alias("cumulative_share"),
    )


def daily_spikes(
    incidents: DataFrame, key: str = "district", days: int = 28
) -> DataFrame:
    """Compare each daily count per ``key`` with its daily mean over the preceding ``days``."""
    daily_counts = (
        drop_missing(incidents, [key])
        .filter(is_valid_date("date_text"))
        .groupBy(key, extract_date("date_text").alias("event_day"))
        .agg(F.count("*").alias("records"))
    )
    lookback = (
        Window.partitionBy(key).orderBy(unix_date("event_day")).rangeBetween(-days, -1)
    )
    baselines = daily_counts.withColumn(
        "baseline", zeroifnull(F.sum("records").over(lookback)) / days
    )
    return baselines.withColumn("spike_ratio", try_divide("records", "baseline"))


def repeat_incident_stats(
    incidents: DataFrame, hot_key_share: float | None = None
) -> DataFrame:
    """Return each incident's time since the last one on its block, and the prior week's count.

    Most blocks use a single window partition. Hot blocks, with more than ``hot_key_share`` of all
    rows (default: half a shuffle partition), are detected with a sketch and spread across tasks.
    """
    hot_blocks = [
        block
        for block, _ in hot_keys(incidents, "block_address", hot_key_share).collect()
    ]
    is_hot = col("block_address").isin(hot_blocks)
    stats = _look_back_by_window(_select_block_events(incidents.filter(~is_hot)))
    if hot_blocks:
        stats = stats.unionByName(
            _look_back_by_sweep(_select_block_events(incidents.filter(is_hot)))
        )
    return stats.select(
        "incident_id",
        "block_address",
        from_epoch_seconds(col("second")).alias("event_time"),
        (col("second") - col("previous")).alias("seconds_since_previous"),
        col("recent").alias("incidents_prior_week"),
    )


def _select_block_events(incidents: DataFrame) -> DataFrame:
    valid_incidents = drop_missing(incidents, ["block_address"]).filter(
        is_valid_date("date_text")
    )
    epoch_seconds = to_epoch_seconds(extract_timestamp("date_text")).alias("second")
    return valid_incidents.select("incident_id", "block_address", epoch_seconds)


def _look_back_by_window(events: DataFrame) -> DataFrame:
    # Two expanding frames take one pass; a sliding frame would be recomputed for every row.
    block_window = Window.partitionBy("block_address").orderBy("second")
    prior_frame = block_window.rangeBetween(Window.unboundedPreceding, -1)
    expired_frame = block_window.rangeBetween(
        Window.unboundedPreceding, -WEEK_SECONDS - 1
    )
    recent_count = F.count("*").over(prior_frame) - F.count("*").over(expired_frame)
    # Repartition by block so deduplication and the window share one shuffle.
    deduped = events.repartition("block_address").distinct()
    return deduped.withColumns(
        {"previous": F.max("second").over(prior_frame), "recent": recent_count}
    )


def _look_back_by_sweep(events: DataFrame) -> DataFrame:
    """Compute lookback stats by sweep line: count each event from t + 1 second, for one week."""
    events = events.distinct()
    second, count = col("second"), col("count")
    counts_per_second = events.groupBy("block_address", "second").count()
    deltas = union_all(
        [
            events.withColumn("count", lit(0)),
            counts_per_second.withColumns({"second": second + 1, "seen": second}),
            counts_per_second.withColumns(
                {"second": second + WEEK_SECONDS + 1, "count": -count}
            ),
        ]
    )
    order_by = ["second", asc_nulls_first("incident_id")]
    cumulative = running_totals(
        deltas, ["block_address"], order_by, sums=["count"], maxima=["seen"]
    )
    return cumulative.filter(col("incident_id").isNotNull()).select(
        *events.columns,
        col("running_seen").alias("previous"),
        col("running_count").alias("recent"),
    )
