"""Operators for versioned incidents, where a history row is followed by change feed messages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    floor,
    inline,
    lag,
    lit,
    max_by,
    product,
    row_number,
    struct,
    when,
    zeroifnull,
)

from blotter.functions.dates import to_epoch_seconds
from blotter.functions.measures import totals
from blotter.operators.prepare import drop_missing
from blotter.plans.frames import explode_range, union_all
from blotter.plans.ordered import (
    SLICE_COL,
    across_slices,
    with_ordered_slices,
    repartition_by_slice,
    cumulative_frame,
    with_carry,
    within_slice,
)
from blotter.plans.workspace import checkpointed

# Sort key for versions. History rows are null in both columns and sort first.
VERSION_ORDER = ("updated_at", "message_id")

_DAY_SECONDS = 24 * 60 * 60


def as_versions(incidents: DataFrame) -> DataFrame:
    """Add null version columns to history rows so they sort before any feed message."""
    return incidents.withColumns(
        {
            "message_id": lit(None).cast("long"),
            "updated_at": lit(None).cast("timestamp_ntz"),
        }
    )


def newest_versions(versions: DataFrame, summed: Sequence[str] = ()) -> DataFrame:
    """Return the latest record per incident, with ``summed`` columns totalled across versions.

    Map-side partial aggregation keeps a frequently revised incident from becoming a hot key.
    """
    value_cols = [
        name for name in versions.columns if name not in ("incident_id", *summed)
    ]
    latest = max_by(struct(*value_cols), struct(*VERSION_ORDER)).alias("newest")
    aggregated = versions.groupBy("incident_id").agg(latest, *totals(summed))
    return aggregated.select("incident_id", "newest.*", *summed).select(
        versions.columns
    )


def upsert_changelog(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return upserted versions with ``sign`` 1 and the versions they replace with ``sign`` -1."""
    value_cols = [
        name for name in incoming.columns if name not in ("incident_id", *VERSION_ORDER)
    ]
    version = struct(*VERSION_ORDER, *value_cols)
    old = col("old")
    new = col("new")
    latest = (
        union_all([stored.withColumn("is_stored", lit(True)), incoming])
        .groupBy("incident_id")
        .agg(
            F.max(when(col("is_stored"), version)).alias("old"),
            F.max(version).alias("new"),
        )
    )
    signed = array(new.withField("sign", lit(1)), old.withField("sign", lit(-1)))
    changed = latest.filter(~old.eqNullSafe(new))
    return changed.select("incident_id", inline(signed)).filter(col("sign").isNotNull())


def outcome_changes(incidents: DataFrame, feed: DataFrame) -> DataFrame:
    """Return messages that change the last known ``arrest`` value, numbered per incident."""
    columns = ["message_id", "incident_id", "updated_at", "primary_type", "arrest"]
    messages = drop_missing(feed, ["arrest"]).select(columns).distinct()
    originals = (
        drop_missing(incidents, ["arrest"])
        .groupBy("incident_id")
        .agg(F.max("arrest").alias("arrest"))
        .join(feed.select("incident_id").distinct(), "incident_id", "left_semi")
    )
    by = ["incident_id"]
    sliced = checkpointed(
        with_ordered_slices(union_all([messages, originals]), by, VERSION_ORDER)
    )
    window = within_slice(by, VERSION_ORDER)
    versions = repartition_by_slice(sliced).withColumn(
        "previous", lag("arrest").over(window)
    )

    changes = with_carry(versions, _slice_start_states(versions), by).filter(
        col("arrest") != coalesce("previous", "arrest_before")
    )
    change_no = (zeroifnull("flips_before") + row_number().over(window)).cast("int")
    return changes.select(*columns[:2], change_no.alias("change_no"), *columns[2:])


def arrest_delays(incidents: DataFrame, feed: DataFrame) -> DataFrame:
    """Estimate the cumulative arrest share of new incidents by whole days since first version.

    An incident is ``pending`` until its first arrest or the end of the feed. The Kaplan-Meier
    estimator right-censors those still pending, so recent incidents are not counted as unsolved.
    """
    update_time = to_epoch_seconds(col("updated_at"))
    end_of_feed = lit(feed.agg(F.max(update_time)).first()[0])
    event_times = feed.groupBy("incident_id").agg(
        F.min(update_time).alias("reported"),
        F.min(when(col("arrest"), update_time)).alias("arrested"),
    )
    new_incidents = event_times.join(
        incidents.select("incident_id").distinct(), "incident_id", "left_anti"
    )
    delay = floor((coalesce("arrested", end_of_feed) - col("reported")) / _DAY_SECONDS)
    delay_counts = new_incidents.groupBy(delay.alias("delay_days")).agg(
        count("*").alias("ended"), count("arrested").alias("arrests")
    )
    at_risk = F.sum("ended").over(Window.orderBy(desc("delay_days"))).alias("pending")
    delay_days = col("delay_days")
    day_window = Window.orderBy("delay_days")
    survival = product(1 - col("arrests") / col("pending"))
    curve = delay_counts.select(delay_days, at_risk, "arrests").withColumns(
        {
            "quiet_since": lag(delay_days, default=-1).over(day_window) + 1,
            "share_before": zeroifnull(
                1 - survival.over(cumulative_frame(day_window, -1))
            ),
            "share": 1 - survival.over(day_window),
        }
    )
    is_gap = col("day") < delay_days
    return explode_range(curve, col("quiet_since"), delay_days, "day").select(
        col("day").alias("delay_days"),
        "pending",
        when(is_gap, 0).otherwise(col("arrests")).alias("arrests"),
        when(is_gap, col("share_before"))
        .otherwise(col("share"))
        .alias("arrested_share"),
    )


def _slice_start_states(versions: DataFrame) -> DataFrame:
    """Return each incident's outcome and cumulative change count before each slice starts."""
    arrest = col("arrest")
    previous = col("previous")
    window = across_slices(["incident_id"])
    summaries = versions.groupBy("incident_id", SLICE_COL).agg(
        F.max(when(previous.isNull(), arrest)).alias("opening"),
        count_if(arrest != previous).alias("inner_flips"),
    )
    end_state = col("opening") != (col("inner_flips") % 2 == 1)
    boundary_change = zeroifnull((col("opening") != col("arrest_before")).cast("int"))
    prior_changes = F.sum(col("inner_flips") + boundary_change).over(
        cumulative_frame(window, -1)
    )
    return summaries.withColumn("arrest_before", lag(end_state).over(window)).select(
        "incident_id", SLICE_COL, "arrest_before", prior_changes.alias("flips_before")
    )
