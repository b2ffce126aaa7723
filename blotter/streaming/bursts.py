"""Burst detection: sessionize incidents per street block with a maximum gap of 24 hours.

A session window would hold all of a block's incidents in one task, and the busiest block's session
never closes. Instead, each burst is stored only as a time span. Incidents on the same calendar day
always share a burst, so a batch adds at most one span per block and day, regardless of its size.

Each span also counts the incidents first seen on the block within it, and these counts are summed
when spans merge. Only the few incidents that *recur* on another day need to be rechecked.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    expr,
    sequence,
    zeroifnull,
)

from blotter.functions.dates import is_valid_date, extract_timestamp
from blotter.functions.measures import totals
from blotter.operators.prepare import drop_missing
from blotter.plans.joins import lookup_join
from blotter.plans.ordered import cumulative_frame
from blotter.plans.workspace import checkpointed
from blotter.sources.upserts import BatchTable, UpsertTable, id_range_partition
from blotter.streaming.base import UpdatingJob

_MAX_GAP = "INTERVAL 24 HOURS"
_BLOCK_INCIDENT_KEY = ["block_address", "incident_id"]


class BlockBursts(UpdatingJob):
    """Creates, extends and merges bursts as messages arrive, with no limit on lateness."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.first_sightings = UpsertTable(
            spark,
            f"{self.output}/first_sightings",
            _BLOCK_INCIDENT_KEY,
            partition=id_range_partition("incident_id"),
        )
        self.returns = BatchTable(
            spark, f"{self.output}/returns", lambda df: df.distinct()
        )
        self.spans = UpsertTable(
            spark, f"{self.output}/spans", ["block_address"], join_spans
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            drop_missing(stream, ["block_address"])
            .filter(is_valid_date("date_text"))
            .select(
                "block_address",
                "incident_id",
                extract_timestamp("date_text").alias("event_time"),
            )
            .withColumn("event_day", col("event_time").cast("date"))
        )

    def has_stored(self, label: str) -> bool:
        return self.spans.has(label)

    def update(self, batch_df: DataFrame, label: str) -> None:
        """Record first occurrences and recurrences, then upsert the batch's spans."""
        day = col("event_day")
        first_day = col("first_day")
        table = self.first_sightings
        lookup_df = batch_df.select(*_BLOCK_INCIDENT_KEY, day.alias("first_day"))
        existing_df = table.matching(lookup_df, before=table.folder.find(label))
        min_day = F.min(day).over(Window.partitionBy(*_BLOCK_INCIDENT_KEY))
        daily_df = checkpointed(
            batch_df.groupBy(*_BLOCK_INCIDENT_KEY, day)
            .agg(
                F.min("event_time").alias("first_time"),
                F.max("event_time").alias("last_time"),
            )
            .join(existing_df, _BLOCK_INCIDENT_KEY, "left")
            .withColumn(
                "first_sightings", (first_day.isNull() & (day == min_day)).cast("int")
            )
            .withColumn("first_day", coalesce(first_day, min_day))
        )
        table.store(
            daily_df.filter("first_sightings = 1").select(lookup_df.columns), label
        )
        self.returns.store(
            daily_df.filter(day != first_day).select(*lookup_df.columns, day), label
        )
        self.spans.upsert(_merge_spans(daily_df, "event_day"), label)

    def result(self) -> DataFrame:
        """Return bursts with at least two distinct incidents, including open bursts."""
        bursts_df = checkpointed(self.spans.read())
        keys = ["block_address", "first_time"]
        date_bounds = col("first_time").cast("date"), col("last_time").cast("date")
        burst_days_df = bursts_df.withColumn(
            "event_day", explode(sequence(*date_bounds))
        )
        recurrences_df = (
            lookup_join(
                self.returns.scan(), burst_days_df, ["block_address", "event_day"]
            )
            .filter(~col("first_day").between(*date_bounds))
            .groupBy(keys)
            .agg(count_distinct("incident_id").alias("returns"))
        )
        incident_count = (col("first_sightings") + zeroifnull("returns")).alias(
            "incident_count"
        )
        counts_df = bursts_df.join(recurrences_df, keys, "left").select(
            *keys, "last_time", incident_count
        )
        return counts_df.filter(col("incident_count") > 1)


def join_spans(spans: DataFrame) -> DataFrame:
    """Merge each block's time spans that overlap or are at most 24 hours apart."""
    window = Window.partitionBy("block_address").orderBy("first_time")
    gap = col("first_time") - F.max("last_time").over(cumulative_frame(window, -1))
    sessionized_df = spans.withColumn("after_pause", gap > expr(_MAX_GAP)).withColumn(
        "burst", count_if("after_pause").over(window)
    )
    return _merge_spans(sessionized_df, "burst")


def _merge_spans(spans: DataFrame, group_col: str) -> DataFrame:
    """Aggregate to one span per block and ``group_col`` value."""
    merged_df = spans.groupBy("block_address", group_col).agg(
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        *totals(["first_sightings"]),
    )
    return merged_df.drop(group_col)
