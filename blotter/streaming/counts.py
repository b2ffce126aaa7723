"""Streaming counts. Each batch's new rows are added to published totals, including late data."""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    desc,
    explode,
    expr,
    sequence,
    when,
)

from blotter.functions.dates import event_date, event_time, is_valid_date
from blotter.functions.measures import place
from blotter.operators.evaluate import CONFUSION_CELLS, confusion_measures, with_metrics
from blotter.operators.prepare import drop_missing
from blotter.plans.workspace import cached
from blotter.sources.upserts import BatchTable, RunningTotals
from blotter.streaming.base import (
    UpdatingJob,
    drop_recent_duplicates,
    deduplicate_stream,
)


class CountingJob(UpdatingJob):
    """Adds each batch's :meth:`measures` to running totals grouped by ``key``."""

    key: tuple[str, ...]

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.totals = RunningTotals(spark, f"{self.output}/totals", self.key)

    @abstractmethod
    def measures(self) -> list[Column]:
        """Return aggregate expressions that are additive across batches."""

    def has_stored(self, label: str) -> bool:
        return self.totals.has(label)

    def update(self, batch_df: DataFrame, label: str) -> None:
        self.totals.add(batch_df.groupBy(*self.key).agg(*self.measures()), label)


class LocationHotspots(CountingJob):
    """Counts distinct incidents per location type in a seven-day window that slides daily."""

    key = ("window_start", "hotspot")
    window_days = 7

    def prepare(self, stream: DataFrame) -> DataFrame:
        events_df = (
            drop_missing(stream, ["location_description"])
            .filter(is_valid_date("date_text"))
            .select(
                event_date("date_text").alias("event_day"),
                col("location_description").alias("hotspot"),
                "incident_id",
            )
        )
        window_starts = sequence(
            date_sub("event_day", self.window_days - 1), "event_day"
        )
        windowed_df = drop_recent_duplicates(events_df, events_df.columns).select(
            explode(window_starts).alias("window_start"), "hotspot", "incident_id"
        )
        return windowed_df.dropDuplicates()

    def measures(self) -> list[Column]:
        return [count("*").alias("incident_count")]

    def result(self, k: int = 10) -> DataFrame:
        """Return the top ``k`` location types by incident count in each window."""
        rank = place(desc("incident_count"), "hotspot", within=["window_start"]).alias(
            "place"
        )
        ranked_df = self.totals.read().select(
            "window_start", rank, "hotspot", "incident_count"
        )
        return ranked_df.filter(col("place") <= k)


class DailyDistrictCounts(CountingJob):
    """Counts messages by event day, district and timeliness, and writes anomalies to a side table.

    Timeliness compares event time with receipt time. A watermark would depend on arrival order.
    """

    key = ("event_day", "district")
    max_delay = "INTERVAL 7 DAYS"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.side_table = BatchTable(spark, f"{self.output}/set_aside")

    def prepare(self, stream: DataFrame) -> DataFrame:
        occurred_at = col("event_time")
        received_at = col("received_at")
        timeliness = (
            when(occurred_at.isNull(), "undated")
            .when(received_at < occurred_at, "future_dated")
            .when(received_at - occurred_at > expr(self.max_delay), "late")
            .otherwise("on_time")
        )
        columns = ["message_id", "incident_id", "date_text", "district", "received_at"]
        return (
            deduplicate_stream(stream.select(columns), ["message_id"])
            .withColumn("event_time", event_time("date_text"))
            .withColumns(
                {"event_day": occurred_at.cast("date"), "timeliness": timeliness}
            )
        )

    def measures(self) -> list[Column]:
        statuses = ("on_time", "late", "future_dated", "undated")
        return [
            count_if(col("timeliness") == status).alias(status) for status in statuses
        ]

    def update(self, batch_df: DataFrame, label: str) -> None:
        with cached(batch_df):
            anomalies_df = batch_df.filter(col("timeliness") != "on_time")
            self.side_table.store(
                anomalies_df.withColumnRenamed("timeliness", "reason"), label
            )
            super().update(batch_df, label)

    def set_aside(self) -> DataFrame:
        """Return the late, future-dated and undated messages with their ``reason``."""
        return self.side_table.scan()

    def result(self) -> DataFrame:
        """Return the four timeliness counts per event day and district."""
        return self.totals.read()


class ModelMonitor(CountingJob):
    """Maintains a daily confusion matrix for each deployed run."""

    key = ("run_id", "scored_day")

    def __init__(self, spark: SparkSession, output: str, runs: DataFrame):
        super().__init__(spark, output)
        self.names = runs.select("run_id", "model_name")

    def prepare(self, stream: DataFrame) -> DataFrame:
        predictions_df = stream.select(
            "record_id",
            "run_id",
            col("scored_at").cast("date").alias("scored_day"),
            col("arrest_label").alias("label"),
            "prediction",
        )
        return deduplicate_stream(predictions_df, ["record_id", "run_id"])

    def measures(self) -> list[Column]:
        return confusion_measures()

    def result(self) -> DataFrame:
        """Return confusion matrix counts and accuracy per run and day, with the model name."""
        metrics_df = with_metrics(self.totals.read()).join(self.names, "run_id", "left")
        return metrics_df.select(
            *self.key, "model_name", *CONFUSION_CELLS, "n_skipped", "accuracy"
        )
