"""Streaming jobs that track each incident's latest version, handling out-of-order updates."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from blotter.jobs.corrections import OutcomeSummary
from blotter.operators.revisions import newest_versions
from blotter.plans.frames import union_all
from blotter.schema import INCIDENT_SCHEMA
from blotter.sources.upserts import UpsertTable, id_range_partition
from blotter.streaming.base import UpdatingJob


class CurrentIncidents(UpdatingJob):
    """Maintains a table of each incident's latest version and version count.

    Duplicates cannot change which version is latest, so full rows are only aggregated, map-side
    first. They affect only the count, and are detected with a narrow table of seen message IDs.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        merge_versions = partial(newest_versions, summed=["version_count"])
        self.table = UpsertTable(
            spark, f"{self.output}/incidents", ["incident_id"], merge_versions
        )
        self.seen = UpsertTable(
            spark,
            f"{self.output}/messages",
            ["message_id"],
            partition=id_range_partition("message_id"),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(*INCIDENT_SCHEMA.names, "message_id", "updated_at")

    def has_stored(self, label: str) -> bool:
        return self.table.has(label)

    def update(self, batch_df: DataFrame, label: str) -> None:
        inserted_df = self.seen.insert_new(
            batch_df.select("message_id", "incident_id").distinct(), label
        )
        increments_df = inserted_df.select("incident_id", lit(1).alias("version_count"))
        self.table.upsert(union_all([batch_df, increments_df]), label)

    def result(self) -> DataFrame:
        """Return the latest version of each incident."""
        return self.table.read()


class TypeArrestRates(UpdatingJob):
    """Maintains counts per offence type, retracting the counts of superseded versions."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.summary = OutcomeSummary(spark, self.output, ["primary_type"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(self.summary.columns)

    def has_stored(self, label: str) -> bool:
        return self.summary.totals.has(label)

    def update(self, batch_df: DataFrame, label: str) -> None:
        self.summary.apply({label: batch_df})

    def result(self) -> DataFrame:
        """Return counts and the arrest rate for each offence type with a current incident."""
        return self.summary.read()
