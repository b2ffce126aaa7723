"""Append-only streaming jobs: export ingestion, the message log and arrest scoring."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.types import StructType

from blotter.jobs.loading import PUBLISHED_SCHEMA
from blotter.jobs.production import ModelStore, prepare_scoring_input
from blotter.operators.features import SOURCE_COLUMNS
from blotter.operators.prepare import has_values, with_model_columns
from blotter.sources.archive import restored_file_id
from blotter.streaming.base import AppendingJob, deduplicate_stream

log = logging.getLogger(__name__)


class ExportIngest(AppendingJob):
    """Appends the typed records of each incoming CSV export, with derived model columns."""

    schema = (
        StructType([*PUBLISHED_SCHEMA])
        .add("source_file", "string")
        .add("file_id", "long")
    )

    def prepare(self, stream: DataFrame) -> DataFrame:
        records_df = stream.withColumn("file_id", restored_file_id(col("source_file")))
        return with_model_columns(records_df).select(self.schema.names)

    def records(self) -> DataFrame:
        """Return all records ingested so far."""
        return self.spark.read.schema(self.schema).parquet(self.table_path)

    def result(self) -> DataFrame:
        """Count records, complete records and arrests per file and year."""
        per_file_and_year = self.records().groupBy("file_id", "report_year")
        return per_file_and_year.agg(
            count("*").alias("records"),
            count_if(has_values([*SOURCE_COLUMNS, "label"])).alias("complete_records"),
            count_if("arrest").alias("arrests"),
        )


class MessageLog(AppendingJob):
    """Deduplicates the at-least-once feed into a log with one row per message."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        passthrough_cols = [
            "message_id",
            "incident_id",
            "primary_type",
            "district",
            "received_at",
        ]
        entries_df = with_model_columns(stream).select(
            *passthrough_cols, "event_hour", "label", "domestic_text"
        )
        return deduplicate_stream(entries_df, ["message_id"])

    def result(self) -> DataFrame:
        """Return the deduplicated message log."""
        return self.spark.read.parquet(self.table_path)


class ArrestScoring(AppendingJob):
    """Scores each incoming message once.

    Release a model to ``store`` before the first run. The store is in the output directory, so
    every restart uses the same model. Messages that cannot be scored are written with the reason
    and counted as ``skipped`` in each batch's progress report.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.store = ModelStore(spark, f"{self.output}/model")

    def prepare(self, stream: DataFrame) -> DataFrame:
        messages_df = deduplicate_stream(prepare_scoring_input(stream), ["message_id"])
        scores_df = self.store.load().score(messages_df).drop(*SOURCE_COLUMNS)
        return scores_df.observe(
            "scoring", count_if(col("status") != "scored").alias("skipped")
        )

    def process(self, stream: DataFrame, interval: str | None = None) -> None:
        super().process(stream, interval)
        if self.has_result():
            log.info("skipped %d messages so far", self.skipped().count())

    def skipped(self) -> DataFrame:
        """Return the unscored messages with their ``status``."""
        skipped_df = self.spark.read.parquet(self.table_path).filter(
            col("status") != "scored"
        )
        return skipped_df.select("message_id", "incident_id", "status")

    def result(self) -> DataFrame:
        """Return the scored messages."""
        messages_df = self.spark.read.parquet(self.table_path)
        return messages_df.filter(col("status") == "scored").drop("status")
