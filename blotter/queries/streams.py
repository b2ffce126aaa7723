"""Queries that run the streaming jobs to completion over stored input.

Results are independent of micro-batch boundaries, arrival order and the number of restarts.
"""

from pyspark.sql import DataFrame, SparkSession

from blotter.jobs.production import train_model
from blotter.models.learners import Logistic
from blotter.plans.workspace import scratch_folder
from blotter.schema import TABLE_SCHEMAS
from blotter.sources.archive import restore_exports
from blotter.sources.tables import read_table, table_path
from blotter.streaming.bursts import BlockBursts
from blotter.streaming.counts import DailyDistrictCounts, LocationHotspots, ModelMonitor
from blotter.streaming.current import CurrentIncidents, TypeArrestRates
from blotter.streaming.logs import ArrestScoring, ExportIngest, MessageLog
from blotter.streaming.sources import (
    compute_files_per_batch,
    replay_table,
    read_export_stream,
)


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each CSV export exactly once and return counts per file and year."""
    lines = read_table(spark, data_dir, "export_lines")
    input_dir = restore_exports(lines, scratch_folder(spark, "inbox"))
    file_count = len(spark.read.text(input_dir, recursiveFileLookup=True).inputFiles())
    return ExportIngest(spark, _new_output_path(spark)).run(
        read_export_stream(spark, input_dir, compute_files_per_batch(file_count))
    )


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed into a message log with derived model columns."""
    return MessageLog(spark, _new_output_path(spark)).run(
        _replay_table(spark, data_dir)
    )


def stream_current_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version and version count of each incident in the feed."""
    return CurrentIncidents(spark, _new_output_path(spark)).run(
        _replay_table(spark, data_dir)
    )


def stream_type_arrest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and arrest rates per offence type from each incident's latest feed version."""
    return TypeArrestRates(spark, _new_output_path(spark)).run(
        _replay_table(spark, data_dir)
    )


def stream_location_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten location types by distinct incidents per seven-day sliding window."""
    return LocationHotspots(spark, _new_output_path(spark)).run(
        _replay_table(spark, data_dir)
    )


def stream_daily_district_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time, late, future-dated and undated messages per event date and district."""
    return DailyDistrictCounts(spark, _new_output_path(spark)).run(
        _replay_table(spark, data_dir)
    )


def stream_block_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions of two or more incidents per block, with gaps of at most 24 hours."""
    return BlockBursts(spark, _new_output_path(spark)).run(
        _replay_table(spark, data_dir)
    )


def stream_arrest_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each distinct message's arrest probability with a logistic model fit on history."""
    job = ArrestScoring(spark, _new_output_path(spark))
    job.store.release(train_model(read_table(spark, data_dir, "incidents"), Logistic()))
    return job.run(_replay_table(spark, data_dir))


def stream_model_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily confusion counts and accuracy per run from deduplicated scored records."""
    job = ModelMonitor(
        spark, _new_output_path(spark), read_table(spark, data_dir, "model_runs")
    )
    return job.run(_replay_table(spark, data_dir, "scored_records"))


def _new_output_path(spark: SparkSession) -> str:
    return scratch_folder(spark, "stream")


def _replay_table(
    spark: SparkSession, data_dir: str, table: str = "incident_feed"
) -> DataFrame:
    return replay_table(spark, table_path(data_dir, table), TABLE_SCHEMAS[table])
