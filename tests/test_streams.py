import os
from collections import Counter
from datetime import datetime, timedelta
from operator import attrgetter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from blotter.jobs.production import train_model
from blotter.models.learners import Logistic
from blotter.queries import streams as queries
from blotter.queries import streams_sql as sql
from blotter.queries.modelling_sql import FEATURE_VECTORS, INDEXED_MESSAGES
from blotter.queries.shared_sql import MESSAGES
from blotter.schema import FEED_SCHEMA, TABLE_SCHEMAS
from blotter.sources.tables import read_table, table_path
from blotter.streaming.bursts import BlockBursts
from blotter.streaming.counts import DailyDistrictCounts, LocationHotspots, ModelMonitor
from blotter.streaming.current import CurrentIncidents, TypeArrestRates
from blotter.streaming.logs import ArrestScoring, ExportIngest, MessageLog
from blotter.streaming.sources import (
    replay_table,
    read_export_stream,
    read_parquet_stream,
)
from tests import helpers, logistic
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    by_query_name,
    rows,
    fetch_sql_rows,
)
from tests.tables import (
    HEADER,
    make_arrow_table,
    to_csv_line,
    date_text,
    make_incident,
    make_message,
)


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.stream_csv_ingest, sql.INGESTED_COUNTS),
        (queries.stream_drop_redeliveries, sql.MESSAGE_LOG),
        (queries.stream_current_incidents, sql.LATEST_MESSAGES),
        (queries.stream_type_arrest_rates, sql.TYPE_ARREST_RATES),
        (queries.stream_location_hotspots, sql.WEEKLY_HOTSPOTS),
        (queries.stream_daily_district_counts, sql.DAILY_TIMELINESS),
        (queries.stream_block_bursts, sql.BLOCK_BURSTS),
        (queries.stream_model_monitor, sql.DAILY_MODEL_QUALITY),
    ],
    ids=by_query_name,
)
def test_query_matches_sql(spark, data_dir, query, statement):
    assert_matches_sql(query(spark, data_dir), data_dir, statement)


class StreamInputFolder:
    """Input directory for a Parquet file stream, populated by the test."""

    def __init__(self, spark, folder, name="incident_feed"):
        self.folder = folder / "inbox"
        self.folder.mkdir()
        self.stream = read_parquet_stream(
            spark, str(self.folder), TABLE_SCHEMAS[name], files_per_batch=1
        )

    def deliver(self, table):
        pq.write_table(
            table, self.folder / f"{len(list(self.folder.iterdir()))}.parquet"
        )
        return self.stream


def split_into_overlapping_batches(data_dir, name="incident_feed"):
    """Split a table into three overlapping batches to simulate redelivery."""
    table = pq.read_table(table_path(data_dir, name))
    step = table.num_rows // 4
    return table[: 2 * step], table[step : 3 * step], table[2 * step :]


UPDATING_JOBS = [
    (CurrentIncidents, sql.LATEST_MESSAGES, 2),
    (TypeArrestRates, sql.TYPE_ARREST_RATES, 2),
    (LocationHotspots, sql.WEEKLY_HOTSPOTS, 1),
    (DailyDistrictCounts, sql.DAILY_TIMELINESS, 2),
    (BlockBursts, sql.BLOCK_BURSTS, 3),
    (ModelMonitor, sql.DAILY_MODEL_QUALITY, 1),
]


@pytest.mark.parametrize(
    "kind, statement, last_write",
    UPDATING_JOBS,
    ids=[job[0].__name__ for job in UPDATING_JOBS],
)
def test_exactly_once_with_failures_before_and_after_publish(
    spark, odd_dir, tmp_path, stop_before_publishing, kind, statement, last_write
):
    table_name = "scored_records" if kind is ModelMonitor else "incident_feed"
    extra_args = (
        [read_table(spark, odd_dir, "model_runs")] if kind is ModelMonitor else []
    )
    source = StreamInputFolder(spark, tmp_path, table_name)
    batches = split_into_overlapping_batches(odd_dir, table_name)

    class FailAfterUpdateJob(kind):
        def update(self, batch, label):
            super().update(batch, label)
            if label == "batch-1":
                raise RuntimeError("stopped by the test")

    def run_job(job_class, stream):
        return job_class(spark, tmp_path / "out", *extra_args).run(stream)

    assert run_job(kind, source.deliver(batches[0])).count() > 0
    with stop_before_publishing(last_write, StreamingQueryException):
        run_job(kind, source.deliver(batches[1]))
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        run_job(FailAfterUpdateJob, source.stream)
    assert_matches_sql(run_job(kind, source.deliver(batches[2])), odd_dir, statement)


@pytest.mark.parametrize(
    "kind, statement, tables",
    [
        (CurrentIncidents, sql.LATEST_MESSAGES, ["table", "seen"]),
        (TypeArrestRates, sql.TYPE_ARREST_RATES, ["summary.contributions"]),
        (BlockBursts, sql.BLOCK_BURSTS, ["spans", "first_sightings", "returns"]),
        (DailyDistrictCounts, sql.DAILY_TIMELINESS, ["side_table"]),
    ],
    ids=["CurrentIncidents", "TypeArrestRates", "BlockBursts", "DailyDistrictCounts"],
)
def test_compaction_preserves_results(
    spark, odd_dir, tmp_path, kind, statement, tables
):
    job = kind(spark, tmp_path)
    for table in tables:
        attrgetter(table)(job).max_batches = 2
    result_df = job.run(
        replay_table(
            spark, table_path(odd_dir, "incident_feed"), FEED_SCHEMA, batches=6
        )
    )
    assert all(attrgetter(table)(job).has("compacted") for table in tables)
    assert_matches_sql(result_df, odd_dir, statement)


def test_message_log_deduplicates_across_restarts(spark, odd_dir, tmp_path):
    source = StreamInputFolder(spark, tmp_path)
    for batch in reversed(split_into_overlapping_batches(odd_dir)):
        log_df = MessageLog(spark, tmp_path / "out").run(source.deliver(batch))
    assert_matches_sql(log_df, odd_dir, sql.MESSAGE_LOG)


def test_ingest_processes_only_new_files(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for file_name, keys in {"monday.csv": [1, 1, 2], "tuesday.csv": [3]}.items():
        lines = [
            HEADER,
            "",
            *(to_csv_line(make_incident(key, arrest=True)) for key in keys),
        ]
        (input_dir / file_name).write_text("\n".join(lines))
        job = ExportIngest(spark, tmp_path / "out")
        job.run(read_export_stream(spark, str(input_dir)))
    records = job.records().collect()
    assert sorted((row.incident_id, Path(row.source_file).name) for row in records) == [
        (1, "monday.csv"),
        (1, "monday.csv"),
        (2, "monday.csv"),
        (3, "tuesday.csv"),
    ]
    assert {(row.event_hour, row.label) for row in records} == {(23, 1)}


def test_file_with_old_modification_time_is_processed(spark, tmp_path):
    source = StreamInputFolder(spark, tmp_path)
    job = MessageLog(spark, tmp_path / "out")
    job.run(source.deliver(make_arrow_table("incident_feed", [make_message(1, 1)])))
    stream = source.deliver(make_arrow_table("incident_feed", [make_message(2, 2)]))
    old_mtime = datetime(2001, 1, 1).timestamp()
    os.utime(source.folder / "1.parquet", (old_mtime, old_mtime))
    assert job.run(stream).count() == 2


def test_late_future_and_undated_messages_are_quarantined_once(
    spark, tmp_path, stop_before_publishing
):
    noon = datetime(2026, 3, 5, 12)
    week = timedelta(days=7)
    microsecond = timedelta(microseconds=1)
    arrival_times = [noon, noon + week, noon + week + microsecond, noon - microsecond]
    messages = [
        make_message(key, key, date_text=date_text(noon), received_at=arrival_time)
        for key, arrival_time in enumerate(arrival_times)
    ]
    batch = make_arrow_table(
        "incident_feed", [*messages, make_message(4, 4, date_text="soon")] * 2
    )
    source = StreamInputFolder(spark, tmp_path)
    job = DailyDistrictCounts(spark, tmp_path / "out")
    with stop_before_publishing(2, StreamingQueryException):
        job.run(source.deliver(batch))
    counts_df = job.run(source.deliver(batch))
    assert_same_rows(
        rows(counts_df), [(noon.date(), 1, 2, 1, 1, 0), (None, 1, 0, 0, 0, 1)]
    )
    reasons = sorted(rows(job.set_aside().select("message_id", "reason")))
    assert reasons == [(2, "late"), (3, "future_dated"), (4, "undated")]


def test_late_message_merges_two_bursts(spark, tmp_path):
    source = StreamInputFolder(spark, tmp_path)
    job = BlockBursts(spark, tmp_path / "out")

    def make_event_time(hours):
        return datetime(2026, 3, 7) + timedelta(hours=hours)

    def process_events(*events):
        messages = [
            make_message(0, key, date_text=date_text(make_event_time(hours)))
            for key, hours in events
        ]
        bursts_df = job.run(source.deliver(make_arrow_table("incident_feed", messages)))
        return sorted(row[1:] for row in rows(bursts_df))

    one_second = 1 / 3600
    assert process_events(
        (1, 0), (2, 1), (2, 49), (3, 50), (4, 74 + one_second), (4, 75)
    ) == [
        (make_event_time(0), make_event_time(1), 2),
        (make_event_time(49), make_event_time(50), 2),
    ]
    assert process_events((1, 25)) == [(make_event_time(0), make_event_time(50), 3)]


def expected_scores(data_dir):
    train_rows = [
        row for row in fetch_sql_rows(data_dir, FEATURE_VECTORS) if row[1] == "train"
    ]
    scorable_rows = fetch_sql_rows(
        data_dir,
        f"""SELECT message_id, incident_id, hour(event_time), type_index, district, domestic_index
            FROM {MESSAGES} JOIN ({INDEXED_MESSAGES}) USING (message_id, incident_id)
            WHERE status = 'indexed' AND event_time IS NOT NULL AND district IS NOT NULL""",
    )
    if not scorable_rows:
        return []
    coefficients, _ = logistic.fit(
        [row[2] for row in train_rows], [row[3] for row in train_rows]
    )
    probabilities = logistic.predict_probabilities(
        coefficients, [row[2:] for row in scorable_rows]
    )
    return [
        (*row[:2], float(p), int(p > 0.5))
        for row, p in zip(scorable_rows, probabilities)
    ]


def test_streaming_scores_match_reference_logistic_model(spark, data_dir):
    scores = rows(queries.stream_arrest_scoring(spark, data_dir))
    assert_same_rows(scores, expected_scores(data_dir), tolerance=1e-6)


def test_scoring_resumes_with_saved_model_and_counts_skipped_rows(
    spark, odd_dir, tmp_path
):
    model = train_model(read_table(spark, odd_dir, "incidents"), Logistic())
    ArrestScoring(spark, tmp_path / "out").store.release(model)
    source = StreamInputFolder(spark, tmp_path)
    observed_skipped = 0
    for batch in split_into_overlapping_batches(odd_dir):
        job = ArrestScoring(spark, tmp_path / "out")
        query = job.start(source.deliver(batch))
        query.awaitTermination()
        observed_skipped += sum(
            progress.observedMetrics["scoring"].skipped
            for progress in query.recentProgress
        )
    scores = rows(job.result())
    assert_same_rows(scores, expected_scores(odd_dir), tolerance=1e-6)
    skipped_counts = Counter(row.status for row in job.skipped().collect())
    assert (
        set(skipped_counts) == {"incomplete", "unseen"}
        and skipped_counts.total() == observed_skipped
    )
    assert len(scores) + skipped_counts.total() == len(
        fetch_sql_rows(odd_dir, sql.MESSAGE_LOG)
    )


@pytest.mark.parametrize("files", [1, 7])
def test_replay_produces_multiple_batches_and_preserves_session_config(
    spark, odd_dir, tmp_path, files
):
    feed_df = read_table(spark, odd_dir, "incident_feed")
    path = str(tmp_path / "feed")
    feed_df.repartition(files).write.parquet(path)
    original_config = spark.conf.getAll
    query = MessageLog(spark, tmp_path / "out").start(
        replay_table(spark, path, FEED_SCHEMA)
    )
    query.awaitTermination()
    batch_sizes = [progress.numInputRows for progress in query.recentProgress]
    assert len(batch_sizes) >= 3 and sum(batch_sizes) == feed_df.count()
    assert spark.conf.getAll == original_config


def test_replay_inherits_caller_session_config(spark, odd_dir):
    with helpers.settings(spark, {"spark.sql.files.maxPartitionBytes": "12345"}):
        stream = replay_table(spark, table_path(odd_dir, "incident_feed"), FEED_SCHEMA)
    assert stream.sparkSession.conf.get("spark.sql.files.maxPartitionBytes") == "12345"
