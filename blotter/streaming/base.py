"""Base classes and helpers for streaming jobs: checkpoints, exactly-once output, deduplication."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from blotter.sources.files import list_names


class StreamJob(ABC):
    """Writes a stream to an output directory and resumes from its checkpoint on restart."""

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = str(output).rstrip("/")

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval``, or with ``availableNow`` if omitted."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.writer(self.prepare(stream))
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{self.output}/progress"
        )

    def process(self, stream: DataFrame, interval: str | None = None) -> None:
        """Start the query and block until it terminates."""
        query = self.start(stream, interval)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def run(self, stream: DataFrame) -> DataFrame:
        """Process all available input and return the :meth:`result`."""
        self.process(stream)
        return self.result()

    def has_result(self) -> bool:
        """Return whether at least one micro-batch has been committed."""
        return bool(list_names(self.spark, f"{self.output}/progress/commits"))

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the input stream before it is written to the sink."""

    @abstractmethod
    def writer(self, prepared_df: DataFrame) -> DataStreamWriter:
        """Return the stream writer configured for this job's sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the result as of the last completed batch. Can be called from any process."""


class AppendingJob(StreamJob):
    """Appends to a Parquet table. Spark's file sink commits each batch's files exactly once."""

    @property
    def table_path(self) -> str:
        return f"{self.output}/table"

    def writer(self, prepared_df: DataFrame) -> DataStreamWriter:
        return prepared_df.writeStream.format("parquet").option("path", self.table_path)


class UpdatingJob(StreamJob):
    """Updates stored tables incrementally with ``foreachBatch``."""

    def writer(self, prepared_df: DataFrame) -> DataStreamWriter:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            label = f"batch-{batch_id}"
            if self.has_stored(label):
                # Spark replays a batch that is missing from its commit log. The rows must still be
                # consumed, or the query's state store would miss them.
                batch_df.write.format("noop").mode("append").save()
            else:
                self.update(batch_df, label)

        return prepared_df.writeStream.foreachBatch(process_batch)

    @abstractmethod
    def has_stored(self, label: str) -> bool:
        """Return whether :meth:`update` has completed for the batch with this label."""

    @abstractmethod
    def update(self, batch_df: DataFrame, label: str) -> None:
        """Write one batch idempotently under its label, skipping steps that already completed."""


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep only the first row for each key, no matter how late a duplicate arrives."""
    return drop_recent_duplicates(stream, keys).dropDuplicates(list(keys))


def drop_recent_duplicates(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by key within each Arrow batch, without state or a shuffle.

    Streaming ``dropDuplicates`` shuffles every duplicate to the task that holds the key's state.
    Deduplicating map-side first prevents a heavily duplicated message from skewing that task.
    """
    keys = list(keys)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(
                {**{key: batch[key] for key in keys}, "_at": np.arange(len(batch))}
            )
            first_indices = indexed.group_by(keys, use_threads=False).aggregate(
                [("_at", "min")]
            )
            yield batch.take(first_indices["_at_min"].combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema)
