"""Parquet tables with incremental, exactly-once batch writes."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_set,
    exists,
    lit,
    pmod,
    shiftright,
)

from blotter.functions.measures import totals
from blotter.plans.frames import union_all
from blotter.plans.joins import MAX_BROADCAST_BYTES, size_in_bytes
from blotter.sources.files import stored_bytes
from blotter.sources.versioned import Version, VersionedFolder

_COMPACTED = "compacted"
_PARTITION = "part"
_ID_RANGE_BITS = 22
_MAX_PARTITIONS = 4096


def id_range_partition(id_col: str) -> Column:
    """Return a partition expression that maps id ranges to a bounded number of partitions."""
    return pmod(shiftright(id_col, _ID_RANGE_BITS), lit(_MAX_PARTITIONS)).cast("int")


class BatchTable:
    """A large table stored as a base version plus incremental batches.

    Storing a batch writes only that batch. Once ``max_batches`` accumulate, they are compacted
    using ``combine``, which must give the same result when applied incrementally. If given,
    ``partition`` is an integer expression that partitions each batch into one folder per value.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        combine: Callable[[DataFrame], DataFrame] = lambda df: df,
        partition: Column | None = None,
        max_batches: int = 16,
    ):
        self.folder = VersionedFolder(spark, path)
        self.combine = combine
        self.partition = partition
        self.max_batches = max_batches

    def has(self, label: str) -> bool:
        """Return whether a batch with this label has been committed."""
        return self.folder.has(label)

    def store(self, df: DataFrame, label: str) -> DataFrame:
        """Write a batch unchanged, unless its label is already committed, and read it back."""
        if not self.has(label):
            if len(self.folder.live()) > self.max_batches:
                self._fold(self._worth_folding(), like=df)
            with self.folder.amend(label) as path:
                self._write(df, path)
        return self.scan([self.folder.find(label)], like=df)

    def last_batch(self) -> Version | None:
        """Return the latest batch, or ``None`` if there is none or it has been compacted."""
        return next(
            (last for last in self.folder.live()[-1:] if last.label != _COMPACTED), None
        )

    def compact(self) -> None:
        """Compact all live versions into a single plain Parquet table."""
        if len(live_versions := self.folder.live()) > 1:
            self._fold(live_versions)

    def scan(
        self,
        versions: Sequence[Version] | None = None,
        like: DataFrame | None = None,
        partitions: Sequence[int] | None = None,
    ) -> DataFrame:
        """Read unmerged rows from the given versions and partitions (default: all live data)."""
        reader = self.folder.spark.read
        reader = reader if like is None else reader.schema(like.schema)
        paths = [version.path for version in versions or self.folder.published()]
        if self.partition is None:
            return reader.parquet(*paths)

        def prune_partitions(df: DataFrame) -> DataFrame:
            is_prunable = partitions is not None and _PARTITION in df.columns
            return df.filter(col(_PARTITION).isin(partitions)) if is_prunable else df

        return union_all(
            prune_partitions(reader.parquet(path)).drop(_PARTITION) for path in paths
        )

    def _worth_folding(self) -> list[Version]:
        """Select versions to compact, skipping leading ones larger than all later ones combined.

        A large base is therefore rewritten only once later batches add up to its size.
        """
        live_versions = self.folder.live()
        sizes = [
            stored_bytes(self.folder.spark, version.path) for version in live_versions
        ]
        eligible_indices = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        return live_versions[next(eligible_indices, -2) :]

    def _fold(self, versions: Sequence[Version], like: DataFrame | None = None) -> None:
        with self.folder.publish(_COMPACTED, after=versions[0].after) as path:
            self._write(self.combine(self.scan(versions, like)), path)

    def _write(self, df: DataFrame, path: str) -> None:
        if self.partition is None:
            df.write.parquet(path)
        else:
            rebalanced_df = df.withColumn(_PARTITION, self.partition).hint(
                "rebalance", _PARTITION
            )
            rebalanced_df.write.partitionBy(_PARTITION).parquet(path)


class UpsertTable(BatchTable):
    """A merge-on-read table where ``combine`` reduces each key's stored rows to its current rows.

    ``combine`` also runs at read time for keys changed by later batches. If given, ``partition``
    must be derived from the key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        combine: Callable[[DataFrame], DataFrame] = lambda df: df,
        partition: Column | None = None,
        max_batches: int = 16,
    ):
        super().__init__(spark, path, combine, partition, max_batches)
        self.key = list(key)

    def upsert(self, df: DataFrame, label: str) -> DataFrame:
        """Apply ``combine`` to a batch and :meth:`store` the result. Keys must not be null."""
        return self.store(self.combine(df), label)

    def insert_new(self, df: DataFrame, label: str) -> DataFrame:
        """:meth:`store` only the rows whose key is not already in the table."""
        return self.store(df.join(self.matching(df), self.key, "left_anti"), label)

    def read(self, max_broadcast_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
        """Read the current snapshot of the table.

        If the changed keys are small enough to broadcast, unchanged base rows are not shuffled.
        """
        base_version, *later_versions = self.folder.published()
        base = self.scan([base_version])
        if not later_versions:
            return base
        changes = self.scan(later_versions, like=base)
        if size_in_bytes(changes.select(self.key)) > max_broadcast_bytes:
            return self.combine(base.unionByName(changes)).select(base.columns)
        changed_keys = broadcast(changes.select(self.key))
        rows_to_merge = base.join(changed_keys, self.key, "left_semi").unionByName(
            changes
        )
        merged = base.join(changed_keys, self.key, "left_anti").unionByName(
            self.combine(rows_to_merge)
        )
        return merged.select(base.columns)

    def matching(self, df: DataFrame, before: Version | None = None) -> DataFrame:
        """Return the unmerged stored rows for the keys in ``df``.

        If ``before`` is given, the table is read as of just before that batch. Only the
        partitions containing those keys are scanned.
        """
        versions = self.folder.live(before)
        partitions = None
        if not versions:
            return df.limit(0)
        if self.partition is not None:
            partitions = df.agg(collect_set(self.partition)).first()[0]
        keys = df.select(self.key).distinct()
        return self.scan(versions, df, partitions).join(keys, self.key, "left_semi")


class RunningTotals(BatchTable):
    """An aggregate table of additive counts, stored per batch and summed on read."""

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str]):
        super().__init__(spark, path, self._summed)
        self.key = list(key)

    def add(self, counts: DataFrame, label: str) -> None:
        """Add a batch's counts, unless its label is already committed."""
        self.store(self._summed(counts), label)

    def read(self) -> DataFrame:
        """Return the totals across all batches, dropping groups whose counts are all zero."""
        return self._summed(self.scan())

    def _summed(self, counts: DataFrame) -> DataFrame:
        measures = [name for name in counts.columns if name not in self.key]
        totals_df = counts.groupBy(self.key).agg(*totals(measures))
        return totals_df.filter(exists(array(*measures), lambda n: n != 0))
