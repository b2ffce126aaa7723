"""Jobs that apply the feed of new and corrected incidents to stored tables.

Both jobs can be interrupted at any point and rerun. Writing a version is idempotent, and an
older version never overwrites a newer one.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    lit,
    md5,
    substring,
    when,
    xxhash64,
    year,
)

from blotter.functions.measures import arrest_rate
from blotter.operators.revisions import (
    VERSION_ORDER,
    as_versions,
    newest_versions,
    upsert_changelog,
)
from blotter.plans.frames import union_all
from blotter.plans.workspace import checkpointed, scratch_folder
from blotter.sources.incidents import incident_table
from blotter.sources.upserts import RunningTotals, UpsertTable, id_range_partition
from blotter.sources.versioned import Version

HISTORY_BATCH_ID = "history"

_BATCHES_PER_PLAN = 12


def get_or_create_incident_table(incidents: DataFrame, path: str) -> UpsertTable:
    """Return the incident table at ``path``, initialising it from ``incidents`` if it is new."""
    table = incident_table(incidents.sparkSession, path)
    if not table.has(HISTORY_BATCH_ID):
        table.upsert(as_versions(incidents), HISTORY_BATCH_ID)
    return table


def merge_feed(incidents: DataFrame, feed: DataFrame, path: str) -> DataFrame:
    """Upsert the feed into the table from :func:`get_or_create_incident_table`; return its rows."""
    table = get_or_create_incident_table(incidents, path)
    batch_id = f"feed-{feed.agg(_batch_fingerprint()).first()[0]}"
    if not table.has(batch_id):
        table.upsert(feed.select(as_versions(incidents).columns), batch_id)
    return table.read()


class OutcomeSummary:
    """Incrementally maintained counts and arrest rates over each incident's current version.

    A narrow state table, partitioned by ID range, stores each incident's latest contribution.
    A batch reads only the partitions containing its incidents and adds the delta to the counts.
    """

    def __init__(self, spark: SparkSession, path: str, group_by: Sequence[str]):
        self.group_by = list(group_by)
        self.columns = ["incident_id", *group_by, "arrest", *VERSION_ORDER]
        table_path = f"{path}/contributions"
        key = "incident_id"
        self.contributions = UpsertTable(
            spark, table_path, [key], newest_versions, id_range_partition(key)
        )
        self.totals = RunningTotals(spark, f"{path}/summary", group_by)

    def apply(self, batches: Mapping[str, DataFrame]) -> None:
        """Apply batches of incident versions in order, skipping batch IDs already applied."""
        last_batch = self.contributions.last_batch()
        if batches and last_batch and not self.totals.has(last_batch.label):
            # Recover from a run that stopped after writing this batch but before updating totals.
            template_df = next(iter(batches.values())).select(self.columns)
            incoming_df = self.contributions.scan([last_batch], template_df)
            self._count(
                last_batch,
                incoming_df,
                self.contributions.matching(incoming_df, before=last_batch),
            )
        pending_batches = {
            batch_id: versions.select(self.columns)
            for batch_id, versions in batches.items()
            if not self.totals.has(batch_id)
        }
        if pending_batches:
            self._take_in(pending_batches)

    def read(self) -> DataFrame:
        """Return the counts and arrest rate of each group that has a current incident."""
        return self.totals.read().withColumn("arrest_rate", arrest_rate())

    def _take_in(self, batches: Mapping[str, DataFrame]) -> None:
        # Scan the stored table once for all batches.
        existing_df = self.contributions.matching(union_all(batches.values()))
        if len(batches) > 1:
            existing_df = checkpointed(existing_df)
        for batch_number, (batch_id, versions) in enumerate(batches.items(), start=1):
            incoming_df = self.contributions.upsert(versions, batch_id)
            self._count(self.contributions.last_batch(), incoming_df, existing_df)
            existing_df = existing_df.unionByName(incoming_df)
            if batch_number % _BATCHES_PER_PLAN == 0:
                existing_df = checkpointed(newest_versions(existing_df))

    def _count(
        self, batch: Version, incoming_df: DataFrame, existing_df: DataFrame
    ) -> None:
        """Update the totals with the deltas from upserting ``incoming_df`` into ``existing_df``."""
        if batch.after:
            changelog = upsert_changelog(existing_df, incoming_df)
        else:
            changelog = incoming_df.withColumn("sign", lit(1))
        sign = col("sign").cast("long")
        arrest = col("arrest")
        deltas = changelog.select(
            *self.group_by,
            sign.alias("records"),
            when(arrest.isNotNull(), sign).alias("labelled"),
            when(arrest, sign).alias("arrests"),
        )
        self.totals.add(deltas, batch.label)


def refresh_report(incidents: DataFrame, feed: DataFrame, path: str) -> DataFrame:
    """Incrementally refresh the summary by year and type, with one batch per arrival month."""
    spark = incidents.sparkSession
    summary = OutcomeSummary(spark, path, ["report_year", "primary_type"])
    summary.apply({HISTORY_BATCH_ID: as_versions(incidents)})

    # Partition the feed by month in one pass, so each batch reads only its own messages.
    month = (year("received_at") * 100 + F.month("received_at")).alias("month")
    messages, staging_path = feed.select(*summary.columns, month), scratch_folder(
        spark, "months"
    )
    messages.write.partitionBy("month").parquet(staging_path)
    messages = spark.read.schema(messages.schema).parquet(staging_path)
    month_fingerprints = sorted(
        messages.groupBy("month").agg(_batch_fingerprint()).collect()
    )
    summary.apply(
        {
            f"{month_key}-{fingerprint}": messages.filter(col("month") == month_key)
            for month_key, fingerprint in month_fingerprints
        }
    )
    return summary.read()


def _batch_fingerprint() -> Column:
    """Fingerprint a batch by its message IDs, so a batch that gains messages is reapplied."""
    hash_sum = F.sum(xxhash64("message_id").cast("decimal(20,0)"))
    return substring(md5(concat_ws("/", count("*"), hash_sum)), 1, 16)
