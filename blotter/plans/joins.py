"""Skew-aware joins between a large DataFrame and a lookup table with one row per join key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import StringType

from blotter.functions.measures import total
from blotter.plans.skew import hot_keys
from blotter.plans.workspace import checkpointed

MAX_BROADCAST_BYTES = 64 * 1024 * 1024

_BYTES_PER_ROW = 32
_BYTES_PER_FIELD = 8


def size_in_bytes(df: DataFrame) -> int:
    """Estimate the in-memory hash table size of a DataFrame with scalar columns."""
    size = count("*") * (_BYTES_PER_ROW + _BYTES_PER_FIELD * len(df.columns))
    for field in df.schema:
        if isinstance(field.dataType, StringType):
            size += total(octet_length(field.name))
    return df.agg(size).first()[0]


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add the columns of ``lookup`` to ``df`` using an ``'inner'`` or ``'left'`` join.

    The lookup table is scanned first to estimate its size, so checkpoint it if it is expensive.
    A small one is broadcast to avoid shuffling ``df``. A large one uses a sort-merge join, with
    each hot key salted in proportion to its row count. Only hot keys' lookup rows are replicated.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"how must be 'inner' or 'left', not {how!r}")
    if size_in_bytes(lookup) <= max_broadcast_bytes:
        return df.join(broadcast(lookup), list(on), how)

    key_hash = xxhash64(
        *(col(name).try_cast(lookup.schema[name].dataType) for name in on)
    )
    df, lookup = (side.withColumn("_key", key_hash) for side in (df, lookup))
    salt_counts = broadcast(
        checkpointed(hot_keys(df, "_key").withColumnRenamed("tasks", "_salts"))
    )
    df, lookup = (
        side.join(salt_counts, "_key", "left").fillna(1, ["_salts"])
        for side in (df, lookup)
    )
    df = df.withColumn("_salt", spark_partition_id() % col("_salts"))
    lookup = lookup.withColumn("_salt", explode(sequence(lit(0), col("_salts") - 1)))
    df, lookup = (side.drop("_key", "_salts") for side in (df, lookup))
    return df.join(lookup.hint("merge"), [*on, "_salt"], how).drop("_salt")
