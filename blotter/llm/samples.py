"""Bounded-size sampling for model training."""

from pyspark.sql import Column, DataFrame

# Oversample enough that the prefilter almost never leaves too few rows.
_OVERSAMPLE_FACTOR = 2
_OVERSAMPLE_ROWS = 100


def bounded_sample(df: DataFrame, row_hash: Column, max_rows: int) -> DataFrame:
    """Return the ``max_rows`` rows with the smallest 64-bit ``row_hash``, ordered by hash.

    Rows are first filtered by a hash threshold. Otherwise every task would emit its own top
    ``max_rows`` rows, and the final task's work would grow with the table size.
    """
    target_rows = _OVERSAMPLE_FACTOR * max_rows + _OVERSAMPLE_ROWS
    row_count = df.count()
    hash_threshold = (2**64 - 1) * target_rows // max(row_count, target_rows) - 2**63
    return df.filter(row_hash <= hash_threshold).orderBy(row_hash).limit(max_rows)
