"""Document keys for joining results computed on narrow rows back to the full documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, xxhash64


def document_key() -> Column:
    """Return the ``document`` join key, a struct of the id and a hash of the text.

    The key is never null and distinguishes different texts with a duplicate or missing id.
    """
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return struct(doc_id, xxhash64("text").alias("text_hash")).alias("document")


def with_document_key(docs: DataFrame) -> DataFrame:
    """Add the ``document`` key, nesting the input columns in ``row`` to avoid name collisions."""
    return docs.select(document_key(), struct("*").alias("row"))
