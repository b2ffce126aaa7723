"""Filter raw incidents and derive the model input columns."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from blotter.functions.dates import event_hour, is_valid_date, extract_hour
from blotter.functions.names import quote_identifier

# Columns that must be non-null for training or testing. The date must also be valid.
REQUIRED_COLUMNS = ("date_text", "primary_type", "district", "domestic", "arrest")


def with_model_columns(incidents: DataFrame) -> DataFrame:
    """Add ``event_hour``, the 0/1 ``label`` and ``domestic_text``, each null if unknown.

    Existing columns are not overwritten.
    """
    derived = _model_columns(event_hour("date_text"))
    existing = set(incidents.columns)
    return incidents.withColumns(
        {name: derived[name] for name in derived if name not in existing}
    )


def has_values(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when all the given columns are non-null."""
    return reduce(and_, (col(quote_identifier(name)).isNotNull() for name in columns))


def drop_missing(df: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any required column. Empty strings do not count as missing."""
    return df.filter(has_values(required_cols))


def is_complete() -> Column:
    """Check that an incident has all required values and a valid date. Never evaluates to null."""
    return has_values(REQUIRED_COLUMNS) & is_valid_date("date_text")


def complete_incidents(incidents: DataFrame) -> DataFrame:
    """Filter to complete incidents and add the model columns, validating each date only once."""
    complete = drop_missing(incidents, REQUIRED_COLUMNS).filter(
        is_valid_date("date_text")
    )
    return complete.withColumns(_model_columns(extract_hour("date_text")))


def _model_columns(hour: Column) -> dict[str, Column]:
    return {
        "event_hour": hour,
        "label": col("arrest").cast("int"),
        "domestic_text": col("domestic").cast("string"),
    }
