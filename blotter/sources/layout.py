"""Mapping of source column names and types to the incident schema."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StringType, StructField, TimestampNTZType, TimestampType

from blotter.functions.csv_fields import parse_as
from blotter.functions.dates import format_timestamp, event_year, parse_timestamp
from blotter.functions.names import quote_identifier
from blotter.schema import HEADER_NAMES, INCIDENT_SCHEMA


def conform_to_schema(
    df: DataFrame,
    roles: Mapping[str, str] | None = None,
    required: Sequence[str] = (),
    keep: Sequence[Column | str] = (),
    date_format: str | None = None,
) -> DataFrame:
    """Select the ``keep`` columns, then the eleven incident columns with canonical names and types.

    ``roles`` maps incident columns to source columns; unmapped ones are matched by canonical name
    or export header name. Strings that cannot be cast become null. A missing ``required`` column
    raises ``ValueError``. Otherwise, a missing year is derived from the date and other missing
    columns are null.
    """
    roles = dict(roles or {})
    if unknown_cols := sorted(set(roles) - set(HEADER_NAMES)):
        raise ValueError(f"not incident columns: {unknown_cols}")
    exprs = {}
    for field in INCIDENT_SCHEMA:
        name = field.name
        candidates = [roles[name]] if name in roles else [name, HEADER_NAMES[name]]
        if matches := [
            df.schema[source] for source in candidates if source in df.columns
        ]:
            exprs[name] = coalesce(
                *(_convert(source, field, date_format) for source in matches)
            )
        elif name in roles or name in required:
            raise ValueError(
                f"no column {' or '.join(map(repr, candidates))} among {df.columns}"
            )
        elif name == "report_year":
            exprs[name] = event_year(exprs["date_text"])
        else:
            exprs[name] = lit(None).cast(field.dataType)
    return df.select(*keep, *(expr.alias(name) for name, expr in exprs.items()))


def _convert(
    source: StructField, target: StructField, date_format: str | None
) -> Column:
    column = col(quote_identifier(source.name))
    if isinstance(source.dataType, StringType):
        if date_format and target.name == "date_text":
            return format_timestamp(parse_timestamp(column, date_format))
        return parse_as(column, target.dataType)
    if isinstance(source.dataType, (TimestampType, TimestampNTZType)):
        return format_timestamp(column)
    return column.try_cast(target.dataType)
