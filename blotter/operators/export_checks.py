"""Data quality checks on archived export lines, given as ``(file_id, line_no, line_text)``."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, split_part, when
from pyspark.sql.types import StringType

from blotter.functions.csv_fields import has_field_count, is_blank, parse_as
from blotter.functions.dates import is_valid_date
from blotter.operators.facets import facet_counts
from blotter.operators.prepare import REQUIRED_COLUMNS, has_values
from blotter.operators.reconcile import compare_sides
from blotter.schema import EXPORT_SCHEMA, HEADER_NAMES
from blotter.sources.exports import with_fields
from blotter.sources.layout import conform_to_schema

NON_RECORD_VERDICTS = ("header", "blank")


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into typed columns and set ``verdict`` to the first of these that applies.

    ``header``, ``blank``, ``bad_shape`` (an unclosed quote or the wrong number of fields),
    ``bad_cell`` (a value that cannot be parsed as its type), ``bad_date``, ``incomplete`` (a value
    required by the models is missing) and ``accepted``.
    """
    text = col("line_text")
    parse_failures = (
        col(field.name).isNotNull() & parse_as(col(field.name), field.dataType).isNull()
        for field in EXPORT_SCHEMA
        if not isinstance(field.dataType, StringType)
    )
    verdict = (
        when(col("line_no") == 1, "header")
        .when(is_blank(text), "blank")
        .when(~has_field_count(text, len(EXPORT_SCHEMA)), "bad_shape")
        .when(reduce(or_, parse_failures), "bad_cell")
        .when(~is_valid_date(HEADER_NAMES["date_text"]), "bad_date")
        .when(
            ~has_values([HEADER_NAMES[name] for name in REQUIRED_COLUMNS]), "incomplete"
        )
        .otherwise("accepted")
    )
    return conform_to_schema(
        with_fields(lines), keep=[*lines.columns, verdict.alias("verdict")]
    )


def naive_split_differences(lines: DataFrame, field: str) -> DataFrame:
    """Compare a field's value counts between CSV parsing and a naive split on commas."""
    records = with_fields(lines.filter((col("line_no") > 1) & ~is_blank("line_text")))
    naive_value = split_part(
        "line_text", lit(","), lit(EXPORT_SCHEMA.names.index(field) + 1)
    )
    values = records.select(naive_value.alias("naive"), col(field).alias("parsed"))
    facets = {"naive": "naive", "parsed": "parsed"}
    counts = facet_counts(values, facets, [count("*").alias("records")])
    non_empty = counts.filter(col("value") != "").withColumnRenamed("facet", "side")
    return compare_sides(non_empty, ["value"], "records", *facets)
