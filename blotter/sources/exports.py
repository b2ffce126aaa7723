"""Readers and writers for CSV files with a header row.

Incoming exports have one record per line and may be malformed. They are read line by line, so files
are splittable and a truncated line never merges with the next one. Files written by the library
are well formed and may contain multiline values.
"""

import csv
from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from blotter.functions.csv_fields import (
    FIELD_TYPES,
    CSV_QUOTE_OPTIONS,
    is_blank,
    infer_type_index,
    parse_as,
    split_fields,
)
from blotter.functions.names import quote_identifier
from blotter.plans.frames import create_local_df
from blotter.plans.joins import lookup_join
from blotter.plans.workspace import checkpointed
from blotter.schema import EXPORT_SCHEMA
from blotter.sources.layout import conform_to_schema

LINES_PER_FILE = 1_000_000

Reader = Callable[[], DataFrameReader | DataStreamReader]

# The separator and quote cannot occur within a line, so the CSV source returns each line unparsed.
# It drops each file's first line and fails the job if that line is not the expected header.
_WHOLE_LINE_CSV_OPTIONS = {
    "header": True,
    "enforceSchema": False,
    "sep": "\r",
    "quote": "\n",
}
# The CSV source treats lines of tabs or other control characters as blank.
_CONTROL_CHAR_LINE_PATTERN = r"\A *+[\x00-\x1f][\x00-\x20]*+\z"

_LOSSLESS_CSV_OPTIONS = {
    "header": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    **CSV_QUOTE_OPTIONS,
}


def read_exports(spark: SparkSession, path: str) -> DataFrame:
    """Read ``EXPORT_SCHEMA`` files as incidents, keeping malformed lines without failing."""
    return read_records(spark, path, lambda: spark.read)


def read_records(
    spark: SparkSession, path: str, make_reader: Reader, **extra_cols: Column
) -> DataFrame:
    """Batch or streaming :func:`read_exports` that prepends ``extra_cols``, e.g. file metadata.

    Fields are read as strings and cast afterwards, so an invalid value nulls only its own field.
    """
    header_line = _read_header_line(spark, path)
    if _parse_header(header_line) != EXPORT_SCHEMA.names:
        header_line = ",".join(EXPORT_SCHEMA.names)
    return conform_to_schema(
        with_fields(_read_record_lines(make_reader, path, header_line, extra_cols)),
        keep=list(extra_cols),
    )


def with_fields(
    lines: DataFrame, header: Sequence[str] = EXPORT_SCHEMA.names
) -> DataFrame:
    """Parse ``line_text`` and append its fields as string columns named by ``header``."""
    fields = _expand_struct(split_fields(col("line_text"), len(header)))
    return lines.select("*", fields).toDF(*lines.columns, *header)


def read_text_fields(spark: SparkSession, path: str) -> DataFrame:
    """Read files that share an arbitrary header, with every column as a string."""
    header_line = _read_header_line(spark, path)
    lines = _read_record_lines(lambda: spark.read, path, header_line, {})
    header = _parse_header(header_line)
    return (with_fields(lines, header) if header else lines).drop("line_text")


def read_by_header(
    spark: SparkSession, path: str, requested_cols: Collection[str]
) -> DataFrame:
    """Read each file using its own header, returning string columns plus ``header_width``.

    Each of ``requested_cols`` found in any header is returned, and is null for files that lack it.
    An initial pass finds each file's header line, and only distinct headers are collected.
    """
    lines = spark.read.text(path, recursiveFileLookup=True).filter(~is_blank("value"))
    lines = lines.select(
        xxhash64("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("at"),
        "value",
    )
    first_lines = (
        lines.filter("split = 0").groupBy("file").agg(F.min(struct("at", "value")))
    )
    headers = checkpointed(
        first_lines.toDF("file", "header").select("file", "header.*")
    )
    parsed_headers = {
        line: _parse_header(line)
        for (line,) in headers.select("value").distinct().collect()
    }
    names = [
        name
        for name in requested_cols
        if any(name in header for header in parsed_headers.values())
    ]
    header_positions = [
        (
            line,
            len(header),
            [header.index(name) if name in header else -1 for name in names],
        )
        for line, header in parsed_headers.items()
    ]
    positions_by_header = create_local_df(
        spark, header_positions, "value string, header_width int, places array<int>"
    )
    positions_by_file = (
        headers.join(positions_by_header, "value")
        .drop("value")
        .withColumnRenamed("at", "header_at")
    )

    records = lookup_join(lines, positions_by_file, ["file"]).filter("at != header_at")
    num_fields = max(
        (i + 1 for *_, positions in header_positions for i in positions), default=1
    )
    parsed = records.select(
        "header_width", "places", _expand_struct(split_fields(lines.value, num_fields))
    )
    fields = parsed.withColumn("fields", array(*parsed.columns[2:]))
    columns = (
        get("fields", col("places")[i]).alias(name) for i, name in enumerate(names)
    )
    return fields.select(*columns, "header_width")


def infer_types(raw_df: DataFrame) -> DataFrame:
    """Return one row per string column with the narrowest type that fits all its values."""
    header = enumerate(raw_df.columns, start=1)
    columns = create_local_df(
        raw_df.sparkSession, header, "ordinal int, column_name string"
    )
    row_values = array("*").cast("array<string>")
    cell_types = raw_df.select(posexplode(row_values)).select(
        (col("pos") + 1).alias("ordinal"), infer_type_index(col("col")).alias("width")
    )
    # Numeric types can be widened, but booleans mixed with any other type fall back to string.
    has_compatible_types = (F.min("width") > 0) | (F.max("width") == 0)
    column_types = cell_types.groupBy("ordinal").agg(
        when(has_compatible_types, lit(list(FIELD_TYPES))[F.max("width")]).alias(
            "inferred_type"
        ),
        count("width").alias("filled_cells"),
    )
    defaults = {"inferred_type": "string", "filled_cells": 0}
    return columns.join(column_types, "ordinal", "left").fillna(defaults)


def read_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read files with any header, using types from :func:`infer_types`. Scans the files twice."""
    raw_df = read_text_fields(spark, path)
    return raw_df.select(
        *(
            parse_as(col(quote_identifier(name)), FIELD_TYPES[inferred_type]).alias(
                name
            )
            for _, name, inferred_type, _ in sorted(infer_types(raw_df).collect())
        )
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write UTF-8 CSV with a header. Lossless, except that empty strings read back as null.

    Files with multiline values are not splittable, so the number of records per file is capped.
    """
    df.write.options(**_LOSSLESS_CSV_OPTIONS, maxRecordsPerFile=LINES_PER_FILE).csv(
        path
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files written by :func:`write_csv`. A malformed record fails the job."""
    return (
        spark.read.schema(schema)
        .options(**_LOSSLESS_CSV_OPTIONS, multiLine=True, mode="FAILFAST")
        .csv(path)
    )


def _read_record_lines(
    make_reader: Reader, path: str, header_line: str, extra_cols: Mapping[str, Column]
) -> DataFrame:
    """Read the lines after each file's header, skipping those that are empty or only spaces."""
    leading_cols = [column.alias(name) for name, column in extra_cols.items()]
    csv_reader = (
        make_reader()
        .schema(StructType().add(header_line, "string"))
        .options(**_WHOLE_LINE_CSV_OPTIONS)
    )
    lines = csv_reader.csv(path, recursiveFileLookup=True)
    lines = lines.select(*leading_cols, "*").toDF(*extra_cols, "line_text")
    skipped = make_reader().text(path, recursiveFileLookup=True)
    skipped = skipped.filter(
        (skipped.value < "!") & skipped.value.rlike(_CONTROL_CHAR_LINE_PATTERN)
    )
    return lines.union(skipped.select(*leading_cols, "value"))


def _read_header_line(spark: SparkSession, path: str) -> str:
    first_row = (
        spark.read.text(path, recursiveFileLookup=True)
        .filter(~is_blank("value"))
        .first()
    )
    return first_row.value if first_row else ""


def _parse_header(header_line: str) -> list[str]:
    return next(csv.reader([header_line]))


def _expand_struct(fields: Column) -> Column:
    # A generator blocks predicate pushdown, which would reparse the line for every filter.
    return inline(array(fields))
