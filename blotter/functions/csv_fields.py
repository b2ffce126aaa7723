"""Column expressions for splitting CSV lines into fields and inferring field types."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_csv,
    lit,
    lower,
    octet_length,
    regexp_extract,
    trim,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
)

# RFC 4180 quoting: quotes are escaped by doubling, and there is no other escape character.
CSV_QUOTE_OPTIONS = {"quote": '"', "escape": '"', "charToEscapeQuoteEscaping": '"'}

# Supported field types, narrowest first.
FIELD_TYPES = {
    "boolean": BooleanType(),
    "int": IntegerType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "string": StringType(),
}

_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
# Possessive quantifiers keep matching linear and avoid stack overflows on very long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+'
_UNCLOSED_FIELD_PATTERN = r'"(?:[^"]++|"")*+'
# The parser's maxColumns must cover every field in a line. Up to this many bytes, the line length
# bounds the field count; longer lines are first truncated after the last requested field.
_SHORT_LINE_LENGTH = 1024


def is_blank(text: Column | str) -> Column:
    """Check whether the text is empty or contains only spaces."""
    return trim(text) == ""


def has_field_count(line: Column, num_fields: int) -> Column:
    """Check whether the line has exactly ``num_fields`` fields and no unclosed quote."""
    return line.rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{num_fields - 1}}}+\z"
    )


def split_fields(line: Column, num_fields: int) -> Column:
    """Parse the first ``num_fields`` fields into a struct of strings, null if empty or missing.

    An unclosed quote extends to the end of the line. Any number of extra fields is ignored.
    """
    prefix_pattern = rf"\A(?:{_FIELD_PATTERN},){{{num_fields}}}+"
    needs_truncation = (octet_length(line) > _SHORT_LINE_LENGTH) & line.rlike(
        prefix_pattern
    )
    repaired_line = (
        when(needs_truncation, regexp_extract(line, prefix_pattern, 0))
        .when(is_truncated_at_quote(line), concat(line, lit('"')))
        .otherwise(line)
    )
    options = {
        **CSV_QUOTE_OPTIONS,
        "maxColumns": str(_SHORT_LINE_LENGTH + num_fields + 1),
    }
    return from_csv(
        repaired_line,
        ", ".join(f"field_{i} string" for i in range(num_fields)),
        options,
    )


def is_truncated_at_quote(line: Column) -> Column:
    """Check whether the line ends inside a quoted field, immediately after a quote character.

    Unless such a field is closed first, Spark's parser keeps a stray quote in its value.
    """
    return line.endswith('"') & line.rlike(
        rf"\A(?:{_FIELD_PATTERN},)*+{_UNCLOSED_FIELD_PATTERN}\z"
    )


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse the text as ``data_type``, returning null if it is invalid for that type.

    This is stricter than a cast, which would accept ``' 7'`` as an integer or ``'y'`` as true.
    """
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, BooleanType):
        return when(_equals_ignore_case(text, "false"), False).when(
            _equals_ignore_case(text, "true"), True
        )
    if isinstance(data_type, (IntegerType, LongType)):
        return when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))
    if isinstance(data_type, DoubleType):
        return when(text.rlike(_DECIMAL_PATTERN), text.try_cast(data_type))
    raise TypeError(f"CSV fields cannot be read as {data_type.simpleString()}")


def infer_type_index(text: Column) -> Column:
    """Return the ``FIELD_TYPES`` index of the narrowest matching type, or null for null input."""
    boolean, integer, long, double, string = range(len(FIELD_TYPES))
    # Casting to a 32-bit int first would incur an exception for every value that overflows.
    long_value = parse_as(text, LongType())
    integral_index = when(long_value.between(-(2**31), 2**31 - 1), integer).when(
        long_value.isNotNull(), long
    )
    return (
        when(parse_as(text, BooleanType()).isNotNull(), boolean)
        .when(text.rlike(_DECIMAL_PATTERN), integral_index.otherwise(double))
        .when(text.isNotNull(), string)
    )


def _equals_ignore_case(text: Column, expected: str) -> Column:
    return (octet_length(text) == len(expected)) & (lower(text) == expected)
