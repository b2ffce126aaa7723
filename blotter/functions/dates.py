"""Parsing and formatting of event times in the ``MM/dd/yyyy hh:mm:ss AM`` format.

Values are wall-clock times, validated with one regex and then parsed by position. Results do not
depend on the session time zone, parser policy or ANSI mode, and invalid input incurs no exception.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_format,
    expr,
    format_string,
    lit,
    make_date,
    minute,
    regexp_like,
    second,
    substring,
    try_make_timestamp_ntz,
    try_to_timestamp,
    unix_seconds,
    when,
)

_NON_LEAP_MONTH_DAY_PATTERN = (
    "(?:0[1-9]|1[0-2])/(?:0[1-9]|1[0-9]|2[0-8])"
    "|(?:0[13-9]|1[0-2])/(?:29|30)"
    "|(?:0[13578]|1[02])/31"
)
_MULTIPLE_OF_FOUR_PATTERN = "(?:0[48]|[2468][048]|[13579][26])"
_LEAP_YEAR_PATTERN = (
    f"[0-9][0-9]{_MULTIPLE_OF_FOUR_PATTERN}|{_MULTIPLE_OF_FOUR_PATTERN}00"
)
_DATE_PATTERN = f"(?:{_NON_LEAP_MONTH_DAY_PATTERN})/(?!0000)[0-9]{{4}}|02/29/(?:{_LEAP_YEAR_PATTERN})"
_TIME_PATTERN = "(?:0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] [AaPp][Mm]"
_DATETIME_PATTERN = rf"\A(?:{_DATE_PATTERN}) {_TIME_PATTERN}\z"

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def is_valid_date(text: Column | str) -> Column:
    """Check that the text matches the format exactly and is a real date; null for null input."""
    return regexp_like(text, lit(_DATETIME_PATTERN))


def extract_hour(text: Column | str) -> Column:
    """Extract the hour (0-23) from an already validated string."""
    is_pm = substring(text, 21, 1).isin("P", "p")
    return _extract_int(text, 12, 2) % 12 + when(is_pm, 12).otherwise(0)


def extract_date(text: Column | str) -> Column:
    """Extract the date from an already validated string."""
    return make_date(*_extract_date_parts(text))


def extract_timestamp(text: Column | str) -> Column:
    """Extract a ``TIMESTAMP_NTZ`` from an already validated string."""
    time_parts = (
        extract_hour(text),
        _extract_int(text, 15, 2),
        _extract_int(text, 18, 2),
    )
    return try_make_timestamp_ntz(*_extract_date_parts(text), *time_parts)


def event_hour(text: Column | str) -> Column:
    """Return the hour (0-23), or null if the text is invalid."""
    return when(is_valid_date(text), extract_hour(text))


def event_year(text: Column | str) -> Column:
    """Return the year, or null if the text is invalid."""
    return when(is_valid_date(text), _extract_int(text, 7, 4))


def event_date(text: Column | str) -> Column:
    """Return the date, or null if the text is invalid."""
    return when(is_valid_date(text), extract_date(text))


def event_time(text: Column | str) -> Column:
    """Return the event time as a ``TIMESTAMP_NTZ``, or null if the text is invalid."""
    return when(is_valid_date(text), extract_timestamp(text))


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as a wall-clock string without time zone conversion."""
    hour = F.hour(timestamp)
    time_parts = (hour + 11) % 12 + 1, minute(timestamp), second(timestamp)
    time_text = format_string(" %02d:%02d:%02d ", *time_parts)
    am_pm = when(hour < 12, "AM").otherwise("PM")
    return concat(date_format(timestamp.cast("date"), "MM/dd/yyyy"), time_text, am_pm)


def parse_timestamp(text: Column, pattern: str) -> Column:
    """Parse wall-clock text to ``TIMESTAMP_NTZ`` with a Spark datetime pattern; null if invalid."""
    # Parse as UTC to avoid daylight saving gaps and overlaps.
    instant = try_to_timestamp(concat(text, lit("|Z")), lit(f"{pattern}|X"))
    return from_epoch_seconds(unix_seconds(instant))


def to_epoch_seconds(timestamp: Column) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` to whole wall-clock seconds since 1970-01-01."""
    return (timestamp - expr(_EPOCH)).cast("long")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a ``TIMESTAMP_NTZ``; the inverse of :func:`to_epoch_seconds`."""
    return expr(_EPOCH) + seconds.cast("interval second")


def _extract_date_parts(text: Column | str) -> tuple[Column, Column, Column]:
    return _extract_int(text, 7, 4), _extract_int(text, 1, 2), _extract_int(text, 4, 2)


def _extract_int(text: Column | str, position: int, length: int) -> Column:
    return substring(text, position, length).try_cast("int")
