"""Helpers for timezone-naive ISO timestamps. None of them depend on the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, replace, rpad, substring, when

from fieldtally.functions.columns import ColumnOrName, as_column

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = datetime(1970, 1, 1)

# Validate the format first, because Spark's casts also accept padding, time zones, short forms and year 0.
_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"T\d\d:\d\d:\d\d(?:\.\d{1,6})?"


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM:SS[.ffffff]`` as a ``timestamp_ntz``; null for any other input."""
    text = as_column(text)
    return when(
        text.rlike(_DATE_PATTERN + _TIME_PATTERN + r"\z"),
        text.try_cast("timestamp_ntz"),
    )


def parse_timestamp_day(text: ColumnOrName) -> Column:
    """Extract the date from a valid timestamp string."""
    return parse_timestamp(text).cast("date")


def parse_timestamp_month(text: ColumnOrName) -> Column:
    """Extract ``YYYY-MM`` from a valid timestamp string."""
    return when(parse_timestamp(text).isNotNull(), substring(text, 1, 7))


def parse_timestamp_micros(text: ColumnOrName) -> Column:
    """Convert a valid timestamp string to epoch microseconds."""
    return to_micros(parse_timestamp(text))


def parse_date(text: ColumnOrName) -> Column:
    """Parse ``YYYY-MM-DD`` as a date; null for any other input."""
    text = as_column(text)
    return when(text.rlike(_DATE_PATTERN + r"\z"), text.try_cast("date"))


def timestamp_literal(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal from the wall-clock time of ``timestamp``."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def _epoch() -> Column:
    return timestamp_literal(_EPOCH)


def to_micros(timestamp: ColumnOrName) -> Column:
    """Convert a ``timestamp_ntz`` to epoch microseconds."""
    return ((as_column(timestamp) - _epoch()).cast("decimal(18,6)") * SECOND).cast(
        "long"
    )


def from_micros(micros: ColumnOrName) -> Column:
    """Convert epoch microseconds to a ``timestamp_ntz``."""
    return _epoch() + expr("INTERVAL '0.000001' SECOND") * as_column(micros)


def is_in_timestamp_range(micros: ColumnOrName) -> Column:
    """Check whether a value in epoch microseconds falls within the years 0001 to 9999."""
    min_micros, max_micros = (
        (bound - _EPOCH) // timedelta(microseconds=1)
        for bound in (datetime.min, datetime.max)
    )
    return as_column(micros).between(min_micros, max_micros)


def format_iso_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``YYYY-MM-DDTHH:MM:SS``, adding six fractional digits only if the fraction is nonzero."""
    text = replace(as_column(timestamp).cast("string"), lit(" "), lit("T"))
    return when(text.contains("."), rpad(text, 26, "0")).otherwise(text)
