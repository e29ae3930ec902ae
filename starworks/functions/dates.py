"""Date and timestamp expressions that are independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_add,
    expr,
    lit,
    month,
    timestamp_add,
    timestamp_diff,
    trunc,
    when,
    year,
)

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01'"


def parse_day(column: str) -> Column:
    """Parse a strict ``yyyy-MM-dd`` string; malformed or invalid dates become null."""
    date_str = col(column)
    return when(date_str.rlike(_ISO_DATE_PATTERN), date_str.try_cast("date"))


def day_of(column: str) -> Column:
    """Return the date of a timestamp."""
    return col(column).cast("date")


def ceil_to_day(column: str) -> Column:
    """Round a timestamp up to a date. A timestamp at exactly midnight keeps its date."""
    return date_add((col(column) - expr("INTERVAL 1 MICROSECOND")).cast("date"), 1)


def month_start(date_col: Column | str) -> Column:
    """Return the first day of the month."""
    return trunc(date_col, "month")


def week_start(date_col: Column | str) -> Column:
    """Return the Monday of the week."""
    return trunc(date_col, "week")


def month_index(date_col: Column | str) -> Column:
    """Return a sequential month index for computing differences in calendar months."""
    return year(date_col) * 12 + month(date_col)


def to_epoch_micros(timestamp: Column | str) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` to microseconds since the Unix epoch."""
    return timestamp_diff("MICROSECOND", expr(_EPOCH), timestamp)


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a ``TIMESTAMP_NTZ``."""
    return timestamp_add("MICROSECOND", micros, expr(_EPOCH))


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal, converting timezone-aware datetimes to UTC."""
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return lit(timestamp.isoformat()).cast("timestamp_ntz")
