"""Timestamp parsing and arithmetic, independent of the session time zone.

Exports store timestamps as UTC strings. These are parsed as TIMESTAMP_NTZ, so session settings
can't affect dates or durations. The `utc_` helpers handle the time-zone-aware timestamps in feeds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    isnotnull,
    month,
    pmod,
    rint,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_micros,
    when,
    year,
)

from parcelstar.functions.columns import as_column

SECONDS_PER_HOUR = 3_600
MICROS_PER_HOUR = SECONDS_PER_HOUR * 1_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# A cast alone would also accept padding, date-only strings, fractional seconds and zone suffixes.
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_timestamp(text: Column | str) -> Column:
    """Parse a strict `YYYY-MM-DD hh:mm:ss` string as TIMESTAMP_NTZ, or return null if invalid."""
    text = as_column(text)
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_date(text: Column | str) -> Column:
    """Parse `text` with `parse_timestamp` and return the date part."""
    return parse_timestamp(text).cast("date")


def is_invalid_timestamp(text: Column | str) -> Column:
    """Check whether `text` is non-null but can't be parsed as a timestamp."""
    return isnotnull(text) & parse_timestamp(text).isNull()


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional hours between two `parse_timestamp` results."""
    return (as_column(end) - as_column(start)).cast("bigint") / SECONDS_PER_HOUR


def truncate_to_month(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month")


def month_number(date: Column | str) -> Column:
    """Return a sequential month index for computing differences in calendar months."""
    return year(date) * 12 + month(date)


def utc_instant(timestamp_ntz: Column | str) -> Column:
    """Convert a `parse_timestamp` result, interpreted as UTC, to a time-zone-aware timestamp."""
    return timestamp_seconds((as_column(timestamp_ntz) - expr(_EPOCH)).cast("bigint"))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a time-zone-aware timestamp to the start of its UTC hour."""
    return timestamp_micros(_floor_micros(timestamp, MICROS_PER_HOUR))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a time-zone-aware timestamp."""
    epoch_days = _floor_micros(timestamp, MICROS_PER_DAY) / MICROS_PER_DAY
    return date_from_unix_date(rint(epoch_days).cast("int"))


def utc_hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional hours between two time-zone-aware timestamps."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_HOUR


def _floor_micros(timestamp: Column | str, interval_micros: int) -> Column:
    micros = unix_micros(timestamp)
    return micros - pmod(micros, interval_micros)
