"""Date and timestamp expressions. All use UTC, regardless of the session time zone."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    coalesce,
    concat,
    date_diff,
    date_from_unix_date,
    floor,
    length,
    lit,
    pmod,
    regexp_replace,
    substring,
    timestamp_micros,
    trunc,
    try_to_timestamp,
    unix_micros,
    unix_seconds,
    when,
)

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400

# day.month.year, with a four-digit year.
GERMAN_DATE_PATTERN = r"^([0-9]{1,2})\.([0-9]{1,2})\.(?!0000)([0-9]{4})\z"
# An ISO date, optionally followed by a time, fractional seconds and a UTC offset.
ISO_TIMESTAMP_PATTERN = (
    r"^(?!0000)\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?\z"
)


def german_date(text: Column) -> Column:
    """Parse a day.month.year date, returning null for other formats and invalid dates."""
    return when(
        text.rlike(GERMAN_DATE_PATTERN),
        regexp_replace(text, GERMAN_DATE_PATTERN, "$3-$2-$1").try_cast("date"),
    )


def parse_time(text: Column, other_formats: Sequence[str] = ()) -> Column:
    """Parse a timestamp in ISO format or one of ``other_formats``, returning null if none matches.

    Values without a time zone are treated as UTC. ``other_formats`` are Spark datetime patterns without a zone,
    such as ``dd.MM.yyyy HH:mm``.
    """
    has_zone = text.endswith("Z") | substring(text, -len("+HH:mm"), 1).isin("+", "-")
    suffix = when(length(text) == len("yyyy-MM-dd"), "T00:00:00Z").when(has_zone, "")
    iso_timestamp = when(
        text.rlike(ISO_TIMESTAMP_PATTERN),
        concat(text, suffix.otherwise("Z")).try_cast("timestamp"),
    )
    fallbacks = [
        try_to_timestamp(concat(text, lit(" Z")), lit(f"{fmt} X"))
        for fmt in other_formats
    ]
    return coalesce(iso_timestamp, *fallbacks)


def timestamp_literal(dt: datetime) -> Column:
    """Return a timestamp literal. Naive datetimes are treated as UTC."""
    return lit(dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc))


def duration_to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def time_bucket(timestamp: Column | str, width: timedelta) -> Column:
    """Return the start of the timestamp's tumbling window of size ``width``, in microseconds since the epoch."""
    return unix_micros(timestamp) - pmod(
        unix_micros(timestamp), lit(duration_to_micros(width))
    )


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return trunc(utc_day(timestamp), "month")


def add_calendar_months(timestamp: Column | str, months: int) -> Column:
    """Add calendar months, preserving the UTC time of day. Out-of-range days are clamped to the end of the month."""
    start_date = utc_day(timestamp)
    offset_days = date_diff(add_months(start_date, months), start_date).cast("bigint")
    return timestamp_micros(
        unix_micros(timestamp) + offset_days * (SECONDS_PER_DAY * MICROS_PER_SECOND)
    )
