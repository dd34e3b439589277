"""Date and timestamp arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from collections.abc import Collection
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = date(1970, 1, 1)

# ISO-8601 format used by collectors: a date, "T" or a space, a time, and optional fractional seconds and UTC offset.
ISO_TIMESTAMP_PATTERN = (
    r"^(?!0000)\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
    r"(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\z"
)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC."""
    return dt.replace(tzinfo=UTC) if dt.tzinfo is None else dt.astimezone(UTC)


def start_of_day(day: date) -> datetime:
    """Return midnight UTC at the start of the given date."""
    return datetime.combine(day, time(), UTC)


def days_between(first_day: date, last_day: date) -> list[date]:
    """Return every date from ``first_day`` to ``last_day``, inclusive."""
    if last_day < first_day:
        raise ValueError(f"the last day, {last_day}, is before the first, {first_day}")
    return [
        first_day + offset * DAY for offset in range((last_day - first_day).days + 1)
    ]


def timestamp_literal(dt: datetime) -> Column:
    """Build a timestamp literal from a datetime."""
    return F.timestamp_micros(F.lit(to_micros(as_utc(dt) - start_of_day(EPOCH))))


def is_in_dates(day: Column, days: Collection[date | None]) -> Column:
    """Check whether a date is in ``days``, where None matches null. Never returns null.

    Dates are passed to Spark as epoch days. Date objects would be converted through Java's legacy hybrid calendar,
    which shifts early dates such as year 1 from an unset clock.
    """
    is_match = day.isNotNull() & F.unix_date(day).isin(
        [(value - EPOCH).days for value in days if value is not None]
    )
    return is_match | day.isNull() if None in days else is_match


def add_duration(at: Column | str, duration: timedelta) -> Column:
    """Add an exact duration to a timestamp, regardless of daylight saving transitions."""
    return F.timestamp_micros(F.unix_micros(at) + to_micros(duration))


def offset_in_interval(at: Column | str, interval: timedelta) -> Column:
    """Return a timestamp's offset in microseconds from the start of its UTC-aligned interval."""
    return F.pmod(F.unix_micros(at), F.lit(to_micros(interval)))


def floor_time(at: Column | str, interval: timedelta) -> Column:
    """Round a timestamp down to a multiple of ``interval``."""
    return F.timestamp_micros(F.unix_micros(at) - offset_in_interval(at, interval))


def ceil_time(at: Column | str, interval: timedelta) -> Column:
    """Round a timestamp up to a multiple of ``interval``."""
    return F.timestamp_micros(
        F.unix_micros(at) + F.pmod(-F.unix_micros(at), F.lit(to_micros(interval)))
    )


def interval_number(at: Column | str, interval: timedelta) -> Column:
    """Return the index of the interval containing a timestamp, counted from the epoch."""
    return F.call_function(
        "div",
        F.unix_micros(at) - offset_in_interval(at, interval),
        F.lit(to_micros(interval)),
    )


def interval_start(index: Column, interval: timedelta) -> Column:
    """Return the start timestamp of an interval; the inverse of :func:`interval_number`."""
    return F.timestamp_micros(index * to_micros(interval))


def utc_date(at: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(interval_number(at, DAY).cast("int"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds from ``start`` to ``end``, including fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / to_micros(SECOND)


def freshness_cutoff(as_of: Column | str, max_age_minutes: int) -> Column:
    """Return the earliest timestamp considered fresh at ``as_of``."""
    return add_duration(as_of, -max_age_minutes * MINUTE)


def parse_iso(text: Column | str) -> Column:
    """Parse an ISO-8601 string as a timestamp, assuming UTC if it has no offset. Malformed input returns null."""
    # Apply the offset manually, because Spark's cast rejects offsets beyond 18 hours.
    sign = F.substring(text, -6, 1)
    minutes = F.substring(text, -5, 2).try_cast("bigint") * 60 + F.substring(
        text, -2, 2
    ).try_cast("bigint")
    offset_minutes = (
        F.when(sign == "+", minutes).when(sign == "-", -minutes).otherwise(0)
    )
    zone_length = (
        F.when(sign.isin("+", "-"), 6)
        .when(F.substring(text, -1, 1) == "Z", 1)
        .otherwise(0)
    )
    local_ts = F.concat(
        F.left(text, F.length(text) - zone_length), F.lit("Z")
    ).try_cast("timestamp")
    return F.when(
        F.rlike(text, F.lit(ISO_TIMESTAMP_PATTERN)),
        F.timestamp_micros(
            F.unix_micros(local_ts) - offset_minutes * to_micros(MINUTE)
        ),
    )


def format_iso(at: Column | str) -> Column:
    """Write an instant as UTC text with six fraction digits, like ``2024-01-25T07:05:09.120000+00:00``."""

    def format_field(unit: timedelta, parent_unit: timedelta, width: int) -> Column:
        value = F.call_function(
            "div", offset_in_interval(at, parent_unit), F.lit(to_micros(unit))
        )
        return F.lpad(value.cast("string"), width, "0")

    time_str = F.concat_ws(
        ":",
        format_field(HOUR, DAY, 2),
        format_field(MINUTE, HOUR, 2),
        format_field(SECOND, MINUTE, 2),
    )
    fraction = format_field(timedelta(microseconds=1), SECOND, 6)
    return F.concat(
        utc_date(at).cast("string"),
        F.lit("T"),
        time_str,
        F.lit("."),
        fraction,
        F.lit("+00:00"),
    )
