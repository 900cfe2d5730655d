"""Date and timestamp expressions that use UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    dayofmonth,
    floor,
    lit,
    month,
    pmod,
    timestamp_seconds,
    trim,
    trunc,
    unix_micros,
    unix_seconds,
    when,
    year,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MICROS_PER_SECOND = 1_000_000

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
_OFFSET_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"


def parse_instant(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset. Invalid input returns null.

    The format is validated first because a plain cast also accepts ``2026`` or ``12:30``.
    """
    trimmed = trim(text)
    with_offset = (
        when(
            trimmed.rlike(rf"^{_DATE_PATTERN}{_TIME_PATTERN}{_OFFSET_PATTERN}\z"),
            trimmed,
        )
        .when(
            trimmed.rlike(rf"^{_DATE_PATTERN}{_TIME_PATTERN}\z"),
            concat(trimmed, lit("Z")),
        )
        .when(trimmed.rlike(rf"^{_DATE_PATTERN}\z"), concat(trimmed, lit("T00:00:00Z")))
    )
    return with_offset.try_cast("timestamp")


def time_bucket(instant: Column | str, bucket_seconds: int) -> Column:
    """Return the index of a timestamp's fixed-width time bucket, counted from the Unix epoch."""
    return floor(unix_seconds(instant) / bucket_seconds)


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(instant, SECONDS_PER_DAY).cast("int"))


def utc_hour(instant: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return pmod(
        time_bucket(instant, SECONDS_PER_HOUR), lit(SECONDS_PER_DAY // SECONDS_PER_HOUR)
    )


def hour_start(instant: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(time_bucket(instant, SECONDS_PER_HOUR) * SECONDS_PER_HOUR)


def week_start(instant: Column | str) -> Column:
    """Return the Monday of a timestamp's UTC week."""
    return trunc(utc_date(instant), "week")


def month_start(instant: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_date(instant), "month")


def date_parts(date: Column | str) -> dict[str, Column]:
    """Return a date's integer ``year``, ``month`` and ``day`` for use with ``withColumns``."""
    return {"year": year(date), "month": month(date), "day": dayofmonth(date)}


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole microseconds between two timestamps; negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, including the fractional part."""
    return micros_between(start, end) / MICROS_PER_SECOND
