"""Strict parsing and UTC calendar arithmetic, independent of the session time zone."""

from datetime import UTC, date, datetime, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Spark's casts accept many formats, so these patterns enforce the format and the cast validates
# the date. That is about twice as fast as parsing with a format string.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_STRICT_DATE_PATTERN = rf"\A{_DATE_PATTERN}\z"
_EVENT_TIME_PATTERN = rf"\A{_DATE_PATTERN}T\d\d:\d\d:\d\d(?:Z|[+-]\d\d(?:\d\d)?)\z"


def parse_event_time(text: Column | str) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` plus ``Z``, ``[+-]HH`` or ``[+-]HHMM``; null if invalid."""
    return F.when(F.rlike(text, F.lit(_EVENT_TIME_PATTERN)), F.try_to_timestamp(text))


def parse_strict_date(text: Column | str) -> Column:
    """Strictly parse a ``yyyy-MM-dd`` date; null if invalid."""
    return F.when(F.rlike(text, F.lit(_STRICT_DATE_PATTERN)), F.try_to_date(text))


def parse_date_prefix(text: Column | str) -> Column:
    """Parse the leading date, ignoring any trailing text; null if invalid."""
    return parse_strict_date(F.substring(text, 1, 10))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / DAY).cast("int"))


def utc_midnight(day: Column | str) -> Column:
    """Return the timestamp at the start of a date in UTC."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * DAY)


def time_bucket_start(timestamp: Column | str, seconds: int) -> Column:
    """Floor a timestamp to the start of its epoch-aligned bucket of the given length."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(timestamp) / seconds) * seconds)


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    """Add elapsed seconds to a timestamp, unaffected by daylight saving time."""
    return F.timestamp_micros(F.unix_micros(timestamp) + seconds * 1_000_000)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start``, rounded down to whole seconds."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    return F.unix_seconds(F.timestamp_micros(micros))


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Count the month boundaries between two dates; negative if ``end`` is earlier."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def utc(moment: datetime | str) -> datetime:
    """Convert a datetime or ISO string to an aware datetime, assuming UTC if it has no offset."""
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment)
    return moment if moment.tzinfo else moment.replace(tzinfo=UTC)


def utc_date(moment: datetime) -> date:
    """Return the UTC date of a datetime."""
    return utc(moment).astimezone(UTC).date()


def to_epoch_days(day: date | str) -> int:
    """Convert a date or ISO string to days since the epoch. Supports years such as 0 or +10000."""
    return int(np.datetime64(day, "D").astype(np.int64))


def to_micros(moment: datetime) -> int:
    """Convert a datetime to microseconds since the epoch."""
    return (utc(moment) - _EPOCH) // timedelta(microseconds=1)


def from_micros(micros: int) -> datetime:
    """Convert microseconds since the epoch to a UTC datetime."""
    return _EPOCH + timedelta(microseconds=micros)


def instant(moment: datetime) -> Column:
    """Build a timestamp literal that does not depend on the system time zone."""
    return F.timestamp_micros(F.lit(to_micros(moment)))


def distinct_times(df: DataFrame, column: str) -> list[datetime]:
    """Collect the sorted distinct values of a timestamp column that has one value per batch."""
    rows = df.select(F.unix_micros(column)).distinct().collect()
    return [from_micros(micros) for (micros,) in sorted(rows)]
