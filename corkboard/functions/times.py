"""Date and time arithmetic in UTC, independent of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, timestamp_micros, unix_micros

from corkboard.functions.numbers import floor_div

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for windows and watermarks."""
    return f"{to_microseconds(duration)} microseconds"


def period_number(instant: Column, duration: timedelta) -> Column:
    """Return the index of the ``duration``-long period containing ``instant``, from the epoch."""
    return floor_div(unix_micros(instant), to_microseconds(duration))


def period_start(period_index: Column, duration: timedelta) -> Column:
    """Return the start timestamp of a period indexed by :func:`period_number`."""
    return timestamp_micros(period_index * to_microseconds(duration))


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(instant, DAY).cast("int"))


def start_of_day(day: date) -> datetime:
    """Return midnight UTC at the start of the given date."""
    return datetime.combine(day, time(), UTC)
