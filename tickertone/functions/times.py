"""UTC calendar arithmetic on epoch values."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickertone.functions.numbers import floor_div, floor_to

SECOND_US = 1_000_000
MINUTE_US = 60 * SECOND_US
HOUR_S = 3600
DAY_S = 24 * HOUR_S
LAST_SECOND_OF_9999 = 253_402_300_799


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for windows, watermarks and triggers."""
    return f"{duration // timedelta(milliseconds=1)} milliseconds"


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, or null outside the years 1970 to 9999."""
    return F.when(seconds.between(0, LAST_SECOND_OF_9999), F.timestamp_seconds(seconds))


def utc_day(instant: Column | str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / DAY_S).cast("int"))


def truncate_to_utc_hour(instant: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(floor_to(F.unix_seconds(instant), HOUR_S))


def week_number(date: Column | str) -> Column:
    """Return the number of whole weeks from 1970-01-01 to a date."""
    return floor_div(F.unix_date(date), 7)
