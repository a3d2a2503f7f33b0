"""Timestamp arithmetic that is independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    unix_seconds,
)


def _to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add an exact duration. Unlike adding an interval, this ignores daylight saving time."""
    return timestamp_micros(unix_micros(timestamp) + _to_micros(duration))


def period_start(timestamp: Column | str, duration: timedelta) -> Column:
    """Round ``timestamp`` down to the start of its period, aligned to the Unix epoch."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(_to_micros(duration))))


def utc_date(timestamp: Column | str) -> Column:
    day = timedelta(days=1)
    epoch_days = unix_seconds(period_start(timestamp, day)) / day.total_seconds()
    return date_from_unix_date(epoch_days.cast("int"))
