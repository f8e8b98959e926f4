"""Time expressions. All use UTC, regardless of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from pixverdict.functions.columns import ColumnOrName, col

MAX_EPOCH_SECONDS = 1e11
# Microsecond-precision format for JSON timestamps; Spark's default keeps only milliseconds.
EXACT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX"


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end`` minus ``start`` in microseconds. The result may be negative."""
    return F.unix_micros(end) - F.unix_micros(start)


def period_start(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Return the start of the epoch-aligned tumbling window of length ``duration`` that contains ``timestamp``."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(duration)))
    )


def utc_date(timestamp: ColumnOrName) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86400).cast("int"))


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to Unix epoch seconds as a double, the format the scorers write."""
    return F.unix_micros(timestamp) / 1e6


def event_time(seconds: ColumnOrName) -> Column:
    """Convert a scorer's epoch seconds to a timestamp rounded to the nearest millisecond, or null if out of range."""
    seconds = col(seconds)
    return F.when(
        seconds.between(0, MAX_EPOCH_SECONDS),
        F.timestamp_millis(F.floor(seconds * 1000 + 0.5)),
    )
