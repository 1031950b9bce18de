"""Event time, arrival clock and epoch-aligned fixed windows.

Windows are computed with integer arithmetic on epoch milliseconds, which is
exact for times before 1970 and independent of the session time zone.  A time
on a boundary opens the window that starts there.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS


def to_ms(duration: dt.timedelta | int) -> int:
    """A duration as whole milliseconds; ints are taken as milliseconds."""
    if isinstance(duration, dt.timedelta):
        return duration // dt.timedelta(milliseconds=1)
    return int(duration)


def event_time(timestamp_ms: Column | str = "timestamp_ms") -> Column:
    """The instant ``timestamp_ms`` milliseconds after the Unix epoch."""
    return F.timestamp_millis(F.col(timestamp_ms) if isinstance(timestamp_ms, str) else timestamp_ms)


def arrival_ms(arrival_time: Column | str = "arrival_time") -> Column:
    """The arrival clock: ``arrival_time`` cut to whole milliseconds."""
    col = F.col(arrival_time) if isinstance(arrival_time, str) else arrival_time
    return F.unix_millis(col)


def window_start_ms(timestamp_ms: Column | str, size: dt.timedelta | int) -> Column:
    """Start of the epoch-aligned window of length ``size`` holding the time."""
    col = F.col(timestamp_ms) if isinstance(timestamp_ms, str) else timestamp_ms
    size_ms = to_ms(size)
    return col - F.pmod(col, F.lit(size_ms))


def window_bounds(timestamp_ms: Column | str, size: dt.timedelta | int) -> tuple[Column, Column]:
    """``(window_start, window_end)`` timestamps of the window holding the time."""
    start = window_start_ms(timestamp_ms, size)
    return (F.timestamp_millis(start).alias("window_start"),
            F.timestamp_millis(start + F.lit(to_ms(size))).alias("window_end"))
