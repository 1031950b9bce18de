"""Admission of rows to windowed totals by the arrival clock.

With window end ``e`` and grace period ``L``, a row whose arrival ``a``
(``arrival_time`` cut to milliseconds) is before ``e`` is on time, one with
``e <= a < e + L`` is late but still counted, and a later one is dropped.
These operators classify rows statelessly, so they run as plain batch plans
over a whole table; the stream jobs apply the same rule incrementally.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlane.functions import time as tm

TWENTY_MINUTES = dt.timedelta(minutes=20)
ONE_HOUR = dt.timedelta(hours=1)

ON_TIME = "on_time"
LATE = "late"
DROPPED = "dropped"


def admission(size_ms: int, lateness_ms: int, ms_col: str = "timestamp_ms",
              arrival_col: str = "arrival_time") -> Column:
    """``on_time``, ``late`` or ``dropped`` for each row."""
    end = tm.window_start_ms(ms_col, size_ms) + F.lit(size_ms)
    a = tm.arrival_ms(arrival_col)
    return (F.when(a < end, F.lit(ON_TIME))
            .when(a < end + F.lit(lateness_ms), F.lit(LATE))
            .otherwise(F.lit(DROPPED)))


def too_late_rows(transfers: DataFrame, size: dt.timedelta = TWENTY_MINUTES,
                  lateness: dt.timedelta = ONE_HOUR) -> DataFrame:
    """Rows a windowed total drops: those arriving at or after window end + grace period.

    Output: the five transfer columns unchanged plus ``window_start``.
    """
    size_ms, lateness_ms = tm.to_ms(size), tm.to_ms(lateness)
    ws = tm.window_start_ms("timestamp_ms", size_ms)
    dropped = tm.arrival_ms("arrival_time") >= ws + F.lit(size_ms + lateness_ms)
    return (transfers.where(dropped)
            .select("from_account_id", "to_account_id", "amount", "timestamp_ms", "arrival_time",
                    F.timestamp_millis(ws).alias("window_start")))


def late_corrections(transfers: DataFrame, size: dt.timedelta = TWENTY_MINUTES,
                     lateness: dt.timedelta = ONE_HOUR) -> DataFrame:
    """For each (window, sender) that got late rows: on-time total, final total, correction.

    ``on_time_total`` is null when no row was on time; ``correction`` is
    ``final_total - on_time_total``, or ``final_total`` when there was no
    on-time row.  One aggregate with conditional sums; dropped rows are
    filtered before the shuffle.
    """
    size_ms, lateness_ms = tm.to_ms(size), tm.to_ms(lateness)
    kind = admission(size_ms, lateness_ms)
    rows = (transfers
            .select("from_account_id", "amount",
                    tm.window_start_ms("timestamp_ms", size_ms).alias("_ws"), kind.alias("_kind"))
            .where(F.col("_kind") != F.lit(DROPPED)))
    on_time = F.col("_kind") == F.lit(ON_TIME)
    totals = (rows.groupBy("_ws", "from_account_id")
              .agg(F.sum(F.when(on_time, F.col("amount"))).alias("on_time_total"),
                   F.sum("amount").alias("final_total"),
                   F.max((~on_time).cast("int")).alias("_has_late")))
    return (totals.where(F.col("_has_late") == 1)
            .select(F.timestamp_millis("_ws").alias("window_start"), "from_account_id",
                    "on_time_total", "final_total",
                    (F.col("final_total") - F.coalesce(F.col("on_time_total"), F.lit(0)))
                    .alias("correction")))
