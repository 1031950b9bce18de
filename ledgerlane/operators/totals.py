"""Sums of sent amounts per sender, over all time or per fixed window.

Every total is a 64-bit sum grouped by the exact ``from_account_id``: case,
white space, quotes, leading zeros and Unicode form all tell senders apart.
Overflow raises an error (ANSI arithmetic) instead of wrapping.  The plans
are one partial aggregate before the shuffle and one final aggregate after
it, so a hot sender is pre-summed in every map task and never moves as rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlane.functions import time as tm

TEN_MINUTES = dt.timedelta(minutes=10)


def sender_amounts(transfers: DataFrame) -> DataFrame:
    """Each transfer as (sender, amount): the input of every total."""
    return transfers.select("from_account_id", "amount")


def with_event_time(transfers: DataFrame, ms_col: str = "timestamp_ms") -> DataFrame:
    """Add ``event_time``, the instant ``ms_col`` milliseconds after the epoch."""
    return transfers.withColumn("event_time", tm.event_time(ms_col))


def assign_window(transfers: DataFrame, size: dt.timedelta = TEN_MINUTES,
                  ms_col: str = "timestamp_ms") -> DataFrame:
    """Add the bounds of the one epoch-aligned window of length ``size`` holding each row."""
    start, end = tm.window_bounds(ms_col, size)
    return transfers.select("*", start, end)


def sender_totals(transfers: DataFrame) -> DataFrame:
    """All-time total per sender: ``from_account_id, total_amount``."""
    return (transfers.groupBy("from_account_id")
            .agg(F.sum("amount").alias("total_amount")))


def window_totals(transfers: DataFrame, size: dt.timedelta = TEN_MINUTES,
                  ms_col: str = "timestamp_ms", also: Sequence[str] = ()) -> DataFrame:
    """Total per sender and fixed window; a sender has no row for an empty window.

    Columns named in ``also`` are summed as well and follow the total.

    The window is grouped as its start in epoch milliseconds (a bigint key,
    cheaper to hash and sort than a struct) and turned into timestamps after
    the aggregate, on the much smaller result.
    """
    size_ms = tm.to_ms(size)
    return (transfers
            .select("from_account_id", "amount", *also,
                    tm.window_start_ms(ms_col, size_ms).alias("_ws"))
            .groupBy("_ws", "from_account_id")
            .agg(F.sum("amount").alias("total_amount"), *(F.sum(name).alias(name) for name in also))
            .select(F.timestamp_millis("_ws").alias("window_start"),
                    F.timestamp_millis(F.col("_ws") + F.lit(size_ms)).alias("window_end"),
                    "from_account_id", "total_amount", *also))


def reconcile_windows(transfers: DataFrame,
                      sizes: dict[str, dt.timedelta] | None = None,
                      ms_col: str = "timestamp_ms") -> DataFrame:
    """Check each sender's windowed totals add up to their all-time total.

    Per sender: ``all_time_total`` (summed straight from the rows), one
    ``<name>`` column per window size holding the sum of that sender's window
    totals as :func:`window_totals` reports them, and ``consistent``.

    Plan: the rows are reduced once to totals of the finest window.  Each coarser
    size is totalled from the one before it, which carries the sums of all finer
    totals along, so no totals are read twice.  The last totals and the raw
    amounts are then unioned and folded by one aggregate per sender — no joins,
    and every shuffle carries pre-aggregated rows.
    """
    sizes = sizes or {"ten_minute_sum": dt.timedelta(minutes=10),
                      "hourly_sum": dt.timedelta(hours=1),
                      "daily_sum": dt.timedelta(days=1)}
    sizes_ms = {name: tm.to_ms(size) for name, size in sizes.items()}
    finest = min(sizes_ms.values())
    if any(ms % finest for ms in sizes_ms.values()):
        raise ValueError("every window size must be a multiple of the smallest one")
    fine = window_totals(transfers, finest, ms_col)
    rows = transfers.select("from_account_id", F.col("amount").alias("all_time_total"))
    for chain in _chains(sizes_ms):
        windows = fine
        for i, name in enumerate(chain):
            if sizes_ms[name] > finest:
                finer = chain[:max(0, i - 1)]
                windows = window_totals(
                    windows.select("from_account_id", F.col("total_amount").alias("amount"),
                                   F.unix_millis("window_start").alias("timestamp_ms"), *finer), sizes_ms[name], also=finer)
                # A total is the sum of those just before it.
                windows = windows.withColumns({x: F.col("total_amount") for x in chain[:i][-1:]})
        rows = rows.unionByName(windows.select("from_account_id", *chain[:-1], F.col("total_amount").alias(chain[-1])),
                                allowMissingColumns=True)
    names = ["all_time_total", *sizes_ms]
    out = rows.groupBy("from_account_id").agg(*[F.sum(name).alias(name) for name in names])
    same = F.lit(True)
    for name in sizes_ms:
        same = same & F.coalesce(F.col(name) == F.col("all_time_total"), F.lit(False))
    return out.select("from_account_id", *names, same.alias("consistent"))


def _chains(sizes_ms: dict[str, int]) -> list[list[str]]:
    """The names of sizes, from small to large, in lists in which each size divides the next."""
    chains: list[list[str]] = []
    for name in sorted(sizes_ms, key=sizes_ms.get):
        for chain in chains:
            if sizes_ms[name] > sizes_ms[chain[-1]] and sizes_ms[name] % sizes_ms[chain[-1]] == 0:
                chain.append(name)
                break
        else:
            chains.append([name])
    return chains
