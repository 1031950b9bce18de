"""Panes of a whole table as one batch job: the backfill of the pane log.

The stream processor sees every row in Python.  A backfill does not need
to: a pane's total only depends on how much arrived by each millisecond, so
rows are first summed per (sender, window, arrival ms) in the JVM (a partial
aggregate before the shuffle), and only those sums reach Python, sorted by
(sender, window, arrival).  Each group is walked once in arrival order: its
deadlines are found with binary searches, and only a running total, the
pending deadline and the pane number are kept, so a group that spans many
Arrow batches costs constant memory however long its window is.

The panes are the same as the column-clock stream publishes (see
``ledgerlane.streaming.panes``).  All-time panes have a method of their own
(:mod:`ledgerlane.operators.all_time_backfill`).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlane.functions import time as tm
from ledgerlane.operators.all_time_backfill import all_time_panes
from ledgerlane.streaming.panes import EARLY, LATE, ON_TIME, PaneSettings

PANE_GROUP_ROWS = ("from_account_id string, window_start_ms bigint, total_amount bigint, "
                   "timing string, pane_index bigint, is_last boolean")

INT64_MIN, INT64_MAX = -(2**63), 2**63 - 1


def _running_totals(amounts: np.ndarray, base: int = 0) -> np.ndarray:
    """Exact running sums of ``amounts`` after ``base``; an error (like ANSI sums) past 64 bits."""
    # Every running sum is at most |base| plus the sum of magnitudes; a float
    # sum of non-negative numbers is accurate enough to tell when that is safe.
    if abs(base) + float(np.abs(amounts.astype(np.float64)).sum()) < 9.0e18:
        return base + np.cumsum(amounts)
    exact = base + np.cumsum(amounts.astype(object))
    if len(exact) and (max(exact) > INT64_MAX or min(exact) < INT64_MIN):
        raise ArithmeticError("pane total overflows 64 bits")
    return exact.astype(np.int64)


class _Panes:
    """Output columns of the panes found so far in one Arrow batch."""

    def __init__(self) -> None:
        self.cols = {"from_account_id": [], "window_start_ms": [], "total_amount": [],
                     "timing": [], "pane_index": [], "is_last": []}

    def add(self, sender, start: int, total: int, timing: str, index: int, last: bool) -> None:
        self.cols["from_account_id"].append(sender)
        self.cols["window_start_ms"].append(start)
        self.cols["total_amount"].append(total)
        self.cols["timing"].append(timing)
        self.cols["pane_index"].append(index)
        self.cols["is_last"].append(last)

    def __len__(self) -> int:
        return len(self.cols["pane_index"])

    def frame(self) -> pd.DataFrame:
        return pd.DataFrame(self.cols).astype({"window_start_ms": "int64", "total_amount": "int64",
                                               "pane_index": "int64", "is_last": "bool"})


class _GroupWalk:
    """One (sender, window) group, fed its rows in arrival order, in one or more pieces.

    On-time rows (``a < end``) run the early chain: the first row not yet
    covered sets ``due = a + early``, and the first row after ``due`` shows
    that the pane at ``due`` is complete.  When the on-time rows end, a
    pending early pane is published, then the ``ON_TIME`` pane at ``end - 1``.
    Late rows run the same chain with the late delay.
    """

    __slots__ = ("sender", "start", "end", "close", "early", "late", "total", "due", "in_late",
                 "has_on_time", "index")

    def __init__(self, settings: PaneSettings, sender, start: int) -> None:
        self.sender, self.start = sender, start
        self.end = start + settings.size_ms
        self.close = self.end + settings.lateness_ms - 1
        self.early, self.late = settings.early_ms, settings.late_ms
        self.total = 0
        self.due = None
        self.in_late = False
        self.has_on_time = False
        self.index = 0

    def _publish(self, out: _Panes, total: int, timing: str, last: bool) -> None:
        out.add(self.sender, self.start, total, timing, self.index, last)
        self.index += 1

    def _fire(self, out: _Panes, total: int) -> None:
        if self.in_late:
            self._publish(out, total, LATE, self.due >= self.close)
        elif self.due < self.end - 1:
            self._publish(out, total, EARLY, False)
        self.due = None

    def _chain(self, out: _Panes, a: np.ndarray, x: np.ndarray) -> None:
        delay = self.late if self.in_late else self.early
        running = _running_totals(x, self.total)
        i, n = 0, len(a)
        while i < n:
            if self.due is None:
                self.due = int(a[i]) + delay
            j = int(np.searchsorted(a, self.due, side="right"))
            if j >= n:
                break
            self._fire(out, self.total if j == 0 else int(running[j - 1]))
            i = j
        self.total = int(running[-1])

    def _end_on_time(self, out: _Panes) -> None:
        if self.due is not None:
            self._fire(out, self.total)
        if self.has_on_time:
            self._publish(out, self.total, ON_TIME, False)
        self.in_late = True

    def feed(self, out: _Panes, a: np.ndarray, x: np.ndarray) -> None:
        split = int(np.searchsorted(a, self.end, side="left"))
        if split:
            self.has_on_time = True
            self._chain(out, a[:split], x[:split])
        if split < len(a):
            if not self.in_late:
                self._end_on_time(out)
            self._chain(out, a[split:], x[split:])

    def finish(self, out: _Panes) -> None:
        if not self.in_late:
            self._end_on_time(out)
        elif self.due is not None:
            self._fire(out, self.total)


def partition_panes(settings: PaneSettings):
    """A ``mapInPandas`` function over partitions sorted by (sender, window, arrival).

    Every (sender, window) group is contiguous.  The group still open at the
    end of an Arrow batch carries on into the next batch as its walk state.
    """
    def run(batches):
        walk = None
        for batch in batches:
            if not len(batch):
                continue
            senders = batch["from_account_id"].to_numpy(dtype=object)
            starts = batch["_ws"].to_numpy(dtype=np.int64)
            arrivals = batch["_a"].to_numpy(dtype=np.int64)
            amounts = batch["_amount"].to_numpy(dtype=np.int64)
            new_group = np.ones(len(batch), dtype=bool)
            new_group[1:] = (senders[1:] != senders[:-1]) | (starts[1:] != starts[:-1])
            if walk is not None:
                new_group[0] = (senders[0], int(starts[0])) != (walk.sender, walk.start)
            heads = np.flatnonzero(new_group).tolist()
            bounds = heads + [len(batch)]
            out = _Panes()
            if walk is not None and bounds[0] > 0:
                walk.feed(out, arrivals[:bounds[0]], amounts[:bounds[0]])
            for lo, hi in zip(bounds[:-1], bounds[1:]):
                if walk is not None:
                    walk.finish(out)
                walk = _GroupWalk(settings, senders[lo], int(starts[lo]))
                walk.feed(out, arrivals[lo:hi], amounts[lo:hi])
            if len(out):
                yield out.frame()
        if walk is not None:
            out = _Panes()
            walk.finish(out)
            yield out.frame()

    return run


def backfill_panes(transfers: DataFrame, settings: PaneSettings) -> DataFrame:
    """Every pane of windowed or all-time sender totals under the arrival clock, as a batch plan.

    Input columns: ``from_account_id, amount, timestamp_ms, arrival_time``.
    Output: ``window_start, window_end, from_account_id, total_amount, timing,
    pane_index, is_last`` (window bounds null for all-time panes).

    Plan: filter rows past the grace period; sum per (sender, window, arrival
    ms) with a map-side partial aggregate; hash-partition the sums by (sender,
    window) and sort them within partitions; walk each partition once in
    Arrow batches.  The two shuffles are deliberate: one shuffle on (sender,
    window) would hand every raw row of a busy sender's window to one task
    before any summing, while the per-millisecond sums are spread over all
    partitions and leave at most one row per millisecond for the second.
    """
    size = settings.size_ms
    if size is None:
        panes, never = all_time_panes(transfers, settings.early_ms), F.lit(None).cast("timestamp")
        return panes.select(never.alias("window_start"), never.alias("window_end"), "from_account_id", "total_amount",
                            F.lit(EARLY).alias("timing"), "pane_index", F.lit(False).alias("is_last"))
    ws = tm.window_start_ms("timestamp_ms", size)
    kept = (transfers.select("from_account_id", "amount", ws.alias("_ws"), tm.arrival_ms("arrival_time").alias("_a"))
            .where(F.col("_a") < F.col("_ws") + F.lit(size + settings.lateness_ms)))
    per_ms = (kept.groupBy("from_account_id", "_ws", "_a")
              .agg(F.sum("amount").alias("_amount"))
              .repartition("from_account_id", "_ws")
              .sortWithinPartitions("from_account_id", "_ws", "_a"))
    panes = per_ms.mapInPandas(partition_panes(settings), PANE_GROUP_ROWS)
    return panes.select(F.timestamp_millis("window_start_ms").alias("window_start"),
                        F.timestamp_millis(F.col("window_start_ms") + F.lit(size)).alias("window_end"),
                        "from_account_id", "total_amount", "timing", "pane_index", "is_last")
