"""When accumulating panes of per-sender totals are published.

A pane is one publication of a sender's total in one window.  Panes
accumulate: each holds the sum of every row admitted so far, and a consumer
keeps the latest.  Two clocks decide.  Rows arrive, and delays run, on the
*arrival clock* ``a`` (epoch milliseconds).  Windows end on the *watermark*,
the event time up to which rows are expected to be there.  The rule only needs
to know when, on the arrival clock, the watermark reached a window's ends: let
``c`` be the last moment before it reached the window's end, and ``g`` the last
one before it reached the end plus the grace period.  Then, with early delay
``E`` and late delay ``D``:

* a row with ``a <= c`` is on time, one with ``c < a <= g`` late, later ones are
  dropped;
* the first on-time row not yet covered by an early pane sets a deadline
  ``t = a + E``; when the clock has passed ``t``, an ``EARLY`` pane with all rows
  up to ``t`` is published if ``t < c``;
* an ``ON_TIME`` pane is published once at ``c`` if the window had any on-time
  row, even if nothing changed since the last pane;
* late rows set deadlines the same way with ``D``; each one publishes a ``LATE``
  pane;
* a pane at ``t >= g`` is the window's last (``is_last``), and the window's state
  is freed once the clock has passed ``g``.

When the arrival clock is itself the watermark, ``c`` is the last millisecond of
the window and ``g`` the last one of the grace period.  The all-time variant has
one window that never ends: only ``EARLY`` panes, and none is the last.

``pane_index`` numbers a window's panes from 0 in publication order.

:class:`Totals` applies the rule to many senders and windows at once.  Rows
wait in it, summed per millisecond, until the clock has passed them, so they may
come in any order.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa

from ledgerlane.functions import time as tm

EARLY = "EARLY"
ON_TIME = "ON_TIME"
LATE = "LATE"
TIMINGS = (EARLY, ON_TIME, LATE)

NONE = np.iinfo(np.int64).min
NEVER = np.iinfo(np.int64).max


@dataclasses.dataclass(frozen=True)
class PaneSettings:
    """Window length (``None`` for all time), grace period and the two firing delays."""

    window: dt.timedelta | None
    lateness: dt.timedelta
    early_delay: dt.timedelta
    late_delay: dt.timedelta

    @property
    def size_ms(self) -> int | None:
        return None if self.window is None else tm.to_ms(self.window)

    @property
    def lateness_ms(self) -> int:
        return tm.to_ms(self.lateness)

    @property
    def early_ms(self) -> int:
        return tm.to_ms(self.early_delay)

    @property
    def late_ms(self) -> int:
        return tm.to_ms(self.late_delay)


def all_time(delay: dt.timedelta) -> PaneSettings:
    """Settings of the all-time total published ``delay`` after the first unreported row."""
    return PaneSettings(None, dt.timedelta(0), delay, delay)


# From window ends to the last moments before the watermark reached them and
# their grace periods' ends; NEVER where it has not yet.
Closings = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def arrival_closings(settings: PaneSettings) -> Closings:
    """Windows end when the arrival clock itself reaches their end."""
    return lambda ends: (ends - 1, ends + settings.lateness_ms - 1)


PANES = pa.schema([("from_account_id", pa.string()), ("window_start_ms", pa.int64()), ("total_amount", pa.int64()),
                   ("timing", pa.string()), ("pane_index", pa.int64()), ("is_last", pa.bool_())])
GROUPS = pa.schema([("sender", pa.string()), ("start", pa.int64()), ("total", pa.int64()), ("due", pa.int64()),
                    ("index", pa.int64()), ("has_on_time", pa.bool_()), ("on_time_done", pa.bool_())])
ROWS = pa.schema([("sender", pa.string()), ("start", pa.int64()), ("arrival", pa.int64()), ("amount", pa.int64())])
_NEW_GROUP = {"total": 0, "due": NONE, "index": 0, "has_on_time": False, "on_time_done": False}


def check_sums(group: np.ndarray, amount: np.ndarray, total: np.ndarray) -> None:
    """An error (like ANSI sums) if any running total leaves 64 bits; sums wrap silently otherwise."""
    reach = np.abs(total.astype(float)) + np.bincount(group, np.abs(amount.astype(float)), len(total))
    for g in np.flatnonzero(reach > 9.0e18):
        running = int(total[g])
        for x in amount[group == g].tolist():
            running += x
            if not -(2**63) <= running < 2**63:
                raise ArithmeticError("pane total overflows 64 bits")


class Totals:
    """The running totals of some senders and windows, and the rows that wait for the clock."""

    def __init__(self, settings: PaneSettings, groups: pa.Table | None = None, rows: pa.Table | None = None) -> None:
        self.settings = settings
        self.sender = pa.array([], pa.string())
        self.state = {f.name: np.zeros(0, f.type.to_pandas_dtype()) for f in GROUPS if f.name != "sender"}
        self.group = np.zeros(0, np.int64)
        self.arrival, self.amount = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if groups is not None and groups.num_rows:
            self.sender = groups.column("sender").combine_chunks()
            self.state = {k: groups.column(k).to_numpy() for k in self.state}
        if rows is not None and rows.num_rows:
            self.add(rows)

    def __len__(self) -> int:
        return len(self.sender)

    def groups(self) -> pa.Table:
        return pa.table([self.sender, *(pa.array(x) for x in self.state.values())], schema=GROUPS)

    def rows(self) -> pa.Table:
        """The rows that still wait."""
        return pa.table([self.sender.take(pa.array(self.group)), pa.array(self.state["start"][self.group]),
                         pa.array(self.arrival), pa.array(self.amount)], schema=ROWS)

    def add(self, rows: pa.Table) -> None:
        """Let rows (see ``ROWS``) wait; senders and windows not seen before start from nothing."""
        old = len(self)
        sender = pa.chunked_array([self.sender, *rows.column("sender").chunks]).combine_chunks()
        start = np.concatenate([self.state["start"], rows.column("start").to_numpy()])
        starts, place = np.unique(start, return_inverse=True)
        key = sender.dictionary_encode().indices.to_numpy().astype(np.int64) * len(starts) + place
        _, first, number = np.unique(key, return_index=True, return_inverse=True)
        known = first < old
        for name, new in _NEW_GROUP.items():
            column = np.full(len(first), new, self.state[name].dtype)
            column[known] = self.state[name][first[known]]
            self.state[name] = column
        self.sender, self.state["start"] = sender.take(pa.array(first)), start[first]
        self.group = np.concatenate([number[:old][self.group], number[old:]])
        self.arrival = np.concatenate([self.arrival, rows.column("arrival").to_numpy()])
        self.amount = np.concatenate([self.amount, rows.column("amount").to_numpy()])

    def start_from(self, sender: pa.Array, total: np.ndarray) -> None:
        """Begin all-time totals of senders not seen before with what they sent earlier."""
        new = {k: np.full(len(total), v, self.state[k].dtype) for k, v in {**_NEW_GROUP, "start": 0}.items()}
        new["total"] = total
        self.sender = pa.concat_arrays([self.sender, sender])
        self.state = {k: np.concatenate([x, new[k]]) for k, x in self.state.items()}

    def ends(self) -> np.ndarray:
        """Each group's window end; NEVER for all-time totals."""
        size = self.settings.size_ms
        return np.full(len(self), NEVER) if size is None else self.state["start"] + size

    def _closings(self, closings: Closings) -> tuple[np.ndarray, np.ndarray]:
        if self.settings.size_ms is None:
            return self.ends(), self.ends()
        on_time, late = closings(self.ends())
        return np.where(self.state["on_time_done"], NONE, on_time), late

    def next_moment(self, closings: Closings) -> int:
        """The first moment after which there is something to do, as far as is known; NEVER if there is none."""
        if not len(self):
            return NEVER
        on_time, late = self._closings(closings)
        times = [np.where(self.state["due"] == NONE, NEVER, self.state["due"]).min(),
                 np.where(self.state["on_time_done"], late, on_time).min()]
        if len(self.arrival):
            times.append(self.arrival.min() + min(self.settings.early_ms, self.settings.late_ms))
        return int(min(times))

    def _run_deadlines(self, rows: np.ndarray, due: np.ndarray, delay: int, until: np.ndarray, found: list,
                       timing: int) -> np.ndarray:
        """Follow every group's deadlines over its ``rows``; publish those before ``until`` and return the pending ones."""
        n, total = len(self), self.state["total"]
        group, arrival, amount = self.group[rows], self.arrival[rows], self.amount[rows]
        check_sums(group, amount, total)
        first, past = np.searchsorted(group, np.arange(n)), np.searchsorted(group, np.arange(n), "right")
        moments, rank = np.unique(arrival, return_inverse=True)
        width = len(moments) + 1
        key = group * width + rank
        running = np.append(0, np.cumsum(amount))
        at, due = first.copy(), due.copy()
        g = np.flatnonzero((due != NONE) | (at < past))
        while len(g):
            new = g[due[g] == NONE]
            due[new] = arrival[at[new]] + delay
            at[g] = np.searchsorted(key, g * width + np.searchsorted(moments, due[g], "right"))
            g = g[due[g] < until[g]]
            found.append((g, due[g], total[g] + running[at[g]] - running[first[g]], np.full(len(g), timing)))
            due[g] = NONE
            g = g[at[g] < past[g]]
        self.state["total"] = total + running[past] - running[first]
        return due

    def advance(self, clock: int, closings: Closings) -> pa.Table:
        """Publish every pane whose time is before ``clock``; all rows up to ``clock`` must have been added."""
        s = self.state
        on_time, late = self._closings(closings)
        waits = self.arrival > clock
        rows = np.flatnonzero(~waits)
        rows = rows[np.lexsort((self.arrival[rows], self.group[rows]))]
        own, a = self.group[rows], self.arrival[rows]
        found = []

        prompt = rows[a <= on_time[own]]
        s["has_on_time"] = s["has_on_time"] | (np.bincount(self.group[prompt], minlength=len(self)) > 0)
        early = np.where(s["on_time_done"], NONE, s["due"])
        early = self._run_deadlines(prompt, early, self.settings.early_ms, np.minimum(on_time, clock), found, 0)
        ended = ~s["on_time_done"] & (on_time < clock)
        g = np.flatnonzero(ended & s["has_on_time"])
        found.append((g, on_time[g], s["total"][g], np.full(len(g), 1)))
        s["due"] = np.where(s["on_time_done"], s["due"], np.where(ended, NONE, early))
        s["on_time_done"] = s["on_time_done"] | ended

        closed = late < clock
        tardy = rows[(a > on_time[own]) & (a <= late[own])]
        pending = np.where(s["on_time_done"], s["due"], NONE)
        pending = self._run_deadlines(tardy, pending, self.settings.late_ms, np.where(closed, NEVER, clock), found, 2)
        s["due"] = np.where(s["on_time_done"], pending, s["due"])

        panes = self._panes(found, late)
        kept = np.flatnonzero(~closed)
        number = np.cumsum(~closed) - 1
        waits &= ~closed[self.group]
        self.group, self.arrival, self.amount = number[self.group[waits]], self.arrival[waits], self.amount[waits]
        self.sender, self.state = self.sender.take(pa.array(kept)), {k: x[kept] for k, x in s.items()}
        return panes

    def _panes(self, found: list, late: np.ndarray) -> pa.Table:
        g, time, total, timing = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((timing, time, g))
        g, time, total, timing = g[order], time[order], total[order], timing[order]
        first = np.searchsorted(g, g)
        index = self.state["index"][g] + np.arange(len(g)) - first
        self.state["index"] = self.state["index"] + np.bincount(g, minlength=len(self))
        is_last = (time >= late[g]) & (late[g] != NEVER)
        return pa.table([self.sender.take(pa.array(g)), pa.array(self.state["start"][g]), pa.array(total),
                         pa.array(np.array(TIMINGS, object)[timing], pa.string()), pa.array(index), pa.array(is_last)],
                        schema=PANES)


def run_rule(settings: PaneSettings, rows: Iterable[tuple[int, int, int]],
             final_clock: int | None = None) -> list[tuple[int, str, int, int, bool]]:
    """Apply the rule to one sender's rows ``(event_ms, arrival_ms, amount)``, with one clock for both.

    Rows may come in any order.  The clock runs to ``final_clock`` (past every
    deadline when omitted).  Returns ``(window_start_ms, timing, pane_index,
    total, is_last)`` for every pane, window by window.  For tests and small tools.
    """
    size = settings.size_ms
    rows = [("", 0 if size is None else e - e % size, a, x) for e, a, x in rows]
    totals = Totals(settings, rows=pa.table([list(x) for x in zip(*rows)], schema=ROWS) if rows else None)
    panes = totals.advance(final_clock if final_clock is not None else 1 << 62, arrival_closings(settings))
    return [(x["window_start_ms"], x["timing"], x["pane_index"], x["total_amount"], x["is_last"]) for x in panes.to_pylist()]
