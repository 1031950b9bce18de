"""Panes computed straight from their definition, one window at a time, for comparison.

For each (sender, window [s, e)) with grace ``L``: rows arriving at ``a < e``
are on time, ``e <= a < e + L`` late, later ones dropped.  Early deadlines are
``t1 = min(a) + E`` over on-time rows, then ``min(a > t) + E``; each ``t < e - 1``
gives an EARLY pane.  On-time rows give one ON_TIME pane at ``e - 1``.  Late rows
give LATE panes with ``D`` the same way, last when ``t >= e + L - 1``.  A pane
at ``t`` totals kept rows with ``a <= t``; panes are numbered by ``t``.
"""

from __future__ import annotations

from collections import defaultdict


def deadlines(arrivals: list[int], delay: int) -> list[int]:
    out: list[int] = []
    for a in sorted(arrivals):
        if not out or a > out[-1]:
            out.append(a + delay)
    return out


def windowed_panes(rows, size, lateness, early, late):
    """rows: (sender, event_ms, arrival_ms, amount) -> {(sender, start): [(timing, index, total, last)]}."""
    groups = defaultdict(list)
    for sender, event, arrival, amount in rows:
        start = event - event % size
        if arrival < start + size + lateness:
            groups[(sender, start)].append((arrival, amount))
    out = {}
    for (sender, start), kept in groups.items():
        end = start + size
        on = [a for a, _ in kept if a < end]
        lt = [a for a, _ in kept if a >= end]
        panes = [(t, "EARLY", False) for t in deadlines(on, early) if t < end - 1]
        if on:
            panes.append((end - 1, "ON_TIME", False))
        panes += [(t, "LATE", t >= end + lateness - 1) for t in deadlines(lt, late)]
        panes.sort()
        out[(sender, start)] = [(timing, i, sum(x for a, x in kept if a <= t), last)
                                for i, (t, timing, last) in enumerate(panes)]
    return out


def all_time_panes(rows, delay):
    """rows: (sender, event_ms, arrival_ms, amount) -> {sender: [totals in deadline order]}."""
    by_sender = defaultdict(list)
    for sender, _event, arrival, amount in rows:
        by_sender[sender].append((arrival, amount))
    return {s: [sum(x for a, x in kept if a <= t) for t in deadlines([a for a, _ in kept], delay)]
            for s, kept in by_sender.items()}
