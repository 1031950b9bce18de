"""The pane rule against the definition of panes, on generated and hand-made rows."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from panes_by_definition import all_time_panes, windowed_panes

from ledgerlane.streaming.panes import PaneSettings, all_time, run_rule

MS = dt.timedelta(milliseconds=1)
SMALL = PaneSettings(20 * MS, 60 * MS, 10 * MS, 5 * MS)
BASE = 1_000_000


def _by_rule(rows, pane_settings):
    per_sender = defaultdict(list)
    for sender, event, arrival, amount in rows:
        per_sender[sender].append((event, arrival, amount))
    out = {}
    for sender, srows in per_sender.items():
        for start, timing, index, total, last in run_rule(pane_settings, srows):
            out.setdefault((sender, start), []).append((timing, index, total, last))
    return out


rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 120), st.integers(-5, 150),
              st.integers(-50, 1000)).map(lambda r: (r[0], BASE + r[1], BASE + r[1] + r[2], r[3])),
    max_size=40)


@settings(max_examples=300, deadline=None)
@given(rows_strategy)
def test_windowed_rule_matches_definition(rows):
    want = windowed_panes(rows, 20, 60, 10, 5)
    got = _by_rule(rows, SMALL)
    assert got == want


@settings(max_examples=200, deadline=None)
@given(rows_strategy)
def test_all_time_rule_matches_definition(rows):
    want = all_time_panes(rows, 10)
    got = {sender: [p[2] for p in sorted(panes, key=lambda p: p[1])]
           for (sender, _), panes in _by_rule(rows, all_time(10 * MS)).items()}
    assert got == want


def test_deadline_equal_to_arrival_is_included():
    # Deadline at BASE + 10; a row arriving exactly then joins the early pane.
    rows = [(BASE, BASE, 100), (BASE, BASE + 10, 50), (BASE, BASE + 11, 1)]
    panes = run_rule(SMALL, rows)
    assert panes[0][1:] == ("EARLY", 0, 150, False)


def test_unchanged_on_time_pane_is_still_published():
    rows = [(BASE, BASE + 1, 7)]
    timings = [(p[1], p[3]) for p in run_rule(SMALL, rows)]
    assert timings == [("EARLY", 7), ("ON_TIME", 7)]


def test_late_rows_then_close_marks_last_pane():
    start = BASE
    rows = [(start, start + 1, 100), (start, start + 25, 50), (start, start + 77, 100)]
    panes = run_rule(SMALL, rows)
    assert [(p[1], p[3], p[4]) for p in panes] == [
        ("EARLY", 100, False), ("ON_TIME", 100, False), ("LATE", 150, False), ("LATE", 250, True)]


def test_row_after_grace_period_is_dropped():
    rows = [(BASE, BASE + 1, 1), (BASE, BASE + 80, 1000)]
    assert [p[3] for p in run_rule(SMALL, rows)] == [1, 1]
