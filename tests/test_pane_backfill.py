"""The batch backfill of windowed and all-time panes against the definition of panes."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from panes_by_definition import all_time_panes, windowed_panes

from ledgerlane.operators import all_time_backfill, pane_backfill
from ledgerlane.streaming.panes import PaneSettings

MS = dt.timedelta(milliseconds=1)
SMALL = PaneSettings(20 * MS, 60 * MS, 10 * MS, 5 * MS)
BASE = 1_000_000


def _per_ms_rows(rows, size, lateness):
    """What the JVM side hands to Python: kept rows summed per (sender, window, arrival ms), sorted."""
    sums = {}
    for sender, event, arrival, amount in rows:
        start = event - event % size
        if arrival < start + size + lateness:
            key = (sender, start, arrival)
            sums[key] = sums.get(key, 0) + amount
    return pd.DataFrame([(s, w, a, x) for (s, w, a), x in sorted(sums.items())],
                        columns=["from_account_id", "_ws", "_a", "_amount"])


def _walk(frame: pd.DataFrame, cuts: list[int], pane_settings: PaneSettings = SMALL) -> dict:
    """Run the partition walker over ``frame`` cut into batches at ``cuts``."""
    bounds = [0] + sorted(set(c for c in cuts if 0 < c < len(frame))) + [len(frame)]
    batches = [frame.iloc[lo:hi].reset_index(drop=True) for lo, hi in zip(bounds[:-1], bounds[1:])]
    out: dict = {}
    for part in pane_backfill.partition_panes(pane_settings)(iter(batches)):
        for r in part.itertuples(index=False):
            out.setdefault((r.from_account_id, r.window_start_ms), []).append(
                (r.timing, r.pane_index, r.total_amount, bool(r.is_last)))
    return out


rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(-40, 120), st.integers(-5, 150),
              st.integers(-50, 1000)).map(lambda r: (r[0], BASE + r[1], BASE + r[1] + r[2], r[3])),
    max_size=60)


@settings(max_examples=300, deadline=None)
@given(rows_strategy, st.lists(st.integers(0, 60), max_size=8))
def test_partition_walker_matches_definition(rows, cuts):
    frame = _per_ms_rows(rows, 20, 60)
    assert _walk(frame, cuts) == windowed_panes(rows, 20, 60, 10, 5)


@settings(max_examples=200, deadline=None)
@given(rows_strategy, st.lists(st.integers(0, 60), max_size=8))
def test_partition_walker_with_short_grace_and_long_delays(rows, cuts):
    # Window 30, grace 10, early delay 35 (past the window end), late delay 12 (past the grace).
    frame = _per_ms_rows(rows, 30, 10)
    got = _walk(frame, cuts, PaneSettings(30 * MS, 10 * MS, 35 * MS, 12 * MS))
    assert got == windowed_panes(rows, 30, 10, 35, 12)


def _batches(rows: list[tuple], names: str, cuts: list[int]) -> Iterator[pa.RecordBatch]:
    """Sorted rows, missing values first, as record batches cut at ``cuts``."""
    rows = sorted(rows, key=lambda r: (r[0], r[1], r[2] is not None, r[2]))
    types = [pa.string(), *[pa.int64()] * (len(names.split()) - 1)]
    columns = list(zip(*rows)) or [()] * len(types)
    table = pa.table([pa.array(x, t) for x, t in zip(columns, types)], names.split())
    bounds = [0, *sorted({c for c in cuts if 0 < c < len(rows)}), len(rows)]
    return iter([b for lo, hi in zip(bounds, bounds[1:]) for b in table.slice(lo, hi - lo).to_batches()])


def _all_time_in_blocks(rows: list[tuple], delay: int, cuts: list[int]) -> dict[str, list[int]]:
    """The steps of the all-time backfill, one after the other."""
    sums = {}
    for sender, _event, arrival, amount in rows:
        key = (sender, arrival // (delay * all_time_backfill.BLOCK_DELAYS), arrival)
        sums[key] = sums.get(key, 0) + amount
    sums = [(*key, amount) for key, amount in sums.items()]

    def values(batches):
        return [tuple(row.values()) for batch in batches for row in batch.to_pylist()]

    ways = values(all_time_backfill._ways_through(delay)(_batches(sums, "sender block arrival amount", cuts)))
    entries = values(all_time_backfill._enter_blocks(delay)(_batches(ways, "sender block since due panes amount", cuts)))
    both = entries + [(s, b, a, None, x, None) for s, b, a, x in sums]
    panes = values(all_time_backfill._publish(delay)(_batches(both, "sender block arrival due amount index", cuts)))
    out = {}
    for sender, total, index in sorted(panes, key=lambda p: p[2]):
        out.setdefault(sender, []).append(total)
        assert len(out[sender]) == index + 1
    return out


@settings(max_examples=400, deadline=None)
@given(rows_strategy, st.lists(st.integers(0, 60), max_size=8), st.sampled_from([1, 2, 3, 10]))
def test_all_time_panes_in_blocks_match_definition(rows, cuts, delay):
    assert _all_time_in_blocks(rows, delay, cuts) == all_time_panes(rows, delay)


def test_all_time_panes_of_a_sender_without_a_pause():
    rows = [("busy", 0, BASE + i, i % 7 - 3) for i in range(2000)] + [("rare", 0, BASE + i * 500, 1) for i in range(5)]
    assert _all_time_in_blocks(rows, 10, [700, 1500]) == all_time_panes(rows, 10)


def test_group_cut_by_every_batch_boundary():
    # One window whose rows land in single-row batches, then a second sender.
    rows = [("a", BASE, BASE + i, 1) for i in range(0, 30, 3)] + [("b", BASE, BASE + 1, 5)]
    frame = _per_ms_rows(rows, 20, 60)
    assert _walk(frame, list(range(len(frame)))) == windowed_panes(rows, 20, 60, 10, 5)


def test_backfill_in_spark_with_tiny_arrow_batches(spark):
    ms = 1000
    base = 1_700_000_000_000 - 1_700_000_000_000 % (20 * 60 * ms)
    minute = 60 * ms
    # Hand-made transfers: repeated rows in one millisecond, negative amounts,
    # senders that differ only by case and spaces, a row before 1970, a late
    # row, and a row after the grace period.
    rows = [
        ("acc", base + 1, base + 1, 100),
        ("acc", base + 1, base + 1, 100),
        ("acc", base + 2, base + 5 * minute, -30),
        ("Acc", base + 2, base + 2, 7),
        (" acc", base + 2, base + 2, 8),
        ("acc", base + 3, base + 25 * minute, 50),
        ("acc", base + 4, base + 100 * minute, 999),
        ("old", -5 * minute, -5 * minute + 10, 3),
    ]
    df = spark.createDataFrame(
        [(s, x, e, dt.datetime.fromtimestamp(a / 1000, dt.timezone.utc)) for s, e, a, x in rows],
        "from_account_id string, amount bigint, timestamp_ms bigint, arrival_time timestamp")
    settings_20 = PaneSettings(dt.timedelta(minutes=20), dt.timedelta(minutes=60),
                               dt.timedelta(minutes=10), dt.timedelta(minutes=5))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    try:
        got_rows = pane_backfill.backfill_panes(df, settings_20).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    size = 20 * minute
    got: dict = {}
    for r in got_rows:
        start = round(r.window_start.timestamp() * 1000)
        assert r.window_end - r.window_start == dt.timedelta(minutes=20)
        got.setdefault((r.from_account_id, start), []).append(
            (r.timing, r.pane_index, r.total_amount, r.is_last))
    got = {k: sorted(v, key=lambda p: p[1]) for k, v in got.items()}
    assert got == windowed_panes(rows, size, 60 * minute, 10 * minute, 5 * minute)


def test_one_busy_window_over_many_batches_equals_one_batch():
    # A sender with a row in every millisecond of a window and its grace
    # period: one group of 80 rows per window length, cut into 1-row batches.
    rows = [("busy", BASE, BASE + i, (i % 7) - 3) for i in range(80)]
    frame = _per_ms_rows(rows, 20, 60)
    assert len(frame) == 80
    assert _walk(frame, list(range(80))) == _walk(frame, []) == windowed_panes(rows, 20, 60, 10, 5)


def test_running_totals_are_exact_near_64_bits():
    big = 2**62
    amounts = np.array([big, -big, big, big - 1, -5], dtype=np.int64)
    assert list(pane_backfill._running_totals(amounts)) == [big, 0, big, 2 * big - 1, 2 * big - 6]
    with pytest.raises(ArithmeticError):
        pane_backfill._running_totals(np.array([big, big], dtype=np.int64))
