"""Streaming jobs on small landing folders: panes, restarts, validation and running totals."""

from __future__ import annotations

import datetime as dt
import glob
import os
import random
import time

import pytest
from panes_by_definition import all_time_panes, windowed_panes
from pyspark.errors import PySparkException

from ledgerlane.plans import streams
from ledgerlane.schema import BRANCH_CLOCKS, BRANCH_TRANSFERS, TRANSFER_STREAM

UTC = dt.timezone.utc
BASE_MS = int(dt.datetime(2025, 3, 1, tzinfo=UTC).timestamp() * 1000)
MINUTE = 60_000


def _rows(seed: int = 7, n: int = 240):
    """Transfers in arrival order: mostly prompt, some minutes to hours late, a few
    arriving before their event time, repeats, and one busy sender."""
    rng = random.Random(seed)
    senders = ["hub"] * 6 + ["a", "b", "c", "A", "a ", "é"]
    out = []
    for i in range(n):
        event = BASE_MS + rng.randrange(0, 6 * 60 * MINUTE)
        kind = rng.random()
        if kind < 0.7:
            arrival = event + rng.randrange(0, 30_000)
        elif kind < 0.9:
            arrival = event + rng.randrange(MINUTE, 90 * MINUTE)
        elif kind < 0.95:
            arrival = event - rng.randrange(0, 90_000)
        else:
            arrival = event + rng.randrange(2 * 60 * MINUTE, 5 * 60 * MINUTE)
        row = (rng.choice(senders), rng.choice(["x", None]), rng.randrange(-100, 10_000), event,
               arrival)
        out.append(row)
        if rng.random() < 0.05:
            out.append(row)
    return sorted(out, key=lambda r: r[4])


def _write_slices(spark, rows, folder, slices):
    size = -(-len(rows) // slices)
    for k in range(slices):
        part = rows[k * size:(k + 1) * size]
        df = spark.createDataFrame(
            [(s, t, a, e, dt.datetime.fromtimestamp(arr / 1000, UTC)) for s, t, a, e, arr in part],
            TRANSFER_STREAM)
        df.coalesce(1).write.mode("append").parquet(folder)
        time.sleep(0.05)


def _as_definition(rows):
    return [(s, e, arr, a) for s, _t, a, e, arr in rows]


def _panes_by_window(df):
    got = {}
    for r in df.collect():
        key = (r.from_account_id, int(r.window_start.replace(tzinfo=UTC).timestamp() * 1000))
        got.setdefault(key, []).append((r.timing, r.pane_index, r.total_amount, r.is_last))
    return {k: sorted(v, key=lambda p: p[1]) for k, v in got.items()}


def test_panes_survive_a_restart(spark, work):
    rows = _rows()
    landing = f"{work}/landing"
    half = len(rows) // 2
    _write_slices(spark, rows[:half], landing, 3)
    first = streams.publish_panes(spark, landing, f"{work}/job", streams.TWENTY_MINUTE_PANES,
                                  close_input=False, max_files_per_trigger=1)
    first_count = first.count()
    _write_slices(spark, rows[half:], landing, 3)
    panes = streams.publish_panes(spark, landing, f"{work}/job", streams.TWENTY_MINUTE_PANES,
                                  close_input=True, max_files_per_trigger=1)
    want = windowed_panes(_as_definition(rows), 20 * MINUTE, 60 * MINUTE, 10 * MINUTE, 5 * MINUTE)
    assert 0 < first_count < panes.count()
    assert _panes_by_window(panes) == want


def test_one_batch_equals_many(spark, work):
    rows = _rows(seed=11)
    _write_slices(spark, rows, f"{work}/one", 1)
    _write_slices(spark, rows, f"{work}/many", 4)
    one = streams.publish_panes(spark, f"{work}/one", f"{work}/job1", streams.TWENTY_MINUTE_PANES,
                                close_input=True)
    many = streams.publish_panes(spark, f"{work}/many", f"{work}/job2",
                                 streams.TWENTY_MINUTE_PANES, close_input=True, max_files_per_trigger=1)
    assert _panes_by_window(one) == _panes_by_window(many)


def test_all_time_panes(spark, work):
    rows = _rows(seed=3)
    _write_slices(spark, rows, f"{work}/landing", 2)
    panes = streams.publish_panes(spark, f"{work}/landing", f"{work}/job", streams.ALL_TIME_PANES,
                                  close_input=True, max_files_per_trigger=1)
    got = {}
    for r in panes.collect():
        assert r.timing == "EARLY" and not r.is_last and r.window_start is None
        got.setdefault(r.from_account_id, []).append((r.pane_index, r.total_amount))
    got = {k: [t for _, t in sorted(v)] for k, v in got.items()}
    assert got == all_time_panes(_as_definition(rows), 10 * MINUTE)


def test_null_sender_stops_the_stream(spark, work):
    rows = [("a", None, 5, BASE_MS, BASE_MS), (None, None, 5, BASE_MS, BASE_MS)]
    _write_slices(spark, rows, f"{work}/landing", 1)
    with pytest.raises(PySparkException, match="required field"):
        streams.read_and_stamp(spark, f"{work}/landing", f"{work}/job")


def test_read_and_stamp_resumes_without_loss_or_repeat(spark, work):
    rows = _rows(seed=5, n=60)
    landing = f"{work}/landing"
    _write_slices(spark, rows[:30], landing, 2)
    streams.read_and_stamp(spark, landing, f"{work}/job", max_files_per_trigger=1)
    _write_slices(spark, rows[30:], landing, 2)
    out = streams.read_and_stamp(spark, landing, f"{work}/job", max_files_per_trigger=1)
    got = sorted((r.from_account_id or "", r.amount, r.timestamp_ms) for r in out.collect())
    assert got == sorted((s or "", a, e) for s, _t, a, e, _arr in rows)


def test_running_sender_totals_equal_batch_totals(spark, work):
    rows = _rows(seed=9, n=80)
    landing = f"{work}/landing"
    _write_slices(spark, rows, landing, 3)
    got = streams.publish_sender_totals(spark, landing, f"{work}/job", max_files_per_trigger=1)
    want = {}
    for s, _t, a, _e, _arr in rows:
        want[s] = want.get(s, 0) + a
    assert {r.from_account_id: r.total_amount for r in got.collect()} == want


def test_upsert_stores_one_current_total_per_window(spark, work):
    rows = _rows(seed=13, n=120)
    landing = f"{work}/landing"
    _write_slices(spark, rows, landing, 3)
    streams.upsert_latest_totals(spark, landing, f"{work}/job", max_files_per_trigger=1)
    streams.upsert_latest_totals(spark, landing, f"{work}/job", close_input=True)
    want = {k: panes[-1][2] for k, panes in
            windowed_panes(_as_definition(rows), 20 * MINUTE, 60 * MINUTE, 10 * MINUTE,
                           5 * MINUTE).items()}
    stored = spark.read.parquet(f"{work}/job/latest_totals/rows").collect()
    got = {(r.from_account_id, int(r.window_start.replace(tzinfo=UTC).timestamp() * 1000)):
           r.total_amount for r in stored}
    assert got == want and len(stored) == len(want)


def test_rows_may_arrive_out_of_order(spark, work):
    rows = _rows(seed=23, n=160)
    shuffled = [row for _, row in sorted((r[4] + random.Random(i).randrange(30 * MINUTE), r) for i, r in enumerate(rows))]
    _write_slices(spark, shuffled, f"{work}/landing", 5)
    panes = streams.publish_panes(spark, f"{work}/landing", f"{work}/job", streams.TWENTY_MINUTE_PANES,
                                  disorder=30 * dt.timedelta(minutes=1), close_input=True, max_files_per_trigger=1)
    assert _panes_by_window(panes) == windowed_panes(_as_definition(rows), 20 * MINUTE, 60 * MINUTE, 10 * MINUTE, 5 * MINUTE)


def test_the_slowest_of_several_folders_sets_the_clock(spark, work):
    rows = _rows(seed=29, n=120)
    fast, slow = rows[::2], rows[1::2]
    _write_slices(spark, fast, f"{work}/fast", 1)
    _write_slices(spark, slow, f"{work}/slow", 4)
    panes = streams.publish_panes(spark, [f"{work}/fast", f"{work}/slow"], f"{work}/job", streams.TWENTY_MINUTE_PANES,
                                  close_input=True, max_files_per_trigger=1)
    assert _panes_by_window(panes) == windowed_panes(_as_definition(rows), 20 * MINUTE, 60 * MINUTE, 10 * MINUTE, 5 * MINUTE)


def test_all_time_panes_go_on_from_history_over_a_restart(spark, work):
    rows, landing = _rows(seed=31, n=80), f"{work}/landing"
    history = spark.createDataFrame([("hub", 1_000_000), ("a", -5), ("silent", 7)], "from_account_id string, total_amount long")
    _write_slices(spark, rows[:40], landing, 2)
    streams.publish_panes(spark, landing, f"{work}/job", streams.ALL_TIME_PANES, history=history, max_files_per_trigger=1)
    _write_slices(spark, rows[40:], landing, 1)
    panes = streams.publish_panes(spark, landing, f"{work}/job", streams.ALL_TIME_PANES, history=history, close_input=True)
    before = {"hub": 1_000_000, "a": -5}
    want = {s: [x + before.get(s, 0) for x in totals] for s, totals in all_time_panes(_as_definition(rows), 10 * MINUTE).items()}
    got = {}
    for r in sorted(panes.collect(), key=lambda r: r.pane_index):
        got.setdefault(r.from_account_id, []).append(r.total_amount)
    assert got == want


def test_a_branch_that_is_cut_off_keeps_windows_open(spark, work):
    def at(minute):
        return dt.datetime.fromtimestamp((BASE_MS + minute * MINUTE) / 1000, UTC)

    def send(*rows):
        spark.createDataFrame([(s, None, a, BASE_MS + e * MINUTE, b, at(arrival)) for b, s, a, e, arrival in rows],
                              BRANCH_TRANSFERS).coalesce(1).write.mode("append").parquet(f"{work}/sent")

    def announce(*ticks):
        spark.createDataFrame([(b, BASE_MS + clock * MINUTE, at(arrival)) for b, clock, arrival in ticks],
                              BRANCH_CLOCKS).coalesce(1).write.mode("append").parquet(f"{work}/said")

    def run(**options):
        return streams.publish_branch_panes(spark, f"{work}/sent", f"{work}/said", f"{work}/job", [1, 2], **options)

    send((1, "a", 100, 5, 6), (2, "a", 10, 7, 8))
    announce((1, 30, 31), (2, 9, 10))
    run()
    send((2, "a", 1, 15, 200), (1, "b", 5, 190, 191))  # branch 2 was cut off for three hours
    announce((1, 200, 201), (2, 100, 205))
    run()
    send((1, "a", 1000, 1, 210), (1, "c", 3, 199, 212))  # the first is too late
    announce((2, 215, 216))
    got = _panes_by_window(run(close_input=True))
    assert got["a", BASE_MS] == [("EARLY", 0, 110, False), ("ON_TIME", 1, 111, True)]
    assert got["b", BASE_MS + 180 * MINUTE] == [("EARLY", 0, 5, False), ("ON_TIME", 1, 5, False)]


def test_closed_stream_refuses_to_run_again(spark, work):
    landing = f"{work}/landing"
    _write_slices(spark, _rows(seed=2, n=20), landing, 1)
    streams.publish_panes(spark, landing, f"{work}/job", streams.TWENTY_MINUTE_PANES, close_input=True)
    _write_slices(spark, _rows(seed=3, n=5), landing, 1)
    with pytest.raises(RuntimeError, match="closed"):
        streams.publish_panes(spark, landing, f"{work}/job", streams.TWENTY_MINUTE_PANES)


def test_rows_behind_the_clock_are_an_error(spark, work):
    landing = f"{work}/landing"
    for i, late_s in enumerate((0, 5, 6, 1, 10)):  # the fourth file is behind the two before it
        at = BASE_MS + 1000 * late_s
        _write_slices(spark, [(f"sender {i}", None, 5, at, at)], landing, 1)
    for _ in range(2):  # the next run doesn't pass over the row either
        with pytest.raises(PySparkException, match="behind the stream's clock"):
            streams.publish_panes(spark, landing, f"{work}/job", streams.TWENTY_MINUTE_PANES,
                                  max_files_per_trigger=1)


def test_periodic_report_writes_one_file_per_window_and_pane_over_a_restart(spark, work):
    rows, landing = _rows(seed=19, n=60), f"{work}/landing"
    _write_slices(spark, rows[:30], landing, 1)
    streams.publish_periodic_report(spark, landing, f"{work}/job", streams.TWENTY_MINUTE_PANES)
    _write_slices(spark, rows[30:], landing, 1)
    log = streams.publish_periodic_report(spark, landing, f"{work}/job", streams.TWENTY_MINUTE_PANES,
                                          close_input=True).collect()
    want = windowed_panes(_as_definition(rows), 20 * MINUTE, 60 * MINUTE, 10 * MINUTE, 5 * MINUTE)
    assert len(log) == sum(map(len, want.values()))
    written = []
    for name in glob.glob(f"{work}/job/report/*.txt"):
        start, pane = os.path.basename(name)[:-4].split("-")
        written += [(int(start), int(pane), line) for line in open(name).read().splitlines()]
    assert sorted(written) == sorted(
        (int(r.window_start.replace(tzinfo=UTC).timestamp() * 1000), r.pane_index, r.value) for r in log)


def test_tick_shaped_transfer_is_rejected(spark, work):
    # A record with only an arrival time in the data folder is a broken transfer.
    rows = [("a", None, 5, BASE_MS, BASE_MS), (None, None, None, None, BASE_MS)]
    _write_slices(spark, rows, f"{work}/landing", 1)
    with pytest.raises(PySparkException, match="required field"):
        streams.publish_panes(spark, f"{work}/landing", f"{work}/job", streams.TWENTY_MINUTE_PANES)


def test_too_late_rows_go_to_a_side_table(spark, work):
    rows = _rows(seed=17, n=120)
    _write_slices(spark, rows, f"{work}/landing", 2)
    side = streams.publish_too_late(spark, f"{work}/landing", f"{work}/job",
                                    max_files_per_trigger=1)
    size, grace = 20 * MINUTE, 60 * MINUTE
    want = sorted((s, a, e) for s, _t, a, e, arr in rows if arr >= e - e % size + size + grace)
    assert want
    assert sorted((r.from_account_id, r.amount, r.timestamp_ms) for r in side.collect()) == want
