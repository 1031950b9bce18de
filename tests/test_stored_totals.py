"""Totals that are stored between runs, and reviews of senders."""

from __future__ import annotations

import datetime as dt

import pytest
import regex
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ledgerlane.operators import reviews
from ledgerlane.plans import nightly
from ledgerlane.sinks.day_table import DayTable

MONDAY, TUESDAY = dt.date(2025, 3, 3), dt.date(2025, 3, 4)


def test_a_repeated_or_interrupted_change_of_a_day_table_changes_nothing_else(spark, work):
    columns = spark.createDataFrame([], "key string, n long").schema

    def largest(rows):
        return rows.groupBy("day", "key").agg(F.max("n").alias("n")).select("key", "n", "day")

    def change(rows, name):
        DayTable(spark, work, columns).merge(spark.createDataFrame(rows, "key string, n long, day date"), largest, name)

    def stored():
        return sorted(map(tuple, DayTable(spark, work, columns).read().collect()))

    assert stored() == []
    change([("a", 1, MONDAY), ("b", 2, MONDAY), ("a", 5, TUESDAY)], "1")
    for _ in range(2):
        change([("a", 3, MONDAY), ("b", 1, MONDAY)], "2")
        assert stored() == [("a", 3, MONDAY), ("a", 5, TUESDAY), ("b", 2, MONDAY)]
    # The third change stops before its rows are in place; the fourth puts them there first.
    table = DayTable(spark, work, columns)
    table._put_in_place = lambda: None
    table.merge(spark.createDataFrame([("c", 9, TUESDAY)], "key string, n long, day date"), largest, "3")
    assert ("c", 9, TUESDAY) not in stored()
    change([("a", 6, TUESDAY)], "4")
    assert stored() == [("a", 3, MONDAY), ("a", 6, TUESDAY), ("b", 2, MONDAY), ("c", 9, TUESDAY)]


def test_nightly_runs_correct_totals_and_can_be_repeated(spark, work):
    def add(day, *lines):
        rows = [(i, f"exports/{day:%Y/%m/%d}/x.txt", i + 1, line) for i, line in enumerate(lines)]
        nightly.add_export_day(spark, spark.createDataFrame(rows, "line_id long, file_name string, line_no long, line string"),
                               f"{work}/totals", day)

    def updates():
        return sorted((r.run_day, r.window_start.minute, r.from_account_id, r.previous_total, r.total_amount)
                      for r in nightly.read_updates(spark, f"{work}/totals").collect())

    monday = ["a,b,5,2025-03-03 10:01:00", "a,b,7,2025-03-03 10:09:59", "b,a,1,2025-03-03 10:10:00"]
    tuesday = ["a,b,-2,2025-03-03 10:05:00", "b,a,4,2025-03-04 00:00:00"]
    add(MONDAY, *monday)
    add(TUESDAY, *tuesday)
    want = [(MONDAY, 0, "a", None, 12), (MONDAY, 10, "b", None, 1), (TUESDAY, 0, "a", 12, 10), (TUESDAY, 0, "b", None, 4)]
    assert updates() == want
    add(TUESDAY, *tuesday)
    add(MONDAY, *monday)
    assert updates() == want
    with pytest.raises(PySparkException, match=r"2025/03/05/x.txt:2 \(bad_amount\)"):
        add(dt.date(2025, 3, 5), "a,b,1,2025-03-05 10:00:00", "a,b,1.5,2025-03-05 10:00:00")
    assert updates() == want
    current = nightly.current_totals(nightly.read_updates(spark, f"{work}/totals")).collect()
    assert sorted((r.from_account_id, r.total_amount) for r in current) == [("a", 10), ("b", 1), ("b", 4)]


def test_look_alike_senders(spark):
    sent = [("straße", 5), ("STRASSE", 1), ("STRASSE", 1), (" 0ab", 3), ("AB ", 4), ("ab\x1c", 9), ("a b", 2), ("A  b", 2),
            ("00", 1), ("", 2), (" ", 4), ("i", 1), ("I", 1), ("ı", 1), ("é", 7), ("é", 8), ("alone", 1)]
    groups = {}
    for sender, amount in sent:
        base = regex.sub(r"^\p{White_Space}+|\p{White_Space}+\Z", "", sender).lstrip("0").upper()
        groups.setdefault(base, {}).setdefault(sender, []).append(amount)
    want = set()
    for base, ids in groups.items():
        if len(ids) > 1:
            main = min(ids, key=lambda x: (-len(ids[x]), x))
            total = sum(map(sum, ids.values()))
            want.add((base, tuple(sorted(ids)), main, total, total - sum(ids[main])))
    got = reviews.look_alike_senders(spark.createDataFrame(sent, "from_account_id string, amount long")).collect()
    assert {(r[0], tuple(r[1]), *r[2:]) for r in got} == want
    assert len(got) == len(want) == 4


def test_rolling_peaks_across_midnight(spark):
    hour = 3_600_000
    sent = [("a", 10, 23 * hour), ("a", 20, 25 * hour), ("a", 25, 60 * hour), ("a", -3, 47 * hour - 1), ("a", 4, 47 * hour),
            ("b", -5, -hour), ("b", -9, 0), ("c", 1, 5), ("c", 1, 5), ("c", 2, 5 + 24 * hour)]
    rows = spark.createDataFrame(sent, "from_account_id string, amount long, timestamp_ms long")
    got = {r.from_account_id: (int(r.peak_end.replace(tzinfo=dt.timezone.utc).timestamp() * 1000), r.peak_amount, r.n_transfers)
           for r in reviews.rolling_peaks(rows).collect()}
    assert got == {"a": (25 * hour, 30, 2), "b": (-hour, -5, 1), "c": (5, 2, 2)}


def test_rolling_peaks_are_the_same_for_busy_senders_and_leave_out_rows_without_sender_or_time(spark, monkeypatch):
    hour = 3_600_000
    sent = [(f"s{i % 9}", i * i % 11 - 2, i * 2 * hour // 3) for i in range(99)]
    sent += sent[:7] + [("s1", 50, None), (None, 70, hour), ("timeless", 1, None), ("no amount", None, 2 * hour), ("one", 4, -hour)]
    rows = spark.createDataFrame(sent, "from_account_id string, amount long, timestamp_ms long")
    want = {("no amount", 2 * hour, None, 1), ("one", -hour, 4, 1)}
    for sender in (f"s{i}" for i in range(9)):
        own = [(at, amount) for who, amount, at in sent if who == sender and at is not None]
        sums = [(sum(a for t, a in own if at - 24 * hour < t <= at), -at, sum(at - 24 * hour < t <= at for t, _ in own)) for at, _ in own]
        amount, before, n = max(sums)
        want.add((sender, -before, amount, n))
    for task_rows in (reviews.TASK_ROWS, 100):  # of 100, more than 10 are too many for one sender
        monkeypatch.setattr(reviews, "TASK_ROWS", task_rows)
        got = reviews.rolling_peaks(rows).selectExpr("from_account_id", "unix_millis(peak_end)", "peak_amount", "n_transfers")
        assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_rolling_peaks_take_one_shuffle_unless_senders_are_busy(spark):
    rows = spark.range(40).selectExpr("concat('s', id) as from_account_id", "id as amount", "id as timestamp_ms")
    assert reviews.rolling_peaks(rows)._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
