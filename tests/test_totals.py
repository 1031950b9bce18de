"""Sender totals, windows and report lines on small inputs built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException

from ledgerlane.operators import reviews, totals
from ledgerlane.schema import TRANSFER_LINES, TRANSFER_STREAM

# The batch sample: headerless from,to,amount,time lines.
SAMPLE = [
    "1,2,1000,2018-12-31 17:01:00",
    "2,3,400,2018-12-31 17:01:01",
    "1,3,1000,2018-12-31 17:05:00",
    "1,3,200,2018-12-31 17:13:00",
    "1,3,500,2018-12-31 17:15:00",
    "3,10,200,2018-12-31 18:00:00",
]


def _lines(spark, texts):
    return spark.createDataFrame([(i, "transfer.txt", i + 1, t) for i, t in enumerate(texts)],
                                 TRANSFER_LINES)


def _transfers(spark, rows):
    at = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(s, "x", a, ms, at) for s, a, ms in rows], TRANSFER_STREAM)


def test_senders_compared_exactly_and_repeats_count(spark):
    composed, decomposed = "\u00e9", "e\u0301"
    rows = [("a", 5, 0), ("a", 5, 0), ("A", 1, 0), ("a ", 2, 0), ("0a", 3, 0), (composed, 4, 0),
            (decomposed, 6, 0), ("a", -5, 0), ("a", 0, 0)]
    got = {r.from_account_id: r.total_amount for r in
           totals.sender_totals(_transfers(spark, rows)).collect()}
    assert got == {"a": 5, "A": 1, "a ": 2, "0a": 3, composed: 4, decomposed: 6}


def test_windows_are_epoch_aligned_before_1970(spark):
    rows = [("s", 1, -1), ("s", 2, -600_000), ("s", 4, -600_001), ("s", 8, 0), ("s", 16, 599_999)]
    got = {(r.window_start, r.total_amount) for r in
           totals.window_totals(_transfers(spark, rows), dt.timedelta(minutes=10)).collect()}
    naive = dt.datetime(1970, 1, 1)
    assert got == {(naive - dt.timedelta(minutes=10), 3), (naive - dt.timedelta(minutes=20), 4),
                   (naive, 24)}


def test_weeks_start_on_thursday(spark):
    monday = int(dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc).timestamp() * 1000)
    got = totals.window_totals(_transfers(spark, [("s", 1, monday)]), dt.timedelta(days=7)).first()
    assert got.window_start.weekday() == 3


def test_overflow_is_an_error(spark):
    rows = [("s", 2**62, 0), ("s", 2**62, 0)]
    with pytest.raises(PySparkException):
        totals.sender_totals(_transfers(spark, rows)).collect()


def test_reconciliation_is_consistent(spark):
    rows = [("s", 1, 0), ("s", 2, 3_600_000), ("t", 5, 86_400_000 * 3), ("t", -5, 7)]
    got = {r.from_account_id: (r.all_time_total, r.ten_minute_sum, r.hourly_sum, r.daily_sum,
                               r.consistent)
           for r in totals.reconcile_windows(_transfers(spark, rows)).collect()}
    assert got == {"s": (3, 3, 3, 3, True), "t": (0, 0, 0, 0, True)}


def test_reconciliation_of_sizes_that_do_not_divide_each_other_and_of_odd_rows(spark):
    minute = 60_000
    sent = [("s", i, i * 7 * minute) for i in range(40)] + [("s", 4, None), ("t", None, 5), (None, 3, 9 * minute), (None, 3, 9 * minute)]
    rows = spark.createDataFrame(sent, "from_account_id string, amount long, timestamp_ms long")
    sizes = {"c": 30, "a": 10, "b": 20, "same": 10, "d": 120}
    got = totals.reconcile_windows(rows, {name: dt.timedelta(minutes=m) for name, m in sizes.items()})
    assert got.columns == ["from_account_id", "all_time_total", *sizes, "consistent"]
    assert set(map(tuple, got.collect())) == {("s", *[784] * 6, True), ("t", *[None] * 6, False), (None, *[6] * 6, True)}


def test_peaks_of_more_transfers_are_found_in_more_tasks(spark, monkeypatch):
    sent = spark.range(200).selectExpr("'a' as from_account_id", "id * 3600000 as timestamp_ms", "id % 7 as amount")
    usual = reviews.rolling_peaks(sent).collect()
    monkeypatch.setattr(reviews, "TASK_ROWS", 10)
    many = reviews.rolling_peaks(sent)
    assert many.collect() == usual
    assert "hour#" in (plan := many._jdf.queryExecution().toString()) and ", 40), REPARTITION_BY_NUM" in plan
