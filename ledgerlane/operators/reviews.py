"""Reviews of a whole transfer table.

Account statements, repeated records, the price of a grace period, peaks of
sending and ids that look alike.  All but the peaks sum up in the map tasks first, so a very busy account
sends a few rows per task through the shuffle, not its transfers; the peaks spread these over many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlane.functions import time as tm

TASK_ROWS = 1_000_000  # that one task sorts


def _in_small_tasks(rows: DataFrame, n: int, *keys: str) -> DataFrame:
    """Deal ``n`` rows to tasks by ``keys``, to more than usual if these would get over ``TASK_ROWS`` each."""
    tasks = -(-n // TASK_ROWS)
    return rows.repartition(tasks, *keys) if tasks > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) else rows


def daily_statements(transfers: DataFrame) -> DataFrame:
    """``day, account_id, sent, received, net_to_date`` per UTC day on which an account sent or received.

    ``net_to_date`` is what the account received less what it sent, up to and
    including that day.  A transfer without a receiver is credited to nobody;
    one to the sender itself counts on both sides.
    """
    day = F.date_from_unix_date((tm.window_start_ms("timestamp_ms", tm.DAY_MS) / tm.DAY_MS).cast("int"))
    nothing = F.lit(0).cast("bigint")
    sides = F.array(F.struct(F.col("from_account_id").alias("account_id"), F.col("amount").alias("sent"),
                             nothing.alias("received")),
                    F.struct(F.col("to_account_id").alias("account_id"), nothing.alias("sent"),
                             F.col("amount").alias("received")))
    daily = (transfers.select(day.alias("day"), F.inline(sides))
             .where(F.col("account_id").isNotNull())
             .groupBy("day", "account_id").agg(F.sum("sent").alias("sent"), F.sum("received").alias("received")))
    to_date = Window.partitionBy("account_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("net_to_date", F.sum(F.col("received") - F.col("sent")).over(to_date))


def repeated_transfers(transfers: DataFrame) -> DataFrame:
    """Transfers recorded more than once, and what the copies add to their sender's total.

    Records are the same transfer when sender, receiver, amount and event time
    are equal; two missing receivers are equal.  Output: those four columns,
    ``n_records, first_arrival, last_arrival, extra_amount``.
    """
    return (transfers.groupBy("from_account_id", "to_account_id", "amount", "timestamp_ms")
            .agg(F.count(F.lit(1)).alias("n_records"), F.min("arrival_time").alias("first_arrival"),
                 F.max("arrival_time").alias("last_arrival"))
            .where(F.col("n_records") > 1)
            .withColumn("extra_amount", F.col("amount") * (F.col("n_records") - 1)))


def grace_period_profile(transfers: DataFrame, size: dt.timedelta = dt.timedelta(minutes=10)) -> DataFrame:
    """What each further hour of allowed lateness saves, and what would still be dropped.

    A transfer needs the least whole number of hours after the end of its
    window at which it still counts.  One row per need that occurs, as
    ``grace_hours``: the transfers and the money with exactly this need, those
    with a greater one, and the (window, sender) totals that miss some of these.
    """
    start = tm.window_start_ms("timestamp_ms", size)
    late_ms = tm.arrival_ms("arrival_time") - start - F.lit(tm.to_ms(size))
    need = F.when(late_ms < 0, F.lit(0)).otherwise(F.floor(late_ms / F.lit(tm.HOUR_MS)) + 1).cast("bigint")
    rows = transfers.select("from_account_id", "amount", start.alias("start"), need.alias("grace_hours"))
    saved = rows.groupBy("grace_hours").agg(F.count(F.lit(1)).alias("saved_transfers"),
                                            F.sum("amount").alias("saved_amount"))
    complete = (rows.groupBy("start", "from_account_id").agg(F.max("grace_hours").alias("grace_hours"))
                .groupBy("grace_hours").agg(F.count(F.lit(1)).alias("completed")))
    # One row per hour of lateness from here on, so a single ordered pass is enough.
    greater = Window.orderBy(F.desc("grace_hours")).rowsBetween(Window.unboundedPreceding, -1)

    def beyond(column: str):
        return F.coalesce(F.sum(column).over(greater), F.lit(0).cast("bigint"))

    return saved.join(complete, "grace_hours", "left").select(
        "grace_hours", "saved_transfers", "saved_amount", beyond("saved_transfers").alias("dropped_transfers"),
        beyond("saved_amount").alias("dropped_amount"), beyond("completed").alias("incomplete_totals"))


def rolling_peaks(transfers: DataFrame, length: dt.timedelta = dt.timedelta(days=1)) -> DataFrame:
    """The stretch of ``length`` in which each sender sent most, wherever it begins.

    A stretch ends with a transfer and holds what was sent less than ``length``
    before.  Output: ``from_account_id, peak_end, peak_amount, n_transfers``, the
    earliest stretch if several tie.

    What a sender sent within ``length`` only changes when a transfer enters or
    leaves, so it is a running sum over these changes.  Transfers are dealt to
    tasks by sender, which takes one shuffle.  Only those of busy senders are
    summed up hour by hour instead: no task needs the whole history of one.
    """
    sent = (transfers.select("from_account_id", "timestamp_ms", "amount")
            .where("from_account_id is not null and timestamp_ms is not null"))
    n_usual, n_busy, senders = _busy_senders(sent)
    busy = F.col("from_account_id").isin(senders)
    usual = _in_small_tasks(sent.where(~busy).withColumn("n", F.lit(1).cast("bigint")).repartition("from_account_id"),
                            2 * n_usual, "from_account_id")
    peaks = _highest(_so_far(_changes(usual, length), "from_account_id"))
    return peaks.union(_highest(_within_hours(sent.where(busy), n_busy, length))) if senders else peaks


def _busy_senders(sent: DataFrame) -> tuple[int, int, list[str]]:
    """Senders whose transfers are too many for one task, after the number of transfers of all others and of these.

    That is more than an even share of all for each task, or a tenth of
    ``TASK_ROWS``, so there are few of them however many senders there are.
    """
    tasks = int(sent.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = sent.groupBy("from_account_id").agg(F.count(F.lit(1)).alias("n"))
    is_busy = F.col("n") > F.least(F.lit(TASK_ROWS / 10), F.col("n_all") / tasks)
    found = counts.crossJoin(F.broadcast(counts.agg(F.sum("n").alias("n_all")))).agg(
        F.sum(F.when(is_busy, 0).otherwise(F.col("n"))).alias("n_usual"), F.sum(F.when(is_busy, F.col("n"))).alias("n_busy"),
        F.collect_list(F.when(is_busy, F.col("from_account_id"))).alias("senders")).first()
    return found.n_usual or 0, found.n_busy or 0, found.senders


def _changes(sent: DataFrame, length: dt.timedelta) -> DataFrame:
    """What enters a sender's stretch and leaves it ``length`` later: ``from_account_id, at, amount, n, enters``."""
    return sent.select("from_account_id", F.inline(F.array(
        F.struct(F.col("timestamp_ms").alias("at"), F.col("amount"), F.col("n"), F.lit(True).alias("enters")),
        F.struct((F.col("timestamp_ms") + F.lit(tm.to_ms(length))).alias("at"), (-F.col("amount")).alias("amount"),
                 (-F.col("n")).alias("n"), F.lit(False).alias("enters")))))


def _so_far(changes: DataFrame, *group: str) -> DataFrame:
    """The sums of all changes of a ``group`` up to each one that enters."""
    so_far = Window.partitionBy(*group).orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    return changes.withColumn("amount", F.sum("amount").over(so_far)).withColumn("n", F.sum("n").over(so_far)).where("enters")


def _within_hours(sent: DataFrame, n: int, length: dt.timedelta) -> DataFrame:
    """The sums of :func:`_so_far` for senders of many transfers, taken in each hour on top of those of all earlier hours."""
    sums = (_in_small_tasks(sent, n, "from_account_id", "timestamp_ms")
            .groupBy("from_account_id", "timestamp_ms").agg(F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("n")))
    changes = _in_small_tasks(_changes(sums, length).withColumn("hour", tm.window_start_ms("at", tm.HOUR_MS)), 2 * n,
                              "from_account_id", "hour")
    earlier = Window.partitionBy("from_account_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    begun = (changes.groupBy("from_account_id", "hour").agg(F.sum("amount").alias("amount"), F.sum("n").alias("n"))
             .select("from_account_id", "hour", *(F.coalesce(F.sum(x).over(earlier), F.lit(0).cast("bigint")).alias(f"{x}_before")
                                                  for x in ("amount", "n"))))
    return _so_far(changes, "from_account_id", "hour").join(begun, ["from_account_id", "hour"]).select(
        "from_account_id", "at", (F.col("amount") + F.col("amount_before")).alias("amount"),
        (F.col("n") + F.col("n_before")).alias("n"))


def _highest(within: DataFrame) -> DataFrame:
    """The greatest of each sender's sums, the earliest if several tie."""
    best = F.max(F.struct("amount", (-F.col("at")).alias("before"), "n")).alias("best")
    return within.groupBy("from_account_id").agg(best).select(
        "from_account_id", F.timestamp_millis(-F.col("best.before")).alias("peak_end"),
        F.col("best.amount").alias("peak_amount"), F.col("best.n").alias("n_transfers"))


def look_alike_senders(transfers: DataFrame) -> DataFrame:
    """Sender ids that differ only in case, outer white space or leading zeros.

    One row per ``base_id`` (the id without these) that several ids share:
    ``account_ids`` in code point order, ``main_account_id``, which has the most
    transfers, ``total_amount`` of all, and ``other_amount`` of all but the main one.
    """
    ids = (transfers.groupBy("from_account_id")
           .agg(F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("n")))
    bare = F.regexp_replace("from_account_id", r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z", "")
    # This collation has the rules of no language; upper() alone would follow the machine's.
    base = F.collate(F.upper(F.collate(F.regexp_replace(bare, "^0+", ""), "UNICODE")), "UTF8_BINARY")
    alike = (ids.groupBy(base.alias("base_id"))
             .agg(F.array_sort(F.collect_list("from_account_id")).alias("account_ids"), F.sum("amount").alias("total_amount"),
                  F.min(F.struct(-F.col("n"), "from_account_id", "amount")).alias("main"))
             .where(F.size("account_ids") > 1))
    return alike.select("base_id", "account_ids", F.col("main.from_account_id").alias("main_account_id"), "total_amount",
                        (F.col("total_amount") - F.col("main.amount")).alias("other_amount"))
