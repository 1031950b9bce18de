"""Transfers derived from the shared events table, for demos and end-to-end checks.

Each event makes one transfer: the user sends ``value × 100`` (rounded half
away from zero) at the event time, to the account in the ``k`` key of its
JSON ``props``.  Some rows get a delayed arrival time so that late data
exists: 12 hours when ``event_id % 10 = 0`` and 36 hours when
``event_id % 50 = 1``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlane.functions import time as tm

HOUR_MS = tm.HOUR_MS


def events_to_transfers(events: DataFrame) -> DataFrame:
    """``event_id, from_account_id, to_account_id, amount, event_time, arrival_time``.

    Rows with a null user, time or value, or whose amount does not fit 64
    bits, make no transfer.  Needs the session zone pinned to UTC.
    """
    event_ms = F.unix_millis(F.col("ts").cast("timestamp"))
    rounded = F.round(F.col("value") * F.lit(100.0))
    amount = F.when(rounded < F.lit(2.0 ** 63), rounded.try_cast("bigint"))  # a cast takes 2^63 down to 2^63 - 1
    delay = (F.when(F.col("event_id") % 10 == 0, F.lit(12 * HOUR_MS))
             .when(F.col("event_id") % 50 == 1, F.lit(36 * HOUR_MS))
             .otherwise(F.lit(0)))
    return (events
            .where(F.col("user_id").isNotNull() & F.col("ts").isNotNull() & F.col("value").isNotNull())
            .select("event_id",
                    F.col("user_id").cast("string").alias("from_account_id"),
                    F.get_json_object("props", "$.k").alias("to_account_id"),
                    amount.alias("amount"),
                    event_ms.alias("_ms"),
                    delay.alias("_delay"))
            .where(F.col("amount").isNotNull())
            .select("event_id", "from_account_id", "to_account_id", "amount",
                    F.timestamp_millis("_ms").alias("event_time"),
                    F.timestamp_millis(F.col("_ms") + F.col("_delay")).alias("arrival_time")))


def as_transfer_stream(transfers: DataFrame) -> DataFrame:
    """Derived transfers in the stream schema (event time as epoch milliseconds)."""
    return transfers.select("from_account_id", "to_account_id", "amount",
                            F.unix_millis("event_time").alias("timestamp_ms"), "arrival_time")
