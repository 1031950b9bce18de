"""Streaming jobs over transfer streams.

* :func:`pane_stream` — early / on-time / late accumulating panes per sender
  and fixed window (or all time), via :class:`PaneProcessor`.
* :func:`running_sender_totals` — all-time totals in update mode (built-in
  aggregation, pre-summed in the JVM).
* :func:`event_time_totals` — windowed totals with a watermark that follows
  event time, in update mode.

Every query keeps a checkpoint; sinks are the exactly-once file sink or a
``foreachBatch`` writer that overwrites one folder per batch id, so a batch
replayed after a failure rewrites the same files instead of adding copies.
"""

from __future__ import annotations

import datetime as dt
import functools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlane import session
from ledgerlane.functions import time as tm
from ledgerlane.sources import stream as stream_source
from ledgerlane.streaming.panes import PaneSettings
from ledgerlane.streaming.processor import (COLUMN_CLOCK, PANE_ROWS, SLOT_ROWS, SOURCE_CLOCKS, WALL_CLOCK, PaneProcessor,
                                             combine)

# Totals are dealt to this many buckets, each with its own state.  More of them
# spread a stream over more tasks, but every one touched costs a Python call per
# micro-batch.  The number is part of a checkpoint and must stay as it is.
DEFAULT_BUCKETS = 8
# Windows that end by arrival time share a state by blocks of this length.
BLOCK = dt.timedelta(days=1)
BATCH_COLUMN = "batch_id"


def pane_stream(transfers: DataFrame | list[DataFrame], settings: PaneSettings, *, clock: str = COLUMN_CLOCK,
                disorder: dt.timedelta = dt.timedelta(0), sources: list[str] | None = None,
                buckets: int = DEFAULT_BUCKETS, history: DataFrame | None = None) -> DataFrame:
    """Panes of per-sender totals from one or several validated transfer streams.

    Output: ``window_start, window_end, from_account_id, total_amount, timing,
    pane_index, is_last`` (window bounds null for all-time panes).  Clock
    ticks in the input move the clock and produce nothing.

    Rows may arrive out of order by up to ``disorder``; one further behind stops
    the query.  Each of several streams has a clock of its own, and the slowest
    counts, so a slow writer's rows are never behind those of a fast one.

    With the clock ``sources``, rows with a ``source`` and no sender announce that
    the source has sent everything up to ``timestamp_ms``; ``sources`` names all
    whose word is awaited.  With ``wall``, ``disorder`` is how far event times may
    go back before a window ends without them.  ``history``
    (``from_account_id, total_amount``, one row each) is what all-time totals
    start from.
    """
    streams = transfers if isinstance(transfers, list) else [transfers]
    spark = streams[0].sparkSession
    if clock not in (COLUMN_CLOCK, SOURCE_CLOCKS, WALL_CLOCK):
        raise ValueError(f"unknown clock {clock!r}")
    if history is not None and settings.size_ms is not None:
        raise ValueError("only all-time totals can start from history")
    session.ship_package(spark)
    session.use_rocksdb_state(spark)
    session.bound_arrow_batches(spark)
    size_ms = settings.size_ms
    start = F.lit(0).cast("bigint") if size_ms is None else tm.window_start_ms("timestamp_ms", size_ms)
    block = F.lit(0).cast("bigint")
    if size_ms is not None and clock == COLUMN_CLOCK:
        block = F.floor(start / F.lit(max(size_ms, tm.to_ms(BLOCK)))).cast("bigint")
    clocked = []
    for stream in streams:
        # Only derived columns go on: Spark would drop rows behind the watermark that carry its column.
        if clock == WALL_CLOCK:
            stream = (stream.withColumn("event_time", tm.event_time("timestamp_ms"))
                      .withWatermark("event_time", f"{tm.to_ms(disorder)} milliseconds"))
        else:
            stream = stream.withWatermark("arrival_time", f"{tm.to_ms(disorder) + 1} milliseconds")
        source = F.col("source") if "source" in stream.columns else F.lit(None).cast("string")
        said = source.isNotNull() & F.col("from_account_id").isNull()
        clocked.append(stream.select(
            _bucket(F.col("from_account_id"), start, buckets), block.alias("block"),
            F.col("from_account_id").alias("sender"), F.when(said, F.col("timestamp_ms")).otherwise(start).alias("start"),
            tm.arrival_ms("arrival_time").alias("arrival"), "amount", F.when(said, source).alias("source")))
    rows = functools.reduce(DataFrame.unionAll, clocked).mapInArrow(combine(settings, buckets), SLOT_ROWS)
    first = None
    if history is not None:
        first = history.select(_bucket(F.col("from_account_id"), start, buckets), block.alias("block"),
                               F.col("from_account_id").alias("sender"), F.col("total_amount").alias("total")
                               ).groupBy("bucket", "block")
    panes = rows.groupBy("bucket", "block").transformWithStateInPandas(
        PaneProcessor(settings, clock, len(sources or [""])), PANE_ROWS, "Append",
        "ProcessingTime" if clock == WALL_CLOCK else "EventTime", first)
    if size_ms is None:
        start = end = F.lit(None).cast("timestamp")
    else:
        start = F.timestamp_millis("window_start_ms")
        end = F.timestamp_millis(F.col("window_start_ms") + F.lit(size_ms))
    return panes.select(start.alias("window_start"), end.alias("window_end"), "from_account_id",
                        "total_amount", "timing", "pane_index", "is_last")


def _bucket(sender: Column, start: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(sender, start), F.lit(buckets)).cast("int").alias("bucket")


def running_sender_totals(transfers: DataFrame) -> DataFrame:
    """All-time total per sender, re-published in update mode whenever it changes."""
    return (stream_source.drop_clock_ticks(transfers)
            .groupBy("from_account_id").agg(F.sum("amount").alias("total_amount")))


def event_time_totals(transfers: DataFrame, window: dt.timedelta,
                      lateness: dt.timedelta) -> DataFrame:
    """Per-window sender totals with an event-time watermark and grace period.

    Spark's own rule: the watermark trails the largest event time seen by
    ``lateness``; rows behind it are dropped and windows behind it are evicted.
    Published in update mode: each micro-batch emits the totals it changed.
    """
    rows = (stream_source.drop_clock_ticks(transfers)
            .withColumn("event_time", tm.event_time("timestamp_ms"))
            .withWatermark("event_time", f"{tm.to_ms(lateness)} milliseconds"))
    size = f"{tm.to_ms(window)} milliseconds"
    return (rows.groupBy(F.window("event_time", size), "from_account_id")
            .agg(F.sum("amount").alias("total_amount"))
            .select(F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"),
                    "from_account_id", "total_amount"))


# -- running queries ---------------------------------------------------------------------

def run_to_files(df: DataFrame, out_dir: str, checkpoint_dir: str, *, fmt: str = "parquet",
                 partition_by: tuple[str, ...] = (), timeout_s: float | None = None) -> None:
    """Run an append-mode stream over everything available now into a file sink."""
    writer = (df.writeStream.format(fmt).outputMode("append")
              .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    query = writer.start(out_dir)
    _finish(query, timeout_s)


def run_batches(df: DataFrame, write_batch: Callable[[DataFrame, int], None],
                checkpoint_dir: str, *, output_mode: str = "update",
                timeout_s: float | None = None, may_drop: bool = False) -> None:
    """Run a stream over everything available now, handing each micro-batch to ``write_batch``.

    ``may_drop`` says that rows behind the watermark are meant to be dropped.
    """
    query = (df.writeStream.outputMode(output_mode).foreachBatch(write_batch)
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    _finish(query, timeout_s, may_drop)


def _finish(query, timeout_s: float | None, may_drop: bool = False) -> None:
    """Wait for the end of a query; rows lost behind its watermark are an error unless they ``may_drop``."""
    waited, dropped = 0, {}
    while True:
        ended = query.awaitTermination(2)
        dropped |= {p["batchId"]: sum(x["numRowsDroppedByWatermark"] for x in p["stateOperators"])
                    for p in query.recentProgress}
        if sum(dropped.values()) and not may_drop:
            query.stop()
            raise RuntimeError(f"{sum(dropped.values())} rows arrived behind the stream's clock; "
                               "replay them in order of arrival, or use the batch backfill")
        if ended:
            break
        waited += 2
        if timeout_s is not None and waited >= timeout_s:
            query.stop()
            raise TimeoutError(f"streaming query did not finish within {timeout_s} s")
    if query.exception() is not None:
        raise query.exception()


def batch_folder_writer(out_dir: str, fmt: str = "parquet") -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer that overwrites ``<out_dir>/batch_id=<n>`` per batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").format(fmt).save(f"{out_dir}/{BATCH_COLUMN}={batch_id}")
    return write


def read_batch_folders(spark: SparkSession, out_dir: str) -> DataFrame:
    """Everything a :func:`batch_folder_writer` wrote, with its ``batch_id``."""
    return spark.read.option("basePath", out_dir).parquet(f"{out_dir}/{BATCH_COLUMN}=*")
