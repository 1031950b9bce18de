"""Streaming jobs end to end: read a landing folder, publish, and read the result back.

Each job gets a work folder (checkpoint, outputs).  Running a job again on
the same work folder resumes from its checkpoint: nothing already published
is lost or published twice.  ``close_input=True`` appends a clock tick once
the data is consumed, so that a bounded replay ends with every pending pane
published; the tick folder is part of every pane job's plan, so a job can be
stopped and resumed and closed later.  A closed stream takes no more rows, so
running it again on the same work folder is an error.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlane import schema, session
from ledgerlane.functions import format as fmt
from ledgerlane.functions import time as tm
from ledgerlane.operators import ingest, totals
from ledgerlane.operators import lateness as late_rows
from ledgerlane.sinks import day_table
from ledgerlane.sinks import text as text_sink
from ledgerlane.sources import stream as stream_source
from ledgerlane.sources import text as text_source
from ledgerlane.streaming import jobs
from ledgerlane.streaming.panes import PaneSettings, all_time
from ledgerlane.streaming.processor import COLUMN_CLOCK, SOURCE_CLOCKS, WALL_CLOCK

# 20-minute windows: grace 60 min, early delay 10 min, late delay 5 min.
TWENTY_MINUTE_PANES = PaneSettings(dt.timedelta(minutes=20), dt.timedelta(minutes=60),
                                   dt.timedelta(minutes=10), dt.timedelta(minutes=5))
# 10-second windows: grace 1 day, early 10 s, late 5 s.
TEN_SECOND_PANES = PaneSettings(dt.timedelta(seconds=10), dt.timedelta(days=1),
                                dt.timedelta(seconds=10), dt.timedelta(seconds=5))
# All-time totals published 10 minutes after a sender's first unreported transfer.
ALL_TIME_PANES = all_time(dt.timedelta(minutes=10))
# Daily windows for transfers derived from events: grace 1 day, early 6 h, late 3 h.
DAILY_PANES = PaneSettings(dt.timedelta(days=1), dt.timedelta(days=1),
                           dt.timedelta(hours=6), dt.timedelta(hours=3))

PANE_KEY = ["window_start", "from_account_id"]


def _validated_stream(spark: SparkSession, source: str, work: str, *, with_ticks: bool,
                      max_files_per_trigger: int | None) -> DataFrame:
    ticks = None
    if with_ticks:
        ticks = f"{work}/ticks"
        stream_source.ensure_folder(spark, ticks)
    return stream_source.read_transfer_stream(spark, source, ticks_path=ticks,
                                              max_files_per_trigger=max_files_per_trigger)


def _buckets(spark: SparkSession, work: str, per_core: int = 1) -> int:
    """How many buckets the totals of the stream in ``work`` are dealt to: some per core when it first ran, and so ever after."""
    kept = session.read_bytes(spark, f"{work}/buckets")
    if kept is None:
        kept = str(max(jobs.DEFAULT_BUCKETS, per_core * spark.sparkContext.defaultParallelism)).encode()
        session.write_bytes(spark, f"{work}/buckets", kept)
    return int(kept)


def _run_and_close(spark: SparkSession, work: str, close_input: bool, run: Callable[[], None],
                   end_input: Callable[[], None] | None = None) -> None:
    """Run a replay over everything available; if closing, append a clock tick and run again.

    The tick goes in only after the data is consumed, so it can never pass
    data that is still waiting in the landing folder.  A job that stopped while
    closing may run again to finish; a closed one may not, as every row that
    came later would be behind its clock.
    """
    closed = f"{work}/closed"
    if session.path_exists(spark, closed):
        raise RuntimeError(f"the stream in {work} is closed; take a new work folder for new rows")
    run()
    if close_input:
        if end_input is None:
            stream_source.write_clock_tick(spark, f"{work}/ticks")
        else:
            end_input()
        run()
        session.write_bytes(spark, closed, b"")


def publish_panes(spark: SparkSession, source: str | list[str], work: str, settings: PaneSettings, *,
                  clock: str = COLUMN_CLOCK, disorder: dt.timedelta = dt.timedelta(0),
                  history: DataFrame | None = None, close_input: bool = False,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Publish panes of the transfers under ``source`` to ``<work>/panes``; return all panes so far.

    Several landing folders have a clock each, and the slowest counts.
    ``disorder`` is how far behind the latest arrival rows of one folder may
    come.  All-time totals go on from ``history`` (``from_account_id,
    total_amount``), which is summed once, before the stream first runs.
    """
    session.use_utc(spark)
    folders = [source] if isinstance(source, str) else source
    transfers = [_validated_stream(spark, x, work, with_ticks=True, max_files_per_trigger=max_files_per_trigger)
                 for x in folders]
    if history is not None:
        if not session.path_exists(spark, f"{work}/history/_SUCCESS"):
            history.write.mode("overwrite").parquet(f"{work}/history")
        history = spark.read.parquet(f"{work}/history")
    panes = jobs.pane_stream(transfers, settings, clock=clock, disorder=disorder, history=history,
                             buckets=_buckets(spark, work))
    _run_and_close(spark, work, close_input,
                   lambda: jobs.run_to_files(panes, f"{work}/panes", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/panes")


def publish_branch_panes(spark: SparkSession, transfers: str, clocks: str, work: str, branches: list[int],
                         settings: PaneSettings = TWENTY_MINUTE_PANES, *,
                         disorder: dt.timedelta = dt.timedelta(minutes=10), close_input: bool = False,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Publish panes of the transfers of several ``branches``, whose windows end when all have announced so.

    One branch that is cut off keeps every window open that it has not
    announced the end of, so what it sends later still counts.  Early and late
    panes follow arrival times.  When the input is closed, every branch
    announces the end just after the last arrival.
    """
    session.use_utc(spark)
    closing = f"{work}/closing"
    stream_source.ensure_folder(spark, closing, schema.BRANCH_CLOCKS)
    rows = stream_source.read_branch_streams(spark, transfers, clocks, closing,
                                             max_files_per_trigger=max_files_per_trigger)
    panes = jobs.pane_stream(rows, settings, clock=SOURCE_CLOCKS, disorder=disorder,
                             sources=[str(x) for x in branches], buckets=_buckets(spark, work))

    def end_input() -> None:
        arrivals = (spark.read.schema(schema.BRANCH_TRANSFERS).parquet(transfers).select("arrival_time")
                    .union(spark.read.schema(schema.BRANCH_CLOCKS).parquet(clocks).select("arrival_time")))
        last = arrivals.agg(F.unix_millis(F.max("arrival_time"))).first()[0]
        if last is None:
            last = 0
        stream_source.announce_end(spark, closing, branches, dt.datetime.fromtimestamp(last / 1000, dt.timezone.utc))

    _run_and_close(spark, work, close_input,
                   lambda: jobs.run_to_files(panes, f"{work}/panes", f"{work}/checkpoint"), end_input)
    return spark.read.parquet(f"{work}/panes")


def latest_pane_totals(panes: DataFrame) -> DataFrame:
    """The latest pane's total per (window, sender): the settled windowed totals."""
    latest = (panes.groupBy(*PANE_KEY)
              .agg(F.max_by(F.struct("window_end", "total_amount"), F.col("pane_index"))
                   .alias("_p")))
    return latest.select("window_start", F.col("_p.window_end").alias("window_end"),
                         "from_account_id", F.col("_p.total_amount").alias("total_amount"))


def publish_sender_totals(spark: SparkSession, source: str, work: str, *,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep all-time totals per sender up to date; return the latest published totals."""
    stream = _validated_stream(spark, source, work, with_ticks=False,
                               max_files_per_trigger=max_files_per_trigger)
    out = f"{work}/updates"
    jobs.run_batches(jobs.running_sender_totals(stream), jobs.batch_folder_writer(out),
                     f"{work}/checkpoint", output_mode="update")
    updates = jobs.read_batch_folders(spark, out)
    return (updates.groupBy("from_account_id")
            .agg(F.max_by("total_amount", jobs.BATCH_COLUMN).alias("total_amount")))


def publish_event_time_totals(spark: SparkSession, source: str, work: str,
                              window: dt.timedelta, lateness: dt.timedelta, *,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Windowed totals under an event-time watermark; return every published update."""
    session.use_utc(spark)
    stream = _validated_stream(spark, source, work, with_ticks=False,
                               max_files_per_trigger=max_files_per_trigger)
    out = f"{work}/updates"
    jobs.run_batches(jobs.event_time_totals(stream, window, lateness),
                     jobs.batch_folder_writer(out), f"{work}/checkpoint", output_mode="update", may_drop=True)
    return jobs.read_batch_folders(spark, out)


def upsert_latest_totals(spark: SparkSession, source: str, work: str,
                         settings: PaneSettings = TWENTY_MINUTE_PANES, *,
                         close_input: bool = False,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep a table of one current total per (window, sender), each pane in place of the one before; return it.

    The table, ``<work>/latest_totals/rows``, has a folder for each UTC day of
    windows.  A micro-batch rewrites the days that it has panes for, and one
    that is run again after a failure leaves the table as it is.
    """
    session.use_utc(spark)
    stream = _validated_stream(spark, source, work, with_ticks=True,
                               max_files_per_trigger=max_files_per_trigger)
    panes = jobs.pane_stream(stream, settings, buckets=_buckets(spark, work))
    columns = ["window_start", "window_end", "from_account_id", "total_amount", "pane_index"]
    table = day_table.DayTable(spark, f"{work}/latest_totals", panes.select(*columns).schema)

    def newest(rows: DataFrame) -> DataFrame:
        latest = rows.groupBy(day_table.DAY, *PANE_KEY).agg(
            F.max_by(F.struct("window_end", "total_amount", "pane_index"), "pane_index").alias("pane"))
        return latest.select(day_table.DAY, *PANE_KEY, "pane.*")

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch.select(*columns, F.to_date("window_start").alias(day_table.DAY)), newest, str(batch_id))

    _run_and_close(spark, work, close_input,
                   lambda: jobs.run_batches(panes, merge, f"{work}/checkpoint",
                                            output_mode="append"))
    return table.read().select("window_start", "window_end", "from_account_id", "total_amount")


def _periodic_report_writer(work: str):
    report, log = f"{work}/report", f"{work}/log"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            name = F.concat_ws("-", F.unix_millis("window_start").cast("string"),
                               F.concat(F.col("pane_index").cast("string"), F.lit(".txt")))
            text_sink.write_named_files(batch.select(name.alias("file"), "value"), report, extend=True)
            (batch.select("window_start", "window_end", "from_account_id", "pane_index",
                          "timing", "value")
             .write.mode("overwrite").parquet(f"{log}/{jobs.BATCH_COLUMN}={batch_id}"))
        finally:
            batch.unpersist()

    return write


def _periodic_report_panes(spark: SparkSession, source: str, work: str, settings: PaneSettings,
                           clock: str, with_ticks: bool,
                           max_files_per_trigger: int | None) -> DataFrame:
    session.use_utc(spark)
    stream = _validated_stream(spark, source, work, with_ticks=with_ticks,
                               max_files_per_trigger=max_files_per_trigger)
    # By the wall clock all windows of a bucket share one state, so it takes more buckets to keep these small.
    buckets = _buckets(spark, work, 4 if clock == WALL_CLOCK else 1)
    return (jobs.pane_stream(stream, settings, clock=clock, buckets=buckets)
            .withColumn("value", fmt.periodic_line()))


def publish_periodic_report(spark: SparkSession, source: str, work: str,
                            settings: PaneSettings = TEN_SECOND_PANES, *,
                            clock: str = COLUMN_CLOCK, close_input: bool = False,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Write every pane as a report line, one text file per window and pane index.

    Text goes to ``<work>/report/<window start in ms>-<pane index>.txt``, where a
    later micro-batch adds the lines of further senders, and a typed log of the
    same panes to ``<work>/log``.  Returns the log:
    ``window_start, window_end, from_account_id, pane_index, timing, value``.
    """
    panes = _periodic_report_panes(spark, source, work, settings, clock, True,
                                   max_files_per_trigger)
    _run_and_close(spark, work, close_input,
                   lambda: jobs.run_batches(panes, _periodic_report_writer(work),
                                            f"{work}/checkpoint", output_mode="append"))
    return read_periodic_report(spark, work)


def start_periodic_report(spark: SparkSession, source: str, work: str,
                          settings: PaneSettings = TEN_SECOND_PANES, *,
                          clock: str = COLUMN_CLOCK, trigger: str = "1 second"):
    """Start the periodic report as a live query (micro-batch every ``trigger``); returns it.

    With ``clock="wall"`` early and late panes fire by processing time, as
    in a live deployment where rows are stamped when they happen.
    """
    panes = _periodic_report_panes(spark, source, work, settings, clock, False, None)
    return (panes.writeStream.outputMode("append").foreachBatch(_periodic_report_writer(work))
            .option("checkpointLocation", f"{work}/checkpoint")
            .trigger(processingTime=trigger).start())


def read_periodic_report(spark: SparkSession, work: str) -> DataFrame:
    """The typed log of every pane a periodic report published."""
    return jobs.read_batch_folders(spark, f"{work}/log").drop(jobs.BATCH_COLUMN)


def publish_text_report(spark: SparkSession, folder: str, work: str,
                        window: dt.timedelta = dt.timedelta(minutes=10), *,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the report of per-window sender totals current with the text files that land in ``folder``.

    Each file is read once; run the job again for files that landed since.  No
    line is too late, so all totals stay open.  A malformed line stops the job
    with an error that names file and line number, and no line of its
    micro-batch is counted.  Returns the current report lines as ``value``.
    """
    session.use_utc(spark)
    lines = text_source.stream_transfer_lines(spark, folder, max_files_per_trigger=max_files_per_trigger)
    sums = totals.window_totals(ingest.parse_lines(lines, keep=()), window)
    out = f"{work}/updates"
    with ingest.bad_lines_numbered(spark):
        jobs.run_batches(sums, jobs.batch_folder_writer(out), f"{work}/checkpoint", output_mode="update")
    latest = (jobs.read_batch_folders(spark, out).groupBy("window_start", "window_end", "from_account_id")
              .agg(F.max_by("total_amount", jobs.BATCH_COLUMN).alias("total_amount")))
    return latest.select(fmt.periodic_line().alias("value"))


def publish_global_report(spark: SparkSession, source: str, work: str,
                          settings: PaneSettings = ALL_TIME_PANES, *, close_input: bool = False,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Publish each sender's all-time total as report lines after every deadline.

    Text lines go to ``<work>/report/batch_id=<n>``, a typed log to
    ``<work>/log``.  Returns ``from_account_id, pane_index, value``.
    """
    stream = _validated_stream(spark, source, work, with_ticks=True,
                               max_files_per_trigger=max_files_per_trigger)
    panes = (jobs.pane_stream(stream, settings, buckets=_buckets(spark, work))
             .select("from_account_id", "pane_index", fmt.global_line().alias("value")))
    report, log = f"{work}/report", f"{work}/log"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            (batch.select("value").write.mode("overwrite").option("lineSep", "\n")
             .text(f"{report}/{jobs.BATCH_COLUMN}={batch_id}"))
            batch.write.mode("overwrite").parquet(f"{log}/{jobs.BATCH_COLUMN}={batch_id}")
        finally:
            batch.unpersist()

    _run_and_close(spark, work, close_input,
                   lambda: jobs.run_batches(panes, write, f"{work}/checkpoint",
                                            output_mode="append"))
    return jobs.read_batch_folders(spark, log).drop(jobs.BATCH_COLUMN)


def publish_too_late(spark: SparkSession, source: str, work: str,
                     window: dt.timedelta = TWENTY_MINUTE_PANES.window,
                     lateness: dt.timedelta = TWENTY_MINUTE_PANES.lateness, *,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Route the rows a windowed total drops as too late to a side table; return it.

    The test is stateless (arrival at or after window end + grace period), so
    it runs as a plain filter on the stream into the exactly-once file sink at
    ``<work>/too_late``.
    """
    session.use_utc(spark)
    stream = _validated_stream(spark, source, work, with_ticks=False,
                               max_files_per_trigger=max_files_per_trigger)
    dropped = late_rows.too_late_rows(stream_source.drop_clock_ticks(stream), window, lateness)
    jobs.run_to_files(dropped, f"{work}/too_late", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/too_late")


def read_and_stamp(spark: SparkSession, source: str, work: str, *,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Copy the stream to ``<work>/transfers`` with its event time; return everything copied.

    Exactly-once through the file sink's log: a restart resumes where the
    last committed batch ended.
    """
    stream = _validated_stream(spark, source, work, with_ticks=False,
                               max_files_per_trigger=max_files_per_trigger)
    stamped = (stream_source.drop_clock_ticks(stream)
               .withColumn("event_time", tm.event_time("timestamp_ms")))
    jobs.run_to_files(stamped, f"{work}/transfers", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/transfers")
