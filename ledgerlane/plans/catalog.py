"""Named jobs over a folder of ``<table>.parquet`` files.

Every function takes ``(spark, tables_dir)`` and returns a DataFrame, so the
same jobs run on any copy of the tables.  Batch jobs are lazy plans;
streaming and writing jobs run to completion first (work folders go under
the session's checkpoint folder) and return what they published.

Tables: ``transfer_stream`` (typed transfer records in arrival order),
``transfer_lines`` (lines of exported text files), ``upload_lines`` (lines of
uploaded, unchecked text files), ``branch_transfers`` and ``branch_clocks``
(what several branches send and announce) and the shared ``events`` table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlane import session
from ledgerlane.functions import format as fmt
from ledgerlane.operators import events as ev
from ledgerlane.operators import ingest, lateness, pane_backfill, reviews, totals
from ledgerlane.plans import batch, nightly, streams
from ledgerlane.sinks import text as text_sink
from ledgerlane.sources import tables, text

TEN_MINUTES = dt.timedelta(minutes=10)


def _transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.use_utc(spark)
    return tables.read_transfers(spark, tables.table_path(tables_dir, "transfer_stream"))


def _stream_path(tables_dir: str) -> str:
    return tables.table_path(tables_dir, "transfer_stream")


def _events_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.use_utc(spark)
    return ev.events_to_transfers(tables.read_events(spark, tables.table_path(tables_dir, "events")))


# -- totals over typed transfers ----------------------------------------------------------

def sender_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each transfer as its sender and amount."""
    return totals.sender_amounts(_transfers(spark, tables_dir))


def with_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each transfer's millisecond timestamp as its event time."""
    return totals.with_event_time(_transfers(spark, tables_dir)).select(
        "from_account_id", "amount", "timestamp_ms", "event_time")


def window_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each transfer with the bounds of its 10-minute window."""
    rows = totals.with_event_time(_transfers(spark, tables_dir))
    return totals.assign_window(rows, TEN_MINUTES).select(
        "from_account_id", "amount", "event_time", "window_start", "window_end")


def sender_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time total sent per account."""
    return totals.sender_totals(_transfers(spark, tables_dir))


def minute_sender_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals per sender and one-minute window."""
    return totals.window_totals(_transfers(spark, tables_dir), dt.timedelta(minutes=1))


def ten_minute_sender_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals per sender and 10-minute window: the batch report's measure."""
    return totals.window_totals(_transfers(spark, tables_dir), TEN_MINUTES)


def hourly_sender_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals per sender and one-hour window."""
    return totals.window_totals(_transfers(spark, tables_dir), dt.timedelta(hours=1))


def daily_sender_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals per sender and UTC day."""
    return totals.window_totals(_transfers(spark, tables_dir), dt.timedelta(days=1))


def weekly_sender_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals per sender and seven-day window (epoch-aligned, so weeks start on Thursday)."""
    return totals.window_totals(_transfers(spark, tables_dir), dt.timedelta(days=7))


def totals_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sender: do the 10-minute, hourly and daily window totals add up to the all-time total?"""
    return totals.reconcile_windows(_transfers(spark, tables_dir))


def format_periodic_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """10-minute sender totals rendered as report lines."""
    return batch.periodic_report_lines(_transfers(spark, tables_dir), TEN_MINUTES)


def format_global_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time sender totals rendered as report lines."""
    return batch.global_report_lines(_transfers(spark, tables_dir))


# -- lateness ------------------------------------------------------------------------------

def too_late_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transfers that arrive after their 20-minute window's 60-minute grace period.

    Streams the table and writes the dropped rows to a side table.
    """
    work = session.scratch_dir(spark, "too-late")
    return streams.publish_too_late(spark, _stream_path(tables_dir), work)


def late_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """On-time versus final totals of 20-minute windows that received late rows."""
    return lateness.late_corrections(_transfers(spark, tables_dir))


def grace_period_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each further hour of allowed lateness would save of the 10-minute totals."""
    return reviews.grace_period_profile(_transfers(spark, tables_dir), TEN_MINUTES)


# -- reviews -------------------------------------------------------------------------------

def account_daily_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money sent and received per account and day, with the net change to date."""
    return reviews.daily_statements(_transfers(spark, tables_dir))


def repeated_transfer_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transfers recorded more than once, to find retried deliveries."""
    return reviews.repeated_transfers(_transfers(spark, tables_dir))


def rolling_day_peaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 24 hours in which each sender sent most, wherever they begin."""
    return reviews.rolling_peaks(_transfers(spark, tables_dir))


def look_alike_senders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sender ids that differ only in case, outer white space or leading zeros, to find mistyped accounts."""
    return reviews.look_alike_senders(_transfers(spark, tables_dir))


# -- events-derived transfers -------------------------------------------------------------

def events_to_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transfers derived from the events table, some with delayed arrival."""
    return _events_transfers(spark, tables_dir)


def events_ten_minute_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """10-minute totals per user of the events-derived transfers."""
    rows = ev.as_transfer_stream(_events_transfers(spark, tables_dir))
    return totals.window_totals(rows, TEN_MINUTES)


def events_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily totals per user of the events-derived transfers."""
    rows = ev.as_transfer_stream(_events_transfers(spark, tables_dir))
    return totals.window_totals(rows, dt.timedelta(days=1))


def events_sender_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time totals per user of the events-derived transfers."""
    return totals.sender_totals(_events_transfers(spark, tables_dir))


def events_pane_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily panes over the events-derived transfers, replayed as a stream by arrival time."""
    work = session.scratch_dir(spark, "events-panes")
    landing = f"{work}/landing"
    ev.as_transfer_stream(_events_transfers(spark, tables_dir)).write.parquet(landing)
    return streams.publish_panes(spark, landing, work, streams.DAILY_PANES, close_input=True)


def events_pane_log_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily pane log of the events-derived transfers computed as one batch job.

    The same panes as :func:`events_pane_log`; each (user, day) group is walked
    with constant state, so a busy user's two days of arrivals are never gathered.
    """
    session.ship_package(spark)
    return pane_backfill.backfill_panes(ev.as_transfer_stream(_events_transfers(spark, tables_dir)),
                                        streams.DAILY_PANES)


# -- text ingest ---------------------------------------------------------------------------

def parse_transfer_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported lines as typed transfers; any malformed line fails the job."""
    session.use_utc(spark)
    lines = tables.read_transfer_lines(spark, tables.table_path(tables_dir, "transfer_lines"))
    return ingest.parse_lines(lines)


def validate_upload_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every uploaded line the batch jobs would reject, with the reason."""
    session.use_utc(spark)
    uploads = tables.read_upload_lines(spark, tables.table_path(tables_dir, "upload_lines"))
    return ingest.rejected_lines(uploads)


def upload_file_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per uploaded file: lines, malformed lines, and whether it can be reported."""
    session.use_utc(spark)
    uploads = tables.read_upload_lines(spark, tables.table_path(tables_dir, "upload_lines"))
    return ingest.file_status(uploads)


def _exported_text(spark: SparkSession, tables_dir: str) -> str:
    """A new folder with the exported lines as text, one file per file name."""
    lines = tables.read_transfer_lines(spark, tables.table_path(tables_dir, "transfer_lines"))
    folder = session.scratch_dir(spark, "exported-text")
    text.write_files_by_name(lines, folder)
    return folder


def read_transfer_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the lines as one text file per file name, then read the folder back as lines."""
    return text.read_lines(spark, _exported_text(spark, tables_dir))


# -- reports -------------------------------------------------------------------------------

def write_report_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write 10-minute report lines to a folder of text files and read them back."""
    out = session.scratch_dir(spark, "report-text")
    text_sink.write_lines(format_periodic_lines(spark, tables_dir), out)
    return text_sink.read_lines(spark, out)


def windowed_report_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write 10-minute report lines as one text file per window and read them back."""
    out = session.scratch_dir(spark, "report-windows")
    text_sink.write_lines_per_window(format_periodic_lines(spark, tables_dir), out)
    return text_sink.read_lines_per_window(spark, out)


def batch_periodic_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batch job: exported lines to a report of 10-minute sender totals."""
    lines = text.read_transfer_lines(spark, _exported_text(spark, tables_dir))
    return batch.batch_periodic_report(spark, lines, session.scratch_dir(spark, "periodic-report"))


def batch_global_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported lines to a report of all-time sender totals."""
    lines = text.read_transfer_lines(spark, _exported_text(spark, tables_dir))
    return batch.batch_global_report(spark, lines, session.scratch_dir(spark, "global-report"))


def text_stream_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batch report kept current by a stream of the text files that land in a folder."""
    landing = _exported_text(spark, tables_dir)
    return streams.publish_text_report(spark, landing, session.scratch_dir(spark, "text-stream-report"))


def nightly_report_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10-minute report kept up to date by one run per export day: every total that a run set or corrected."""
    lines = tables.read_transfer_lines(spark, tables.table_path(tables_dir, "transfer_lines"))
    export_day = F.regexp_extract("file_name", r"(\d{4}/\d{2}/\d{2})/[^/]*$", 1)
    days = sorted(x["day"] for x in lines.select(export_day.alias("day")).distinct().collect())
    table = session.scratch_dir(spark, "nightly-report")
    for day in days:
        run_day = dt.datetime.strptime(day, "%Y/%m/%d").date()
        nightly.add_export_day(spark, lines.where(F.col("file_name").contains(f"/{day}/")), table, run_day)
    return nightly.read_updates(spark, table).select(
        "run_day", "window_start", "window_end", "from_account_id", "previous_total", "total_amount")


def accepted_uploads_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """10-minute report from uploaded files with no malformed line; rejected files listed."""
    uploads = tables.read_upload_lines(spark, tables.table_path(tables_dir, "upload_lines"))
    work = session.scratch_dir(spark, "uploads-report")
    return batch.accepted_uploads_report(spark, uploads, f"{work}/report", f"{work}/rejected")


# -- streams -------------------------------------------------------------------------------

def stream_read_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the transfer stream with its fixed schema and stamp event times, checkpointed."""
    work = session.scratch_dir(spark, "stream-read")
    return streams.read_and_stamp(spark, _stream_path(tables_dir), work)


def stream_sender_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest all-time total per sender, kept up to date on the stream."""
    work = session.scratch_dir(spark, "stream-sender-totals")
    return streams.publish_sender_totals(spark, _stream_path(tables_dir), work)


def event_time_watermark_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """10-minute totals under an event-time watermark with a one-day grace period: every update."""
    work = session.scratch_dir(spark, "event-time-totals")
    return streams.publish_event_time_totals(spark, _stream_path(tables_dir), work, TEN_MINUTES,
                                             dt.timedelta(days=1))


def pane_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every early, on-time and late pane of 20-minute sender totals."""
    work = session.scratch_dir(spark, "pane-log")
    return streams.publish_panes(spark, _stream_path(tables_dir), work,
                                 streams.TWENTY_MINUTE_PANES, close_input=True)


def early_panes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The speculative panes of 20-minute sender totals."""
    return (pane_log(spark, tables_dir).where(F.col("timing") == "EARLY")
            .select("window_start", "window_end", "from_account_id", "total_amount", "pane_index"))


def on_time_panes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The on-time panes of 20-minute sender totals."""
    return (pane_log(spark, tables_dir).where(F.col("timing") == "ON_TIME")
            .select("window_start", "window_end", "from_account_id", "total_amount", "pane_index"))


def late_panes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The late corrections of 20-minute sender totals."""
    return (pane_log(spark, tables_dir).where(F.col("timing") == "LATE")
            .select("window_start", "window_end", "from_account_id", "total_amount", "pane_index",
                    "is_last"))


def final_panes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The closing panes published when a window's grace period ends with rows unreported."""
    return (pane_log(spark, tables_dir).where(F.col("is_last"))
            .select("window_start", "window_end", "from_account_id", "total_amount", "pane_index"))


def pane_log_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20-minute pane log of the whole table computed as one batch job.

    Same panes as the stream job; used to backfill history, where replaying
    months through the stream processor would push every row through Python.
    """
    session.ship_package(spark)
    return pane_backfill.backfill_panes(_transfers(spark, tables_dir), streams.TWENTY_MINUTE_PANES)


def global_panes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time totals published 10 minutes after each sender's first unreported transfer."""
    work = session.scratch_dir(spark, "global-panes")
    return (streams.publish_panes(spark, _stream_path(tables_dir), work, streams.ALL_TIME_PANES, close_input=True)
            .select("from_account_id", "total_amount", "timing", "pane_index", "is_last"))


def global_panes_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The all-time panes of :func:`global_panes` computed as one batch job.

    A busy sender's history is cut into blocks that are worked on in parallel.
    """
    session.ship_package(spark)
    return (pane_backfill.backfill_panes(_transfers(spark, tables_dir), streams.ALL_TIME_PANES)
            .select("from_account_id", "total_amount", "timing", "pane_index", "is_last"))


def history_seeded_panes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time panes of the stream that go on from the totals of the exported lines."""
    session.use_utc(spark)
    lines = tables.read_transfer_lines(spark, tables.table_path(tables_dir, "transfer_lines"))
    history = totals.sender_totals(ingest.parse_lines(lines, keep=()))
    panes = streams.publish_panes(spark, _stream_path(tables_dir), session.scratch_dir(spark, "history-seeded-panes"),
                                  streams.ALL_TIME_PANES, history=history, close_input=True)
    return panes.select("from_account_id", "pane_index", "total_amount")


def branch_pane_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pane of 20-minute sender totals over several branches; the slowest branch's clock ends the windows."""
    clocks = tables.table_path(tables_dir, "branch_clocks")
    branches = [x["branch_id"] for x in tables.read_branch_clocks(spark, clocks).select("branch_id").distinct().collect()]
    return streams.publish_branch_panes(spark, tables.table_path(tables_dir, "branch_transfers"), clocks,
                                        session.scratch_dir(spark, "branch-panes"), branches, close_input=True)


def stream_periodic_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest 20-minute sender totals with a 60-minute grace period."""
    return streams.latest_pane_totals(pane_log(spark, tables_dir))


def ten_second_stream_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest 10-second sender totals under the stream job's settings (grace 1 day)."""
    work = session.scratch_dir(spark, "ten-second-panes")
    panes = streams.publish_panes(spark, _stream_path(tables_dir), work, streams.TEN_SECOND_PANES, close_input=True)
    return streams.latest_pane_totals(panes)


def latest_totals_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """20-minute panes merged into a table of one current total per window and sender."""
    work = session.scratch_dir(spark, "latest-totals")
    return streams.upsert_latest_totals(spark, _stream_path(tables_dir), work, close_input=True)


def stream_periodic_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stream job: every 10-second pane as a report line, one file per window and pane."""
    work = session.scratch_dir(spark, "stream-periodic-report")
    return streams.publish_periodic_report(spark, _stream_path(tables_dir), work, close_input=True)


def stream_global_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time totals as report lines, 10 minutes after each first unreported transfer."""
    work = session.scratch_dir(spark, "stream-global-report")
    return streams.publish_global_report(spark, _stream_path(tables_dir), work, close_input=True)
