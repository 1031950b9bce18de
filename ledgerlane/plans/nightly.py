"""The report of per-window sender totals, kept up to date by one run per export day.

A run reads the lines of its own day only, adds them to the stored totals, and
publishes each total that they touch.  What it publishes is also what is
stored: ``<table>/run_day=<date>/day=<UTC day of the windows>``.  The current
total of a sender and window is the one of its latest run, and a run reads only
the days of windows that its lines belong to.  Every run replaces its own folder and looks
at earlier runs alone, so running it again, also after later ones, changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlane import session
from ledgerlane.operators import ingest, totals

TEN_MINUTES = dt.timedelta(minutes=10)
UPDATES = ("window_start timestamp, window_end timestamp, from_account_id string, previous_total bigint, "
           "total_amount bigint, run_day date, day date")
_KEY = ["day", "window_start", "window_end", "from_account_id"]


def add_export_day(spark: SparkSession, lines: DataFrame, table: str, run_day: dt.date,
                   window: dt.timedelta = TEN_MINUTES) -> None:
    """Add the exported ``lines`` of ``run_day`` to the totals in ``table``; a malformed line fails the run, which then changes nothing."""
    session.use_utc(spark)
    sums = session.scratch_dir(spark, "export-day")
    with ingest.bad_lines_numbered(spark):
        (totals.window_totals(ingest.parse_lines(lines, keep=()), window)
         .withColumn("day", F.to_date("window_start")).write.parquet(sums))
    new = spark.read.parquet(sums)
    days = [x["day"] for x in new.select("day").distinct().collect()]
    stored = read_updates(spark, table).where((F.col("run_day") < F.lit(run_day)) & F.col("day").isin(days))
    before = stored.groupBy(*_KEY).agg(F.max_by("total_amount", "run_day").alias("previous_total"))
    added = F.coalesce("previous_total", F.lit(0).cast("bigint")) + F.col("total_amount")
    (new.join(before, _KEY, "left").select(*_KEY, "previous_total", added.alias("total_amount"))
     .hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(f"{table}/run_day={run_day.isoformat()}"))


def read_updates(spark: SparkSession, table: str) -> DataFrame:
    """Every total that a run published, with what it was before: null where the sender had none in the window."""
    if not session.path_exists(spark, table):
        return spark.createDataFrame([], UPDATES)
    return spark.read.schema(UPDATES).option("basePath", table).parquet(table)


def current_totals(updates: DataFrame) -> DataFrame:
    """The latest total of each window and sender."""
    return (updates.groupBy("window_start", "window_end", "from_account_id")
            .agg(F.max_by("total_amount", "run_day").alias("total_amount")))
