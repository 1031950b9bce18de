"""Transfer streams read from a landing folder of parquet files.

The schema is fixed.  Every transfer record must carry a sender, an
amount, an event time and an arrival time; a record without one stops the
query with an error.

Clock ticks come from a separate folder: records there carry only an
``arrival_time`` and move the stream clock forward without being transfers.
A producer appends one (see :func:`write_clock_tick`) to close a bounded
replay, so that every deadline the data arms is passed and every pending
pane is published, or periodically on a quiet stream.  Streams carry an
``is_tick`` column telling the two apart.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlane import schema, session

# Far enough ahead to pass every deadline of any window that has data.
END_OF_INPUT = dt.datetime(9999, 12, 31, 23, 59, 59, tzinfo=dt.timezone.utc)


def read_transfer_stream(spark: SparkSession, path: str, *,
                         max_files_per_trigger: int | None = None,
                         ticks_path: str | None = None) -> DataFrame:
    """Validated transfer records from a parquet file or folder, plus ``is_tick``.

    ``ticks_path`` names a second folder whose clock ticks are merged in; a
    bounded replay puts its closing tick there after the data.
    """
    stream = reject_incomplete(_read_folder(spark, path, max_files_per_trigger))
    stream = stream.withColumn("is_tick", F.lit(False))
    if ticks_path is not None:
        ticks = (_read_folder(spark, ticks_path, None)
                 .where(F.col("arrival_time").isNotNull())
                 .select(*[F.lit(None).cast(f.dataType).alias(f.name)
                           for f in schema.TRANSFER_STREAM.fields if f.name != "arrival_time"],
                         "arrival_time", F.lit(True).alias("is_tick")))
        stream = stream.unionByName(ticks)
    return stream


def read_branch_streams(spark: SparkSession, transfers: str, clocks: str, closing: str, *,
                        max_files_per_trigger: int | None = None) -> list[DataFrame]:
    """The transfers that several branches send, and the clocks that the branches announce.

    An announcement has its branch as ``source``, what it announces as
    ``timestamp_ms`` and no sender.  ``closing`` is a folder of further
    announcements, whose arrivals move the clocks of both streams (see
    :func:`announce_end`).
    """
    sent = reject_incomplete(_read_folder(spark, transfers, max_files_per_trigger, schema.BRANCH_TRANSFERS),
                             ("from_account_id", "amount", "timestamp_ms", "branch_id", "arrival_time"))
    said = reject_incomplete(_read_folder(spark, clocks, max_files_per_trigger, schema.BRANCH_CLOCKS),
                             ("branch_id", "clock_ms", "arrival_time"))
    ends = _read_folder(spark, closing, None, schema.BRANCH_CLOCKS)
    nobody, nothing = F.lit(None).cast("string"), F.lit(None).cast("bigint")
    sent = sent.select("from_account_id", "amount", "timestamp_ms", "arrival_time").unionByName(
        ends.select(nobody.alias("from_account_id"), nothing.alias("amount"), nothing.alias("timestamp_ms"), "arrival_time"))
    said = said.unionByName(ends).select(
        nobody.alias("from_account_id"), nothing.alias("amount"), F.col("clock_ms").alias("timestamp_ms"), "arrival_time",
        F.col("branch_id").cast("string").alias("source"))
    return [sent, said]


def announce_end(spark: SparkSession, folder: str, branches: list[int], last_arrival: dt.datetime) -> None:
    """Let every branch announce, just after the last arrival, that no more will come; then move the clock to the end.

    Does nothing in a ``folder`` where that was done before.
    """
    if spark.read.schema(schema.BRANCH_CLOCKS).parquet(folder).isEmpty():
        after = last_arrival + dt.timedelta(milliseconds=1)
        far = int(END_OF_INPUT.timestamp() * 1000)
        rows = [(branch, far, after) for branch in branches] + [(None, None, END_OF_INPUT)]
        spark.createDataFrame(rows, schema.BRANCH_CLOCKS).coalesce(1).write.mode("append").parquet(folder)


def _read_folder(spark: SparkSession, path: str, max_files_per_trigger: int | None,
                 columns: T.StructType = schema.TRANSFER_STREAM) -> DataFrame:
    """A file stream over a folder, or over one file through its folder and a name filter."""
    reader = spark.readStream.schema(columns)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not session.is_file(spark, path):
        return reader.parquet(path)
    folder, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder or ".")


def reject_incomplete(stream: DataFrame, required: tuple[str, ...] = ("from_account_id", "amount", "timestamp_ms",
                                                                      "arrival_time")) -> DataFrame:
    """Stop the query on a record that lacks a required field."""
    missing = F.lit(False)
    for name in required:
        missing = missing | F.col(name).isNull()
    message = F.concat(F.lit("record without a required field: "),
                       F.to_json(F.struct(*[F.col(c) for c in stream.columns])))
    return stream.where(F.when(missing, F.raise_error(message)).otherwise(F.lit(True)))


def drop_clock_ticks(stream: DataFrame) -> DataFrame:
    """Only the transfers of a stream, without the ``is_tick`` marker."""
    return stream.where(~F.col("is_tick")).drop("is_tick")


def ensure_folder(spark: SparkSession, folder: str, columns: T.StructType = schema.TRANSFER_STREAM) -> None:
    """Create an empty landing folder (schema only) unless one exists."""
    if not session.path_exists(spark, folder):
        spark.createDataFrame([], columns).write.parquet(folder)


def write_clock_tick(spark: SparkSession, folder: str,
                     at: dt.datetime = END_OF_INPUT) -> None:
    """Append one clock-tick record at ``at`` to a landing folder."""
    tick = spark.createDataFrame([(None, None, None, None, at)], schema.TRANSFER_STREAM)
    tick.coalesce(1).write.mode("append").parquet(folder)
