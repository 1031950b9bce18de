"""Batch readers for the transfer tables.  Schemas are fixed, never inferred."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerlane import schema

# The shared events table that demo transfers are derived from.
EVENTS = T.StructType([
    T.StructField("event_id", T.LongType(), True),
    T.StructField("ts", T.TimestampNTZType(), True),
    T.StructField("user_id", T.LongType(), True),
    T.StructField("event_type", T.StringType(), True),
    T.StructField("value", T.DoubleType(), True),
    T.StructField("props", T.StringType(), True),
])


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_transfers(spark: SparkSession, path: str) -> DataFrame:
    """Typed transfer records (sender, receiver, amount, event ms, arrival)."""
    return spark.read.schema(schema.TRANSFER_STREAM).parquet(path)


def read_transfer_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of exported transfer files with file name and line number."""
    return spark.read.schema(schema.TRANSFER_LINES).parquet(path)


def read_upload_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of uploaded transfer files with file name, line number and upload time."""
    return spark.read.schema(schema.UPLOAD_LINES).parquet(path)


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """The shared events table."""
    return spark.read.schema(EVENTS).parquet(path)


def read_branch_clocks(spark: SparkSession, path: str) -> DataFrame:
    """What branches announced of their clocks."""
    return spark.read.schema(schema.BRANCH_CLOCKS).parquet(path)
