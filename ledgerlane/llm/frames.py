"""Helpers shared by the training-data operators: tables, lineage cuts and task sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlane.session import checkpoint_root, ship_package


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of ``<name>.parquet`` tables, with this package's code sent along."""
    ship_package(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def settle(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder, safe from lost executors."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def blocks_for(df: DataFrame, text: str, block_bytes: int) -> int:
    """How many blocks of about ``block_bytes`` the column ``text`` fills; at least one."""
    total = df.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(1, -(-total // block_bytes))


def is_small(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads no more than it needs to tell."""
    return df.limit(max_rows + 1).count() <= max_rows
