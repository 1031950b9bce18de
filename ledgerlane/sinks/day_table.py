"""A stored table that replaces rows, with one folder for each day.

New rows are merged with the stored rows of the days they belong to, and only
those days are rewritten.  The merged days are first written beside the table,
under the name of the change, and then put in place.  A change that stopped
halfway is finished before the next one, and one that is made again puts the
same rows in place again, so nothing is lost or merged twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlane import session

DAY = "day"


class DayTable:
    """The table in ``folder``, with ``columns`` and the date ``day``; one writer at a time."""

    def __init__(self, spark: SparkSession, folder: str, columns: T.StructType) -> None:
        self.spark = spark
        self.rows, self.next = f"{folder}/rows", f"{folder}/next"
        self.schema = T.StructType([*columns.fields, T.StructField(DAY, T.DateType())])

    def read(self) -> DataFrame:
        """The stored rows."""
        if not session.path_exists(self.spark, self.rows):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.rows)

    def _put_in_place(self) -> None:
        (self.spark.read.schema(self.schema).parquet(self.next).hint("rebalance", DAY)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DAY).parquet(self.rows))
        session.write_bytes(self.spark, f"{self.next}/_in_place", b"")

    def merge(self, new: DataFrame, resolve: Callable[[DataFrame], DataFrame], change: str) -> None:
        """Bring ``new`` rows in; ``resolve`` picks what stays of the stored and new rows of a day together.

        ``change`` names the change.  The same one may be made again, as long as no other was made since.
        """
        made = session.read_bytes(self.spark, f"{self.next}/_change")
        if made is not None and (made.decode() == change
                                 or not session.path_exists(self.spark, f"{self.next}/_in_place")):
            self._put_in_place()
            if made.decode() == change:
                return
        new = new.persist()
        try:
            days = [x[DAY] for x in new.select(DAY).distinct().collect()]
            if days:
                stored = self.read().where(F.col(DAY).isin(days))
                resolve(stored.unionByName(new)).write.mode("overwrite").parquet(self.next)
                session.write_bytes(self.spark, f"{self.next}/_change", change.encode())
                self._put_in_place()
        finally:
            new.unpersist()
