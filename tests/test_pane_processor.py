"""What the pane processor holds at once, with a state store in memory."""

from __future__ import annotations

import types

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from ledgerlane import session
from ledgerlane.plans.streams import ALL_TIME_PANES, TWENTY_MINUTE_PANES
from ledgerlane.streaming import jobs

MINUTE = 60_000
END = 1 << 50


class _Store:
    """The value, the map and the timers of one slot."""

    def __init__(self) -> None:
        self.value, self.map, self.timers = None, {}, set()
        self.registerTimer, self.deleteTimer = self.timers.add, self.timers.discard

    def getValueState(self, name, schema):
        return types.SimpleNamespace(get=lambda: self.value, update=lambda x: setattr(self, "value", x),
                                     clear=lambda: setattr(self, "value", None))

    def getMapState(self, name, key, schema):
        return types.SimpleNamespace(getValue=self.map.get, updateValue=self.map.__setitem__, removeKey=self.map.pop)


def _times(watermark):
    return types.SimpleNamespace(getCurrentWatermarkInMs=lambda: watermark, getCurrentProcessingTimeInMs=lambda: watermark)


def test_large_packets_reach_a_worker_in_bounded_batches(spark):
    """Packets of a busy stream are large: a worker must not get thousands of them at once."""
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key)
    stream = spark.readStream.format("rate").load().selectExpr(
        "'a' as from_account_id", "value as amount", "value as timestamp_ms", "timestamp as arrival_time")
    try:
        jobs.pane_stream(stream, ALL_TIME_PANES)

        def sizes(batches):
            for batch in batches:
                yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["bytes"])

        packets = spark.range(0, 40, 1, 1).selectExpr("cast(repeat('x', 1000000) as binary) as transfers")
        found = [x.bytes for x in packets.mapInArrow(sizes, "bytes long").collect()]
        assert sum(found) >= 40_000_000 and max(found) <= session.ARROW_BATCH_BYTES + 1_100_000
        spark.conf.set(key, "1m")
        session.bound_arrow_batches(spark)
        assert spark.conf.get(key) == str(1 << 20)
    finally:
        spark.conf.set(key, before)
