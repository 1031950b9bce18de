"""Plan shape of the totals jobs: the scan reads only the columns a job uses,
and each aggregate sums inside the map tasks before its one shuffle."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from ledgerlane.operators import lateness, totals
from ledgerlane.schema import TRANSFER_STREAM
from ledgerlane.sources import tables


@pytest.fixture
def transfers(spark, work):
    at = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    rows = [("a", "b", 5, 1_000, at), ("a", "c", 7, 2_000, at), ("b", "a", 1, 3_000, at),
            (None, "a", 2, 4_000, at), ("c", None, None, None, None)]
    path = f"{work}/transfers.parquet"
    spark.createDataFrame(rows, TRANSFER_STREAM).write.parquet(path)
    return tables.read_transfers(spark, path)


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def _read_schema(plan: str) -> set[str]:
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert len(schemas) == 1, plan
    return {field.split(":")[0] for field in schemas[0].split(",")}


def _exchanges(plan: str) -> list[str]:
    return re.findall(r"^Arguments: hashpartitioning\([^\n]*", plan, flags=re.MULTILINE)


def test_sender_totals_reads_two_columns_and_shuffles_once(transfers, capsys):
    plan = _plan(totals.sender_totals(transfers), capsys)
    assert _read_schema(plan) == {"from_account_id", "amount"}
    assert "partial_sum" in plan
    assert len(_exchanges(plan)) == 1, plan


def test_window_totals_reads_three_columns_and_shuffles_once(transfers, capsys):
    plan = _plan(totals.window_totals(transfers), capsys)
    assert _read_schema(plan) == {"from_account_id", "amount", "timestamp_ms"}
    assert "partial_sum" in plan
    assert len(_exchanges(plan)) == 1, plan


def test_late_corrections_skip_the_receiver_and_shuffle_once(transfers, capsys):
    plan = _plan(lateness.late_corrections(transfers), capsys)
    assert _read_schema(plan) == {"from_account_id", "amount", "timestamp_ms", "arrival_time"}
    assert "partial_sum" in plan
    assert len(_exchanges(plan)) == 1, plan


def test_reconciliation_folds_a_union_without_joins(transfers, capsys):
    plan = _plan(totals.reconcile_windows(transfers), capsys)
    assert "Join" not in plan
    assert "Union" in plan
    scans = _read_schema_fields(plan)
    assert scans and all(s <= {"from_account_id", "amount", "timestamp_ms"} for s in scans), scans


def test_reconciliation_shuffles_the_totals_of_each_size_once(transfers, capsys):
    plan = _plan(totals.reconcile_windows(transfers), capsys)
    assert len(_exchanges(plan)) == 4, plan  # three sizes and the sums per sender


def _read_schema_fields(plan: str) -> list[set[str]]:
    """Distinct column sets read by the scans of ``plan``."""
    found = []
    for schema in re.findall(r"ReadSchema: struct<([^>]*)>", plan):
        fields = {field.split(":")[0] for field in schema.split(",")}
        if fields not in found:
            found.append(fields)
    return found
