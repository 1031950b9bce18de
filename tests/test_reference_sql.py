"""Every named job against its reference SQL, on the smallest tables and on the odd copy."""

from __future__ import annotations

import os

import pytest
from compare import compare

from ledgerlane.plans import catalog, reference_sql


@pytest.mark.parametrize("name", sorted(reference_sql.BY_JOB))
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_job_matches_reference_sql(spark, tables_root, name, scale):
    tables_dir = os.path.join(tables_root, scale)
    df = getattr(catalog, name)(spark, tables_dir)
    ok, message = compare(df, reference_sql.BY_JOB[name], tables_dir)
    assert ok, message


def test_events_pane_log_matches_its_definition(spark, tables_root):
    tables_dir = os.path.join(tables_root, "sf0.001")
    df = catalog.events_pane_log(spark, tables_dir)
    ok, message = compare(df, reference_sql.EVENTS_PANE_LOG, tables_dir)
    assert ok, message


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_events_pane_log_backfill_matches_its_definition(spark, tables_root, scale):
    tables_dir = os.path.join(tables_root, scale)
    df = catalog.events_pane_log_backfill(spark, tables_dir)
    ok, message = compare(df, reference_sql.EVENTS_PANE_LOG, tables_dir)
    assert ok, message
