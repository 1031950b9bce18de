"""Reports from text files: a stream of landing files, and malformed lines named by number."""

from __future__ import annotations

import os

import pytest
from ledgerlane.plans import streams


def _write(folder: str, name: str, lines: list[str]) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as out:
        out.write("".join(line + "\n" for line in lines))


def _values(df) -> list[str]:
    return sorted(row["value"] for row in df.collect())


def test_files_that_land_later_are_added_once(spark, work):
    landing, job = f"{work}/landing", f"{work}/job"
    _write(landing, "a b.txt", ["A,B,5,2025-03-01 00:00:01", "A,B,5,2025-03-01 00:00:01", "C,D,-1,2025-3-1 0:10:0"])
    first = _values(streams.publish_text_report(spark, landing, job))
    assert first == ["2025/03/01 00:00:00 - 2025/03/01 00:10:00 -> A:\t10",
                     "2025/03/01 00:10:00 - 2025/03/01 00:20:00 -> C:\t-1"]
    assert _values(streams.publish_text_report(spark, landing, job)) == first
    _write(landing, "older.txt", ["A,B,7,2025-03-01 00:09:59"])
    assert _values(streams.publish_text_report(spark, landing, job)) == [
        "2025/03/01 00:00:00 - 2025/03/01 00:10:00 -> A:\t17", first[1]]
