"""Run a named job in Spark and its reference SQL in DuckDB, and compare the row multisets."""

from __future__ import annotations

import collections
import datetime as dt
import os

import duckdb

TABLES = ("transfer_stream", "transfer_lines", "upload_lines", "branch_transfers", "branch_clocks", "events")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_rows(sql: str, tables_dir: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def compare(df, sql: str, tables_dir: str) -> tuple[bool, str]:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(sql, tables_dir)
    d_rows = [tuple(_norm(v) for v in r) for r in d_rows]
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        return False, f"columns differ: {s_cols} vs {d_cols}"
    cs, cd = collections.Counter(s_rows), collections.Counter(d_rows)
    if cs == cd:
        return True, f"{len(s_rows)} rows equal"
    only_s = list((cs - cd).elements())[:5]
    only_d = list((cd - cs).elements())[:5]
    return False, (f"spark {len(s_rows)} rows, sql {len(d_rows)} rows; "
                   f"only spark: {only_s}; only sql: {only_d}")
