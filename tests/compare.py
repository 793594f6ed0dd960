"""Multiset comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("listing_rows", "fetch_pages", "snapshot_files", "job_runs", "watch_jobs", "landing_log", "map_pins", "events", "customer")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.9e}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def assert_same(spark_df, con, sql: str, columns_only: bool = False) -> None:
    rel = con.sql(sql)
    assert list(spark_df.columns) == list(rel.columns), (spark_df.columns, rel.columns)
    if columns_only:
        return
    got = normalized([tuple(r) for r in spark_df.collect()])
    want = normalized(rel.fetchall())
    if got != want:
        gs, ws = set(got), set(want)
        extra = [r for r in got if r not in ws][:5]
        missing = [r for r in want if r not in gs][:5]
        raise AssertionError(
            f"rows differ: spark {len(got)} vs sql {len(want)}\n"
            f"only in spark: {extra}\nonly in sql: {missing}"
        )
