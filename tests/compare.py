"""Helpers that compare Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("order_exports", "forward_reports", "courier_shipments", "linehaul_segments",
          "score_requests", "pin_directory", "model_params", "category_codes")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) if abs(v) < 1e6 else float(f"{v:.{digits + 3}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(tuple(v), digits)
    return v


def rows_of_spark(df, digits=9):
    return [tuple(_norm(x, digits) for x in r) for r in df.collect()]


def rows_of_duck(con, sql, digits=9):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    return names, [tuple(_norm(x, digits) for x in r) for r in res.fetchall()]


def assert_same(df, con, sql, digits=9, ordered=False):
    names, expected = rows_of_duck(con, sql, digits)
    assert df.columns == names, (df.columns, names)
    got = rows_of_spark(df, digits)
    if not ordered:
        got, expected = sorted(got, key=repr), sorted(expected, key=repr)
    assert len(got) == len(expected), (len(got), len(expected))
    for a, b in zip(got, expected):
        assert a == b, (a, b)
