"""Comparison helpers: Spark rows against DuckDB rows, as bags."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

TABLES = ["charge_stations", "daily_charges", "charge_logs", "raw_lines", "workbooks", "metered_charges"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, 6) + 0.0
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in df.collect()]


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def as_bag(rows) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in rows), key=_key)


def assert_same_bag(spark_rows, ref_rows, rel=1e-9, abs_tol=1e-6):
    a, b = as_bag(spark_rows), as_bag(ref_rows)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=rel, abs_tol=abs_tol), (x, y)
            else:
                assert u == v, (x, y)


def compare_with_sql(df, data_dir: str, sql: str, ordered: bool = False, abs_tol: float = 1e-6):
    con = duck(data_dir)
    ref = con.execute(sql).fetchall()
    got = df.collect()
    assert_same_bag([tuple(r) for r in got], ref, abs_tol=abs_tol)
    if ordered:
        assert_same_order(got, ref)
    return got, ref


def assert_same_order(got_rows, ref_rows, rel=1e-9):
    """Row-by-row equality, for jobs whose order is part of the result."""
    assert len(got_rows) == len(ref_rows)
    for x, y in zip(got_rows, ref_rows):
        for u, v in zip(norm(tuple(x)), norm(tuple(y))):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=rel, abs_tol=1e-6), (x, y)
            else:
                assert u == v, (x, y)
