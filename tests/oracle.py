"""Compare a Spark result with the same query stated in SQL and run by DuckDB."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.date() if v == v.normalize() else v.to_pydatetime()
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_sql(con, sql: str) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def _close(a, b, rel=1e-6, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:10] == str(b)[:10] if len(str(a)) <= 10 or len(str(b)) <= 10 else a == b
    return a == b


def assert_same_rows(spark_rows: list[tuple], sql_rows: list[tuple], rel=1e-6, abs_=1e-6):
    assert len(spark_rows) == len(sql_rows), (len(spark_rows), len(sql_rows))

    def sort_key(row):
        return tuple((x is None, round(x, 4) if isinstance(x, float) else str(x))
                     for x in row)

    left = sorted(spark_rows, key=sort_key)
    right = sorted(sql_rows, key=sort_key)
    for a, b in zip(left, right):
        assert len(a) == len(b), (a, b)
        assert all(_close(x, y, rel, abs_) for x, y in zip(a, b)), (a, b)


def check_against_sql(df, sql: str, base_dir: str, rel=1e-6, abs_=1e-6):
    con = duck(base_dir)
    assert_same_rows(rows_of_spark(df), rows_of_sql(con, sql), rel, abs_)
