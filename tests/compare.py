"""Compare a Spark DataFrame with a DuckDB query result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import decimal

import pandas as pd

TABLES = [
    "symbols", "trades", "bar_responses", "bar_messages", "daily_history", "quotes", "prediction_slots", "nightly_history", "sessions",
    "vendor_answers", "quote_answers",
]


def duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, repr(x)) if not isinstance(x, float) else (1, f"{x:.6g}") for x in row)


def _close(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def spark_rows(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    idx = [rel.columns.index(c) for c in columns]
    return [tuple(_norm(rec[i]) for i in idx) for rec in rel.fetchall()]


def diff(spark_df, con, sql, rel=1e-9):
    """Return None when equal, else a short description of the first differences."""
    columns = spark_df.columns
    res_cols = list(con.sql(sql).columns)
    missing = [c for c in columns if c not in res_cols]
    if missing:
        return f"oracle lacks columns {missing}"
    a = sorted(spark_rows(spark_df, columns), key=_key)
    b = sorted(duck_rows(con, sql, columns), key=_key)
    if len(a) != len(b):
        return f"row counts differ: spark {len(a)} oracle {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y, rel)]
    if bad:
        return f"{len(bad)} rows differ, e.g. spark {bad[0][0]} oracle {bad[0][1]}"
    return None
