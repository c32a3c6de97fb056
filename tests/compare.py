"""Order-insensitive comparison of result rows with a float tolerance."""

from __future__ import annotations

import math
from datetime import date, datetime

import duckdb
import pandas as pd

TABLES = ["city_sites", "raw_payloads", "hourly_forecast", "daily_forecast", "observations"]


def normalise(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value + 1e-9, 6)
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime()
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalise(v)) for k, v in value.items()))
    return value


def sort_key(row):
    return tuple((v is None, str(type(v)), v if not isinstance(v, tuple) else repr(v))
                 for v in row)


def rows_of_spark(df):
    return sorted((tuple(normalise(v) for v in r) for r in df.collect()), key=sort_key)


def rows_of_duckdb(sql: str, base: str, columns):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    rel = con.sql(sql)
    got = rel.columns
    idx = [got.index(c) for c in columns]
    rows = rel.fetchall()
    return sorted((tuple(normalise(r[i]) for i in idx) for r in rows), key=sort_key)


def close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    if isinstance(a, datetime) and isinstance(b, datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    if isinstance(a, date) and isinstance(b, date):
        return a == b
    return a == b


def assert_same_rows(left, right):
    assert len(left) == len(right), f"row counts differ: {len(left)} vs {len(right)}"
    for i, (a, b) in enumerate(zip(left, right)):
        assert len(a) == len(b) and all(close(x, y) for x, y in zip(a, b)), \
            f"row {i} differs:\n  {a}\n  {b}"
