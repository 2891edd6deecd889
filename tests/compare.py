"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def spark_rows(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    rows = rel.fetchall()
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in rows]


def assert_same(df, con, sql, min_rows=0):
    cols = df.columns
    got = sorted(spark_rows(df), key=_key)
    want = sorted(duck_rows(con, sql, cols), key=_key)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    assert len(got) >= min_rows
    for g, w in zip(got, want):
        assert g == w, f"first differing row:\n spark {g}\n sql   {w}\n columns {cols}"
