"""Comparing a Spark result with rows computed another way (DuckDB SQL or plain Python)."""

from __future__ import annotations

import math
import os

import pandas as pd


def duck(folder: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("arrivals", "messages", "clean_messages", "producer_runs", "job_configs", "window_log", "events"):
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_datetime64().astype("datetime64[us]").astype("int64")
    if hasattr(v, "isoformat") and hasattr(v, "year"):
        ts = pd.Timestamp(v)
        return None if ts is pd.NaT else _norm(ts)
    if isinstance(v, float):
        return round(v, 9)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(df) -> list[tuple]:
    """Rows of a Spark DataFrame as plain tuples (timestamps as UTC microseconds)."""
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_pandas(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False):
        out.append(tuple(_norm(x if not (isinstance(x, float) and math.isnan(x)) else None) for x in rec))
    return out


def _key(r):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in r)


def assert_same_rows(got: list[tuple], want: list[tuple], float_tol: float = 1e-9) -> None:
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    g, w = sorted(got, key=_key), sorted(want, key=_key)
    for a, b in zip(g, w):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None and abs(float(x) - float(y)) <= float_tol * max(1.0, abs(float(y))), (a, b)
            else:
                assert x == y, (a, b)


def assert_matches_sql(df, con, sql: str) -> None:
    want = rows_of_pandas(con.execute(sql).fetchdf())
    got = rows_of(df)
    assert_same_rows(got, want)
