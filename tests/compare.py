"""Order-insensitive comparison of Spark results with reference SQL results."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = (
    "ad_events", "job_listings", "ad_extract", "spend_extract",
    "presplit_train", "presplit_test", "lineitem", "part", "region",
)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def rows_match(spark_rows, duck_rows, digits: int = 6, rel: float = 1e-9):
    """Returns None when both multisets agree within tolerance, else a message."""
    a = sorted((tuple(r) for r in spark_rows), key=_key)
    b = sorted((tuple(r) for r in duck_rows), key=_key)
    if len(a) != len(b):
        return f"row counts differ: spark {len(a)} vs sql {len(b)}"
    a = sorted((tuple(_norm(v, digits) for v in r) for r in a), key=_key)
    b = sorted((tuple(_norm(v, digits) for v in r) for r in b), key=_key)
    for x, y in zip(a, b):
        if len(x) != len(y):
            return f"width differs: {x} vs {y}"
        for u, w in zip(x, y):
            if isinstance(u, float) and isinstance(w, float):
                if not math.isclose(u, w, rel_tol=rel, abs_tol=10 ** -digits):
                    return f"value differs: {x} vs {y}"
            elif u != w and not (isinstance(u, (int, float)) and isinstance(w, (int, float)) and math.isclose(u, w, abs_tol=10 ** -digits)):
                return f"value differs: {x} vs {y}"
    return None
