"""Compare a query's result with SQL over the same tables in DuckDB."""

from __future__ import annotations

import math
import os
from datetime import date, datetime, timezone

import duckdb
import pandas as pd

TABLES = ["bus_gps", "traffic_signals", "air_quality", "smart_meters", "zone_aqi", "zone_profile",
          "route_schedule", "topic_messages", "offset_snapshots"]


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"create view {t} as select * from read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=timezone.utc)
        return int(v.timestamp() * 1_000_000)
    if isinstance(v, date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def _rows(records, columns):
    out = []
    for rec in records:
        out.append(tuple(_norm(rec[c]) for c in columns))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df, columns=None):
    columns = columns or df.columns
    return _rows([r.asDict(recursive=True) for r in df.collect()], columns)


def sql_rows(base: str, sql: str, columns):
    con = duck(base)
    rel = con.sql(sql)
    names = rel.columns
    recs = [dict(zip(names, row)) for row in rel.fetchall()]
    return _rows(recs, columns)


def assert_matches_sql(df, base: str, sql: str):
    """Spark result equals the SQL result as a multiset (floats to 9 digits)."""
    columns = df.columns
    got = spark_rows(df, columns)
    want = sql_rows(base, sql, columns)
    assert len(got) == len(want), f"{len(got)} rows, SQL gives {len(want)}"
    for a, b in zip(got, want):
        assert a == b, f"\n spark {a}\n   sql {b}"
