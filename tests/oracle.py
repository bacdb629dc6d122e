"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, maps: bool = True):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6) if v != v.to_integral_value() else int(v)
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return tuple(norm(x, maps) for x in v)
    if isinstance(v, dict):
        if maps:
            return tuple(sorted((norm(k, maps), norm(x, maps)) for k, x in v.items()))
        return tuple(norm(x, maps) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, maps) for x in v)
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def duck_rows(folder: str, sql: str, maps: bool = False) -> list[tuple]:
    """DuckDB rows; its dicts are structs unless ``maps`` (Spark maps are dicts, structs Rows)."""
    con = duck(folder)
    try:
        return [tuple(norm(x, maps) for x in r) for r in con.execute(sql).fetchall()]
    finally:
        con.close()


def assert_same(got: list[tuple], want: list[tuple], limit: int = 8) -> None:
    g, w = Counter(got), Counter(want)
    if g == w:
        return
    extra = list((g - w).elements())[:limit]
    missing = list((w - g).elements())[:limit]
    raise AssertionError(
        f"rows differ: got {len(got)}, want {len(want)}\n extra: {extra}\n missing: {missing}"
    )


def check(df, folder: str, sql: str, maps: bool = False) -> int:
    got = spark_rows(df)
    want = duck_rows(folder, sql, maps)
    assert_same(got, want)
    return len(got)
