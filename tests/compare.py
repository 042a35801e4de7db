"""Helpers to compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ("transactions", "spend_messages", "staged_lines", "kv_cells", "range_requests", "user_profiles",
          "batch_runs")


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    """A comparable, hashable form of one value."""
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v != 0 else decimal.Decimal(0)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return int(v.timestamp() * 1_000_000)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def duck_rows(con, sql: str) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in con.execute(sql).fetchall())


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return (f"spark rows {sum(a.values())}, sql rows {sum(b.values())}; only in spark: {only_a}; "
            f"only in sql: {only_b}")


def _split(row):
    floats = tuple(v for v in row if isinstance(v, float))
    rest = tuple(v for v in row if not isinstance(v, float))
    return rest, floats


def same(a: Counter, b: Counter, rel: float = 1e-6) -> bool:
    """Equal multisets, with doubles compared to a relative tolerance."""
    if a == b:
        return True
    if sum(a.values()) != sum(b.values()):
        return False
    ga, gb = {}, {}
    for src, groups in ((a, ga), (b, gb)):
        for row, n in src.items():
            rest, floats = _split(row)
            groups.setdefault(rest, []).extend([floats] * n)
    if ga.keys() != gb.keys():
        return False
    for key, fa in ga.items():
        fb = gb[key]
        if len(fa) != len(fb):
            return False
        for x, y in zip(sorted(fa), sorted(fb)):
            if not all(math.isclose(p, q, rel_tol=rel, abs_tol=1e-9) for p, q in zip(x, y)):
                return False
    return True
