"""Comparing a Spark result with a DuckDB reference result, order-insensitively.

Rows are matched as multisets.  Doubles are compared with a tolerance, arrays
element by element, timestamps in UTC.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import duckdb

TABLES = ("real_news", "fake_news", "score_requests", "status_stream", "sample_articles")


def duckdb_with_tables(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, bool):
        return v
    if isinstance(v, (list, tuple)) or type(v).__name__ == "ndarray":
        return tuple(_norm(x) for x in v)
    if hasattr(v, "toArray"):
        return tuple(_norm(x) for x in v.toArray())
    if type(v).__name__ == "Decimal":
        return float(v)
    return v


def _is_float_like(v) -> bool:
    if isinstance(v, float):
        return True
    if isinstance(v, tuple):
        return any(_is_float_like(x) for x in v)
    return False


def _close(a, b, tol: float) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        if a is None or b is None:
            return a is b
        if math.isnan(a) and math.isnan(b):
            return True
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, [tuple(_norm(r[c]) for c in cols) for r in df.collect()]


def rows_of_duckdb(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def diff(spark_rows: list[tuple], ref_rows: list[tuple], tol: float = 1e-6) -> list[str]:
    """Differences between two row multisets; empty when they match."""
    problems = []
    if len(spark_rows) != len(ref_rows):
        problems.append(f"row count {len(spark_rows)} != reference {len(ref_rows)}")
    width = len(spark_rows[0]) if spark_rows else (len(ref_rows[0]) if ref_rows else 0)
    sample = spark_rows + ref_rows
    float_cols = {i for i in range(width) if any(_is_float_like(r[i]) for r in sample)}

    def key(r):
        return tuple(r[i] for i in range(width) if i not in float_cols)

    groups_s, groups_r = defaultdict(list), defaultdict(list)
    for r in spark_rows:
        groups_s[key(r)].append(r)
    for r in ref_rows:
        groups_r[key(r)].append(r)
    ks, kr = Counter({k: len(v) for k, v in groups_s.items()}), Counter({k: len(v) for k, v in groups_r.items()})
    only_s, only_r = ks - kr, kr - ks
    for k in list(only_s)[:3]:
        problems.append(f"only in result: {str(k)[:300]}")
    for k in list(only_r)[:3]:
        problems.append(f"only in reference: {str(k)[:300]}")
    for k, rs in groups_s.items():
        rr = groups_r.get(k)
        if not rr or len(rr) != len(rs):
            continue
        for a, b in zip(sorted(rs, key=repr), sorted(rr, key=repr)):
            if not all(_close(a[i], b[i], tol) for i in float_cols):
                problems.append(f"values differ: {str(a)[:200]} vs {str(b)[:200]}")
                break
        if len(problems) > 6:
            break
    return problems
