"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["coins", "calendar", "rate_ticks", "fact_rates", "measures", "user_records",
          "log_lines", "log_files", "staff", "scores", "num_log", "number_lists", "word_pairs"]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.10g}")
    if isinstance(v, Decimal):
        return Decimal(v).normalize() if v == v else "nan"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalize_rows(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def duck_rows(sql: str, tables_dir: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return normalize_rows(con.execute(sql).fetchall())


def spark_rows(df) -> list[tuple]:
    return normalize_rows(df.collect())


def assert_same_rows(df, sql: str, tables_dir: str, ordered: bool = False):
    got = spark_rows(df)
    want = duck_rows(sql, tables_dir)
    if ordered:
        assert got == want
        return
    g, w = Counter(got), Counter(want)
    missing = list((w - g).elements())
    extra = list((g - w).elements())
    if missing or extra:
        missing, extra = _pair_close(missing, extra)
    assert not missing and not extra, (
        f"{len(got)} vs {len(want)} rows; missing {missing[:5]}; extra {extra[:5]}")


def _key(row):
    return tuple(v for v in row if not isinstance(v, float))


def _close(a, b) -> bool:
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9):
                return False
        elif x != y:
            return False
    return len(a) == len(b)


def _pair_close(missing, extra):
    """Match leftover rows that differ only by float rounding (summation order)."""
    left = []
    pool = {}
    for r in extra:
        pool.setdefault(_key(r), []).append(r)
    for r in missing:
        cands = pool.get(_key(r), [])
        hit = next((c for c in cands if _close(r, c)), None)
        if hit is None:
            left.append(r)
        else:
            cands.remove(hit)
    rest = [r for rows in pool.values() for r in rows]
    return left, rest
