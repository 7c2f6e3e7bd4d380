"""Comparing a Spark result with DuckDB SQL over the same input tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["loan_ledger", "ledger_batches", "label_definitions", "job_runs"]


def duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    con.execute("SET TimeZone = 'UTC'")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return float(f"{float(v):.9g}")
    return v


def normalise(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def diff(spark_rows, duck_rows, ordered: bool = False) -> str:
    """Empty when the results agree (as multisets, or in order when ``ordered``)."""
    a, b = normalise(spark_rows), normalise(duck_rows)
    if ordered:
        if a == b:
            return ""
        for i, (x, y) in enumerate(zip(a, b)):
            if x != y:
                return f"row {i}: spark={x} duckdb={y}"
        return f"lengths differ: spark={len(a)} duckdb={len(b)}"
    ca, cb = Counter(a), Counter(b)
    if ca == cb:
        return ""
    only_a = list((ca - cb).elements())[:5]
    only_b = list((cb - ca).elements())[:5]
    return f"spark={len(a)} duckdb={len(b)}; only in spark {only_a}; only in duckdb {only_b}"
