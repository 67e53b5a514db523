"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["catalog", "listing_urls", "responses", "raw_offers", "price_history", "alert_profiles"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(r):
    return tuple((x is None, type(x).__name__, x if x is not None else 0) for x in r)


def spark_rows(sdf) -> tuple[list[str], list[tuple]]:
    cols = sdf.columns
    out = [tuple(_norm(r[c]) for c in cols) for r in sdf.collect()]
    return cols, sorted(out, key=_key)


def sql_rows(con, sql: str, cols: list[str]) -> list[tuple]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    idx = [names.index(c) for c in cols]
    out = [tuple(_norm(r[i]) for i in idx) for r in cur.fetchall()]
    return sorted(out, key=_key)


def diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:limit]
    only_b = [r for r in b if r not in sa][:limit]
    return f"{len(a)} vs {len(b)} rows\nspark-only {only_a}\nsql-only {only_b}"
