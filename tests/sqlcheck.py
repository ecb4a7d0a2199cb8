"""Compare a Spark query with expected-result SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime

import duckdb

from tickstream.sources.catalog import table_path


def _norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if math.isfinite(v) else v
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def sql_rows(folder: str, sql: str, tables: list[str]) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(folder, t)}')")
    return con.execute(sql).fetchall()


def same_rows(df, folder: str, sql: str, tables: list[str]) -> tuple[Counter, Counter]:
    """Rows only in Spark's result and rows only in DuckDB's."""
    got = Counter(tuple(_norm(v) for v in r) for r in df.collect())
    want = Counter(tuple(_norm(v) for v in r) for r in sql_rows(folder, sql, tables))
    return got - want, want - got
