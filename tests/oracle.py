"""Compare a Spark query with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import importlib
import math
import os
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parents[1] / "tidemark" / "plans" / "sql"

PLAN_MODULES = [
    "tidemark.plans.text_queries",
    "tidemark.plans.record_queries",
    "tidemark.plans.ledger_queries",
    "tidemark.plans.socket_queries",
    "tidemark.plans.message_queries",
    "tidemark.plans.state_queries",
    "tidemark.plans.stream_queries",
]

TABLES = ["topic_records", "socket_lines", "text_files", "offset_ledger", "commit_log", "message_chunks", "needles"]


def query_function(name: str):
    """The plan function named ``name``."""
    for mod in PLAN_MODULES:
        m = importlib.import_module(mod)
        fn = getattr(m, name, None)
        if callable(fn) and getattr(fn, "__module__", None) == mod:
            return fn
    raise KeyError(name)


def sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def run_sql(tables_dir: str, name: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql((SQL_DIR / f"{name}.sql").read_text())
    cols = rel.columns
    rows = rel.fetchall()
    con.close()
    return cols, rows


def norm(v):
    """A comparable form of one value from either engine."""
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == int(v) else float(v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def rows_of(seq) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in seq), key=repr)


def compare(spark, tables_dir: str, name: str) -> None:
    cols, expected = run_sql(tables_dir, name)
    df = query_function(name)(spark, tables_dir)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = rows_of(df.collect())
    want = rows_of(expected)
    assert len(got) == len(want), f"{name}: {len(got)} rows, reference has {len(want)}"
    diff = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diff, f"{name}: first differences {diff[:3]}"
