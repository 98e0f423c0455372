"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import glob
import math
import os
from decimal import Decimal

import duckdb
import pandas as pd

SQL_DIR = os.path.join(os.path.dirname(__file__), "..", "quayside", "plans", "sql")


def sql_text_from(folder: str, name: str) -> str:
    root = os.path.join(os.path.dirname(__file__), "..")
    with open(os.path.join(root, folder, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def sql_text(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def duck(base_dir: str, sql: str) -> list[dict]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, row)) for row in cur.fetchall()]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (pd.Timestamp, datetime.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.value // 1000
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(records: list[dict], cols: list[str]) -> list[tuple]:
    return sorted((tuple(_norm(r[c]) for c in cols) for r in records), key=repr)


def spark_rows(df, cols: list[str]) -> list[tuple]:
    out = [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]
    return sorted(out, key=repr)


def assert_same(df, base_dir: str, sql: str, cols: list[str] | None = None, rel: float = 1e-6) -> int:
    cols = cols or df.columns
    got = spark_rows(df, cols)
    want = rows_of(duck(base_dir, sql), cols)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        for a, b, c in zip(g, w, cols):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-6), (c, g, w)
            else:
                assert a == b, (c, g, w)
    return len(got)
