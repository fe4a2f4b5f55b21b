"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ["movements", "wh_movements", "change_events", "task_attempts", "load_log", "load_columns", "metric_points", "table_specs",
          "src_tab_columns", "src_constraints", "src_cons_columns", "src_tab_stats"]


def norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else float(f"{v:.8g}")
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v == v else "NaN"
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, list) and v and all(isinstance(x, tuple) and len(x) == 2 for x in v):
        return tuple(sorted((k, norm(x)) for k, x in v))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df, columns=None):
    cols = columns or df.columns
    return Counter(tuple(norm(r[c]) for c in cols) for r in df.select(*cols).toArrow().to_pylist())


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def sql_rows(con, sql: str, columns=None):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in (columns or names)]
    return Counter(tuple(norm(r[i]) for i in idx) for r in rel.fetchall())
