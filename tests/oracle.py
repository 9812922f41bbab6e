"""Compare a Spark DataFrame with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb
import numpy as np
import pandas as pd

TABLES = ["raw_orders", "raw_customers", "raw_products", "order_updates", "landing_files",
          "group_members", "state_grants", "grant_log", "lineage_edges", "order_change_batches",
          "order_file_lines", "shipment_scans"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, (np.floating,)):
        return _norm(float(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, np.datetime64):
        return _norm(pd.Timestamp(v))
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if v is pd.NaT:
        return None
    return v


def _rows(records):
    return sorted((tuple(_norm(x) for x in r) for r in records),
                  key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return cols, _rows([tuple(r) for r in df.select(*cols).collect()])


def duck_rows(folder, sql, drop=()):
    con = duck(folder)
    rel = con.sql(sql)
    cols = [c for c in rel.columns if c not in drop]
    out = rel.fetchall()
    idx = [rel.columns.index(c) for c in cols]
    return cols, _rows([tuple(r[i] for i in idx) for r in out])


def _close(a, b, tol=1e-9):
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b)) + 2e-6
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_matches(df, folder, sql, drop=(), approx=None):
    s_cols, s_rows = spark_rows(df, drop)
    d_cols, d_rows = duck_rows(folder, sql, drop)
    assert s_cols == d_cols, (s_cols, d_cols)
    assert len(s_rows) == len(d_rows), (len(s_rows), len(d_rows))
    if approx is None:
        from collections import Counter
        only_s = Counter(s_rows) - Counter(d_rows)
        only_d = Counter(d_rows) - Counter(s_rows)
        if only_s or only_d:
            # Unrounded floats may differ in the last digits between engines.
            a, b = sorted(only_s.elements(), key=str), sorted(only_d.elements(), key=str)
            assert len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)), \
                (list(only_s)[:3], list(only_d)[:3])
    else:
        for a, b in zip(s_rows, d_rows):
            for x, y in zip(a, b):
                if isinstance(x, float) and isinstance(y, float):
                    assert abs(x - y) <= approx * max(1.0, abs(y)), (a, b)
                else:
                    assert x == y, (a, b)
