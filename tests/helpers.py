"""Comparison helpers for the tests."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("graph_nodes", "graph_links", "class_map", "id_map", "feature_matrix")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the input tables registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con


def duck_rows(data_dir: str, sql: str) -> pd.DataFrame:
    return duck(data_dir).execute(sql).df()


def spark_rows(df) -> pd.DataFrame:
    return pd.DataFrame([r.asDict() for r in df.collect()], columns=df.columns)


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (np.floating,)):
        return float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, np.bool_):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    return v


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple):
        return isinstance(b, tuple) and len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def assert_same_rows(left: pd.DataFrame, right: pd.DataFrame, keys: list[str] | None, tol: float = 1e-9):
    """Same multiset of rows, comparing floats and arrays within a relative tolerance."""
    cols = list(left.columns)
    assert sorted(cols) == sorted(right.columns), (cols, list(right.columns))
    lrows = [tuple(_norm(r[c]) for c in cols) for _, r in left.iterrows()]
    rrows = [tuple(_norm(r[c]) for c in cols) for _, r in right[cols].iterrows()]
    assert len(lrows) == len(rrows), (len(lrows), len(rrows))
    idx = [cols.index(k) for k in keys] if keys else list(range(len(cols)))

    def key(r):
        return tuple((x is None, str(x)) for x in (r[i] for i in idx))

    lrows.sort(key=key)
    rrows.sort(key=key)
    for a, b in zip(lrows, rrows):
        assert _close(a, b, tol), (a, b)
