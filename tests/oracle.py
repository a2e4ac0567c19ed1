"""Helpers that run a DuckDB statement over the platform tables and compare
it with a Spark result, row by row on the key columns."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb
import pandas as pd

TABLES = ["courses", "customers", "purchases", "assessments", "logins"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def run_duckdb(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if hasattr(v, "tolist") and getattr(v, "ndim", 0):
        return v.tolist()
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, Decimal):
        return v
    if hasattr(v, "date") and not isinstance(v, str) and callable(getattr(v, "date")):
        try:
            return v.date()
        except Exception:
            return v
    if hasattr(v, "item"):
        return v.item()
    return v


def _equal(a, b, tol: float) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        return abs(fa - fb) <= tol * max(1.0, abs(fa), abs(fb))
    if isinstance(a, Decimal) or isinstance(b, Decimal):
        return Decimal(str(a)) == Decimal(str(b))
    return a == b


def compare(spark_df, expected: pd.DataFrame, key: list[str] | None, tol: float = 1e-9) -> None:
    """Assert the Spark result equals the expected rows (as a multiset when no key)."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    cols = list(got.columns)
    sort_cols = key or cols

    def rows(df):
        recs = [tuple(_norm(v) for v in r) for r in df[cols].itertuples(index=False)]
        idx = [cols.index(c) for c in sort_cols]
        return sorted(recs, key=lambda r: tuple((x is None, str(x)) for x in (r[i] for i in idx)))

    for g, e in zip(rows(got), rows(expected)):
        for c, x, y in zip(cols, g, e):
            assert _equal(x, y, tol), f"column {c}: spark={x!r} duckdb={y!r} row={g} expected={e}"
