"""Comparison of two query results as multisets of rows.

Used to check a Spark job against an independent plain-SQL statement of
what it must return. Rows are matched after sorting on every column;
floating-point values may differ by a relative tolerance, and decimals
compare exactly.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else None
    if hasattr(v, "item"):
        return v.item()
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is None else "", x if x is not None else 0) for x in row)


def _sortable(v):
    if v is None:
        return (0, "")
    if isinstance(v, (int, float, decimal.Decimal)) and not isinstance(v, bool):
        return (1, float(v))
    return (2, str(v))


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    # Round floats for ordering only, so that near-equal values sort alike.
    return sorted(out, key=lambda r: tuple(
        _sortable(round(x, 6) if isinstance(x, float) else x) for x in r))


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, decimal.Decimal) or isinstance(b, decimal.Decimal):
        return decimal.Decimal(str(a)) == decimal.Decimal(str(b))
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a == b
    if isinstance(a, dt.date) and isinstance(b, dt.date):
        return a == b
    return a == b


def frame(columns: list[str], rows: list) -> pd.DataFrame:
    """Rows of Python values as an object-typed frame, so dates and decimals keep their types."""
    return pd.DataFrame([tuple(r) for r in rows], columns=columns, dtype=object)


def spark_frame(df) -> pd.DataFrame:
    """Collect a (small) Spark result into an object-typed frame."""
    return frame(df.columns, df.collect())


def duckdb_frame(con, sql: str) -> pd.DataFrame:
    """Run a DuckDB statement into an object-typed frame."""
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return frame(cols, cur.fetchall())


def diff(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-9,
         limit: int = 5) -> list[str]:
    """Differences between two results on the expected columns; empty when equal."""
    cols = list(expected.columns)
    missing = [c for c in cols if c not in actual.columns]
    if missing:
        return [f"missing columns {missing}"]
    a, e = rows_of(actual, cols), rows_of(expected, cols)
    problems = []
    if len(a) != len(e):
        problems.append(f"row count {len(a)} != {len(e)}")
    for i, (ra, re_) in enumerate(zip(a, e)):
        if not all(_close(x, y, rel, abs_tol) for x, y in zip(ra, re_)):
            problems.append(f"row {i}: {ra} != {re_}")
            if len(problems) >= limit:
                break
    return problems
