"""Order-insensitive comparison of a Spark result with expected rows."""

from __future__ import annotations

import datetime
import math
from decimal import Decimal


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, "nan" if math.isnan(v) else f"{round(v, 4):.4f}"))
        else:
            key.append((2, str(v)))
    return key


def _close(a, b, rel, abs_tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_rows_match(actual, expected, rel=1e-9, abs_tol=1e-6, ordered=False):
    """``actual`` and ``expected`` are lists of tuples."""
    a = [tuple(_norm(v) for v in r) for r in actual]
    e = [tuple(_norm(v) for v in r) for r in expected]
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    if not ordered:
        a, e = sorted(a, key=_sort_key), sorted(e, key=_sort_key)
    for i, (ra, re) in enumerate(zip(a, e)):
        assert len(ra) == len(re), f"row {i}: width {len(ra)} != {len(re)}"
        for j, (va, ve) in enumerate(zip(ra, re)):
            assert _close(va, ve, rel, abs_tol), f"row {i} col {j}: {ra} != {re}"


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def check_against_sql(df, con, sql, **kw):
    """Compare column names and rows of ``df`` with the SQL result."""
    rel = con.sql(sql)
    assert df.columns == rel.columns, f"{df.columns} != {rel.columns}"
    assert_rows_match(spark_rows(df), rel.fetchall(), **kw)
