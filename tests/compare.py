"""Order-insensitive comparison of two result tables, with float tolerance."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (dt.date, dt.datetime, pd.Timestamp)):
        return pd.Timestamp(v).isoformat()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, bool):
        return float(v)
    if isinstance(v, (int, float)):
        return None if math.isnan(float(v)) else float(v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return str(v)


def _sort_key(row):
    return tuple((0, "") if v is None else (1, round(v, 3)) if isinstance(v, float) else (2, v) for v in row)


def _same(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, abs_: float = 1e-6) -> None:
    """Same columns, same number of rows, and the same rows in some order."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a = sorted((tuple(_norm(v) for v in r) for r in actual.itertuples(index=False, name=None)), key=_sort_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected.itertuples(index=False, name=None)), key=_sort_key)
    for ra, re in zip(a, e):
        assert all(_same(x, y, rel, abs_) for x, y in zip(ra, re)), f"row differs: {ra} vs {re}"
