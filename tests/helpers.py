"""Comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def canonical(rows) -> list[tuple]:
    """Rows as sorted, normalized tuples (a multiset comparison)."""
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def assert_same_rows(got, want) -> None:
    a, b = canonical(got), canonical(want)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    for x, y in zip(a, b):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert abs(u - v) <= 1e-6 * max(1.0, abs(u), abs(v)), (x, y)
            else:
                assert u == v, (x, y)
