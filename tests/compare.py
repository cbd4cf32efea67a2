"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

DOUBLE_REL = 1e-9


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, Decimal):
        return ("num", v)
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", Decimal(v))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan", 0)
        return ("float", v)
    if v is None:
        return ("null", 0)
    return (type(v).__name__, v)


def _sort_key(row):
    out = []
    for kind, v in row:
        if kind == "float":
            out.append(("num", Decimal(repr(round(v, 6)))))
        else:
            out.append((kind, v))
    return tuple(out)


def _same(a, b) -> bool:
    (ka, va), (kb, vb) = a, b
    if ka == "float" or kb == "float":
        if ka == "null" or kb == "null":
            return ka == kb
        fa, fb = float(va), float(vb)
        return math.isclose(fa, fb, rel_tol=DOUBLE_REL, abs_tol=1e-12)
    return ka == kb and va == vb


def assert_same_rows(spark_df, duck_rows, columns=None):
    """Assert the Spark DataFrame holds exactly the DuckDB rows, in any order."""
    if columns is not None:
        assert spark_df.columns == list(columns), spark_df.columns
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    want = [tuple(_norm(v) for v in r) for r in duck_rows]
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    got.sort(key=_sort_key)
    want.sort(key=_sort_key)
    for g, w in zip(got, want):
        assert len(g) == len(w), (g, w)
        assert all(_same(x, y) for x, y in zip(g, w)), f"\n got {g}\nwant {w}"
