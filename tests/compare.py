"""Comparing a Spark result with expected rows as bags, with float tolerance."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", value)
    if isinstance(value, bool):
        return ("b", value)
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        f = float(value)
        if math.isnan(f):
            return ("n", "nan")
        return ("n", f)
    if value is None:
        return ("0", None)
    try:
        import decimal

        if isinstance(value, decimal.Decimal):
            return ("n", float(value))
    except ImportError:
        pass
    return ("s", value)


def _sort_key(row):
    out = []
    for kind, v in row:
        if kind == "n" and isinstance(v, float):
            out.append((kind, repr(round(v, 6))))
        else:
            out.append((kind, str(v)))
    return out


def _close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    (ka, va), (kb, vb) = a, b
    if ka != kb:
        return False
    if ka == "n" and isinstance(va, float) and isinstance(vb, float):
        return math.isclose(va, vb, rel_tol=rel, abs_tol=abs_tol)
    return va == vb


def rows_of(df: DataFrame) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_bag(actual: list[tuple], expected: list[tuple], rel: float = 1e-9, ordered: bool = False) -> None:
    a = [tuple(_norm(v) for v in row) for row in actual]
    e = [tuple(_norm(v) for v in row) for row in expected]
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    if not ordered:
        a.sort(key=_sort_key)
        e.sort(key=_sort_key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        assert len(ra) == len(re_), f"row {i} widths differ"
        for j, (va, ve) in enumerate(zip(ra, re_)):
            assert _close(va, ve, rel=rel), f"row {i} column {j}: {va} != {ve}\n{ra}\n{re_}"


def assert_matches_sql(df: DataFrame, con, sql: str, rel: float = 1e-9, ordered: bool = False) -> None:
    expected = con.execute(sql).fetchall()
    assert_same_bag(rows_of(df), expected, rel=rel, ordered=ordered)
