"""Result comparison for tests: multisets of rows, floats within a tolerance."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame


def _cell(v, digits: int):
    if v is None:
        return ("null",)
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        if math.isinf(v):
            return ("num", v)
        return ("num", float(f"{v:.{digits}g}"))
    if isinstance(v, int):
        return ("num", float(f"{float(v):.{digits}g}") if abs(v) > 2**53 else v)
    if isinstance(v, dt.datetime):
        return ("time", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("time", dt.datetime(v.year, v.month, v.day).isoformat())
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_cell(x, digits) for x in v))
    return ("str", str(v))


def normalize(rows, digits: int = 12) -> list[tuple]:
    return sorted((tuple(_cell(v, digits) for v in r) for r in rows), key=repr)


def assert_same_rows(got: DataFrame, want, digits: int = 12) -> None:
    """Equal column names and equal multisets of rows.

    ``want`` is a DuckDB relation.  Floats are compared to ``digits``
    significant digits, null and NaN are kept apart.
    """
    assert got.columns == want.columns, (got.columns, want.columns)
    a = normalize(got.collect(), digits)
    b = normalize(want.fetchall(), digits)
    assert len(a) == len(b), (len(a), len(b))
    if a != b:
        diff = [(x, y) for x, y in zip(a, b) if x != y][:3]
        raise AssertionError(f"rows differ, first differences: {diff}")
