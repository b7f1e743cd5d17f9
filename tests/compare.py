"""Helpers that compare a Spark result with a reference result, ignoring row order."""

from __future__ import annotations

import datetime
import math

import pandas as pd

PROJECT_TABLES = ("flats", "advertisement", "city", "place_type", "reader_hours", "app_events",
                  "experiment_events", "rides")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def rows_of(frame: pd.DataFrame) -> list[tuple]:
    frame = frame.astype(object).where(pd.notna(frame), None)
    return [tuple(_norm(v) for v in row) for row in frame.itertuples(index=False, name=None)]


def _sortable(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, (int, float)):
        return (1, round(float(v), 6))
    if isinstance(v, datetime.date):
        return (2, str(v)[:10] if not isinstance(v, datetime.datetime) or v.time() == datetime.time() else str(v))
    return (3, str(v))


def _key(row):
    return tuple(_sortable(v) for v in row)


def same_value(a, b, rel: float = 1e-9, abs_tol: float = 1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, datetime.date) and isinstance(b, datetime.date) and type(a) is not type(b):
        return str(a)[:10] == str(b)[:10] and (not isinstance(a, datetime.datetime) or a.time() == datetime.time())\
            and (not isinstance(b, datetime.datetime) or b.time() == datetime.time())
    return a == b


def assert_same_rows(spark_rows: list[tuple], ref_rows: list[tuple], rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    """Assert two row lists hold the same multiset of rows, with a tolerance on numbers."""
    assert len(spark_rows) == len(ref_rows), f"row count {len(spark_rows)} != {len(ref_rows)}"
    left = sorted(spark_rows, key=_key)
    right = sorted(ref_rows, key=_key)
    for i, (x, y) in enumerate(zip(left, right)):
        assert len(x) == len(y), f"width {len(x)} != {len(y)}"
        for j, (a, b) in enumerate(zip(x, y)):
            assert same_value(a, b, rel, abs_tol), f"row {i} col {j}: {a!r} != {b!r}\n{x}\n{y}"
