"""Order-insensitive comparison of result rows, with a relative tolerance for floats."""

from __future__ import annotations

import datetime
import math
from decimal import Decimal


def _norm(value):
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value
    if hasattr(value, "tolist"):
        return _norm(value.tolist())
    return value


def _sort_key(row):
    key = []
    for v in row:
        if isinstance(v, float):
            key.append((1, round(v, 6)))
        elif v is None:
            key.append((0, 0))
        else:
            key.append((2, str(v)))
    return key


def _close(a, b, rel):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def same_rows(left, right, rel: float = 1e-9) -> tuple[bool, str]:
    """Compare two iterables of rows as multisets; returns (equal, first difference)."""
    a = sorted((tuple(_norm(v) for v in r) for r in left), key=_sort_key)
    b = sorted((tuple(_norm(v) for v in r) for r in right), key=_sort_key)
    if len(a) != len(b):
        return False, f"{len(a)} rows against {len(b)}"
    for x, y in zip(a, b):
        if not _close(x, y, rel):
            return False, f"{x!r} != {y!r}"
    return True, ""
