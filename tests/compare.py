"""Order-free comparison of result tables with a float tolerance."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v):
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v)
    if hasattr(v, "item") and not isinstance(v, (list, tuple, str, bytes)):
        return _norm(v.item())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if v is not None and type(v).__name__ == "Decimal":
        return ("f", float(v))
    return ("o", v)


def _key(row):
    out = []
    for kind, v in row:
        if v is None:
            out.append((2, 0, ""))
        elif kind == "f":
            out.append((0, 1, 0.0) if math.isnan(v) else (0, 0, round(v, 6)))
        else:
            out.append((1, 0, repr(v)))
    return tuple(out)


def _close(a, b, rel=1e-7, abs_=1e-9):
    ka, va = a
    kb, vb = b
    if ka == "f" and kb == "f":
        if math.isnan(va) or math.isnan(vb):
            return math.isnan(va) and math.isnan(vb)
        if math.isinf(va) or math.isinf(vb):
            return va == vb
        return abs(va - vb) <= max(abs_, rel * max(abs(va), abs(vb)))
    if ka == "l" and kb == "l":
        return len(va) == len(vb) and all(_close(x, y, rel, abs_) for x, y in zip(va, vb))
    if va is None or vb is None:
        return va is None and vb is None
    return va == vb


def assert_same_rows(left, right, columns, rel=1e-7):
    """``left`` and ``right`` are lists of tuples in ``columns`` order."""
    a = sorted((tuple(_norm(v) for v in r) for r in left), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in right), key=_key)
    assert len(a) == len(b), f"row counts differ: {len(a)} != {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        for c, u, w in zip(columns, x, y):
            assert _close(u, w, rel), f"row {i} column {c}: {u!r} != {w!r}"
