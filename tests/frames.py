"""Order-insensitive comparison of two pandas frames with a float tolerance."""

from __future__ import annotations

import math

import pandas as pd


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)) or type(v).__module__ == "numpy":
        try:
            f = float(v)
        except (TypeError, ValueError):
            return v
        return None if math.isnan(f) else f
    if hasattr(v, "isoformat"):
        return str(v)[:10]
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, f"{v:.8g}") if isinstance(v, float) else (2, repr(v)) for v in row)


def difference(a: pd.DataFrame, b: pd.DataFrame, rel: float = 1e-9) -> str | None:
    """None when the frames hold the same rows (any order), else a description."""
    if list(a.columns) != list(b.columns):
        return f"columns differ: {list(a.columns)} vs {list(b.columns)}"
    if len(a) != len(b):
        return f"row counts differ: {len(a)} vs {len(b)}"
    ra = sorted((tuple(_norm(v) for v in r) for r in a.itertuples(index=False)), key=_key)
    rb = sorted((tuple(_norm(v) for v in r) for r in b.itertuples(index=False)), key=_key)
    for x, y in zip(ra, rb):
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                same = (u is None and v is None) or (
                    u is not None and v is not None and math.isclose(u, v, rel_tol=rel, abs_tol=1e-9)
                )
            else:
                same = u == v
            if not same:
                return f"rows differ: {x} vs {y}"
    return None
