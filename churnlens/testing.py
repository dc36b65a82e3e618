"""Helpers to compare a job's result with its reference SQL as unordered multisets."""

from __future__ import annotations

import math
import os

import pandas as pd

FEEDS = ("customers", "subscription_events", "usage_events")


def _norm(v):
    """Engine-neutral value: None for every NULL flavour, floats for numbers, dates for
    midnight timestamps."""
    import datetime as dt

    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if hasattr(v, "item") and not isinstance(v, (pd.Timestamp, dt.datetime, dt.date)):
        v = v.item()
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.date() if v.time() == dt.time(0) else v
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0)
                                           for x in r))


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def compare_frames(got: pd.DataFrame, want: pd.DataFrame, rel: float = 1e-9,
                   abs_: float = 1e-9) -> str | None:
    """None when equal as multisets (columns by position), else a short description."""
    if list(got.columns) != list(want.columns):
        return f"columns differ: {list(got.columns)} vs {list(want.columns)}"
    if len(got) != len(want):
        return f"row counts differ: {len(got)} vs {len(want)}"
    g, w = _rows(got), _rows(want)
    for i, (a, b) in enumerate(zip(g, w)):
        if not all(_close(x, y, rel, abs_) for x, y in zip(a, b)):
            return f"row {i} differs: {a} vs {b}"
    return None
