"""Surrogate keys: lower-case hexadecimal MD5 of the UTF-8 text of natural keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_key(*parts: Column | str, sep: str = "|") -> Column:
    """MD5 of one column, or of several joined by ``sep`` (dates as ``yyyy-MM-dd``); NULL if any is."""
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    if len(cols) == 1:
        return F.md5(cols[0].cast("string"))
    pieces = []
    for i, c in enumerate(cols):
        if i:
            pieces.append(F.lit(sep))
        pieces.append(c.cast("string"))
    return F.md5(F.concat(*pieces))
