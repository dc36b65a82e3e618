"""Numeric helpers with engine-independent results."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(c: Column, digits: int) -> Column:
    """Round to ``digits`` decimals, half away from zero, as scale-multiply, round, divide.

    Rounding the scaled double to an integer gives the same answer in any engine that rounds
    halves away from zero, unlike decimal rounding of the unscaled value.
    """
    scale = 10 ** digits
    return F.round(c * F.lit(scale), 0) / F.lit(scale)


def clip01(c: Column) -> Column:
    """Bound to [0, 1]; NULL stays NULL."""
    return F.least(F.greatest(c, F.lit(0.0)), F.lit(1.0))
