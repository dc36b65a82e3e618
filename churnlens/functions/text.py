"""Text helpers for the dirty labels of the CRM and billing exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a label: space and no-break space (U+00A0).
BLANKS = "\u0020\u00a0"


def strip_blank(c: Column | str) -> Column:
    """Remove leading and trailing spaces and no-break spaces; inner text and case are kept."""
    col = F.col(c) if isinstance(c, str) else c
    return F.trim(col, F.lit(BLANKS))


def blank_to_null(c: Column) -> Column:
    """NULL when the text is NULL or empty."""
    return F.when(c != F.lit(""), c)


def title_case(c: Column | str) -> Column:
    """First letter of each space-separated word upper-case, the rest lower-case."""
    col = F.col(c) if isinstance(c, str) else c
    return F.initcap(col)
