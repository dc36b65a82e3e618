"""Date helpers for text dates and calendar-month arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnlens.config import DATE_FORMATS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_matches(c: Column | str, pattern: str) -> Column:
    """True when the space-trimmed text has the shape of one accepted date format."""
    return F.trim(_col(c)).rlike(pattern)


def parse_with(c: Column | str, pattern: str, fmt: str) -> Column:
    """Parse one accepted format; NULL unless the text has exactly that shape and is a real day."""
    t = F.trim(_col(c))
    return F.when(t.rlike(pattern), F.try_to_date(t, fmt))


def parse_mixed_date(c: Column | str) -> Column:
    """Parse a text date written in any of the three source formats.

    Leading and trailing spaces are ignored. Month and day take one or two digits, the year four.
    Impossible days (``02/30/2023``), day-first texts (``13/01/2023``), other separators, junk and
    NULL give NULL. The formats' shapes are disjoint, so at most one reading applies.
    """
    return F.coalesce(*[parse_with(c, pattern, fmt) for _, pattern, fmt in DATE_FORMATS])


def parse_usage_month(c: Column | str) -> Column:
    """``yyyy-MM`` text to the month's first day; malformed text raises instead of giving NULL.

    Built from integer fields rather than a date-pattern parse: the shape is checked by a
    regular expression (month 01 to 12) before the date is assembled.
    """
    m = _col(c)
    ok = m.rlike(r"^\d{4}-(0[1-9]|1[0-2])$")
    return F.when(m.isNull(), F.lit(None).cast("date")).when(
        ok, F.make_date(F.substring(m, 1, 4).cast("int"), F.substring(m, 6, 2).cast("int"),
                        F.lit(1))
    ).otherwise(F.raise_error(F.concat(F.lit("malformed usage month: "), m)).cast("date"))


def month_index(c: Column | str) -> Column:
    """12 * year + month, as a long, so month differences count calendar-month boundaries."""
    d = _col(c)
    return (F.year(d) * 12 + F.month(d)).cast("long")


def month_diff(start: Column | str, end: Column | str) -> Column:
    """Calendar-month boundaries from ``start`` to ``end``: Jan 31 to Feb 1 is 1."""
    return month_index(end) - month_index(start)


def first_of_month(c: Column | str) -> Column:
    return F.trunc(_col(c), "MM")


def month_label(c: Column | str) -> Column:
    """``yyyy-MM`` text of a date, NULL for NULL."""
    return F.date_format(_col(c), "yyyy-MM")
