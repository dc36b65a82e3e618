"""Column-level helpers: every function here returns a Spark ``Column`` built from built-ins."""

from churnlens.functions.dates import (
    first_of_month,
    month_diff,
    month_index,
    month_label,
    parse_mixed_date,
    parse_usage_month,
)
from churnlens.functions.numbers import clip01, round_half_away
from churnlens.functions.text import blank_to_null, strip_blank, title_case
from churnlens.functions.keys import md5_key

__all__ = [
    "blank_to_null",
    "clip01",
    "first_of_month",
    "md5_key",
    "month_diff",
    "month_index",
    "month_label",
    "parse_mixed_date",
    "parse_usage_month",
    "round_half_away",
    "strip_blank",
    "title_case",
]
