"""Feed readers and mart storage."""

from churnlens.sources.feeds import (
    Feeds,
    MissingColumnError,
    SCHEMAS,
    conform,
    read_feed,
    read_feeds,
)
from churnlens.sources.marts import MART_TABLES, load_marts, write_marts

__all__ = [
    "Feeds",
    "MART_TABLES",
    "MissingColumnError",
    "SCHEMAS",
    "conform",
    "load_marts",
    "read_feed",
    "read_feeds",
    "write_marts",
]
