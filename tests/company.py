"""A made-up company of four customers, small enough to work out every figure by hand."""

import datetime as dt
import os

from churnlens.sources.feeds import SCHEMAS

LOADED = dt.datetime(2025, 1, 2)

CUSTOMERS = [
    ("C1", "2024-01-15", "Starter", "Organic Search", "Software", 3),
    ("C2", "01/20/2024", "Pro", "Outbound", "Media", 12),
    ("C3", "10-Feb-2024", "Growth", "Organic Search", "Media", 40),
    ("C4", "N/A", "Legacy Basic", None, "Media", None),
]
EVENTS = [
    ("E1", "C1", "2024-03-05", "upgrade", "Starter", "Pro", None),
    ("E2", "C2", "2024-04-10", "cancellation", "Pro", "", "Price"),
    ("E3", "C3", "2024-03-01", "upgrade", "Growth", "Starter", None),       # really a downgrade
    ("E3", "C3", "03/01/2024", "upgrade", "Growth", "Starter", None),       # sent again in another format
    ("E4", "C9", "2024-03-01", "upgrade", "Starter", "Growth", None),       # no such customer
    ("E5", "C3", "2024-01-01", "reactivation", "Growth", "Pro", None),      # before signup
    ("E6", "C2", "2024-05-01", "upgrade", "Pro", "Enterprise", None),       # after cancellation
]
USAGE = [
    *[("C1", f"2024-{m:02d}", 10 * m, 2, 0) for m in range(1, 7)],
    *[("C2", f"2024-{m:02d}", 20, 4, 1) for m in range(1, 5)],
    ("C2", "2024-04", 25, 4, 1),                                            # the month again, corrected
    ("C3", "2024-01", 5, 1, 0),                                             # before signup
    ("C3", "2024-02", 30, 3, 0), ("C3", "2024-03", None, 3, 0), ("C3", "2024-04", 0, 1, 0),
    ("C0", "2024-03", 7, 1, 0),                                             # no such customer
]


def write_company(spark, folder: str) -> str:
    for feed, rows in (("customers", CUSTOMERS), ("subscription_events", [(*r, LOADED) for r in EVENTS]),
                       ("usage_events", [(*r, LOADED + dt.timedelta(days=n == 10)) for n, r in enumerate(USAGE)])):
        spark.createDataFrame(rows, SCHEMAS[feed]).write.parquet(os.path.join(folder, f"{feed}.parquet"))
    return folder
