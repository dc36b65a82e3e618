"""Business constants shared by every job: plan catalogue, calendar, clocks, score weights.

The plan catalogue is the single source of plan rank and assumed monthly price; cleaning, pricing
and reporting all read it from here.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


# Plan catalogue in hierarchy order: (name, rank, assumed monthly price in whole dollars).
PLANS: tuple[tuple[str, int, int], ...] = (
    ("Starter", 1, 29),
    ("Growth", 2, 99),
    ("Pro", 3, 249),
    ("Enterprise", 4, 999),
)

# Source event labels the billing export is expected to use.
EVENT_TYPES: tuple[str, ...] = ("upgrade", "downgrade", "cancellation")

# Accepted date texts, tried in this order: ISO day, US month-first, day-month-name.
DATE_FORMATS: tuple[tuple[str, str, str], ...] = (
    ("date_iso", r"^\d{4}-\d{1,2}-\d{1,2}$", "yyyy-M-d"),
    ("date_us", r"^\d{1,2}/\d{1,2}/\d{4}$", "M/d/yyyy"),
    ("date_dmy", r"^\d{1,2}-[A-Za-z]{3}-\d{4}$", "d-MMM-yyyy"),
)

# Risk segments shown to customer success, in display order.
RISK_SEGMENTS: tuple[str, ...] = ("high_risk", "watch", "healthy")

# MRR movement names, in bridge order.
MOVEMENTS: tuple[str, ...] = ("new", "expansion", "contraction", "churn_loss")


@dataclass(frozen=True)
class Settings:
    """Tunable parameters of the analytics model.

    ``as_of`` is the wall clock for customer lifetimes; recency instead uses the latest usage
    month present in the data.
    """

    as_of: dt.date = dt.date(2025, 6, 30)
    calendar_start: dt.date = dt.date(2022, 1, 1)
    calendar_end: dt.date = dt.date(2025, 6, 1)
    # Health score weights: logins against baseline, seats against baseline, support burden.
    weights: tuple[float, float, float] = (0.5, 0.3, 0.2)
    # Each ticket per active user removes this share of the support term.
    ticket_penalty: float = 0.2
    # Months after signup that form a customer's own baseline (inclusive).
    baseline_months: tuple[int, int] = (1, 3)
    # Rows in the trailing login-trend window.
    slope_rows: int = 3
    high_risk_below: float = 60.0
    watch_below: float = 80.0
    watch_slope_below: float = -1.0
    plans: tuple[tuple[str, int, int], ...] = field(default=PLANS)


DEFAULT = Settings()
