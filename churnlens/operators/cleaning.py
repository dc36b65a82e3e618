"""Staging: parse, trim, deduplicate and classify the three raw feeds.

All operators here are narrow (row-by-row) except ``dedupe_events``, which shuffles on the
seven business columns; nothing is keyed by customer alone, so a hot customer cannot skew them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.config import DEFAULT, Settings
from churnlens.functions import (
    blank_to_null,
    parse_mixed_date,
    parse_usage_month,
    strip_blank,
    title_case,
)

EVENT_COLUMNS = ("event_id", "customer_id", "event_date", "event_type", "plan_from", "plan_to",
                 "cancellation_reason")


def parse_feed_dates(customers: DataFrame, events: DataFrame) -> DataFrame:
    """Every raw date text of customers and events with its parsed value, repeats kept."""
    c = customers.select(F.lit("customers").alias("source"),
                         F.col("customer_id").alias("record_id"),
                         F.col("signup_date").alias("raw"))
    e = events.select(F.lit("subscription_events").alias("source"),
                      F.col("event_id").alias("record_id"),
                      F.col("event_date").alias("raw"))
    both = c.unionByName(e)
    return both.withColumn("parsed_date", parse_mixed_date("raw"))


def clean_customers(customers: DataFrame) -> DataFrame:
    """Parse signup dates (raw text kept) and strip label padding; no dedupe, no case change."""
    return customers.select(
        "customer_id",
        parse_mixed_date("signup_date").alias("signup_date"),
        F.col("signup_date").alias("signup_date_raw"),
        strip_blank("initial_plan").alias("initial_plan"),
        strip_blank("acquisition_channel").alias("acquisition_channel"),
        strip_blank("industry").alias("industry"),
        F.col("company_size_employees").cast("long").alias("company_size_employees"),
    )


def dedupe_events(events: DataFrame) -> DataFrame:
    """One row per distinct combination of the seven raw business columns.

    Compared before any cleaning, NULL equal to NULL; ``loaded_at`` is ignored. The distinct is a
    hash aggregate with map-side combine, so repeated deliveries collapse before the shuffle.
    """
    return events.select(*EVENT_COLUMNS).distinct()


def clean_events(events: DataFrame) -> DataFrame:
    """Deduplicate, then parse dates, normalise labels, blank empty targets, default reasons."""
    return clean_distinct_events(dedupe_events(events))


def clean_distinct_events(distinct: DataFrame, *keep: str) -> DataFrame:
    """``clean_events`` for events that are distinct already; columns in ``keep`` stay as they are."""
    plan_to = strip_blank("plan_to")
    reason = strip_blank("cancellation_reason")
    return distinct.select(
        "event_id",
        "customer_id",
        parse_mixed_date("event_date").alias("event_date"),
        F.lower(strip_blank("event_type")).alias("event_type"),
        strip_blank("plan_from").alias("plan_from"),
        blank_to_null(plan_to).alias("plan_to"),
        F.coalesce(blank_to_null(reason), F.lit("Unknown")).alias("cancellation_reason"),
        *keep,
    )


def plan_rank(plan, settings: Settings = DEFAULT):
    """Hierarchy rank of a plan name compared ignoring case; NULL for unknown or NULL."""
    low = F.lower(plan)
    expr = None
    for name, rank, _ in settings.plans:
        cond = low == F.lit(name.lower())
        expr = F.when(cond, F.lit(rank)) if expr is None else expr.when(cond, F.lit(rank))
    return expr.cast("long")


def derive_direction(events: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Add plan ranks, the direction implied by the hierarchy, and whether the label agrees.

    A ``cancellation`` label is trusted. Otherwise a higher target rank is an upgrade, a lower one
    a downgrade, anything else (same plan, unknown or missing plan) ``no_change``.
    """
    ranked = events.withColumns({
        "plan_from_rank": plan_rank(F.col("plan_from"), settings),
        "plan_to_rank": plan_rank(F.col("plan_to"), settings),
    })
    move = (F.when(F.col("plan_to_rank") > F.col("plan_from_rank"), F.lit("upgrade"))
            .when(F.col("plan_to_rank") < F.col("plan_from_rank"), F.lit("downgrade"))
            .otherwise(F.lit("no_change")))
    is_cancel = F.col("event_type") == F.lit("cancellation")
    return ranked.withColumns({
        "derived_direction": F.when(is_cancel, F.lit("cancellation")).otherwise(move),
        "event_type_matches_derived": F.when(is_cancel, F.lit(True))
                                       .otherwise(F.col("event_type") == move),
    })


def stage_subscription_events(events: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Cleaned, deduplicated events with plan ranks and derived direction."""
    return derive_direction(clean_events(events), settings)


def normalize_plan_case(staged: DataFrame) -> DataFrame:
    """Opt-in repair: title-case both plan names so that ``PRO`` is priced as ``Pro``."""
    return staged.withColumns({
        "plan_from": title_case("plan_from"),
        "plan_to": title_case("plan_to"),
    })


def clean_usage(usage: DataFrame) -> DataFrame:
    """Month text to its first day and a tracking-gap flag; values kept exactly as delivered.

    A ``_copies`` column (copy counts of stored deduplicated rows) is carried through.
    """
    extra = ["_copies"] if "_copies" in usage.columns else []
    return usage.select(
        "customer_id",
        parse_usage_month("usage_month").alias("usage_month"),
        "monthly_logins",
        F.col("monthly_logins").isNull().alias("is_login_gap"),
        "active_users",
        "support_tickets",
        *extra,
    )
