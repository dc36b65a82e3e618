"""Customer lifecycle: churn date and reason, current plan, lifetime, events after churn.

Per-customer facts come from aggregates that combine map-side, so a customer with many events
adds at most one partial row per day and task to the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.config import DEFAULT, Settings
from churnlens.functions import month_diff
from churnlens.operators.skew import never_broadcast


def event_summary(staged: DataFrame) -> DataFrame:
    """Per customer with events: first dated cancellation, latest plan change and the number
    of events dated after that cancellation, from one pass over the events.

    Events are first combined per customer and day (map-side), which bounds the rows per
    customer by the number of distinct days; a window over those day rows finds the churn day,
    and a final aggregate on the same partitioning collects the rest.
    """
    is_cancel = (F.col("event_type") == "cancellation") & F.col("event_date").isNotNull()
    is_change = F.col("derived_direction").isin("upgrade", "downgrade") \
        & F.col("plan_to").isNotNull()
    per_day = staged.groupBy("customer_id", "event_date").agg(
        F.count(F.lit(1)).alias("_n"),
        # Smallest event id among the day's cancellations, with its reason.
        F.min(F.when(is_cancel, F.struct("event_id", "cancellation_reason"))).alias("_cancel"),
        # Greatest event id among the day's plan changes, with its target.
        F.max(F.when(is_change, F.struct("event_id", "plan_to"))).alias("_change"))
    churn_day = F.min(F.when(F.col("_cancel").isNotNull(), F.col("event_date"))) \
        .over(Window.partitionBy("customer_id"))
    days = per_day.withColumn("_churn_date", churn_day)
    first = F.min(F.when(F.col("_cancel").isNotNull(),
                         F.struct("event_date", F.col("_cancel.cancellation_reason"))))
    latest = F.max(F.when(F.col("_change").isNotNull(),
                          F.struct(F.col("event_date").isNotNull(), "event_date",
                                   F.col("_change.event_id"), F.col("_change.plan_to"))))
    after = F.sum(F.when(F.col("event_date") > F.col("_churn_date"), F.col("_n")))
    return (days.groupBy("customer_id")
            .agg(first.alias("_first"), latest.alias("_latest"), after.alias("_after"))
            .select("customer_id",
                    F.col("_first.event_date").alias("churn_date"),
                    F.col("_first.cancellation_reason").alias("churn_reason"),
                    F.col("_latest.plan_to").alias("current_plan"),
                    F.coalesce(F.col("_after"), F.lit(0)).cast("long")
                    .alias("n_events_after_churn")))


def first_cancellation(summary: DataFrame) -> DataFrame:
    """Date and reason of each customer's first dated cancellation, treated as terminal.

    On a day with several cancellations the reason of the smallest event id wins. Customers whose
    only cancellations have unparsed dates have no row.
    """
    return summary.where(F.col("churn_date").isNotNull()) \
        .select("customer_id", "churn_date", "churn_reason")


def latest_plan_change(summary: DataFrame) -> DataFrame:
    """Target plan of each customer's latest derived upgrade or downgrade.

    Latest by date, then by greatest event id; an undated change counts only when no dated one
    exists. Changes after cancellation still count; ``no_change`` events never do.
    """
    return summary.where(F.col("current_plan").isNotNull()) \
        .select("customer_id", "current_plan")


def events_after_churn_count(summary: DataFrame) -> DataFrame:
    """Events of any type dated strictly after the customer's first cancellation.

    Only customers with at least one such event have a row.
    """
    return summary.where(F.col("n_events_after_churn") > 0) \
        .select("customer_id", "n_events_after_churn")


def customer_lifecycle(customers_clean: DataFrame, summary: DataFrame,
                       settings: Settings = DEFAULT) -> DataFrame:
    """One row per customer: current plan, churn, lifetime in months, events after churn.

    Lifetime counts calendar-month boundaries from signup to churn, or to the as-of date for
    customers still subscribed. Events of ids missing from ``customers_clean`` are ignored.
    ``summary`` is ``event_summary`` of the staged events.
    """
    c = customers_clean.drop("signup_date_raw")
    joined = c.join(never_broadcast(summary), "customer_id", "left")
    end = F.coalesce(F.col("churn_date"), F.lit(settings.as_of))
    return joined.select(
        "customer_id", "signup_date", "initial_plan", "acquisition_channel", "industry",
        "company_size_employees",
        F.coalesce("current_plan", "initial_plan").alias("current_plan"),
        "churn_date",
        "churn_reason",
        F.col("churn_date").isNotNull().alias("is_churned"),
        month_diff(F.col("signup_date"), end).alias("lifetime_months"),
        F.coalesce(F.col("n_events_after_churn"), F.lit(0)).cast("long")
        .alias("n_events_after_churn"),
    )
