"""The analytics model wired together: feeds -> staging -> lifecycle -> usage -> marts.

``Model`` builds each layer lazily and at most once, so every job that needs, say, the customer
dimension and the month fact uses the same logical sub-plans and Spark can reuse their exchanges.
Only the small usage summary is computed at once; all else waits until an action runs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.config import DEFAULT, Settings
from churnlens.operators import cleaning, lifecycle, marts, usage
from churnlens.operators.skew import never_broadcast
from churnlens.session import stored
from churnlens.sources.feeds import Feeds, read_feeds


class Model:
    def __init__(self, spark: SparkSession, feeds: Feeds, settings: Settings = DEFAULT):
        self.spark = spark
        self.feeds = feeds
        self.settings = settings

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, settings: Settings = DEFAULT,
                    fmt: str = "parquet") -> Model:
        return cls(spark, read_feeds(spark, folder, fmt), settings)

    def store(self, *layers: str) -> Model:
        """Write the named layers once, in this order, for all that is built on them afterwards."""
        for name in layers:
            setattr(self, name, stored(getattr(self, name), name))
        return self

    # staging
    @cached_property
    def customers_clean(self) -> DataFrame:
        return cleaning.clean_customers(self.feeds.customers)

    @cached_property
    def events_deduped(self) -> DataFrame:
        return cleaning.dedupe_events(self.feeds.subscription_events)

    @cached_property
    def staged_events(self) -> DataFrame:
        return cleaning.stage_subscription_events(self.feeds.subscription_events, self.settings)

    @cached_property
    def usage_clean(self) -> DataFrame:
        return cleaning.clean_usage(self.feeds.usage_events)

    # lifecycle
    @cached_property
    def event_summary(self) -> DataFrame:
        return lifecycle.event_summary(self.staged_events)

    @cached_property
    def churn(self) -> DataFrame:
        return lifecycle.first_cancellation(self.event_summary)

    @cached_property
    def lifecycle(self) -> DataFrame:
        return lifecycle.customer_lifecycle(self.customers_clean, self.event_summary,
                                            self.settings)

    # usage
    @cached_property
    def usage_summary(self) -> DataFrame:
        return stored(usage.usage_summary(self.usage_clean, self.settings), "usage_summary")

    @cached_property
    def latest_usage_month(self) -> Column:
        known = self.customers_clean.select("customer_id")
        return (self.usage_summary.join(never_broadcast(known), "customer_id", "left_semi")
                .agg(F.max("last_month")).scalar())

    @cached_property
    def aligned_usage(self) -> DataFrame:
        return usage.align_usage(self.usage_clean, self.lifecycle, self.usage_summary)

    @cached_property
    def scored_with_flag(self) -> DataFrame:
        aligned = usage.count_spine_rows(self.usage_clean, self.lifecycle, self.usage_summary, self.settings)
        return usage.score_usage(aligned, self.settings, keep_last_flag=True)

    @cached_property
    def customer_month_usage(self) -> DataFrame:
        return self.scored_with_flag.drop(usage.LAST_ROW, usage.LAST_OF_MONTH, usage.SPINE_ROWS)

    @cached_property
    def recency(self) -> DataFrame:
        return usage.usage_recency(self.scored_with_flag, self.latest_usage_month)

    # marts
    @cached_property
    def plan_dimension(self) -> DataFrame:
        return marts.plan_dimension(self.spark, self.settings)

    @cached_property
    def calendar_dimension(self) -> DataFrame:
        return marts.calendar_dimension(self.spark, self.settings)

    @cached_property
    def customer_dimension(self) -> DataFrame:
        return marts.customer_dimension(self.lifecycle, self.recency, self.settings)

    @cached_property
    def month_spine(self) -> DataFrame:
        return marts.customer_month_spine(self.lifecycle, self.usage_summary, self.settings)

    @cached_property
    def customer_month_fact(self) -> DataFrame:
        return marts.customer_month_fact(self.lifecycle, self.usage_summary, self.scored_with_flag,
                                         self.settings)

    @cached_property
    def subscription_event_fact(self) -> DataFrame:
        return marts.subscription_event_fact(self.staged_events, self.lifecycle, self.settings)

    @cached_property
    def monthly_cohort_retention(self) -> DataFrame:
        return marts.monthly_cohort_retention(self.customer_dimension, self.customer_month_fact)

    def marts(self) -> dict[str, DataFrame]:
        return {
            "plan_dimension": self.plan_dimension,
            "calendar_dimension": self.calendar_dimension,
            "customer_dimension": self.customer_dimension,
            "customer_month_fact": self.customer_month_fact,
            "subscription_event_fact": self.subscription_event_fact,
            "monthly_cohort_retention": self.monthly_cohort_retention,
        }
