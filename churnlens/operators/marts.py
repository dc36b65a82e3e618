"""Star schema: plan and calendar dimensions, customer dimension, two facts, cohort retention."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.config import DEFAULT, Settings
from churnlens.functions import first_of_month, md5_key, round_half_away
from churnlens.operators.skew import dealt, looked_up, never_broadcast, sequence_hot_keys, split_hot
from churnlens.operators.usage import SPINE_ROWS, month_bit, month_numbers, usage_rows

CUSTOMER_DIMENSION_COLUMNS = (
    "customer_key", "customer_id", "signup_date", "signup_month", "initial_plan",
    "acquisition_channel", "industry", "company_size_employees", "current_plan", "is_churned",
    "churn_date", "churn_reason", "lifetime_months", "n_events_after_churn",
    "latest_health_score", "latest_logins_slope_3m", "last_active_month",
    "months_since_last_active", "risk_segment")

MONTH_FACT_COLUMNS = (
    "customer_month_key", "customer_key", "customer_id", "calendar_month",
    "months_since_signup", "monthly_logins", "active_users", "support_tickets", "is_login_gap",
    "health_score", "logins_slope_3m", "is_active", "is_churn_month", "is_post_churn")


def plan_dimension(spark: SparkSession, settings: Settings = DEFAULT) -> DataFrame:
    """The plan catalogue: name, rank and assumed monthly price."""
    schema = T.StructType([T.StructField("plan", T.StringType(), False),
                           T.StructField("plan_rank", T.LongType(), False),
                           T.StructField("assumed_monthly_price", T.LongType(), False)])
    return spark.createDataFrame([tuple(p) for p in settings.plans], schema)


def calendar_dimension(spark: SparkSession, settings: Settings = DEFAULT) -> DataFrame:
    """One row per month of the reporting calendar, both ends included."""
    months = F.explode(F.sequence(F.lit(settings.calendar_start), F.lit(settings.calendar_end),
                                  F.expr("INTERVAL 1 MONTH")))
    return (spark.range(1).select(months.alias("calendar_month"))
            .select("calendar_month",
                    F.year("calendar_month").cast("long").alias("calendar_year"),
                    F.month("calendar_month").cast("long").alias("month_number"),
                    F.date_format("calendar_month", "yyyy-MM").alias("month_label")))


def plan_price(plan: Column, settings: Settings = DEFAULT) -> Column:
    """Assumed price of a plan spelled exactly as in the catalogue (case-sensitive), else NULL.

    A lookup expression rather than a join: the catalogue is part of the model, not data.
    """
    expr = None
    for name, _, price in settings.plans:
        cond = plan == F.lit(name)
        expr = F.when(cond, F.lit(price)) if expr is None else expr.when(cond, F.lit(price))
    return expr.cast("long")


def mrr_delta(plan_from: Column, plan_to: Column, settings: Settings = DEFAULT) -> Column:
    """Price of the new plan (0 if unpriced or none) minus the old one's, NULL if that is unpriced."""
    return (F.coalesce(plan_price(plan_to, settings), F.lit(0).cast("long"))
            - plan_price(plan_from, settings))


def risk_segment(is_churned: Column, health: Column, slope: Column,
                 settings: Settings = DEFAULT) -> Column:
    """First match wins: churned, high_risk, watch, else healthy (also when unscored)."""
    return (F.when(is_churned, F.lit("churned"))
            .when(health < F.lit(settings.high_risk_below), F.lit("high_risk"))
            .when((health < F.lit(settings.watch_below))
                  | (slope < F.lit(settings.watch_slope_below)), F.lit("watch"))
            .otherwise(F.lit("healthy")))


def customer_dimension(lifecycle: DataFrame, recency: DataFrame,
                       settings: Settings = DEFAULT) -> DataFrame:
    """Lifecycle plus latest health, recency, surrogate key, signup month and risk segment."""
    joined = lifecycle.join(never_broadcast(recency), "customer_id", "left")
    return joined.withColumns({
        "customer_key": md5_key("customer_id"),
        "signup_month": first_of_month("signup_date"),
        "risk_segment": risk_segment(F.col("is_churned"), F.col("latest_health_score"),
                                     F.col("latest_logins_slope_3m"), settings),
    }).select(*CUSTOMER_DIMENSION_COLUMNS)


def _spine_months(lifecycle: DataFrame, summary: DataFrame, settings: Settings) -> DataFrame:
    """Customer records and their ``summary``, with the array ``_months`` of their month spine."""
    lc = lifecycle.where(F.col("signup_date").isNotNull()) \
        .select("customer_id", "signup_date", "churn_date")
    j = lc.join(never_broadcast(summary), "customer_id", "inner")
    lo = F.greatest(first_of_month("signup_date"), F.lit(settings.calendar_start))
    hi = F.least("last_month", first_of_month("churn_date"), F.lit(settings.calendar_end))
    return j.withColumn("_months", F.when(lo <= hi, F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH")))
                        .otherwise(F.array().cast("array<date>")))


def customer_month_spine(lifecycle: DataFrame, summary: DataFrame,
                         settings: Settings = DEFAULT) -> DataFrame:
    """Every calendar month from signup month to the earlier of churn and last usage.

    ``summary`` has each customer's ``last_month`` with usage (see ``usage.usage_summary``).

    Months are generated per customer (at most the calendar's length each) instead of joining
    customers to the calendar on a range condition, which would be a nested-loop join.
    """
    return _spine_months(lifecycle, summary, settings).select("customer_id", F.explode("_months").alias("calendar_month"))


def customer_month_fact(lifecycle: DataFrame, summary: DataFrame, scored: DataFrame,
                        settings: Settings = DEFAULT) -> DataFrame:
    """The month spine with usage attached; months without usage are inactive gap rows.

    ``scored`` counts in ``usage.SPINE_ROWS`` how often each row's month is in the spine, and ``summary`` tells the
    months with usage. So the usage rows are neither joined with the spine nor dealt anew for it.
    """
    columns = ["months_since_signup", "monthly_logins", "active_users", "support_tickets", "is_login_gap",
               "health_score", "logins_slope_3m", "is_churn_month", "is_post_churn"]
    used = scored.where(F.col(SPINE_ROWS) > 0).select(
        "customer_id", F.col("usage_month").alias("calendar_month"), *columns,
        F.explode(F.sequence(F.lit(1), F.col(SPINE_ROWS))).alias("_copy")).drop("_copy")

    def without_usage(month: Column) -> Column:
        bits = [F.col(f"months_{n}").bitwiseAND(month_bit(month, n, settings)) == 0 for n in month_numbers(settings)]
        return reduce(and_, bits)

    # Dealt like the usage, so that the fact as a whole is still dealt by customer.
    gaps = _spine_months(dealt(lifecycle, usage_rows(summary), "customer_id"), summary, settings).select(
        "customer_id", F.explode(F.filter("_months", without_usage)).alias("calendar_month"),
        *[F.lit(None).cast(scored.schema[c].dataType).alias(c) for c in columns])
    return used.unionByName(gaps).withColumns({
        "customer_month_key": md5_key("customer_id", "calendar_month"),
        "customer_key": md5_key("customer_id"),
        "is_active": F.coalesce(F.col("monthly_logins"), F.lit(0)) > 0,
    }).select(*MONTH_FACT_COLUMNS)


def _event_order() -> list[Column]:
    # Rows equal in date and id (the same event re-sent in another form) are ordered by their
    # remaining columns so that the numbering is reproducible.
    return [F.col("event_date").asc_nulls_last(), F.col("event_id").asc(),
            *[F.col(c).asc_nulls_first() for c in
              ("event_type", "plan_from", "plan_to", "cancellation_reason")]]


def subscription_event_fact(staged: DataFrame, lifecycle: DataFrame,
                            settings: Settings = DEFAULT) -> DataFrame:
    """Staged events priced at assumed plan prices, with MRR delta, sequence and churn flag.

    Ordinary customers are numbered with a per-customer window on the join's partitioning. The
    events of hot customers (see ``skew.hot_keys``) are joined map-side and numbered in
    parallel date ranges, so no customer's events have to fit in one task.
    """
    lc = lifecycle.select("customer_id", "churn_date")
    cold_rows, hot_rows, hot = split_hot(staged, "customer_id")
    seq = F.row_number().over(Window.partitionBy("customer_id").orderBy(*_event_order()))
    cold = cold_rows.join(never_broadcast(lc), "customer_id", "left").withColumn("_seq", seq)
    warm = sequence_hot_keys(
        hot_rows.join(F.broadcast(lc.join(hot, "customer_id", "left_semi")), "customer_id",
                      "left"),
        "customer_id", "event_date", _event_order())
    return _price(cold, settings).unionByName(_price(warm, settings))


def _price(j: DataFrame, settings: Settings) -> DataFrame:
    from_price = plan_price(F.col("plan_from"), settings)
    to_price = plan_price(F.col("plan_to"), settings)
    return j.select(
        md5_key("event_id").alias("event_key"),
        md5_key("customer_id").alias("customer_key"),
        "event_id", "customer_id", "event_date",
        F.col("event_type").alias("event_type_raw"),
        "derived_direction",
        (~F.col("event_type_matches_derived")).alias("is_mislabeled_source"),
        "plan_from", "plan_to",
        from_price.alias("plan_from_price"),
        to_price.alias("plan_to_price"),
        mrr_delta(F.col("plan_from"), F.col("plan_to"), settings).alias("mrr_delta"),
        "cancellation_reason",
        F.col("_seq").cast("long").alias("customer_event_seq"),
        F.when(F.col("churn_date").isNull(), F.lit(False))
        .otherwise(F.col("event_date") > F.col("churn_date")).alias("is_event_after_churn"),
    )


def monthly_cohort_retention(dimension: DataFrame, month_fact: DataFrame) -> DataFrame:
    """Share of each signup-month cohort active at each age; cells with nobody active omitted."""
    cust = dimension.where(F.col("signup_month").isNotNull()) \
        .select("customer_id", F.col("signup_month").alias("cohort_month"))
    sizes = cust.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (month_fact.where(F.col("is_active"))
              .select("customer_id", "months_since_signup").distinct())
    cells = (active.join(looked_up(cust), "customer_id", "inner")
             .groupBy("cohort_month", "months_since_signup")
             .agg(F.count(F.lit(1)).alias("active_customers")))
    return (cells.join(sizes, "cohort_month", "inner")
            .select("cohort_month", "months_since_signup",
                    F.col("cohort_size").cast("long").alias("cohort_size"),
                    F.col("active_customers").cast("long").alias("active_customers"),
                    round_half_away(F.col("active_customers") / F.col("cohort_size"), 3)
                    .alias("retention_rate")))
