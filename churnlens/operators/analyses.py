"""The business questions: pre-churn decline, retention, MRR movement, churn risk and more.

Every analysis aggregates customer-level marts down to a few hundred rows at most (months,
cohorts, segments). Where a result needs a running total over months, the window runs over that
already-aggregated month table, never over customer rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.config import DEFAULT, MOVEMENTS, RISK_SEGMENTS, Settings
from churnlens.functions import first_of_month, month_index, month_label, round_half_away
from churnlens.functions import title_case, strip_blank
from churnlens.operators.marts import plan_price
from churnlens.operators.skew import looked_up, never_broadcast, skew_safe_join

RISK_COLUMNS = ("customer_id", "acquisition_channel", "current_plan", "risk_segment",
                "latest_health_score", "latest_logins_slope_3m", "company_size_employees",
                "months_since_last_active")


# ---------------------------------------------------------------- pre-churn signal

def pre_churn_login_index(dimension: DataFrame, month_fact: DataFrame, horizon: int = 6,
                          base: tuple[int, int] = (4, 6)) -> DataFrame:
    """Logins in the months before cancellation, indexed to each customer's own earlier level.

    Customers with events after their churn are left out (their churn date is suspect). The base
    is the customer's mean logins ``base`` months before churn and must be above 0. The index is
    the mean over rows of logins / base * 100.
    """
    churned = dimension.where(F.col("is_churned") & (F.col("n_events_after_churn") == 0)) \
        .select("customer_id", "churn_date")
    offset = month_index("churn_date") - month_index("calendar_month")
    rows = (month_fact.where(F.col("monthly_logins").isNotNull())
            .select("customer_id", "calendar_month", "monthly_logins")
            .join(looked_up(churned), "customer_id", "inner")
            .withColumn("months_before_churn", offset)
            .where(F.col("months_before_churn").between(0, horizon)))
    in_base = F.col("months_before_churn").between(*base)
    base_logins = F.avg(F.when(in_base, F.col("monthly_logins"))) \
        .over(Window.partitionBy("customer_id"))
    indexed = (rows.withColumn("_base", base_logins).where(F.col("_base") > 0)
               .withColumn("_indexed", F.col("monthly_logins") / F.col("_base") * F.lit(100.0)))
    return (indexed.groupBy("months_before_churn")
            .agg(F.count_distinct("customer_id").alias("n_customers"),
                 round_half_away(F.avg("_indexed"), 1).alias("avg_indexed_logins"))
            .select(F.col("months_before_churn").cast("long"),
                    F.col("n_customers").cast("long"), "avg_indexed_logins"))


def churn_signal(dimension_or_scored: DataFrame, at: str = "churn_month",
                 health_below: float = 50.0) -> DataFrame:
    """Share of cancelled customers with a falling login slope, and with low health.

    ``at="churn_month"`` looks at the churn-month rows; ``at="last_active"`` at the customer's
    final month with logins on or before the churn month. A customer qualifies if any of its rows
    in that month does; NULL never qualifies. Input is the scored monthly usage.
    """
    s = dimension_or_scored.where(F.col("is_churned"))
    if at == "churn_month":
        rows = s.where(F.col("is_churn_month"))
    elif at == "last_active":
        eligible = (F.col("monthly_logins") > 0) & \
                   (F.col("usage_month") <= first_of_month("churn_date"))
        final = F.max(F.when(eligible, F.col("usage_month"))).over(
            Window.partitionBy("customer_id"))
        rows = s.withColumn("_final", final).where(F.col("usage_month") == F.col("_final"))
    else:
        raise ValueError(f"unknown measuring point {at!r}")
    per_customer = rows.groupBy("customer_id").agg(
        F.max(F.coalesce(F.col("logins_slope_3m") < 0, F.lit(False))).alias("_neg"),
        F.max(F.coalesce(F.col("health_score") < health_below, F.lit(False))).alias("_low"))
    n = F.count(F.lit(1))

    def pct(flag: str) -> Column:
        share = F.try_divide(F.lit(100.0) * F.count_if(F.col(flag)), F.when(n > 0, n))
        return round_half_away(share, 1)

    return per_customer.agg(n.cast("long").alias("n_customers"),
                            pct("_neg").alias("pct_negative_slope"),
                            pct("_low").alias("pct_health_below_50"))


def churn_signal_by_channel(scored: DataFrame, lifecycle: DataFrame,
                            health_below: float = 50.0) -> DataFrame:
    """The churn-month signal per acquisition channel: among cancelled customers with a
    churn-month usage row, the share with a falling login slope and with low health there.

    Channels are as staged (trimmed, case kept); customers without a channel form a NULL group.
    """
    flags = (scored.where(F.col("is_churned") & F.col("is_churn_month"))
             .groupBy("customer_id").agg(
                 F.max(F.coalesce(F.col("logins_slope_3m") < 0, F.lit(False))).alias("_neg"),
                 F.max(F.coalesce(F.col("health_score") < health_below, F.lit(False)))
                 .alias("_low")))
    channels = never_broadcast(lifecycle.select("customer_id", "acquisition_channel"))
    joined = never_broadcast(flags).join(channels, "customer_id")
    n = F.count(F.lit(1))
    return joined.groupBy("acquisition_channel").agg(
        n.cast("long").alias("n_customers"),
        round_half_away(F.lit(100.0) * F.count_if(F.col("_neg")) / n, 1)
        .alias("pct_negative_slope"),
        round_half_away(F.lit(100.0) * F.count_if(F.col("_low")) / n, 1)
        .alias("pct_health_below_50"))


# ---------------------------------------------------------------- retention

def _cohort_retention(dimension: DataFrame, month_fact: DataFrame, cohort: Column,
                      cohort_name: str, max_age: int) -> DataFrame:
    cust = (dimension.where(F.col("signup_date").isNotNull())
            .select("customer_id", cohort.alias(cohort_name))
            .where(F.col(cohort_name).isNotNull()))
    sizes = cust.groupBy(cohort_name).agg(F.count(F.lit(1)).alias("cohort_size"))
    # One row per customer and age first: repeated usage rows collapse before the cohort join.
    ages = (month_fact.where(F.col("months_since_signup") <= max_age)
            .groupBy("customer_id", "months_since_signup")
            .agg(F.max("is_active").alias("_active")))
    cells = (ages.join(looked_up(cust), "customer_id", "inner")
             .groupBy(cohort_name, "months_since_signup")
             .agg(F.count_if(F.col("_active")).alias("active_customers")))
    return (cells.join(sizes, cohort_name, "inner")
            .select(cohort_name, F.col("months_since_signup").cast("long"),
                    F.col("cohort_size").cast("long"),
                    F.col("active_customers").cast("long"),
                    (F.col("active_customers") / F.col("cohort_size")).alias("retention_rate")))


def quarterly_cohort_retention(dimension: DataFrame, month_fact: DataFrame,
                               max_age: int = 12) -> DataFrame:
    """Retention of quarterly signup cohorts (``2023-Q3``) over ages up to ``max_age``, zeros kept."""
    cohort = F.concat(F.year("signup_date").cast("string"), F.lit("-Q"),
                      F.quarter("signup_date").cast("string"))
    return _cohort_retention(dimension, month_fact, cohort, "cohort", max_age)


def retention_by_channel(dimension: DataFrame, month_fact: DataFrame,
                         max_age: int = 12) -> DataFrame:
    """Retention with the acquisition channel as the cohort key."""
    return _cohort_retention(dimension, month_fact, F.col("acquisition_channel"),
                             "acquisition_channel", max_age)


def retention_matrix(retention: DataFrame, value: str = "retention_rate",
                     max_age: int = 12) -> DataFrame:
    """Cohort-by-age matrix; absent cells stay NULL, negative ages are not shown."""
    cells = [F.max(F.when(F.col("months_since_signup") == k, F.col(value))).alias(f"m{k}")
             for k in range(max_age + 1)]
    return retention.groupBy("cohort", "cohort_size").agg(*cells)


def monthly_active_customers(calendar: DataFrame, month_fact: DataFrame) -> DataFrame:
    """Active and tracked customers in every calendar month, zeros included."""
    per_customer = (month_fact.groupBy("calendar_month", "customer_id")
                    .agg(F.max("is_active").alias("_active")))
    per_month = per_customer.groupBy("calendar_month").agg(
        F.count_if(F.col("_active")).alias("active_customers"),
        F.count(F.lit(1)).alias("tracked_customers"))
    return (calendar.select("calendar_month").join(per_month, "calendar_month", "left")
            .select("calendar_month",
                    F.coalesce("active_customers", F.lit(0)).cast("long")
                    .alias("active_customers"),
                    F.coalesce("tracked_customers", F.lit(0)).cast("long")
                    .alias("tracked_customers")))


def approx_active_customers_by_month(calendar: DataFrame, month_fact: DataFrame,
                                     rsd: float = 0.005) -> DataFrame:
    """HyperLogLog estimate of distinct active customers per month over the whole fact.

    With a relative standard deviation of 0.5%, 2.6 deviations stay inside 2%, and at small
    counts the sketch's linear counting is practically exact.
    """
    est = (month_fact.where(F.col("is_active")).groupBy("calendar_month")
           .agg(F.approx_count_distinct("customer_id", rsd).alias("_est")))
    return (calendar.select("calendar_month").join(est, "calendar_month", "left")
            .select("calendar_month",
                    F.coalesce("_est", F.lit(0)).cast("long").alias("est_active_customers")))


def approx_login_quantiles(scored: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of logins per month (rank error 1/accuracy)."""
    q = F.percentile_approx("monthly_logins", [0.5, 0.9, 0.99], accuracy)
    return (scored.where(F.col("monthly_logins").isNotNull())
            .groupBy("usage_month")
            .agg(F.count(F.lit(1)).cast("long").alias("n_rows"), q.alias("_q"))
            .select("usage_month", "n_rows",
                    F.col("_q")[0].cast("long").alias("p50"),
                    F.col("_q")[1].cast("long").alias("p90"),
                    F.col("_q")[2].cast("long").alias("p99")))


# ---------------------------------------------------------------- churn

def monthly_logo_churn_rate(calendar: DataFrame, lifecycle: DataFrame) -> DataFrame:
    """Share of customers subscribed at a month's start who cancel during that month.

    Instead of testing every customer against every month, each customer adds +1 to the month
    after its signup month and -1 to the month after its churn month; a running sum over the
    few hundred month rows gives the subscribed count at each month's start.
    """
    lc = lifecycle.where(F.col("signup_date").isNotNull()) \
        .select(month_index("signup_date").alias("_s"), month_index("churn_date").alias("_c"))
    spans = lc.where(F.col("_c").isNull() | (F.col("_c") >= F.col("_s") + 1))
    deltas = spans.select((F.col("_s") + 1).alias("_m"), F.lit(1).alias("_d")).unionByName(
        spans.where(F.col("_c").isNotNull())
        .select((F.col("_c") + 1).alias("_m"), F.lit(-1).alias("_d")))
    cal = calendar.select("calendar_month", month_index("calendar_month").alias("_m"))
    # Calendar months join the deltas with weight 0, so the running sum has a value at every
    # calendar month without any range join.
    all_months = deltas.unionByName(cal.select("_m", F.lit(0).alias("_d")))
    per_month = all_months.groupBy("_m").agg(F.sum("_d").alias("_d"))
    running = per_month.select(
        "_m", F.sum("_d").over(Window.orderBy("_m").rowsBetween(
            Window.unboundedPreceding, Window.currentRow)).alias("_at_start"))
    churned = lc.where(F.col("_c").isNotNull()).groupBy(F.col("_c").alias("_m")) \
        .agg(F.count(F.lit(1)).alias("_churned"))
    at = cal.join(running, "_m", "left")
    out = at.join(churned, "_m", "left")
    at_start = F.coalesce(F.col("_at_start"), F.lit(0)).cast("long")
    n_churned = F.coalesce(F.col("_churned"), F.lit(0)).cast("long")
    return out.select(
        "calendar_month",
        at_start.alias("customers_at_start"),
        n_churned.alias("churned"),
        F.when(at_start > 0, n_churned / at_start).alias("churn_rate"))


def churn_by_reason(lifecycle: DataFrame) -> DataFrame:
    """Churned customers per stored reason, with share and mean lifetime."""
    churned = lifecycle.where(F.col("is_churned"))
    total = churned.agg(F.count(F.lit(1))).scalar()
    return (churned.groupBy("churn_reason")
            .agg(F.count(F.lit(1)).cast("long").alias("n_customers"),
                 F.avg("lifetime_months").alias("avg_lifetime_months"))
            .select("churn_reason", "n_customers",
                    (F.col("n_customers") / total).alias("share"), "avg_lifetime_months"))


def churn_survival_curve(lifecycle: DataFrame) -> DataFrame:
    """Kaplan-Meier survival by months since signup; subscribed customers are censored.

    Customers are first reduced to counts per duration (one row per month of tenure), so the
    running products below run over a few dozen rows.
    """
    lc = lifecycle.where(F.col("signup_date").isNotNull() & (F.col("lifetime_months") >= 0))
    per_d = lc.groupBy(F.col("lifetime_months").alias("_d")).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("is_churned")).alias("_e"))
    max_d = per_d.agg(F.max("_d")).scalar()
    months = (per_d.sparkSession.range(1)
              .select(F.explode(F.sequence(F.lit(0).cast("long"), max_d.cast("long")))
                      .alias("months_since_signup")))
    m = months.join(per_d, F.col("months_since_signup") == F.col("_d"), "left")
    desc = Window.orderBy(F.col("months_since_signup").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    asc = Window.orderBy("months_since_signup").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    m = m.select("months_since_signup",
                 F.sum(F.coalesce("_n", F.lit(0))).over(desc).cast("long").alias("at_risk"),
                 F.coalesce("_e", F.lit(0)).cast("long").alias("churned"))
    factor = F.when(F.col("at_risk") > 0, F.lit(1.0) - F.col("churned") / F.col("at_risk")) \
        .otherwise(F.lit(1.0))
    m = m.withColumn("_factors", F.collect_list(factor).over(asc))
    return m.select("months_since_signup", "at_risk", "churned",
                    F.aggregate("_factors", F.lit(1.0), lambda acc, x: acc * x)
                    .alias("survival"))


def label_mismatch_report(staged: DataFrame) -> DataFrame:
    """How often the source label contradicts the plan movement, by label and direction."""
    rows = staged.where(F.col("derived_direction") != "cancellation")
    total = rows.agg(F.count(F.lit(1))).scalar()
    return (rows.groupBy("event_type", "derived_direction")
            .agg(F.count(F.lit(1)).cast("long").alias("n_events"))
            .select("event_type", "derived_direction",
                    (F.col("event_type") == F.col("derived_direction")).alias("label_matches"),
                    "n_events", (F.col("n_events") / total).alias("share")))


def plan_transition_matrix(staged: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Derived upgrades and downgrades counted by origin and target plan."""
    def name(rank: Column) -> Column:
        expr = None
        for plan, r, _ in settings.plans:
            expr = F.when(rank == r, F.lit(plan)) if expr is None else \
                expr.when(rank == r, F.lit(plan))
        return expr

    return (staged.where(F.col("derived_direction").isin("upgrade", "downgrade"))
            .groupBy("plan_from_rank", "plan_to_rank")
            .agg(F.count(F.lit(1)).cast("long").alias("n_events"),
                 F.count_if(~F.col("event_type_matches_derived")).cast("long")
                 .alias("n_mislabeled"))
            .select(name(F.col("plan_from_rank")).alias("from_plan"),
                    name(F.col("plan_to_rank")).alias("to_plan"), "n_events", "n_mislabeled"))


# ---------------------------------------------------------------- MRR

def new_business_contributions(dimension: DataFrame, settings: Settings = DEFAULT,
                               repair_case: bool = False) -> DataFrame:
    """Each customer's initial plan price in its signup month (plans spelled exactly as in the
    catalogue; with ``repair_case`` the plan is trimmed and title-cased first)."""
    plan = title_case(strip_blank("initial_plan")) if repair_case else F.col("initial_plan")
    return (dimension.select("customer_id", "signup_date",
                             plan_price(plan, settings).alias("mrr_change"))
            .where(F.col("mrr_change").isNotNull())
            .select("customer_id", month_label("signup_date").alias("month"),
                    F.lit("new").alias("movement"), "mrr_change"))


def event_movement(direction: Column) -> Column:
    """The MRR movement that an event of this derived direction belongs to."""
    return (F.when(direction == "upgrade", F.lit("expansion"))
            .when(direction == "downgrade", F.lit("contraction"))
            .otherwise(F.lit("churn_loss")))


def event_amount(direction: Column, delta: Column) -> Column:
    """What an event adds to its movement: a NULL delta adds 0 for a plan change and NULL (skipped
    by sums) for a cancellation."""
    return (F.when(direction == "upgrade", F.coalesce(F.greatest(delta, F.lit(0)), F.lit(0)))
            .when(direction == "downgrade", F.coalesce(F.least(delta, F.lit(0)), F.lit(0)))
            .otherwise(delta).cast("long"))


def event_contributions(event_fact: DataFrame) -> DataFrame:
    """Plan changes and cancellations as MRR contributions.

    Events after churn and ``no_change`` events contribute nothing.
    """
    d = F.col("derived_direction")
    return (event_fact.where((F.col("is_event_after_churn") == F.lit(False))
                             & (d != "no_change"))
            .select("customer_id", month_label("event_date").alias("month"),
                    event_movement(d).alias("movement"),
                    event_amount(d, F.col("mrr_delta")).alias("mrr_change")))


def mrr_contributions(dimension: DataFrame, event_fact: DataFrame,
                      settings: Settings = DEFAULT, repair_case: bool = False) -> DataFrame:
    """One row per MRR contribution: customer, month label, movement and amount."""
    return new_business_contributions(dimension, settings, repair_case) \
        .unionByName(event_contributions(event_fact))


def mrr_movements(contributions: DataFrame) -> DataFrame:
    """Sum of contributions per month and movement."""
    return (contributions.groupBy("month", "movement")
            .agg(F.sum("mrr_change").cast("long").alias("mrr_change")))


def mrr_movements_by_channel(contributions: DataFrame, dimension: DataFrame) -> DataFrame:
    """MRR movements split by the customer's acquisition channel (NULL for unknown customers)."""
    channels = dimension.select("customer_id", "acquisition_channel")
    j = skew_safe_join(contributions, channels, "customer_id", "left")
    return (j.groupBy("month", "acquisition_channel", "movement")
            .agg(F.sum("mrr_change").cast("long").alias("mrr_change")))


def mrr_bridge(movements: DataFrame) -> DataFrame:
    """One row per month with all four movements (0 when absent) and cumulative ending MRR.

    The running total is a window over the month rows of this small aggregate.
    """
    cols = [F.coalesce(F.sum(F.when(F.col("movement") == m, F.col("mrr_change"))), F.lit(0))
            .cast("long").alias(m) for m in MOVEMENTS]
    wide = movements.where(F.col("month").isNotNull()).groupBy("month").agg(*cols)
    total = sum((F.col(m) for m in MOVEMENTS[1:]), F.col(MOVEMENTS[0]))
    run = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return wide.withColumn("ending_mrr", F.sum(total).over(run).cast("long"))


# ---------------------------------------------------------------- risk

def churn_risk_list(dimension: DataFrame) -> DataFrame:
    """Subscribed customers with a latest health score, their segment and the figures behind it."""
    return (dimension.where(~F.col("is_churned") & F.col("latest_health_score").isNotNull())
            .select(*RISK_COLUMNS))


def risk_segment_counts(risk: DataFrame) -> DataFrame:
    """Customers per risk segment, all three segments present, zeros included."""
    counts = risk.agg(*[F.count_if(F.col("risk_segment") == s).cast("long").alias(s)
                        for s in RISK_SEGMENTS])
    return counts.unpivot([], list(RISK_SEGMENTS), "risk_segment", "n_customers")


def top_at_risk(risk: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` customers most in need of a call: lowest health, then steepest decline."""
    order = [F.col("latest_health_score").asc_nulls_last(),
             F.col("latest_logins_slope_3m").asc_nulls_last(), F.col("customer_id").asc()]
    top = risk.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("long").alias("priority"),
                      *RISK_COLUMNS)


def silent_churn(dimension: DataFrame, min_months: int = 3) -> DataFrame:
    """Uncancelled customers whose logins stopped ``min_months`` or more before the latest month."""
    return (dimension.where(~F.col("is_churned")
                            & (F.col("months_since_last_active") >= min_months))
            .select("customer_id", "current_plan", "acquisition_channel", "last_active_month",
                    "months_since_last_active", "latest_health_score"))
