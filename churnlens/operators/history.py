"""Looking back: plans held over time, cohort revenue, restated months and a test of the risk segments.

Events are first combined per customer and day, which bounds the rows that any one customer brings
into a join or window by the number of days, however many events it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.config import DEFAULT, Settings
from churnlens.functions import first_of_month, month_diff, month_label
from churnlens.operators import cleaning
from churnlens.operators.analyses import event_amount, event_movement
from churnlens.operators.marts import mrr_delta, plan_price, risk_segment
from churnlens.operators.skew import never_broadcast
from churnlens.operators.usage import LAST_OF_MONTH


def catalogue_name(plan: Column, settings: Settings = DEFAULT) -> Column:
    """The plan's name as the catalogue spells it, whatever its case; other plans as they are."""
    names = F.create_map(*[F.lit(x) for name, _, _ in settings.plans for x in (name.lower(), name)])
    return F.coalesce(F.try_element_at(names, F.lower(plan)), plan)


def customer_plan_history(lifecycle: DataFrame, staged: DataFrame,
                          settings: Settings = DEFAULT) -> DataFrame:
    """Which plan each customer was on, as periods from ``valid_from`` up to, not including, ``valid_to``.

    The first period starts at signup (NULL if that date is unparsed) with the initial plan, each
    dated upgrade or downgrade before the churn date starts another, and the churn date ends the last
    (NULL while the customer is subscribed). Changes dated before signup count from signup on. The
    latest of several changes on a day counts, and neighbouring periods on one plan are one period.
    """
    by_day = (staged.where(F.col("derived_direction").isin("upgrade", "downgrade")
                           & F.col("event_date").isNotNull())
              .groupBy("customer_id", "event_date")
              .agg(F.max(F.struct("event_id", "plan_to")).alias("_change")))
    customers = lifecycle.select("customer_id", "signup_date", "initial_plan", "churn_date")
    changes = (by_day.join(never_broadcast(customers), "customer_id")
               .where(F.col("churn_date").isNull() | (F.col("event_date") < F.col("churn_date")))
               .select("customer_id", "churn_date",
                       F.greatest("event_date", "signup_date").alias("valid_from"), "event_date",
                       F.col("_change.plan_to").alias("plan")))
    first = customers.select("customer_id", "churn_date", F.col("signup_date").alias("valid_from"),
                             F.lit(None).cast("date").alias("event_date"),
                             F.col("initial_plan").alias("plan"))
    # A NULL event date is the smallest, so a change on the signup day replaces the initial plan.
    starts = (first.unionByName(changes)
              .where(F.col("churn_date").isNull() | F.col("valid_from").isNull()
                     | (F.col("valid_from") < F.col("churn_date")))
              .groupBy("customer_id", "churn_date", "valid_from")
              .agg(F.max(F.struct("event_date", "plan")).alias("_last"))
              .withColumn("plan", catalogue_name(F.col("_last.plan"), settings)))
    order = Window.partitionBy("customer_id").orderBy(F.col("valid_from").asc_nulls_first())
    plan = F.struct("plan")
    return (starts.withColumn("_new", ~F.lag(plan).over(order).eqNullSafe(plan)).where("_new")
            .select("customer_id", "plan", "valid_from",
                    F.coalesce(F.lead("valid_from").over(order), F.col("churn_date"))
                    .alias("valid_to")))


def cohort_mrr_retention(lifecycle: DataFrame, event_contributions: DataFrame,
                         settings: Settings = DEFAULT) -> DataFrame:
    """How much of its starting MRR each monthly signup cohort brings in at every age.

    ``event_contributions`` are the MRR amounts of events (see ``analyses.event_contributions``); those
    dated before signup count from age 0 on. Every age up to the as-of month has a row. The ratio is
    NULL for a cohort that started with no priced plan.
    """
    cohort = lifecycle.where(F.col("signup_date").isNotNull()) \
        .select("customer_id", first_of_month("signup_date").alias("cohort_month"), "initial_plan")
    start = F.sum(F.coalesce(plan_price(F.col("initial_plan"), settings), F.lit(0)))
    last_age = month_diff(F.col("cohort_month"), F.lit(settings.as_of))
    ages = (cohort.groupBy("cohort_month").agg(start.alias("starting_mrr"))
            .where(last_age >= 0)
            .withColumn("months_since_signup", F.explode(F.sequence(F.lit(0).cast("long"), last_age))))
    monthly = (event_contributions.where(F.col("month").isNotNull())
               .groupBy("customer_id", "month").agg(F.sum("mrr_change").alias("change")))
    age = month_diff(F.col("cohort_month"), F.concat("month", F.lit("-01")).cast("date"))
    changes = (monthly.join(never_broadcast(cohort), "customer_id")
               .groupBy("cohort_month", F.greatest(age, F.lit(0)).alias("months_since_signup"))
               .agg(F.sum("change").alias("change")))
    so_far = Window.partitionBy("cohort_month").orderBy("months_since_signup")
    mrr = F.col("starting_mrr") + F.coalesce(F.sum("change").over(so_far), F.lit(0))
    return (ages.join(changes, ["cohort_month", "months_since_signup"], "left")
            .select("cohort_month", "months_since_signup", "starting_mrr", mrr.alias("mrr"))
            .withColumn("net_revenue_retention",
                        F.when(F.col("starting_mrr") != 0, F.col("mrr") / F.col("starting_mrr"))))


def mrr_restatement(events: DataFrame, customers_clean: DataFrame, closing_day: int = 11,
                    settings: Settings = DEFAULT) -> DataFrame:
    """How far each month's MRR movements have shifted since the month was closed.

    A month closes at 00:00 UTC on ``closing_day`` of the next month. An event counts in the closed
    figures if its first delivery had landed by then and no earlier-dated cancellation of the customer
    had; in the current figures, deliveries of any time count. Absent amounts are 0.
    """
    landed = events.groupBy(*cleaning.EVENT_COLUMNS).agg(F.min("loaded_at").alias("landed"))
    staged = cleaning.derive_direction(cleaning.clean_distinct_events(landed, "landed"), settings)
    closing = F.date_add(F.add_months(first_of_month("event_date"), 1), closing_day - 1)
    closed = F.unix_date(closing).cast("long") * F.lit(86_400_000_000)
    at = F.unix_micros("landed")
    direction = F.col("derived_direction")
    amount = event_amount(direction, mrr_delta(F.col("plan_from"), F.col("plan_to"), settings))
    by_day = (staged.where(F.col("event_date").isNotNull() & (direction != "no_change"))
              .groupBy("customer_id", "event_date", closed.alias("closed"),
                       event_movement(direction).alias("movement"), (at < closed).alias("in_time"))
              .agg(F.coalesce(F.sum(amount), F.lit(0)).alias("amount"),
                   F.min(F.when(direction == "cancellation", at)).alias("cancelled_at")))
    # Only the cancellations of known customers end anything.
    known = customers_clean.select("customer_id", F.lit(True).alias("known"))
    earlier = (Window.partitionBy("customer_id").orderBy(F.unix_date("event_date"))
               .rangeBetween(Window.unboundedPreceding, -1))
    ended_at = F.min(F.when(F.col("known"), F.col("cancelled_at"))).over(earlier)
    counted = (by_day.join(never_broadcast(known), "customer_id", "left").withColumn("ended_at", ended_at)
               .withColumns({"now": F.col("ended_at").isNull(),
                             "then": F.col("in_time") & (F.col("ended_at").isNull()
                                                         | (F.col("ended_at") >= F.col("closed")))})
               .where("now or then"))

    def total(flag: str) -> Column:
        return F.sum(F.when(F.col(flag), F.col("amount")).otherwise(F.lit(0))).cast("long")

    return (counted.groupBy(month_label("event_date").alias("month"), "movement")
            .agg(total("then").alias("at_close"), total("now").alias("current"))
            .withColumn("restated_by", F.col("current") - F.col("at_close")))


def risk_segment_backtest(scored: DataFrame, horizon: int = 3,
                          settings: Settings = DEFAULT) -> DataFrame:
    """Share of each month's customers, by risk segment, who cancelled within ``horizon`` months.

    ``scored`` must carry the last-row flags (``usage.score_usage(..., keep_last_flag=True)``): the last
    row of a customer's month counts. Left out are unscored rows, customers whose baseline months are
    not over, customers cancelled by that month, and months whose outcome is not known yet.
    """
    to_churn = month_diff(F.col("usage_month"), F.col("churn_date"))
    last_month = F.add_months(first_of_month(F.lit(settings.as_of)), -horizon)
    rows = scored.where(F.col(LAST_OF_MONTH) & F.col("health_score").isNotNull()
                        & (F.col("months_since_signup") >= settings.baseline_months[1])
                        & (F.col("usage_month") <= last_month)
                        & (F.col("churn_date").isNull() | (to_churn > 0)))
    segment = risk_segment(F.lit(False), F.col("health_score"), F.col("logins_slope_3m"), settings)
    return (rows.groupBy("usage_month", segment.alias("risk_segment"))
            .agg(F.count(F.lit(1)).alias("n_customers"),
                 F.count_if(to_churn <= horizon).alias("n_cancelled"))
            .withColumn("cancel_rate", F.col("n_cancelled") / F.col("n_customers")))


def usage_by_plan_held(scored: DataFrame, plan_history: DataFrame) -> DataFrame:
    """Each row of the scored usage with the ``plan`` its customer held in that month.

    Of several plans held in a month the last counts. ``is_subscribed`` is false, and the plan NULL, for months
    in which the customer held none. ``plan_history`` is as from ``customer_plan_history``.

    A customer's few stays are gathered in one array, and each usage row looks its month up there. So this
    is an equality join on the customer, which the scored usage is dealt by already, and not one on a range.
    """
    stays = plan_history.groupBy("customer_id").agg(
        F.sort_array(F.collect_list(F.struct("valid_from", "valid_to", "plan"))).alias("stays"))
    month = F.col("usage_month")

    def in_month(stay: Column) -> Column:
        begun = stay["valid_from"].isNull() | (stay["valid_from"] < F.add_months(month, 1))
        return begun & (stay["valid_to"].isNull() | (stay["valid_to"] > month))

    held = F.filter("stays", in_month)
    return (scored.join(never_broadcast(stays), "customer_id", "left")
            .withColumn("stay", F.try_element_at(held, F.lit(-1)))
            .select("customer_id", "usage_month", "monthly_logins", "active_users", "support_tickets",
                    "health_score", F.col("stay.plan").alias("plan"), F.col("stay").isNotNull().alias("is_subscribed")))


def repeated_event_groups(staged: DataFrame, days_apart: int = 7) -> DataFrame:
    """Plan changes and cancellations of a customer that were booked more than once.

    Events are linked if they have the same direction and the same plans, whatever their case, and are at most
    ``days_apart`` days apart; a group is what such links connect, so it can last longer. Undated events are left out.
    """
    by = ["customer_id", "derived_direction", "plan_from", "plan_to"]
    # One row for each event id and day, however often it was sent.
    booked = (staged.where(F.col("event_date").isNotNull())
              .withColumns({"plan_from": F.lower("plan_from"), "plan_to": F.lower("plan_to")})
              .groupBy(*by, "event_date", "event_id").agg(F.count("*").alias("n")))
    dated = Window.partitionBy(*by).orderBy(F.unix_date("event_date"))
    day_before = F.max("event_date").over(dated.rangeBetween(Window.unboundedPreceding, -1))
    starts = F.when(F.coalesce(F.datediff("event_date", "_before") > days_apart, F.lit(True)), F.col("event_date"))
    rows = (booked.withColumn("_before", day_before).withColumn("_start", starts)
            .withColumn("first_event_date", F.max("_start").over(dated)))
    return (rows.groupBy(*by, "first_event_date")
            .agg(F.max("event_date").alias("last_event_date"), F.sum("n").alias("n_events"),
                 F.count_distinct("event_id").alias("n_event_ids"))
            .where(F.col("n_events") > 1))
