"""Usage signals: align usage to the lifecycle, early baseline, login trend and health score.

The join to the lifecycle is the only customer-keyed shuffle of the usage rows: the per-customer
windows run on the join's partitioning. The placeholder tenant, which carries a large share of
all usage but has no customer record, is never shuffled: hot keys without a customer are found by
a map-side-combined count and dropped before the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from churnlens.config import DEFAULT, Settings
from churnlens.functions import clip01, first_of_month, month_diff, round_half_away
from churnlens.operators.skew import dealt, drop_orphan_hot_keys, looked_up

ALIGNED_COLUMNS = ("customer_id", "usage_month", "monthly_logins", "is_login_gap",
                   "active_users", "support_tickets", "months_since_signup", "churn_date",
                   "is_churned", "is_churn_month", "is_post_churn")

SCORED_COLUMNS = ALIGNED_COLUMNS + ("baseline_logins", "logins_slope_3m", "health_score")

# Internal flags: the row is the last of its customer, or of its customer and month, in window order.
LAST_ROW = "_is_last_row"
LAST_OF_MONTH = "_is_last_of_month"
# Internal count: how many records of the customer have the row's month in their month spine (normally 0 or 1).
SPINE_ROWS = "_spine_rows"
# Months for each number in which the usage summary marks the months that have usage.
MONTHS_PER_NUMBER = 60


def _lifecycle_side(lifecycle: DataFrame) -> DataFrame:
    return lifecycle.select("customer_id", "signup_date", "churn_date", "is_churned")


def _aligned_columns(joined: DataFrame, *more: Column) -> DataFrame:
    churn_month = first_of_month("churn_date")
    return joined.select(
        "customer_id", "usage_month", "monthly_logins", "is_login_gap", "active_users",
        "support_tickets",
        month_diff(F.col("signup_date"), F.col("usage_month")).alias("months_since_signup"),
        "churn_date",
        "is_churned",
        (F.col("usage_month") == churn_month).alias("is_churn_month"),
        (F.col("churn_date").isNotNull() & (F.col("usage_month") > churn_month))
        .alias("is_post_churn"),
        *more,
    )


def month_numbers(settings: Settings = DEFAULT) -> range:
    """The numbers of a usage summary's ``months_`` columns, which together cover the calendar."""
    start, end = settings.calendar_start, settings.calendar_end
    return range((12 * (end.year - start.year) + end.month - start.month) // MONTHS_PER_NUMBER + 1)


def month_bit(month: Column, number: int, settings: Settings = DEFAULT) -> Column:
    """The bit that stands for a month in the column ``months_<number>``, 0 if it stands in another."""
    place = month_diff(F.lit(settings.calendar_start), month) - F.lit(number * MONTHS_PER_NUMBER)
    return F.when(place.between(0, MONTHS_PER_NUMBER - 1),
                  F.call_function("shiftleft", F.lit(1).cast("long"), place.cast("int"))).otherwise(F.lit(0).cast("long"))


def usage_summary(usage_clean: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Rows, last month and calendar months with usage of every customer id in the usage feed, known or not.

    The months are bits of the numbers ``months_0``, ``months_1`` and so on (see ``month_bit``).
    """
    return usage_clean.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.max("usage_month").alias("last_month"),
        *[F.bit_or(month_bit(F.col("usage_month"), n, settings)).alias(f"months_{n}") for n in month_numbers(settings)])


def count_spine_rows(usage_clean: DataFrame, lifecycle: DataFrame, summary: DataFrame,
                     settings: Settings = DEFAULT) -> DataFrame:
    """``align_usage`` with ``SPINE_ROWS``, so that the month fact needs no join of usage and spine.

    The month spine of a record runs from its signup month to its churn month, within the calendar. It ends with
    the customer's last usage, which no usage row is beyond.
    """
    first = F.greatest(first_of_month("signup_date"), F.lit(settings.calendar_start))
    last = F.least(first_of_month("churn_date"), F.lit(settings.calendar_end))
    span = F.when(F.col("signup_date").isNotNull(), F.struct(first.alias("first"), last.alias("last")))
    spans = F.collect_list(span).over(Window.partitionBy("customer_id"))
    held = F.size(F.filter("_spans", lambda s: F.col("usage_month").between(s["first"], s["last"])))
    lc = _lifecycle_side(lifecycle).withColumn("_spans", spans)
    return _aligned_columns(_known_usage(usage_clean, lifecycle, summary).join(looked_up(lc), "customer_id"),
                            held.alias(SPINE_ROWS))


def usage_rows(summary: DataFrame) -> int:
    """How many rows the usage feed has, from its summary."""
    return summary.agg(F.sum("n_rows")).first()[0] or 0


def _known_usage(usage_clean: DataFrame, lifecycle: DataFrame, summary: DataFrame | None) -> DataFrame:
    known = drop_orphan_hot_keys(usage_clean, _lifecycle_side(lifecycle), "customer_id", counts=summary)
    return dealt(known, usage_clean.count() if summary is None else usage_rows(summary), "customer_id")


def align_usage(usage_clean: DataFrame, lifecycle: DataFrame,
                summary: DataFrame | None = None) -> DataFrame:
    """Attach months since signup and churn flags; usage of unknown customers is dropped.

    ``is_churn_month`` is NULL for customers who never churned while ``is_post_churn`` is
    false. Usage before the signup month stays, with a negative age. ``summary`` (see
    ``usage_summary``), if at hand, saves a pass over the usage.
    """
    known = _known_usage(usage_clean, lifecycle, summary)
    return _aligned_columns(known.join(looked_up(_lifecycle_side(lifecycle)), "customer_id", "inner"))


def _baseline_filter(settings: Settings) -> Column:
    lo, hi = settings.baseline_months
    return F.col("months_since_signup").between(lo, hi) & F.col("monthly_logins").isNotNull()


def usage_baseline(aligned: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Each customer's mean logins and users over its baseline months, zero means as NULL.

    The signup month is excluded; rows with NULL logins drop out of both means.
    """
    avg_l = F.avg("monthly_logins")
    avg_u = F.avg("active_users")
    return (aligned.where(_baseline_filter(settings))
            .groupBy("customer_id")
            .agg(F.when(avg_l != 0, avg_l).alias("baseline_logins"),
                 F.when(avg_u != 0, avg_u).alias("baseline_users")))


def row_order() -> list[Column]:
    """Order of a customer's usage rows: month, then logins, users and tickets, NULL first."""
    return [F.col("usage_month").asc(), F.col("monthly_logins").asc_nulls_first(),
            F.col("active_users").asc_nulls_first(), F.col("support_tickets").asc_nulls_first()]


def _in_order() -> WindowSpec:
    return Window.partitionBy("customer_id").orderBy(*row_order())


def _trailing_rows(settings: Settings) -> dict[str, Column]:
    """Age and logins of the rows before each row, which ``_with_slope`` needs.

    They are columns of their own: a window function inside a longer expression is computed once for each
    place where it stands.
    """
    return {f"_{name}_{k}": F.lag(name, k).over(_in_order())
            for name in ("months_since_signup", "monthly_logins") for k in range(1, settings.slope_rows)}


def _with_slope(rows: DataFrame, settings: Settings = DEFAULT, mode: str = "established") -> DataFrame:
    """Add ``logins_slope_3m``, the least-squares slope of logins on months since signup over the trailing rows.

    ``rows`` have the columns of ``_trailing_rows``.

    ``mode="established"`` sums x and x² over every window row but xy and y only where logins are
    present, which reproduces the established figures (x 4,5,6 with y 30,NULL,10 gives 240/71).
    ``mode="ols"`` uses only rows where both values are present (the same case gives -10).
    All sums are exact longs; the slope is NULL below two points or for a zero denominator.
    """
    if mode not in ("established", "ols"):
        raise ValueError(f"unknown slope mode {mode!r}")
    xs, ys = ([F.col(name), *[F.col(f"_{name}_{k}") for k in range(1, settings.slope_rows)]]
              for name in ("months_since_signup", "monthly_logins"))
    # A lagged value is NULL both before the first row and for a NULL value; sums skip both.
    if mode == "ols":
        xs, ys = ([F.when(y.isNotNull(), x) for x, y in zip(xs, ys)],
                  [F.when(x.isNotNull(), y) for x, y in zip(xs, ys)])

    def total(cols: list[Column]) -> Column:
        return sum((F.coalesce(c, F.lit(0)) for c in cols[1:]), F.coalesce(cols[0], F.lit(0)))

    sums = rows.withColumns({
        "_n": total([y.isNotNull().cast("long") for y in ys]), "_sx": total(xs), "_sy": total(ys),
        "_sxx": total([x * x for x in xs]), "_sxy": total([x * y for x, y in zip(xs, ys)])})
    slope = F.expr("(_n * _sxy - _sx * _sy) / nullif(_n * _sxx - _sx * _sx, 0)")
    return sums.withColumn("logins_slope_3m", F.when(F.col("_n") >= 2, slope))


def health_score(logins: Column, users: Column, tickets: Column, base_logins: Column,
                 base_users: Column, settings: Settings = DEFAULT) -> Column:
    """0-100 score of a month against the customer's own baseline, to one decimal.

    NULL when either baseline or the month's logins is NULL. Missing users make the seat term 0;
    zero or missing users, or missing tickets, make the support term 0.
    """
    w_login, w_seat, w_support = settings.weights
    login_term = clip01(logins / base_logins)
    seat_term = F.coalesce(clip01(users / base_users), F.lit(0.0))
    per_user = F.try_divide(tickets, F.when(users != 0, users))
    support_term = F.coalesce(
        F.greatest(F.lit(1.0) - F.lit(settings.ticket_penalty) * per_user, F.lit(0.0)),
        F.lit(0.0))
    raw = F.lit(100.0) * (F.lit(w_login) * login_term + F.lit(w_seat) * seat_term
                          + F.lit(w_support) * support_term)
    return F.when(base_logins.isNull() | base_users.isNull() | logins.isNull(), F.lit(None)) \
        .otherwise(round_half_away(raw, 1))


def login_slope(aligned: DataFrame, settings: Settings = DEFAULT,
                mode: str = "established") -> DataFrame:
    """Per usage row, the trailing three-row login slope."""
    return _with_slope(aligned.withColumns(_trailing_rows(settings)), settings, mode).select(
        "customer_id", "usage_month", "months_since_signup", "monthly_logins", "logins_slope_3m")


def score_usage(aligned: DataFrame, settings: Settings = DEFAULT,
                keep_last_flag: bool = False) -> DataFrame:
    """Monthly usage with baseline, login slope and health score.

    The baseline is a whole-partition window on the same customer partitioning as the slope
    window, so both come from one shuffle and one sort of the usage rows, with no extra join.
    With ``keep_last_flag`` the internal flags stay, and ``SPINE_ROWS`` if ``aligned`` has it.
    """
    # All windows share one partitioning and ordering, so a single sort serves them all.
    by_customer = _in_order().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    base = _baseline_filter(settings)
    windows = aligned.withColumns({
        **_trailing_rows(settings),
        "_avg_logins": F.avg(F.when(base, F.col("monthly_logins"))).over(by_customer),
        "_avg_users": F.avg(F.when(base, F.col("active_users"))).over(by_customer),
        "_next_row": F.lead(F.lit(1), 1).over(_in_order()),
        "_next_month": F.lead("usage_month").over(_in_order()),
    })
    scored = _with_slope(windows, settings).withColumns({
        "baseline_logins": F.when(F.col("_avg_logins") != 0, F.col("_avg_logins")),
        "_baseline_users": F.when(F.col("_avg_users") != 0, F.col("_avg_users")),
        LAST_ROW: F.col("_next_row").isNull(),
        LAST_OF_MONTH: ~F.col("_next_month").eqNullSafe(F.col("usage_month")),
    })
    scored = scored.withColumn("health_score", health_score(
        F.col("monthly_logins"), F.col("active_users"), F.col("support_tickets"),
        F.col("baseline_logins"), F.col("_baseline_users"), settings))
    flags = [LAST_ROW, LAST_OF_MONTH, *[c for c in aligned.columns if c == SPINE_ROWS]]
    cols = list(SCORED_COLUMNS) + (flags if keep_last_flag else [])
    return scored.select(*cols)


def usage_recency(scored: DataFrame, latest_month: Column) -> DataFrame:
    """Latest health and slope, last month with logins, and months since then.

    ``scored`` must carry the last-row flag (``score_usage(..., keep_last_flag=True)``).
    Recency is measured to ``latest_month``, the latest month in which any known customer has usage.
    """
    last = F.col(LAST_ROW).cast("int")
    per_customer = scored.groupBy("customer_id").agg(
        F.max_by("health_score", last).alias("latest_health_score"),
        F.max_by("logins_slope_3m", last).alias("latest_logins_slope_3m"),
        F.max(F.when(F.col("monthly_logins") > 0, F.col("usage_month")))
        .alias("last_active_month"),
    )
    return per_customer.withColumn("months_since_last_active",
                                   month_diff(F.col("last_active_month"), latest_month))
