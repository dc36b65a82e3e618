"""Hand-computed cases for the model's semantics, on small rows built here."""

import datetime as dt

import pytest
from pyspark.sql import Row

from churnlens.operators import analyses, cleaning, lifecycle, marts, usage
from churnlens.plans.model import Model
from churnlens.sources.feeds import EVENTS_SCHEMA, Feeds, CUSTOMERS_SCHEMA, USAGE_SCHEMA

D = dt.date
TS = dt.datetime(2025, 7, 1)


def feeds(spark, customers=(), events=(), usage_rows=()):
    c = spark.createDataFrame(list(customers), CUSTOMERS_SCHEMA)
    e = spark.createDataFrame([tuple(r) + (TS,) for r in events], EVENTS_SCHEMA)
    u = spark.createDataFrame([tuple(r) + (TS,) for r in usage_rows], USAGE_SCHEMA)
    return Feeds(c, e, u)


def test_dedupe_keeps_reformatted_repeats(spark):
    rows = [("E1", "C1", "2023-05-01", "upgrade", "Starter", "Pro", None),
            ("E1", "C1", "2023-05-01", "upgrade", "Starter", "Pro", None),
            ("E1", "C1", "05/01/2023", "upgrade", "Starter", "Pro", None)]
    f = feeds(spark, events=rows)
    once = cleaning.dedupe_events(f.subscription_events)
    assert once.count() == 2
    assert cleaning.dedupe_events(once).count() == 2


def test_direction_match_and_pricing(spark):
    events = [
        ("E1", "C1", "2024-01-10", "upgrade", "Pro", "Growth", None),        # really a downgrade
        ("E2", "C1", "2024-01-11", "upgrade", "Pro", "Pro", None),           # no-op
        ("E3", "C1", "2024-01-12", " Cancellation ", "Growth", " ", ""),     # blank target/reason
        ("E4", "C2", "2024-01-13", "upgrade", "Growth", "PRO", None),        # mis-cased target
        ("E5", "C2", "2024-01-14", "downgrade", "PRO", "Growth", None),      # mis-cased origin
        ("E6", "C2", "2024-01-15", None, "Starter", "Growth", None),         # NULL label
    ]
    f = feeds(spark, events=events)
    staged = cleaning.stage_subscription_events(f.subscription_events)
    fact = marts.subscription_event_fact(staged, spark.createDataFrame(
        [], "customer_id string, churn_date date"))
    got = {r.event_id: r for r in fact.collect()}
    assert got["E1"].derived_direction == "downgrade" and got["E1"].is_mislabeled_source
    assert got["E1"].mrr_delta == -150
    assert got["E2"].derived_direction == "no_change" and got["E2"].is_mislabeled_source
    assert got["E3"].derived_direction == "cancellation" and got["E3"].mrr_delta == -99
    assert got["E3"].cancellation_reason == "Unknown" and got["E3"].plan_to is None
    assert got["E4"].derived_direction == "upgrade" and got["E4"].mrr_delta == -99
    assert got["E5"].derived_direction == "downgrade" and got["E5"].mrr_delta is None
    assert got["E6"].is_mislabeled_source is None
    repaired = {r.event_id: r for r in marts.subscription_event_fact(
        cleaning.normalize_plan_case(staged),
        spark.createDataFrame([], "customer_id string, churn_date date")).collect()}
    assert repaired["E4"].mrr_delta == 150 and repaired["E5"].mrr_delta == -150


def test_churn_is_first_cancellation_and_plan_ignores_it(spark):
    customers = [("C1", "2024-01-31", "Starter", "Organic Search", "Software", 3)]
    events = [("E1", "C1", "2024-03-10", "cancellation", "Starter", None, "Too expensive"),
              ("E2", "C1", "2024-03-10", "upgrade", "Starter", "Growth", None),
              ("E3", "C1", "2024-04-02", "upgrade", "Growth", "Pro", None),
              ("E4", "C1", "2024-05-01", "cancellation", "Pro", None, None)]
    f = feeds(spark, customers, events)
    m = Model(spark, f)
    lc = m.lifecycle.collect()[0]
    assert lc.churn_date == D(2024, 3, 10) and lc.churn_reason == "Too expensive"
    assert lc.current_plan == "Pro"
    assert lc.n_events_after_churn == 2
    assert lc.lifetime_months == 2


def test_lifetime_counts_month_boundaries(spark):
    customers = [("C1", "2024-01-31", "Starter", "X", "Y", 3)]
    events = [("E1", "C1", "2024-02-01", "cancellation", "Starter", None, None)]
    lc = Model(spark, feeds(spark, customers, events)).lifecycle.collect()[0]
    assert lc.lifetime_months == 1


def aligned_rows(spark, rows):
    """rows: (month index since signup 2024-01, logins, users, tickets)."""
    data = []
    for i, logins, users, tickets in rows:
        m = D(2024 + (i // 12), i % 12 + 1, 1)
        data.append(Row(customer_id="C1", usage_month=m, monthly_logins=logins,
                        is_login_gap=logins is None, active_users=users,
                        support_tickets=tickets, months_since_signup=i, churn_date=None,
                        is_churned=False, is_churn_month=None, is_post_churn=False))
    schema = ("customer_id string, usage_month date, monthly_logins long, is_login_gap boolean,"
              " active_users long, support_tickets long, months_since_signup long,"
              " churn_date date, is_churned boolean, is_churn_month boolean,"
              " is_post_churn boolean")
    return spark.createDataFrame(data, schema)


def test_baseline_skips_signup_month_and_null_logins(spark):
    a = aligned_rows(spark, [(0, 99, 9, 0), (1, 30, 8, 0), (2, None, 99, 0), (3, 50, 12, 0)])
    b = usage.usage_baseline(a).collect()[0]
    assert b.baseline_logins == 40 and b.baseline_users == 10


@pytest.mark.parametrize("ys, established, ols", [
    ((30, 20, 10), [None, -10.0, -10.0], [None, -10.0, -10.0]),
    ((30, None, 10), [None, None, 240 / 71], [None, None, -10.0]),
])
def test_slope_modes(spark, ys, established, ols):
    a = aligned_rows(spark, [(4 + k, y, 5, 0) for k, y in enumerate(ys)])
    ref = [r.logins_slope_3m for r in usage.login_slope(a, mode="established")
           .orderBy("usage_month").collect()]
    fix = [r.logins_slope_3m for r in usage.login_slope(a, mode="ols")
           .orderBy("usage_month").collect()]
    assert ref == [x if x is None else pytest.approx(x) for x in established]
    assert fix == [x if x is None else pytest.approx(x) for x in ols]


@pytest.mark.parametrize("logins, users, tickets, expected", [
    (20, 5, 5, 56.0), (80, 20, 0, 100.0), (20, 0, 0, 25.0), (0, 1, 0, 23.0),
    (None, 5, 0, None), (20, None, 0, 25.0), (20, 5, None, 40.0),
])
def test_health_score(spark, logins, users, tickets, expected):
    # Baselines 40 logins and 10 users come from months 1-3.
    rows = [(1, 40, 10, 0), (2, 40, 10, 0), (3, 40, 10, 0), (4, logins, users, tickets)]
    scored = usage.score_usage(aligned_rows(spark, rows))
    got = scored.where("months_since_signup = 4").collect()[0].health_score
    assert got == expected


@pytest.mark.parametrize("health, slope, segment", [
    (59.9, 0.0, "high_risk"), (60.0, 0.0, "watch"), (80.0, -1.0, "healthy"),
    (90.0, -1.1, "watch"), (None, None, "healthy"),
])
def test_risk_segment(spark, health, slope, segment):
    df = spark.createDataFrame([(False, health, slope)], "c boolean, h double, s double")
    got = df.select(marts.risk_segment(df.c, df.h, df.s)).collect()[0][0]
    assert got == segment


def test_spine_fills_gaps_and_stops_at_churn(spark):
    customers = [("C1", "2024-01-20", "Starter", "X", "Y", 3)]
    events = [("E1", "C1", "2024-04-05", "cancellation", "Starter", None, None)]
    usage_rows = [("C1", "2024-01", 10, 2, 0), ("C1", "2024-02", 10, 2, 0),
                  ("C1", "2024-04", 10, 2, 0), ("C1", "2024-05", 0, 1, 0)]
    m = Model(spark, feeds(spark, customers, events, usage_rows))
    fact = m.customer_month_fact.orderBy("calendar_month").collect()
    assert [r.calendar_month for r in fact] == [D(2024, 1, 1), D(2024, 2, 1), D(2024, 3, 1),
                                                D(2024, 4, 1)]
    gap = fact[2]
    assert gap.months_since_signup is None and gap.is_login_gap is None and not gap.is_active


def test_retention_queries_differ_on_zero_cells(spark):
    customers = [(f"C{i}", "2024-01-10", "Starter", "X", "Y", 3) for i in range(3)]
    usage_rows = [("C0", "2024-01", 5, 1, 0), ("C0", "2024-02", 5, 1, 0),
                  ("C1", "2024-02", 0, 1, 0), ("C0", "2024-03", 0, 1, 0),
                  ("C1", "2024-03", 0, 1, 0), ("C2", "2024-03", 0, 1, 0)]
    m = Model(spark, feeds(spark, customers, (), usage_rows))
    monthly = {r.months_since_signup: r for r in m.monthly_cohort_retention.collect()}
    assert monthly[1].retention_rate == 0.333 and 2 not in monthly
    quarterly = {r.months_since_signup: r for r in analyses.quarterly_cohort_retention(
        m.customer_dimension, m.customer_month_fact).collect()}
    assert quarterly[1].retention_rate == pytest.approx(1 / 3)
    assert quarterly[2].active_customers == 0 and quarterly[2].retention_rate == 0


def test_mrr_bridge_example(spark):
    customers = [("C1", "2024-01-15", "Starter", "X", "Y", 3)]
    events = [("E1", "C1", "2024-03-05", "upgrade", "Starter", "Pro", None),
              ("E2", "C1", "2024-04-05", "cancellation", "Pro", None, "Budget cuts")]
    m = Model(spark, feeds(spark, customers, events))
    contrib = analyses.mrr_contributions(m.customer_dimension, m.subscription_event_fact)
    bridge = analyses.mrr_bridge(analyses.mrr_movements(contrib)).orderBy("month").collect()
    assert [(r.month, r.new, r.expansion, r.churn_loss, r.ending_mrr) for r in bridge] == [
        ("2024-01", 29, 0, 0, 29), ("2024-03", 0, 220, 0, 249), ("2024-04", 0, 0, -249, 0)]


def test_pre_churn_index_example(spark):
    # Two churned customers with bases 10 and 100 and churn-month logins 5 and 10.
    customers = [("A", "2023-01-10", "Starter", "X", "Y", 3),
                 ("B", "2023-01-10", "Starter", "X", "Y", 3)]
    events = [("E1", "A", "2024-07-10", "cancellation", "Starter", None, None),
              ("E2", "B", "2024-07-10", "cancellation", "Starter", None, None)]
    usage_rows = []
    for cid, base, last in (("A", 10, 5), ("B", 100, 10)):
        for month in range(1, 8):
            usage_rows.append((cid, f"2024-{month:02d}", base if month <= 3 else (
                last if month == 7 else base), 2, 0))
    m = Model(spark, feeds(spark, customers, events, usage_rows))
    got = {r.months_before_churn: r for r in analyses.pre_churn_login_index(
        m.customer_dimension, m.customer_month_fact).collect()}
    assert got[0].avg_indexed_logins == 30.0 and got[0].n_customers == 2
