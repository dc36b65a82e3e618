"""Quality bars of the learned views and laws of the analyses."""

import os

import pytest
from pyspark.sql import functions as F

from churnlens.operators import analyses, cleaning
from churnlens.plans import jobs


@pytest.fixture(scope="module")
def medium_folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_weight_calibration_returns_normalised_weights(spark, small_folder):
    rows = {r.component: r for r in jobs.health_weight_calibration(spark, small_folder).collect()}
    fitted = [rows[c].fitted for c in ("login_term", "seat_term", "support_term")]
    assert all(w >= 0 for w in fitted) and sum(fitted) == pytest.approx(1.0)


def test_bridge_and_risk_laws(spark, odd_folder):
    bridge = jobs.mrr_bridge(spark, odd_folder).orderBy("month").collect()
    moves = jobs.mrr_movements(spark, odd_folder).where("month IS NOT NULL") \
        .agg(F.sum("mrr_change")).collect()[0][0]
    assert bridge[-1].ending_mrr == moves
    counts = jobs.risk_segment_counts(spark, odd_folder).collect()
    assert sum(r.n_customers for r in counts) == jobs.churn_risk_list(spark, odd_folder).count()
    assert len(counts) == 3


def test_survival_never_increases(spark, odd_folder):
    s = [r.survival for r in jobs.churn_survival_curve(spark, odd_folder)
         .orderBy("months_since_signup").collect()]
    assert all(0.0 <= x <= 1.0 for x in s)
    assert all(a >= b for a, b in zip(s, s[1:]))


def test_dedupe_and_case_repair_are_idempotent(spark, odd_folder):
    raw = spark.read.parquet(os.path.join(odd_folder, "subscription_events.parquet"))
    once = cleaning.dedupe_events(raw)
    assert cleaning.dedupe_events(once).count() == once.count() <= raw.count()
    staged = cleaning.stage_subscription_events(raw)
    fixed = cleaning.normalize_plan_case(staged)
    again = cleaning.normalize_plan_case(fixed)
    assert fixed.exceptAll(again).count() == 0


def test_approximate_counts_within_bounds(spark, small_folder):
    exact = {r.calendar_month: r.active_customers
             for r in jobs.monthly_active_customers(spark, small_folder).collect()}
    for r in jobs.approx_active_customers_by_month(spark, small_folder).collect():
        e = exact[r.calendar_month]
        assert abs(r.est_active_customers - e) <= max(2, 0.02 * e)
    quant = jobs.approx_login_quantiles(spark, small_folder).collect()
    assert all(r.p50 <= r.p90 <= r.p99 for r in quant)
