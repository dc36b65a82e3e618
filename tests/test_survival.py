"""Hazard model, log-rank test, paths to cancellation and active customers of any period."""

import datetime as dt
import math
import os
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlens.operators import active_periods, plan_paths, survival
from churnlens.plans.model import Model
from churnlens.sources.feeds import read_feeds

ROWS = "age int, event boolean, a double, b double"


def peers(seed=1, n=120):
    rng = np.random.default_rng(seed)
    age, a, b = rng.integers(3, 7, n), rng.integers(0, 6, n) * 10.0 + 500, rng.normal(size=n)
    event = rng.random(n) < 1 / (1 + np.exp(1.5 + (a - 520) / 20 - b))
    return [(int(g), bool(e), float(x), float(y)) for g, e, x, y in zip(age, event, a, b)]


def plain_likelihood(rows, at):
    total = 0.0
    for age, event, a, b in rows:
        if event:
            total += at[0] * a + at[1] * b - math.log(sum(
                math.exp(at[0] * (x - 520) + at[1] * y) for g, _, x, y in rows if g == age)) - at[0] * 520
    return total


def test_hazard_coefficients_maximise_the_likelihood(spark):
    rows = peers()
    at, errors = survival.fit_hazard(spark.createDataFrame(rows, ROWS), ("a", "b"))
    best = plain_likelihood(rows, at)
    step = 1e-3 * errors
    for move in ((1, 0), (-1, 0), (0, 1), (0, -1), (1, 1), (1, -1)):
        assert plain_likelihood(rows, at + step * move) < best
    hessian = np.zeros((2, 2))
    h = 0.05 * errors
    for i, j in ((0, 0), (0, 1), (1, 0), (1, 1)):
        u, v = np.eye(2)[i] * h, np.eye(2)[j] * h
        hessian[i, j] = -sum(s * t * plain_likelihood(rows, at + s * u + t * v) for s in (1, -1) for t in (1, -1)) \
            / (4 * h[i] * h[j])
    assert errors == pytest.approx(np.sqrt(np.diag(np.linalg.inv(hessian))), rel=1e-2)


def test_one_event_by_hand(spark):
    # Two groups; an event with x = 1 against peers 0 and 1, one with x = 0 against 0 and 1: b = 0, variance 1/4 each.
    rows = [(3, True, 1.0), (3, False, 0.0), (4, True, 0.0), (4, False, 1.0)]
    at, errors = survival.fit_hazard(spark.createDataFrame(rows, "age int, event boolean, a double"), ("a",))
    assert at[0] == pytest.approx(0, abs=1e-9) and errors[0] == pytest.approx(math.sqrt(2))


@pytest.mark.parametrize("rows", [
    [],
    [(3, False, 1.0, 2.0), (3, False, 2.0, 1.0)],                                   # no events
    [(3, True, 1.0, 2.0), (3, False, 1.0, 3.0), (3, True, 1.0, 4.0)],               # a never differs
    [(3, True, 5.0, 1.0), (3, False, 4.0, 2.0), (3, False, 3.0, 0.0),
     (4, True, 3.0, 1.0), (4, False, 2.0, 3.0), (4, False, 1.0, 0.0)],              # events have the greatest a
])
def test_no_single_finite_maximum(spark, rows):
    assert survival.fit_hazard(spark.createDataFrame(rows, ROWS), ("a", "b")) is None


def test_concordance_equals_all_pairs(spark):
    rows = peers(2)
    pairs = [(a > c) + (a == c) / 2 for g, e, a, _ in rows for k, f, c, _ in rows if e and not f and g == k]
    found = survival.concordance(spark.createDataFrame(rows, ROWS), F.col("a"))
    assert found == pytest.approx(sum(pairs) / len(pairs))
    assert survival.concordance(spark.createDataFrame([], ROWS), F.col("a")) is None


def test_months_at_risk(spark):
    month, columns = dt.date(2024, 5, 1), (
        "customer string, usage_month date, months_since_signup long, churn_date date, health_score double, "
        "logins_slope_3m double, baseline_logins double, _is_last_of_month boolean")
    rows = [("next month", month, 3, dt.date(2024, 6, 30), 50.0, 2.0, 4.0, True),
            ("later", month, 3, dt.date(2024, 7, 1), 51.0, 2.0, 4.0, True),
            ("never", month, 9, None, 52.0, 2.0, 4.0, True),
            ("this month", month, 3, dt.date(2024, 5, 31), 53.0, 2.0, 4.0, True),
            ("too young", month, 2, None, 54.0, 2.0, 4.0, True),
            ("repeated", month, 3, None, 55.0, 2.0, 4.0, False),
            ("no slope", month, 3, None, 56.0, None, 4.0, True),
            ("too late", dt.date(2025, 6, 1), 3, None, 57.0, 2.0, 4.0, True)]
    found = survival.months_at_risk(spark.createDataFrame(rows, columns)).collect()
    assert {(r.health_score, r.event, r.relative_slope) for r in found} == {
        (50.0, True, 0.5), (51.0, False, 0.5), (52.0, False, 0.5)}


def test_chi_squared_tail():
    for x, degrees in ((3.841459, 1), (5.991465, 2), (7.814728, 3), (11.070498, 5), (18.307038, 10)):
        assert survival.chi_squared_tail(x, degrees) == pytest.approx(0.05, rel=1e-5)
    assert survival.chi_squared_tail(0.0, 3) == 1.0


def test_log_rank_by_hand(spark):
    # Web: cancelled at 1 and 2, subscribed at 2. Fair: cancelled at 2 (a tie), subscribed at 3.
    day = dt.date(2024, 1, 1)
    rows = [("Web", 1, True, day), ("web", 2, True, day), ("WEB", 2, False, day), ("Fair", 2, True, day),
            ("fair", 3, False, day), (None, 2, True, day), ("", 2, True, day), ("web", -1, True, day), ("web", 1, True, None)]
    found = survival.channel_survival_test(spark.createDataFrame(
        rows, "acquisition_channel string, lifetime_months long, is_churned boolean, signup_date date")).collect()
    assert [(r.acquisition_channel, r.n_customers, r.n_churned) for r in found] == [("fair", 2, 1), ("web", 3, 2)]
    expected = 2 / 5 + 2 * 2 / 4
    variance = 2 / 5 * 3 / 5 + 2 * 2 / 3 * 1 / 4
    chi_square = (1 - expected) ** 2 / variance
    for r in found:
        assert r.chi_square == pytest.approx(chi_square) and r.degrees_of_freedom == 1
        assert r.p_value == pytest.approx(math.erfc(math.sqrt(chi_square / 2)))
    assert [r.expected_churned for r in found] == pytest.approx([expected, 3 - expected])


def test_log_rank_without_a_comparison(spark):
    schema = "acquisition_channel string, lifetime_months long, is_churned boolean, signup_date date"
    assert survival.channel_survival_test(spark.createDataFrame([], schema)).isEmpty()
    alone, = survival.channel_survival_test(spark.createDataFrame(
        [("web", 1, True, dt.date(2024, 1, 1))], schema)).collect()
    assert (alone.chi_square, alone.degrees_of_freedom, alone.p_value) == (None, 0, None)


def brute_force_paths(lifecycle, staged):
    names = {1: "Starter", 2: "Growth", 3: "Pro", 4: "Enterprise"}
    customers = {r.customer_id: r for r in lifecycle.collect()}
    moves = {}
    for e in staged.collect():
        c = customers.get(e.customer_id)
        if c and e.event_date and e.derived_direction in ("upgrade", "downgrade") \
                and (c.churn_date is None or e.event_date <= c.churn_date):
            moves.setdefault(e.customer_id, set()).add(
                (e.event_date, e.event_id, f"{names[e.plan_from_rank]}>{names[e.plan_to_rank]}"))
    having = {}
    for customer, made in moves.items():
        order = [m for *_, m in sorted(made)]
        for path in {p for n in range(1, len(order) + 1) for p in combinations(order, n)}:
            having.setdefault(path, [0, 0])[not customers[customer].is_churned] += 1
    churned = sum(c.is_churned for c in customers.values())
    return {(", ".join(p), len(p), k, k / churned, s / (len(customers) - churned))
            for p, (k, s) in having.items() if k and k * 1000 >= churned}


def test_paths_equal_all_subsequences(spark, odd_folder):
    m = Model(spark, read_feeds(spark, odd_folder)).store("staged_events", "lifecycle")
    found = plan_paths.paths_to_cancellation(m.lifecycle, m.staged_events).collect()
    assert {tuple(r) for r in found} == brute_force_paths(m.lifecycle, m.staged_events)
    assert len(found) == len({r.path for r in found}) > 12


def test_paths_without_cancellations(spark, odd_folder):
    m = Model(spark, read_feeds(spark, odd_folder))
    stayed = m.lifecycle.where("not is_churned")
    assert plan_paths.paths_to_cancellation(stayed, m.staged_events).isEmpty()


def test_any_period_from_summaries(spark, tmp_path):
    path = os.path.join(tmp_path, "summaries")
    months = [dt.date(2024, m, 1) for m in range(1, 5)]
    channel = {f"c{i}": ("Web", "web", None)[i % 3] for i in range(60)} | {"idle": "Fair"}
    active = {(c, m) for i, c in enumerate(channel) for j, m in enumerate(months) if c != "idle" and (i + j) % 4 < 2 and j != 2}
    customers = spark.createDataFrame(list(channel.items()), "customer_id string, acquisition_channel string")
    fact = spark.createDataFrame([(c, m, (c, m) in active) for c in channel for m in months],
                                 "customer_id string, calendar_month date, is_active boolean")
    active_periods.add_months(customers, fact.where(F.col("calendar_month") < F.lit(months[3])), path)
    before = {f for _, _, files in os.walk(os.path.join(path, "calendar_month=2024-01-01")) for f in files}
    summaries = active_periods.add_months(customers, fact, path)
    assert before == {f for _, _, files in os.walk(os.path.join(path, "calendar_month=2024-01-01")) for f in files}
    found = active_periods.active_customers_any_period(summaries).collect()
    assert len(found) == 4 * 903
    for r in found:
        exact = len({c for c, m in active if r.first_month <= m <= r.last_month
                     and r.acquisition_channel in (None, channel[c])})
        assert abs(r.est_active_customers - exact) <= (3 if exact else 0), r


def test_any_period_of_many_customers(spark, tmp_path):
    ids = spark.range(200_000).select(F.concat(F.lit("c"), "id").alias("customer_id"), "id")
    fact = ids.select("customer_id", F.explode(F.array(
        F.lit(dt.date(2024, 1, 1)), F.when(F.col("id") % 2 == 0, F.lit(dt.date(2024, 2, 1))),
        F.when(F.col("id") % 3 == 0, F.lit(dt.date(2024, 3, 1))))).alias("calendar_month"), F.lit(True).alias("is_active"))
    summaries = active_periods.add_months(
        ids.select("customer_id", F.lit("Web").alias("acquisition_channel")), fact.where("calendar_month is not null"),
        os.path.join(tmp_path, "many"))
    found = {(r.first_month.month, r.last_month.month): r.est_active_customers
             for r in active_periods.active_customers_any_period(summaries)
             .where("acquisition_channel = 'Web' and year(first_month) = 2024 and year(last_month) = 2024").collect()}
    for period, exact in {(1, 1): 200_000, (1, 3): 200_000, (2, 2): 100_000, (2, 3): 133_333, (3, 12): 66_667}.items():
        assert found[period] == pytest.approx(exact, rel=0.03)
