"""Login levels are cut as by trying every split, and usage gets the plan held in its month."""

import datetime as dt
import itertools
import math

import numpy as np

from churnlens.operators import change_points, history

SCORED = ("customer_id string, usage_month date, monthly_logins long, active_users long, support_tickets long, "
          "health_score double, is_post_churn boolean")


def month(n: int) -> dt.date:
    return dt.date(2023 + n // 12, n % 12 + 1, 1)


def best_starts(logins: list[int]) -> list[int]:
    """Every way to cut the series, by total, then number of runs, then starts from the last one back."""
    levels = [math.log1p(v) for v in logins]
    ways = []
    for cuts in itertools.product([False, True], repeat=len(levels) - 1):
        starts = [0, *[n + 1 for n, cut in enumerate(cuts) if cut]]
        runs = [levels[a:b] for a, b in zip(starts, [*starts[1:], len(levels)])]
        ways.append((sum(len(r) * float(np.var(r)) + 1 for r in runs), starts))
    least = min(total for total, _ in ways)
    return min((s for total, s in ways if total <= least + 1e-9), key=lambda s: (len(s), s[::-1]))


def test_change_points_equal_trying_every_split(spark):
    rng = np.random.default_rng(3)
    series = {f"C{n}": rng.choice([0, 1, 9, 60], rng.integers(1, 10)).tolist() for n in range(150)}
    series |= {"example": [9, 9, 9, 0, 0], "single": [5], "level": [7] * 8, "ties": [0, 9, 0, 9, 0, 9]}
    rows = [(name, month(2 * n), v, 1, 0, None, False) for name, values in series.items() for n, v in enumerate(values)]
    rows += [("example", month(0), 3, 1, 0, None, False), ("example", month(1), None, 1, 0, None, False),
             ("example", month(20), 500, 1, 0, None, True), ("gone", month(0), -1, 1, 0, None, False)]
    found: dict[str, dict] = {}
    for r in change_points.login_change_points(spark.createDataFrame(rows, SCORED).repartition(3)).collect():
        found.setdefault(r.customer_id, {})[r.change_month] = (r.logins_before, r.logins_after)
    assert found["example"] == {month(6): (9.0, 0.0)}
    for name, values in series.items():
        starts = best_starts(values)
        means = [float(np.mean(values[a:b])) for a, b in zip(starts, [*starts[1:], len(values)])]
        assert found.get(name, {}) == {month(2 * s): pair for s, pair in zip(starts[1:], zip(means, means[1:]))}, name
    assert "gone" not in found
    assert change_points.login_change_points(spark.createDataFrame([], SCORED)).count() == 0


def test_usage_gets_the_plan_held_in_its_month(spark):
    stays = [("A", "Starter", dt.date(2023, 1, 10), dt.date(2023, 3, 5)), ("A", "Pro", dt.date(2023, 3, 5), dt.date(2023, 4, 1)),
             ("B", None, None, None), ("D", "Growth", None, dt.date(2023, 2, 2)), ("D", "Pro", dt.date(2023, 5, 31), None)]
    ids = ["A", "B", "C", "D"]
    rows = [(c, dt.date(2022 + n // 12, n % 12 + 1, 1), n, 1, 0, 50.0, False) for c in ids for n in range(10, 18)] * 2
    found = history.usage_by_plan_held(
        spark.createDataFrame(rows, SCORED),
        spark.createDataFrame(stays, "customer_id string, plan string, valid_from date, valid_to date")).collect()
    assert len(found) == len(rows)
    for r in found:
        after = (r.usage_month + dt.timedelta(31)).replace(day=1)
        held = [plan for c, plan, start, end in stays if c == r.customer_id
                and (start or dt.date.min) < after and (end or dt.date.max) > r.usage_month]
        assert (r.plan, r.is_subscribed) == (held[-1] if held else None, bool(held))


def test_plan_lookup_keeps_the_dealing_by_customer(spark):
    scored = spark.createDataFrame([], SCORED).repartition("customer_id")
    held = spark.createDataFrame([], "customer_id string, plan string, valid_from date, valid_to date")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = history.usage_by_plan_held(scored, held)._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("Exchange hashpartitioning") == 2         # the usage once and the stays once


def test_repeated_events_are_what_links_connect(spark):
    rng = np.random.default_rng(4)
    plans = [None, "Pro", "PRO", "Growth"]
    rows = [(f"C{rng.integers(6)}", str(rng.choice(["upgrade", "cancellation"])), plans[rng.integers(4)],
             plans[rng.integers(2)], dt.date(2024, 1, 1) + dt.timedelta(int(rng.integers(200))), f"E{rng.integers(60)}")
            for _ in range(500)]
    rows += [("C1", "upgrade", "x", "y", dt.date(2024, 3, d), "E") for d in (1, 7, 13, 13)] + [("C1", "upgrade", "x", "y", None, "E")]
    staged = spark.createDataFrame(rows, "customer_id string, derived_direction string, plan_from string, "
                                         "plan_to string, event_date date, event_id string")
    kinds: dict = {}
    for c, d, a, b, day, event in rows:
        if day:
            kinds.setdefault((c, d, a and a.lower(), b and b.lower()), []).append((day, event))
    wanted = set()
    for key, events in kinds.items():
        group = list(range(len(events)))
        for i, j in itertools.combinations(range(len(events)), 2):
            if abs((events[i][0] - events[j][0]).days) <= 7:
                group = [group[i] if g == group[j] else g for g in group]
        for g in set(group):
            own = [e for e, x in zip(events, group) if x == g]
            if len(own) > 1:
                wanted.add((*key, min(own)[0], max(own)[0], len(own), len({e for _, e in own})))
    found = history.repeated_event_groups(staged).collect()
    assert len(found) == len(wanted) and set(map(tuple, found)) == wanted
    assert ("C1", "upgrade", "x", "y", dt.date(2024, 3, 1), dt.date(2024, 3, 13), 4, 1) in wanted
