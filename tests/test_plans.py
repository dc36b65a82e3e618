"""Physical plans stay inside the JVM, never form Cartesian products and read the usage feed once."""

import re

import pytest

from churnlens.operators import skew
from churnlens.plans import incremental, jobs
from churnlens.session import RECOMMENDED_CONF, stored
from churnlens.testing import compare_frames

CORE = ["customer_lifecycle", "customer_month_usage", "customer_dimension",
        "customer_month_fact", "subscription_event_fact", "monthly_cohort_retention",
        "mrr_bridge", "pre_churn_login_index", "monthly_logo_churn_rate", "run_data_tests"]


@pytest.mark.parametrize("name", CORE)
def test_plan_has_no_python_or_cartesian(spark, small_folder, name):
    df = getattr(jobs, name)(spark, small_folder)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plan contains {bad}"


@pytest.mark.parametrize("name", ["usage_recency", "customer_dimension", "customer_month_fact", "run_data_tests"])
def test_marts_scan_the_usage_feed_once_beside_its_summary(spark, small_folder, name):
    df = getattr(jobs, name)(spark, small_folder)
    assert df._jdf.queryExecution().executedPlan().toString().count("usage_events.parquet") == 1


def test_month_fact_keeps_the_usage_dealt_by_customer(spark, small_folder):
    """With or without the recommended setting, neither usage nor month spine is shuffled by customer and month."""
    setting = "spark.sql.requireAllClusterKeysForCoPartition"
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    shuffles = []
    for value in ("true", RECOMMENDED_CONF[setting]):
        spark.conf.set(setting, value)
        plan = jobs.customer_month_fact(spark, small_folder)._jdf.queryExecution().executedPlan().toString()
        assert not re.search(r"Exchange hashpartitioning\([^)]*month", plan)
        shuffles.append(plan.count("Exchange hashpartitioning"))
    spark.conf.unset(setting)
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert shuffles[1] == shuffles[0]


def broadcast_customer_joins(df) -> list[str]:
    """Joins on the customer alone that send one side to every machine because its files are small."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"BroadcastHashJoin \[customer_id#\d+\], \[customer_id#\d+\], (?:Inner|LeftOuter|LeftSemi).*", plan)


@pytest.mark.parametrize("name", ["churn_signal_by_channel", "monthly_cohort_retention", "quarterly_cohort_retention",
                                  "customer_dimension", "customer_month_fact"])
def test_customers_are_never_broadcast(spark, small_folder, name):
    """Small files can hold millions of customers."""
    found = broadcast_customer_joins(getattr(jobs, name)(spark, small_folder))
    # Only customers among the hundred heaviest ids are.
    assert [x for x in found if "LeftSemi" not in x] == [] and len(found) <= 1


def test_each_window_function_of_the_score_is_computed_once(spark, small_folder):
    plan = jobs.customer_month_usage(spark, small_folder)._jdf.queryExecution().executedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert len(windows) == 1 and windows[0].count("lag(") == 4 and windows[0].count("avg(") == 2


@pytest.mark.parametrize("name", ["customer_month_usage", "quarterly_cohort_retention", "retention_by_channel",
                                  "check_fact_customer_exists", "quarantine_usage_rows"])
def test_usage_is_not_sorted_to_find_its_customers(spark, small_folder, name, monkeypatch):
    """Customers are looked up in a hash table, so usage rows are sorted for windows only."""
    plans = []
    monkeypatch.setattr(incremental, "stored", lambda df, name: plans.append(df) or stored(df, name))
    plans.append(getattr(jobs, name)(spark, small_folder))
    plan = plans[0]._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan


def test_fact_check_computes_the_month_fact_once(spark, small_folder):
    plan = jobs.check_fact_customer_exists(spark, small_folder)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Window \[[^\n]*lag\(", plan)) <= 2      # the fact itself and the dimension's recency


def test_unknown_usage_is_found_without_broadcasting_customers(spark, small_folder):
    plan = jobs.check_usage_customer_exists(spark, small_folder)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" not in plan


def test_segments_compute_the_usage_once(spark, small_folder):
    """Scaling, clustering and the result read stored trajectories."""
    plan = jobs.usage_segment_clusters(spark, small_folder)._jdf.queryExecution().executedPlan().toString()
    assert "Scan parquet" in plan and "Join" not in plan and "Aggregate" not in plan


@pytest.mark.parametrize("name", ["customer_month_fact", "quarterly_cohort_retention",
                                  "check_usage_month_unique", "check_unique_keys", "retention_by_channel",
                                  "retention_matrix"])
def test_large_usage_is_dealt_to_more_tasks(spark, small_folder, name, monkeypatch):
    """What a task holds then doesn't grow with the feed; the rows are the same."""
    want = getattr(jobs, name)(spark, small_folder).toPandas()
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 100)
    got = getattr(jobs, name)(spark, small_folder)
    assert "REPARTITION_BY_NUM" in got._jdf.queryExecution().executedPlan().toString()
    assert compare_frames(got.toPandas(), want) is None
