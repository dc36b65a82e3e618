"""Plan history, cohort revenue, restated months, the risk backtest and the CSV import."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from churnlens.operators import analyses, history
from churnlens.plans import jobs
from churnlens.plans.model import Model
from churnlens.sources.exports import import_exports, profile
from churnlens.sources.feeds import CUSTOMERS_SCHEMA, EVENTS_SCHEMA, REQUIRED, USAGE_SCHEMA, Feeds, read_feeds

SOON = dt.datetime(2022, 1, 1)


def model(spark, customers, events=(), usage=()):
    return Model(spark, Feeds(
        spark.createDataFrame([(*c, "Outbound", "Media", 3) for c in customers], CUSTOMERS_SCHEMA),
        spark.createDataFrame([e if len(e) == 8 else (*e, None, SOON) for e in events], EVENTS_SCHEMA),
        spark.createDataFrame([(*u, SOON) for u in usage], USAGE_SCHEMA)))


def test_plan_history(spark):
    m = model(spark, [("A", "2023-01-10", "Starter"), ("B", "N/A", " Legacy Basic"), ("C", "2023-01-10", "pro"),
                      ("D", "2023-01-10", None), ("E", "2023-05-01", "Starter")],
              [("1", "A", "2023-03-05", "upgrade", "Starter", "PRO"),
               ("2", "A", "2023-04-01", "cancellation", "Pro", None),
               ("3", "A", "2023-04-01", "upgrade", "Pro", "Enterprise"),        # not before the churn date
               ("4", "B", "2023-02-01", "upgrade", "Starter", "Growth"),
               ("5", "C", "2022-12-01", "upgrade", "Starter", "Growth"),        # before signup
               ("6", "C", "2023-02-01", "upgrade", "Growth", "Enterprise"),
               ("7", "C", "2023-02-01", "downgrade", "Enterprise", "Growth"),   # undone the same day
               ("8", "E", "2023-04-01", "cancellation", "Starter", None)])      # left before signup
    found = history.customer_plan_history(m.lifecycle, m.staged_events).collect()
    assert {tuple(None if v is None else str(v) for v in r) for r in found} == {
        ("A", "Starter", "2023-01-10", "2023-03-05"), ("A", "Pro", "2023-03-05", "2023-04-01"),
        ("B", "Legacy Basic", None, "2023-02-01"), ("B", "Growth", "2023-02-01", None),
        ("C", "Growth", "2023-01-10", None), ("D", None, "2023-01-10", None)}
    assert len(found) == 6


def test_plan_history_ends_with_the_subscription(spark, small_folder):
    open_ended = jobs.customer_plan_history(spark, small_folder).where("valid_to is null").groupBy(
        "customer_id").count()
    subscribed = jobs.customer_lifecycle(spark, small_folder).where("not is_churned")
    assert open_ended.where("count > 1").isEmpty()
    assert open_ended.join(subscribed, "customer_id", "full").where("count is null or is_churned is null").isEmpty()


def test_cohort_revenue(spark):
    m = model(spark, [("A", "2024-01-10", "Starter"), ("B", "2024-02-10", "Legacy Basic")],
              [("1", "A", "2024-03-05", "upgrade", "Starter", "Pro"),
               ("2", "A", "2024-04-01", "cancellation", "Pro", None),
               ("3", "B", "2024-01-01", "upgrade", "Starter", "Growth")])       # before signup
    rows = history.cohort_mrr_retention(m.lifecycle, analyses.event_contributions(m.subscription_event_fact)) \
        .orderBy("cohort_month", "months_since_signup").collect()
    first, second = rows[:18], rows[18:]
    assert [r.months_since_signup for r in first] == list(range(18)) and len(second) == 17
    assert [r.mrr for r in first] == [29, 29, 249] + [0] * 15
    assert first[2].net_revenue_retention == pytest.approx(249 / 29)
    assert {(r.starting_mrr, r.mrr, r.net_revenue_retention) for r in second} == {(0, 70, None)}


def test_restatement_example(spark):
    late, early = dt.datetime(2024, 5, 2), dt.datetime(2024, 3, 7)
    m = model(spark, [("A", "2024-01-10", "Starter"), ("B", "2024-01-10", "Starter")],
              [("1", "A", "2024-03-05", "upgrade", "Starter", "Pro", None, late),
               ("2", "B", "2024-03-05", "upgrade", "Starter", "Growth", None, early),
               ("2", "B", "2024-03-05", "upgrade", "Starter", "Growth", None, late),    # delivered again
               ("3", "B", "2024-03-01", "cancellation", "Starter", None, None, late)])  # removes the upgrade
    rows = history.mrr_restatement(m.feeds.subscription_events, m.customers_clean).collect()
    assert {tuple(r) for r in rows} == {("2024-03", "expansion", 70, 220, 150), ("2024-03", "churn_loss", 0, -29, -29)}


@pytest.mark.parametrize("month", ["2023-03", "2024-01", "2024-11"])
def test_restated_months_equal_movements_of_what_had_landed(spark, small_folder, month):
    feeds = read_feeds(spark, small_folder)
    close = (dt.date.fromisoformat(f"{month}-01") + dt.timedelta(days=31)).replace(day=11)
    landed = feeds.subscription_events.where(F.col("loaded_at") < F.lit(f"{close} 00:00:00").cast("timestamp"))

    def moves(events):
        m = Model(spark, Feeds(feeds.customers, events, feeds.usage_events))
        found = analyses.mrr_movements(analyses.event_contributions(m.subscription_event_fact))
        return {r.movement: r.mrr_change or 0 for r in found.where(F.col("month") == month).collect()}

    then, now = moves(landed), moves(feeds.subscription_events)
    report = jobs.mrr_restatement_report(spark, small_folder).where(F.col("month") == month).collect()
    assert {(r.movement, r.at_close, r.current, r.restated_by) for r in report} == {
        (k, then.get(k, 0), now.get(k, 0), now.get(k, 0) - then.get(k, 0)) for k in then.keys() | now.keys()}


def test_risk_backtest(spark):
    usage = [(c, f"2024-{month:02d}", 10, 2, 0) for c in "AB" for month in range(1, 7)]
    usage += [("A", "2024-06", 0, 1, 0)]       # sorts first in its month: only bends the trend
    m = model(spark, [("A", "2024-01-10", "Starter"), ("B", "2024-01-10", "Starter")],
              [("1", "B", "2024-06-20", "cancellation", "Starter", None)], usage)
    rows = history.risk_segment_backtest(m.scored_with_flag).collect()
    assert {(str(r.usage_month), *r[1:]) for r in rows} == {
        ("2024-04-01", "healthy", 2, 1, 0.5), ("2024-05-01", "healthy", 2, 1, 0.5), ("2024-06-01", "watch", 1, 0, 0.0)}


def test_exports_keep_every_value(spark, tmp_path):
    (tmp_path / "csv" / "customers.csv").mkdir(parents=True)
    header = "industry,customer_id,signup_date,company_size_employees,acquisition_channel,initial_plan\n"
    (tmp_path / "csv" / "customers.csv" / "1.csv").write_text(
        header + '" Media, ""Print""\nand Web ",C1,7/4/2023,3,Outbound, \n', "utf-8")
    (tmp_path / "csv" / "customers.csv" / "2.csv").write_text(header + "media,C2,,,Outbound,Pro\n" * 2, "utf-8")
    (tmp_path / "csv" / "subscription_events.csv").write_text(",".join(REQUIRED["subscription_events"]) + "\n")
    usage = tmp_path / "csv" / "usage_events.csv"
    usage.write_text("customer_id,usage_month,monthly_logins,active_users,support_tickets\nC1,2024-01,,2,0\n")
    tables = import_exports(spark, str(tmp_path / "csv"), str(tmp_path / "feeds"))
    first = tables["customers"].where("customer_id = 'C1'").first()
    assert (first.industry, first.initial_plan, first.company_size_employees) == (
        ' Media, "Print"\nand Web ', " ", 3)
    found = {(r.table_name, r.column_name): tuple(r[2:]) for r in profile(tables).collect()}
    assert len(found) == 18 and found["subscription_events", "event_id"] == (0, 0, 0)
    assert found["customers", "customer_id"] == (3, 3, 2) and found["customers", "signup_date"] == (3, 1, 1)
    assert found["customers", "initial_plan"] == (3, 3, 2) and found["usage_events", "monthly_logins"] == (1, 0, 0)
    assert os.path.isdir(tmp_path / "feeds" / "usage_events.parquet")
    usage.write_text("customer_id,usage_month,monthly_logins,active_users,support_tickets\nC1,2024-01,2.5,2,0\n")
    with pytest.raises(Exception, match="monthly_logins does not hold 2.5"):
        import_exports(spark, str(tmp_path / "csv"), str(tmp_path / "again"))
