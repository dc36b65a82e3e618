"""Streams end equal to the batch jobs whatever the batch split, arrival order or restarts."""

import datetime as dt
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from churnlens.plans import jobs
from churnlens.session import stored
from churnlens.sources.feeds import SCHEMAS
from churnlens.streaming import silence
from churnlens.streaming import jobs as streams
from churnlens.testing import compare_frames


def landing_folder(spark, source, feed, parts, order):
    """A feed folder whose ``feed`` is a landing directory with ``parts`` files written in
    ``order`` (late files first when reversed); the other feeds are copied as they are."""
    folder = tempfile.mkdtemp(prefix="landing-")
    for other in ("customers", "subscription_events", "usage_events"):
        if other != feed:
            shutil.copy(os.path.join(source, f"{other}.parquet"),
                        os.path.join(folder, f"{other}.parquet"))
    df = spark.read.parquet(os.path.join(source, f"{feed}.parquet"))
    part = F.pmod(F.xxhash64(*df.columns), F.lit(parts))
    staging = tempfile.mkdtemp(prefix="parts-")
    for i in range(parts):
        df.where(part == i).coalesce(1).write.parquet(os.path.join(staging, f"p{i}"))
    os.makedirs(os.path.join(folder, feed))
    import time
    for n, i in enumerate(order):
        src = [f for f in os.listdir(os.path.join(staging, f"p{i}")) if f.endswith(".parquet")]
        dst = os.path.join(folder, feed, f"part-{n:03d}.parquet")
        shutil.copy(os.path.join(staging, f"p{i}", src[0]), dst)
        os.utime(dst, (time.time() + n, time.time() + n))
    return folder


def test_event_dedupe_stream_with_restart(spark, small_folder):
    folder = landing_folder(spark, small_folder, "subscription_events", 3, [2, 0, 1])
    root = tempfile.mkdtemp(prefix="dedupe-")
    moved = os.path.join(folder, "held-back.parquet")
    last = sorted(os.listdir(os.path.join(folder, "subscription_events")))[-1]
    shutil.move(os.path.join(folder, "subscription_events", last), moved)
    streams.dedupe_event_stream(spark, folder, root, max_files_per_trigger=1)
    shutil.move(moved, os.path.join(folder, "subscription_events", last))
    got = streams.dedupe_event_stream(spark, folder, root, max_files_per_trigger=1)
    want = jobs.dedupe_events(spark, small_folder)
    assert compare_frames(got.toPandas(), want.toPandas()) is None


def test_usage_scoring_stream_revises_history(spark, small_folder):
    folder = landing_folder(spark, small_folder, "usage_events", 3, [2, 1, 0])
    root = tempfile.mkdtemp(prefix="scoring-")
    out = streams.score_usage_stream(spark, folder, root, with_alerts=True,
                                     max_files_per_trigger=1)
    want = jobs.customer_month_usage(spark, small_folder)
    assert compare_frames(out["customer_month_usage"].toPandas(), want.toPandas()) is None
    # Running again after everything is processed changes nothing.
    again = streams.score_usage_stream(spark, folder, root, with_alerts=True,
                                       max_files_per_trigger=1)
    assert again["customer_month_usage"].count() == want.count()


def test_streamed_scores_are_written_once_by_bucket(spark, monkeypatch):
    """Tasks that hold few rows of one bucket write them; nothing is stored first and sorted again."""
    months = [usage_row(c, f"2024-0{m}", 9 - m) for c in "ABC" for m in range(1, 9)]
    folder, root = feeds_folder(spark, [customer(c) for c in "ABC"], usage=months), tempfile.mkdtemp(prefix="scoring-")
    kept = []
    monkeypatch.setattr(streams, "stored", lambda df, name: kept.append(df.columns) or stored(df, name))
    monkeypatch.setattr(streams, "ROWS_PER_TASK", 0.1)
    out = streams.score_usage_stream(spark, folder, root, with_alerts=True)
    assert out["customer_month_usage"].count() == 24 and out["risk_alerts"].count() == 3
    assert kept and not any("health_score" in columns for columns in kept)
    low = out["customer_month_usage"].where("health_score < 60").select("customer_id", "usage_month", "health_score").collect()
    want = {c: min((r.usage_month, r.health_score) for r in low if r.customer_id == c) for c in "ABC"}
    assert {r.customer_id: (r.first_alert_month, r.alert_score) for r in out["risk_alerts"].collect()} == want


def test_mrr_stream_matches_batch(spark, small_folder):
    folder = landing_folder(spark, small_folder, "subscription_events", 4, [3, 1, 0, 2])
    root = tempfile.mkdtemp(prefix="mrr-")
    got = streams.mrr_stream(spark, folder, root, max_files_per_trigger=1)
    want = jobs.mrr_movements(spark, small_folder)
    assert compare_frames(got.toPandas(), want.toPandas()) is None


def feeds_folder(spark, customers=(), events=(), usage=()):
    folder = tempfile.mkdtemp(prefix="feeds-")
    for feed, rows in (("customers", customers), ("subscription_events", events), ("usage_events", usage)):
        add_rows(spark, folder, feed, rows)
    return folder


def add_rows(spark, folder, feed, rows):
    (spark.createDataFrame(list(rows), SCHEMAS[feed]).coalesce(1).write.mode("append")
     .parquet(os.path.join(folder, f"{feed}.parquet")))


SOON = dt.datetime(2025, 1, 1)


def customer(name, plan="Pro"):
    return name, "2024-01-10", plan, "Outbound", "Media", 3


def usage_row(name, month, logins):
    return name, month, logins, 1, 0, SOON


def cancelled(name, day="2024-05-02"):
    return f"E{name}", name, day, "cancellation", "Pro", None, "Price", SOON


def test_silent_accounts_equal_the_batch(spark, small_folder):
    folder = landing_folder(spark, small_folder, "usage_events", 3, [2, 0, 1])
    root = tempfile.mkdtemp(prefix="silence-")
    last = os.path.join(folder, "usage_events", sorted(os.listdir(os.path.join(folder, "usage_events")))[-1])
    shutil.move(last, os.path.join(folder, "held-back.parquet"))
    silence.silent_account_stream(spark, folder, root, max_files_per_trigger=1)
    shutil.move(os.path.join(folder, "held-back.parquet"), last)
    got = silence.silent_account_stream(spark, folder, root, max_files_per_trigger=1)
    want = jobs.silent_churn_customers(spark, small_folder).select(
        "customer_id", "last_active_month", F.add_months("last_active_month", 3).alias("alert_month"))
    assert want.count() > 0
    assert compare_frames(got.toPandas(), want.toPandas()) is None


def test_silence_alerts_are_raised_by_others_and_withdrawn(spark):
    folder = feeds_folder(spark, [customer(c) for c in "ABCD"], [cancelled("C")],
                          [usage_row(c, "2024-02", 5) for c in "ABC"] + [usage_row("D", "2024-02", 0), usage_row("X", "2025-05", 5)])
    root = tempfile.mkdtemp(prefix="silence-")

    def alerts():
        return {(r[0], str(r[1]), str(r[2])) for r in silence.silent_account_stream(spark, folder, root).collect()}

    assert alerts() == set()
    add_rows(spark, folder, "usage_events", [usage_row("B", "2024-05", 1)])     # A sends nothing
    assert alerts() == {("A", "2024-02-01", "2024-05-01")}
    assert alerts() == {("A", "2024-02-01", "2024-05-01")}
    add_rows(spark, folder, "usage_events", [usage_row("A", "2024-04", 2)])     # late logins
    assert alerts() == set()
    add_rows(spark, folder, "usage_events", [usage_row("B", "2024-07", 0), usage_row("A", "2024-01", 9)])
    assert alerts() == {("A", "2024-04-01", "2024-07-01")}
    changes = spark.read.parquet(os.path.join(root, "alert_changes")).where("customer_id = 'A'")
    assert [r.is_silent for r in changes.orderBy("change").collect()] == [True, False, True]


def test_silence_is_found_without_python_for_each_customer(spark, monkeypatch):
    """All that runs per customer stays inside Spark, and a customer record that comes later counts too."""
    folder = feeds_folder(spark, [customer("A")], usage=[usage_row("A", "2024-02", 5), usage_row("B", "2024-06", 5)])
    root, plans = tempfile.mkdtemp(prefix="silence-"), []
    monkeypatch.setattr(silence, "stored", lambda df, name: plans.append(df) or stored(df, name))
    assert silence.silent_account_stream(spark, folder, root).count() == 0
    add_rows(spark, folder, "customers", [customer("B")])
    assert [r.customer_id for r in silence.silent_account_stream(spark, folder, root).collect()] == ["A"]
    assert plans and "Pandas" not in plans[0]._jdf.queryExecution().executedPlan().toString()


def test_empty_usage_gives_empty_tables(spark):
    folder = feeds_folder(spark, [customer("A")], [cancelled("A")])
    out = streams.score_usage_stream(spark, folder, tempfile.mkdtemp(prefix="empty-"), with_alerts=True)
    assert out["customer_month_usage"].columns == jobs.customer_month_usage(spark, folder).columns
    assert [df.count() for df in out.values()] == [0, 0]
    assert silence.silent_account_stream(spark, folder, tempfile.mkdtemp(prefix="empty-")).count() == 0


def test_mrr_stream_follows_changed_customers(spark):
    folder = feeds_folder(spark, [customer("A")], [cancelled("A"), cancelled("B", "2024-06-01")])
    root = tempfile.mkdtemp(prefix="mrr-")
    for added in ([], [customer("B"), customer("C", "Starter")]):
        add_rows(spark, folder, "customers", added)
        got = streams.mrr_stream(spark, folder, root)
        assert compare_frames(got.toPandas(), jobs.mrr_movements(spark, folder).toPandas()) is None


def test_a_stopped_run_leaves_no_outdated_scores(spark, monkeypatch):
    """The first run stops between two batches; a cancellation arrives before the next run."""
    folder = feeds_folder(spark, [customer("A"), customer("B")], usage=[usage_row("A", f"2024-0{m}", 9) for m in range(1, 8)])
    add_rows(spark, folder, "usage_events", [usage_row("B", "2024-03", 4)])
    root = tempfile.mkdtemp(prefix="stopped-")
    land = streams._land

    def stop_at_second(batch, batch_id, path):
        if batch_id:
            raise RuntimeError("stopped")
        land(batch, batch_id, path)

    monkeypatch.setattr(streams, "_land", stop_at_second)
    with pytest.raises(Exception, match="stopped"):
        streams.score_usage_stream(spark, folder, root, max_files_per_trigger=1)
    monkeypatch.setattr(streams, "_land", land)
    add_rows(spark, folder, "subscription_events", [cancelled("A")])
    out = streams.score_usage_stream(spark, folder, root, max_files_per_trigger=1)
    want = jobs.customer_month_usage(spark, folder)
    assert want.where("is_churned").count() == 7
    assert compare_frames(out["customer_month_usage"].toPandas(), want.toPandas()) is None
