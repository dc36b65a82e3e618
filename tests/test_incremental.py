"""Incremental jobs: order-independent upserts, exactly-once ingestion, refresh equals rebuild."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from churnlens.operators import cleaning
from churnlens.plans import incremental, jobs
from churnlens.sources.feeds import read_feeds
from churnlens.testing import compare_frames


def test_usage_upsert_is_order_independent_and_idempotent(spark, odd_folder):
    usage = spark.read.parquet(os.path.join(odd_folder, "usage_events.parquet"))
    part = F.pmod(F.xxhash64(*usage.columns), F.lit(3))
    batches = [usage.where(part == i) for i in range(3)]
    a = os.path.join(tempfile.mkdtemp(prefix="upsert-"), "t")
    b = os.path.join(tempfile.mkdtemp(prefix="upsert-"), "t")
    for i in (0, 1, 2):
        incremental.merge_usage_batch(spark, a, batches[i])
    for i in (2, 0, 1, 0):
        incremental.merge_usage_batch(spark, b, batches[i])
    want = incremental.latest_delivery(usage).toPandas()
    assert compare_frames(incremental.read_usage_table(spark, a).toPandas(), want) is None
    assert compare_frames(incremental.read_usage_table(spark, b).toPandas(), want) is None


def test_stopped_upsert_leaves_the_table_as_it_was(spark, odd_folder, tmp_path, monkeypatch):
    usage = spark.read.parquet(os.path.join(odd_folder, "usage_events.parquet"))
    first, table = usage.where("usage_month < '2024'"), str(tmp_path / "usage")
    incremental.merge_usage_batch(spark, table, usage.limit(0), buckets=4)
    assert incremental.read_usage_table(spark, table).isEmpty()
    incremental.merge_usage_batch(spark, table, first, buckets=4)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as broken, pytest.raises(KeyboardInterrupt):
        broken.setattr(incremental, "_write_text", stop)
        incremental.merge_usage_batch(spark, table, usage, buckets=4)
    for merged in (first, usage):
        want = incremental.latest_delivery(merged).toPandas()
        assert compare_frames(incremental.read_usage_table(spark, table).toPandas(), want) is None
        incremental.merge_usage_batch(spark, table, usage, buckets=9)     # the table keeps its four buckets


def test_ingestion_survives_a_stopped_run(spark, small_folder):
    feeds = read_feeds(spark, small_folder)
    root = tempfile.mkdtemp(prefix="ingest-")
    incremental.ingest_increment(spark, feeds, "2023-07-01 00:00:00", root)
    # A run that stopped after landing rows but before committing leaves an uncommitted
    # folder for run 1; the next run reuses that number and overwrites it.
    feeds.usage_events.limit(5).write.parquet(os.path.join(root, "landed", "usage", "run=1"))
    incremental.ingest_increment(spark, feeds, "2024-07-01 00:00:00", root)
    out = {r.table_name: r.row_count for r in
           incremental.ingest_increment(spark, feeds, "9999-12-31 00:00:00", root).collect()}
    assert out["staged_events"] == jobs.stage_subscription_events(spark, small_folder).count()
    assert out["staged_usage"] == jobs.clean_usage(spark, small_folder).count()
    again = {r.table_name: r.row_count for r in
             incremental.ingest_increment(spark, feeds, "9999-12-31 00:00:00", root).collect()}
    assert again == out


def test_only_new_copies_of_late_rows_are_landed(spark):
    """Rows made up for the test: a day that is complete, one that changed, and a new one."""
    schema = "customer_id string, monthly_logins int, active_users int, loaded_at timestamp"

    def feed(*rows):
        return spark.createDataFrame([(c, a, b, dt.datetime(2024, 1, day)) for c, a, b, day in rows], schema)

    done, old = ("a", 1, None, 1), ("b", 2, None, 2)
    landed = feed(done, old).withColumn("_copies", F.lit(2).cast("long"))
    now = feed(done, done, old, old, old, ("b", None, 2, 2), ("c", 3, 3, 3), ("c", 3, 3, 3))
    new = incremental.not_landed(now, landed, landed.columns[:-1])
    found = sorted((r.customer_id, r.monthly_logins or 0, r.active_users or 0) for r in incremental.expand_copies(new).collect())
    assert found == [("b", 0, 2), ("b", 2, 0), ("c", 3, 3), ("c", 3, 3)]


def test_first_landing_shuffles_nothing(spark, small_folder):
    usage = read_feeds(spark, small_folder).usage_events
    plan = incremental.not_landed(usage, None, usage.columns)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_quarantine_splits_every_row_once(spark, odd_folder):
    feeds = read_feeds(spark, odd_folder)
    customers = cleaning.clean_customers(feeds.customers)
    root = tempfile.mkdtemp(prefix="quarantine-")
    bad = incremental.quarantine_usage(spark, feeds.usage_events, customers, root)
    good = spark.read.parquet(os.path.join(root, "accepted_usage"))
    assert bad.count() + good.count() == feeds.usage_events.count()
    assert set(r.reason for r in bad.select("reason").distinct().collect()) <= {
        "unknown_customer", "repeated_month", "null_active_users"}
