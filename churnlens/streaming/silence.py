"""Alerts on accounts that have gone silent, raised while usage streams in.

An account is silent because nothing arrives, so no row of its own can raise the alert. The clock is the latest
month received from any customer. After each micro-batch, every account's last month with logins is compared with
it, so another customer's rows can raise an alert, and late logins withdraw one however late they are.

What is kept of an account is one row. A batch is first reduced to one row for each of its customers, which combines
before the shuffle, and merged with the accounts as the batch before left them. Two folders are written in turn, and
the changes of alerts go to a folder named by the batch, so a batch that is run again gives the same tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.config import DEFAULT, Settings
from churnlens.operators import cleaning
from churnlens.operators.skew import looked_up
from churnlens.session import stored
from churnlens.sources.feeds import read_feed
from churnlens.streaming.jobs import _hadoop_list, read_feed_stream, run_to_end, subscription_lifecycle

# ``alerted_month`` is the last month with logins for which the account's alert stands, NULL without an alert.
ACCOUNTS = "customer_id string, last_active_month date, last_month date, alerted_month date"


def _last_months(usage_clean: DataFrame) -> DataFrame:
    """The last month with logins and the last month at all of each customer id."""
    return usage_clean.groupBy("customer_id").agg(
        F.max(F.when(F.col("monthly_logins") > 0, F.col("usage_month"))).alias("last_active_month"),
        F.max("usage_month").alias("last_month"))


def _is_due(clock: Column, silent_months: int) -> Column:
    return F.add_months("last_active_month", silent_months) <= clock


def silent_account_stream(spark: SparkSession, folder: str, root: str, settings: Settings = DEFAULT,
                          silent_months: int = 3, max_files_per_trigger: int | None = None) -> DataFrame:
    """Subscribed customers whose logins stopped ``silent_months`` or more before the latest month received.

    Runs until the available usage is processed; calling it again resumes from the checkpoint. ``root`` then
    holds every change of an alert: raised, moved to a later month, or withdrawn because late logins arrived.
    Returns the alerts that stand. Usage of ids without a customer record neither moves the clock nor raises alerts.
    """
    changes = os.path.join(root, "alert_changes")

    def accounts_after(batch_id: int) -> str:
        return os.path.join(root, "accounts", f"turn-{batch_id % 2}")

    def known(session: SparkSession) -> DataFrame:
        path = os.path.join(folder, "customers.parquet")
        return looked_up(read_feed(session, path, "customers").select("customer_id").distinct())

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        rows = _last_months(cleaning.clean_usage(batch)).withColumn("alerted_month", F.lit(None).cast("date"))
        if batch_id:
            rows = rows.unionByName(session.read.schema(ACCOUNTS).parquet(accounts_after(batch_id - 1)))
        merged = rows.groupBy("customer_id").agg(
            *[F.max(c).alias(c) for c in ("last_active_month", "last_month", "alerted_month")])
        seen = stored(merged.join(known(session).withColumn("is_known", F.lit(True)), "customer_id", "left"), "accounts")
        clock = F.lit(seen.where("is_known").agg(F.max("last_month")).first()[0]).cast("date")
        alert = F.when(F.col("is_known") & _is_due(clock, silent_months), F.col("last_active_month"))
        now = seen.withColumn("_now", alert)
        now.select("customer_id", "last_active_month", "last_month", F.col("_now").alias("alerted_month")) \
            .write.mode("overwrite").parquet(accounts_after(batch_id))
        now.where(~F.col("_now").eqNullSafe(F.col("alerted_month"))).select(
            "customer_id", F.lit(batch_id).cast("long").alias("change"), "last_active_month",
            F.col("_now").isNotNull().alias("is_silent")) \
            .write.mode("overwrite").parquet(os.path.join(changes, f"batch={batch_id}"))

    src = read_feed_stream(spark, folder, "usage_events", max_files_per_trigger)
    run_to_end(src.writeStream.foreachBatch(process).option("checkpointLocation", os.path.join(root, "_checkpoint"))
               .trigger(availableNow=True).start())
    batches = [int(name.split("=")[1]) for name in _hadoop_list(spark, changes) if name.startswith("batch=")]
    accounts = (spark.read.schema(ACCOUNTS).parquet(accounts_after(max(batches))) if batches
                else spark.createDataFrame([], ACCOUNTS))
    # Customers may have changed since the last batch, with or without new usage.
    clock = accounts.join(known(spark), "customer_id", "left_semi").agg(F.max("last_month")).scalar()
    subscribed = subscription_lifecycle(spark, folder, settings).where(~F.col("is_churned")).select("customer_id")
    return (accounts.where(_is_due(clock, silent_months)).join(looked_up(subscribed), "customer_id", "left_semi")
            .select("customer_id", "last_active_month",
                    F.add_months("last_active_month", silent_months).alias("alert_month")))
