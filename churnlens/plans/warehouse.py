"""Full warehouse build, the data tests after it, and answering the dashboard from stored marts.

The build writes each mart once. The layers that several marts read (staged events, the customer lifecycle and the
scored monthly usage) are stored first, so their consumers read them instead of computing them
again, and a lost executor re-reads files instead of replaying the whole lineage. Cohort retention is computed from the marts as written.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.config import DEFAULT, Settings
from churnlens.operators import analyses, marts, quality
from churnlens.plans.model import Model
from churnlens.session import output_root
from churnlens.sources.feeds import read_feeds
from churnlens.sources.marts import MART_TABLES, load_marts, new_version, publish, write_marts


class DataTestFailure(RuntimeError):
    """Raised after a build when an error-level data test fails."""

    def __init__(self, failed: list[str]):
        super().__init__("error-level data tests failed: " + ", ".join(failed))
        self.failed = failed


def _by_customer(fact: DataFrame) -> DataFrame:
    """A stored fact dealt by customer, which serves both its distinct ages and its join with the customers."""
    return fact.repartition("customer_id")


def build_marts(model: Model, root: str) -> dict[str, str]:
    """Compute and write the six marts under ``root``; return the published table paths."""
    spark = model.spark
    model.store("staged_events", "lifecycle", "scored_with_flag")
    first = model.marts()
    del first["monthly_cohort_retention"]
    version = new_version()
    paths = write_marts(spark, first, root, version=version, publish_now=False)
    retention = marts.monthly_cohort_retention(spark.read.parquet(paths["customer_dimension"]),
                                               _by_customer(spark.read.parquet(paths["customer_month_fact"])))
    paths.update(write_marts(spark, {"monthly_cohort_retention": retention}, root,
                             version=version, publish_now=False))
    publish(spark, root, version, paths)
    return paths


def build_warehouse(spark: SparkSession, folder: str, root: str | None = None,
                    settings: Settings = DEFAULT, fail_on_error: bool = False,
                    fmt: str = "parquet") -> DataFrame:
    """Read the feeds, rebuild and publish the six marts, register them as views, run the data
    tests over the staged tables and stored marts, and return row counts per mart.

    The test results are stored beside the marts, whatever they are. With ``fail_on_error`` an error-level failure
    also raises ``DataTestFailure`` after the marts are published, as a build tool would.
    """
    root = root or output_root(spark, f"warehouse-{uuid.uuid4().hex[:12]}")
    model = Model(spark, read_feeds(spark, folder, fmt), settings)
    paths = build_marts(model, root)
    stored = load_marts(spark, root, register=True)
    tests = quality.run_data_tests(model.customers_clean, model.staged_events,
                                   model.usage_clean, stored["customer_dimension"],
                                   stored["customer_month_fact"],
                                   stored["subscription_event_fact"], settings)
    tests_path = os.path.join(os.path.dirname(paths["customer_dimension"]), "_data_tests")
    tests.write.mode("overwrite").parquet(tests_path)
    results = spark.read.parquet(tests_path)
    if fail_on_error:
        failed = [r.test_name for r in results.where("status = 'fail'").select("test_name")
                  .collect()]
        if failed:
            raise DataTestFailure(failed)
    counts = [(name, spark.read.parquet(paths[name]).count()) for name in MART_TABLES]
    return spark.createDataFrame(counts, "table_name string, row_count long")


def refresh_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Answer the four dashboard questions from the stored marts under ``root`` in one run.

    Returns one long table: question, item (offset, cohort cell, month or segment), metric and
    value, so a single action computes all four answers.
    """
    stored = load_marts(spark, root, register=True)
    dim, fact = stored["customer_dimension"], stored["customer_month_fact"]
    event_fact = stored["subscription_event_fact"]

    def long(df: DataFrame, question: str, item: F.Column, metrics: list[str]) -> DataFrame:
        return (df.select(item.cast("string").alias("item"),
                          *[F.col(m).cast("double").alias(m) for m in metrics])
                .unpivot(["item"], metrics, "metric", "value")
                .select(F.lit(question).alias("question"), "item", "metric", "value"))

    pre = analyses.pre_churn_login_index(dim, fact)
    ret = analyses.quarterly_cohort_retention(dim, _by_customer(fact))
    bridge = analyses.mrr_bridge(analyses.mrr_movements(
        analyses.mrr_contributions(dim, event_fact)))
    risk = analyses.churn_risk_list(dim)
    counts = analyses.risk_segment_counts(risk)
    top = analyses.top_at_risk(risk)
    return (long(pre, "pre_churn_signal", F.col("months_before_churn"),
                 ["n_customers", "avg_indexed_logins"])
            .unionByName(long(ret, "cohort_retention",
                              F.concat_ws("/", "cohort", F.col("months_since_signup")),
                              ["cohort_size", "active_customers", "retention_rate"]))
            .unionByName(long(bridge, "mrr_movement", F.col("month"),
                              ["new", "expansion", "contraction", "churn_loss", "ending_mrr"]))
            .unionByName(long(counts, "churn_risk", F.col("risk_segment"), ["n_customers"]))
            .unionByName(long(top, "churn_risk_top", F.concat_ws("/", "priority", "customer_id"),
                              ["latest_health_score", "latest_logins_slope_3m"])))
