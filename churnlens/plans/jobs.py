"""Runnable jobs: each takes a Spark session and the folder holding the three feeds.

Every job reads the whole feeds and returns a DataFrame; layers that several parts of a job read are
stored first, the rest stays lazy, and nothing is collected. These are the
entry points for schedulers and notebooks; the operators they call take DataFrames and can be
reused on any source with the same columns.
"""

from __future__ import annotations

import hashlib
import logging
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.config import DEFAULT
from churnlens.operators import (active_periods, analyses, change_points, cleaning, history, lifecycle, marts, models,
                                 plan_paths, quality, survival, usage)
from churnlens.plans import incremental, warehouse
from churnlens.plans.model import Model
from churnlens.session import output_root
from churnlens.sources.marts import current_version
from churnlens.streaming import jobs as streams
from churnlens.streaming import silence


log = logging.getLogger(__name__)


def _model(spark: SparkSession, folder: str) -> Model:
    return Model.from_folder(spark, folder, DEFAULT)


# ---------------------------------------------------------------- staging

def parse_feed_dates(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return cleaning.parse_feed_dates(m.feeds.customers, m.feeds.subscription_events)


def clean_customers(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).customers_clean


def dedupe_events(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).events_deduped


def clean_events(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_events(_model(spark, folder).feeds.subscription_events)


def stage_subscription_events(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).staged_events


def normalize_plan_case(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.normalize_plan_case(_model(spark, folder).staged_events)


def clean_usage(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).usage_clean


# ---------------------------------------------------------------- lifecycle

def first_cancellation(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).churn


def latest_plan_change(spark: SparkSession, folder: str) -> DataFrame:
    return lifecycle.latest_plan_change(_model(spark, folder).event_summary)


def events_after_churn_count(spark: SparkSession, folder: str) -> DataFrame:
    return lifecycle.events_after_churn_count(_model(spark, folder).event_summary)


def customer_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).lifecycle


# ---------------------------------------------------------------- usage

def align_usage_to_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).aligned_usage


def usage_baseline(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return usage.usage_baseline(m.aligned_usage, m.settings)


def login_slope_3m(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return usage.login_slope(m.aligned_usage, m.settings, "established")


def login_slope_3m_ols(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return usage.login_slope(m.aligned_usage, m.settings, "ols")


def customer_month_usage(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).customer_month_usage


def usage_recency(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).recency


# ---------------------------------------------------------------- marts

def customer_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).customer_dimension


def customer_month_spine(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).month_spine


def customer_month_fact(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).customer_month_fact


def subscription_event_fact(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).subscription_event_fact


def monthly_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).monthly_cohort_retention


# ---------------------------------------------------------------- analyses

def pre_churn_login_index(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return analyses.pre_churn_login_index(m.customer_dimension, m.customer_month_fact)


def quarterly_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return analyses.quarterly_cohort_retention(m.customer_dimension, m.customer_month_fact)


def retention_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.retention_matrix(quarterly_cohort_retention(spark, folder))


def retention_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return analyses.retention_by_channel(m.customer_dimension, m.customer_month_fact)


def monthly_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return analyses.monthly_active_customers(m.calendar_dimension, m.customer_month_fact)


def approx_active_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return analyses.approx_active_customers_by_month(m.calendar_dimension,
                                                     m.customer_month_fact)


def approx_login_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.approx_login_quantiles(_model(spark, folder).customer_month_usage)


def monthly_logo_churn_rate(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return analyses.monthly_logo_churn_rate(m.calendar_dimension, m.lifecycle)


def churn_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.churn_by_reason(_model(spark, folder).lifecycle)


def churn_survival_curve(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.churn_survival_curve(_model(spark, folder).lifecycle)


def label_mismatch_report(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.label_mismatch_report(_model(spark, folder).staged_events)


def plan_transition_matrix(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return analyses.plan_transition_matrix(m.staged_events, m.settings)


def churn_signal_at_churn_month(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.churn_signal(_model(spark, folder).customer_month_usage, "churn_month")


def churn_signal_at_last_active(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.churn_signal(_model(spark, folder).customer_month_usage, "last_active")


def _contributions(m: Model, repair_case: bool = False) -> DataFrame:
    if not repair_case:
        return analyses.mrr_contributions(m.customer_dimension, m.subscription_event_fact,
                                          m.settings)
    repaired = cleaning.normalize_plan_case(m.staged_events)
    fact = marts.subscription_event_fact(repaired, m.lifecycle, m.settings)
    return analyses.mrr_contributions(m.customer_dimension, fact, m.settings, repair_case=True)


def mrr_movements(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.mrr_movements(_contributions(_model(spark, folder)))


def mrr_bridge(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.mrr_bridge(mrr_movements(spark, folder))


def mrr_bridge_case_repaired(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return analyses.mrr_bridge(analyses.mrr_movements(_contributions(m, repair_case=True)))


def mrr_movements_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return analyses.mrr_movements_by_channel(_contributions(m), m.customer_dimension)


def churn_risk_list(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.churn_risk_list(_model(spark, folder).customer_dimension)


def risk_segment_counts(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.risk_segment_counts(churn_risk_list(spark, folder))


def top_at_risk_customers(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.top_at_risk(churn_risk_list(spark, folder))


def silent_churn_customers(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.silent_churn(_model(spark, folder).customer_dimension)


# ---------------------------------------------------------------- looking back

def customer_plan_history(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return history.customer_plan_history(m.lifecycle, m.staged_events, m.settings)


def cohort_mrr_retention(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return history.cohort_mrr_retention(
        m.lifecycle, analyses.event_contributions(m.subscription_event_fact), m.settings)


def mrr_restatement_report(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return history.mrr_restatement(m.feeds.subscription_events, m.customers_clean,
                                   settings=m.settings)


def risk_segment_backtest(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return history.risk_segment_backtest(m.scored_with_flag, settings=m.settings)


def usage_by_plan_held(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return history.usage_by_plan_held(
        m.customer_month_usage, history.customer_plan_history(m.lifecycle, m.staged_events, m.settings))


def repeated_event_groups(spark: SparkSession, folder: str) -> DataFrame:
    return history.repeated_event_groups(_model(spark, folder).staged_events)


def login_change_points(spark: SparkSession, folder: str) -> DataFrame:
    return change_points.login_change_points(_model(spark, folder).customer_month_usage)


def channel_survival_test(spark: SparkSession, folder: str) -> DataFrame:
    return survival.channel_survival_test(_model(spark, folder).lifecycle)


def churn_hazard_model(spark: SparkSession, folder: str) -> DataFrame:
    return survival.churn_hazard_model(_model(spark, folder).scored_with_flag)


def paths_to_cancellation(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder).store("staged_events", "lifecycle")
    return plan_paths.paths_to_cancellation(m.lifecycle, m.staged_events, settings=m.settings)


def active_customers_any_period(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise every month in a new store and answer all periods from it."""
    m = _model(spark, folder)
    store = output_root(spark, f"active-customers-{uuid.uuid4().hex}")
    return active_periods.active_customers_any_period(
        active_periods.add_months(m.customer_dimension, m.customer_month_fact, store), m.settings)


# ---------------------------------------------------------------- data quality

def _tested_model(spark: SparkSession, folder: str) -> Model:
    """The model with the marts under test stored, as every check reads them again."""
    return _model(spark, folder).store("staged_events", "lifecycle", "scored_with_flag",
                                       "customer_dimension", "customer_month_fact",
                                       "subscription_event_fact")


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return quality.unique_key_checks(m.customers_clean, m.staged_events, m.customer_dimension,
                                     m.customer_month_fact, m.subscription_event_fact)


def check_required_not_null(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return quality.required_not_null_checks(m.customers_clean, m.staged_events, m.usage_clean,
                                            m.customer_dimension, m.customer_month_fact,
                                            m.subscription_event_fact)


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return quality.accepted_value_checks(m.customers_clean, m.staged_events, m.settings)


def check_event_customer_exists(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return quality.check_event_customer_exists(m.staged_events, m.customers_clean)


def check_fact_customer_exists(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return quality.check_fact_customer_exists(m.customer_month_fact, m.subscription_event_fact,
                                              m.customer_dimension)


def check_usage_customer_exists(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return quality.check_usage_customer_exists(m.usage_clean, m.customers_clean)


def check_usage_month_unique(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_usage_month_unique(_model(spark, folder).usage_clean)


def check_events_before_signup(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return quality.check_events_before_signup(m.staged_events, m.customers_clean)


def check_usage_before_signup(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return quality.check_usage_before_signup(m.usage_clean, m.customers_clean)


def run_data_tests(spark: SparkSession, folder: str) -> DataFrame:
    m = _tested_model(spark, folder)
    return quality.run_data_tests(m.customers_clean, m.staged_events, m.usage_clean,
                                  m.customer_dimension, m.customer_month_fact,
                                  m.subscription_event_fact, m.settings)


def data_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    after = lifecycle.events_after_churn_count(m.event_summary)
    return quality.data_quality_profile(m.feeds.customers, m.feeds.subscription_events,
                                        m.feeds.usage_events, m.customers_clean,
                                        m.events_deduped, m.staged_events, after, m.settings)


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return quality.late_arrival_report(m.feeds.subscription_events, m.feeds.usage_events)


def usage_correction_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.usage_correction_report(_model(spark, folder).feeds.usage_events)


# ---------------------------------------------------------------- builds

def build_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the six marts into a fresh folder under the session's output root."""
    return warehouse.build_warehouse(spark, folder, root=_job_root(spark, "warehouse", folder))


def refresh_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Answer the four dashboard questions from the marts that ``build_warehouse`` stored.

    The marts are built first only if there are none yet for this folder.
    """
    root = _job_root(spark, "warehouse", folder)
    if current_version(spark, root) is None:
        warehouse.build_warehouse(spark, folder, root=root)
    return warehouse.refresh_dashboard(spark, root)


# ---------------------------------------------------------------- incremental

def _job_root(spark: SparkSession, name: str, folder: str) -> str:
    """Where a job keeps its tables and progress: the same place in every run over a folder."""
    return output_root(spark, f"{name}-{hashlib.sha256(folder.encode()).hexdigest()[:12]}")


def quarantine_usage_rows(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return incremental.quarantine_usage(spark, m.feeds.usage_events, m.customers_clean,
                                        _job_root(spark, "quarantine-usage", folder))


def quarantine_event_rows(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return incremental.quarantine_events(spark, m.events_deduped, m.customers_clean,
                                         _job_root(spark, "quarantine-events", folder))


# Usage deliveries are merged in this many batches, in reverse batch order, to exercise
# order independence of the upsert.
MERGE_BATCHES = 3


def merge_usage_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the whole usage feed into a per-customer-month table, batch by batch."""
    usage_events = _model(spark, folder).feeds.usage_events
    table = os.path.join(_job_root(spark, "usage-latest", folder), "usage")
    batch_of = F.pmod(F.xxhash64(*usage_events.columns), F.lit(MERGE_BATCHES))
    for b in reversed(range(MERGE_BATCHES)):
        incremental.merge_usage_batch(spark, table, usage_events.where(batch_of == b))
    return incremental.read_usage_table(spark, table)


# Cutoffs used by the runnable incremental jobs: two partial loads, then everything.
INCREMENT_CUTOFFS = ("2023-07-01 00:00:00", "2024-07-01 00:00:00", "9999-12-31 00:00:00")


def ingest_feed_increments(spark: SparkSession, folder: str) -> DataFrame:
    """Land the feeds in three increments; the staged tables end equal to full staging."""
    m = _model(spark, folder)
    root = _job_root(spark, "ingest", folder)
    out = None
    for cutoff in INCREMENT_CUTOFFS:
        out = incremental.ingest_increment(spark, m.feeds, cutoff, root)
    return out


def refresh_marts_incrementally(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the marts at each increment cutoff; the last refresh covers every row."""
    root = _job_root(spark, "marts", folder)
    out = None
    for cutoff in INCREMENT_CUTOFFS:
        out = incremental.refresh_marts(spark, folder, cutoff, root)
    return out


# ---------------------------------------------------------------- streams

def stream_event_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    return streams.dedupe_event_stream(spark, folder, _job_root(spark, "stream-dedupe", folder))


def stream_usage_scoring(spark: SparkSession, folder: str) -> DataFrame:
    out = streams.score_usage_stream(spark, folder, _job_root(spark, "stream-scoring", folder))
    return out["customer_month_usage"]


def stream_risk_alerts(spark: SparkSession, folder: str) -> DataFrame:
    out = streams.score_usage_stream(spark, folder, _job_root(spark, "stream-alerts", folder),
                                     with_alerts=True)
    return out["risk_alerts"]


def stream_mrr_movements(spark: SparkSession, folder: str) -> DataFrame:
    return streams.mrr_stream(spark, folder, _job_root(spark, "stream-mrr", folder))


def stream_silent_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return silence.silent_account_stream(spark, folder, _job_root(spark, "stream-silence", folder))


# ---------------------------------------------------------------- learned views

def churn_propensity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train on usage up to 2024-12 and score 2025-01 to 2025-03; the held-out ROC area is
    written beside the scores and logged."""
    m = _model(spark, folder)
    scores, auc = models.churn_propensity(m.customer_month_usage, m.lifecycle)
    root = _job_root(spark, "propensity", folder)
    scores.write.mode("overwrite").parquet(os.path.join(root, "scores"))
    spark.createDataFrame([("held_out_auc", float(auc))], "metric string, value double") \
        .write.mode("overwrite").json(os.path.join(root, "metrics"))
    log.info("churn propensity held-out ROC area: %.4f", auc)
    return spark.read.parquet(os.path.join(root, "scores"))


def usage_segment_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return models.usage_segments(_model(spark, folder).customer_month_usage)


def health_weight_calibration(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    base_users = usage.usage_baseline(m.aligned_usage, m.settings) \
        .select("customer_id", "baseline_users")
    comps = models.health_components(m.customer_month_usage, base_users, m.settings)
    return models.calibrate_health_weights(comps, m.settings)


def churn_signal_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return analyses.churn_signal_by_channel(m.customer_month_usage, m.lifecycle)
