"""Jobs over a made-up company, against figures worked out by hand (see ``company.py``)."""

import os
import shutil

import pytest
from company import CUSTOMERS, LOADED, USAGE, write_company

from churnlens.operators import cleaning
from churnlens.plans import incremental, jobs
from churnlens.plans.warehouse import DataTestFailure, build_warehouse
from churnlens.sources.feeds import SCHEMAS, MissingColumnError, read_feed, read_feeds
from churnlens.streaming import jobs as streams
from churnlens.testing import compare_frames

EXPECTED = {
    "check_required_not_null": [("clean_customers.signup_date", "C4", None)],
    "check_accepted_values": [("clean_customers.initial_plan", "Legacy Basic", 1),
                              ("stage_subscription_events.event_type", "reactivation", 1)],
    "check_event_customer_exists": [("E4", "C9")],
    "check_fact_customer_exists": [("subscription_event_fact.customer_id", "E4", "C9")],
    "check_usage_customer_exists": [("C0", 1, "2024-03-01", "2024-03-01")],
    "check_usage_month_unique": [("C2", "2024-04-01", 2)],
    "check_events_before_signup": [("E5", "C3", "2024-01-01", "2024-02-10")],
    "check_usage_before_signup": [("C3", "2024-01-01", "2024-02-10")],
    "label_mismatch_report": [("reactivation", "upgrade", False, 1, 1 / 6), ("upgrade", "downgrade", False, 2, 1 / 3),
                              ("upgrade", "upgrade", True, 3, 0.5)],
    "plan_transition_matrix": [("Growth", "Pro", 1, 1), ("Growth", "Starter", 2, 2), ("Pro", "Enterprise", 1, 0),
                               ("Starter", "Growth", 1, 0), ("Starter", "Pro", 1, 0)],
    "churn_by_reason": [("Price", 1, 1.0, 3.0)],
    # Starter 29, Growth 99, Pro 249; the event after the cancellation does not count.
    "mrr_movements": [("2024-01", "expansion", 150), ("2024-01", "new", 278), ("2024-02", "new", 99),
                      ("2024-03", "contraction", -140), ("2024-03", "expansion", 290), ("2024-04", "churn_loss", -249)],
    "mrr_movements_by_channel": [
        ("2024-01", "Organic Search", "expansion", 150), ("2024-01", "Organic Search", "new", 29),
        ("2024-01", "Outbound", "new", 249), ("2024-02", "Organic Search", "new", 99),
        ("2024-03", "Organic Search", "contraction", -140), ("2024-03", "Organic Search", "expansion", 220),
        ("2024-03", None, "expansion", 70), ("2024-04", "Outbound", "churn_loss", -249)],
    "retention_by_channel": [
        *[("Organic Search", n, 2, 1 + (n == 0), 1.0 if n == 0 else 0.5) for n in range(6)],
        *[("Outbound", n, 1, 1, 1.0) for n in range(4)]],
    "risk_segment_counts": [("healthy", 1), ("high_risk", 0), ("watch", 0)],
    "silent_churn_customers": [("C3", "Starter", "Organic Search", "2024-02-01", 4, None)],
    "usage_correction_report": [("C2", "2024-04", 2, 2, "2025-01-02 00:00:00", "2025-01-03 00:00:00")],
}


@pytest.fixture(scope="module")
def company(spark, tmp_path_factory):
    return write_company(spark, str(tmp_path_factory.mktemp("company")))


def plain(rows):
    return sorted((tuple(v if v is None or isinstance(v, (int, float, str)) else str(v) for v in r) for r in rows), key=str)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_gives_the_hand_computed_rows(spark, company, name):
    found = plain(getattr(jobs, name)(spark, company).collect())
    assert len(found) == len(EXPECTED[name])
    for row, wanted in zip(found, sorted(EXPECTED[name], key=str)):
        assert row == pytest.approx(wanted)


def test_monthly_series(spark, company):
    active = {str(r[0]): (r[1], r[2]) for r in jobs.monthly_active_customers(spark, company).collect()}
    assert len(active) == 42
    assert active["2024-03-01"] == (2, 3) and active["2024-06-01"] == (1, 1) and active["2023-07-01"] == (0, 0)
    churn = {str(r[0]): r[1:] for r in jobs.monthly_logo_churn_rate(spark, company).collect()}
    assert churn["2024-04-01"] == pytest.approx((3, 1, 1 / 3))
    survival = {r[0]: r[3] for r in jobs.churn_survival_curve(spark, company).collect()}
    assert survival[2] == 1 and survival[3] == pytest.approx(2 / 3)


def test_streams_read_feeds_of_many_files(spark, company):
    for feed in ("subscription_events", "usage_events"):
        assert len([f for f in os.listdir(os.path.join(company, f"{feed}.parquet")) if f.endswith(".parquet")]) > 1
    for stream, batch in (("stream_mrr_movements", "mrr_movements"), ("stream_event_dedupe", "dedupe_events"),
                          ("stream_usage_scoring", "customer_month_usage")):
        wanted = getattr(jobs, batch)(spark, company).toPandas()
        for _ in range(2):       # the second run resumes and finds nothing new
            assert compare_frames(getattr(jobs, stream)(spark, company).toPandas(), wanted) is None


def test_scores_follow_a_cancellation_without_new_usage(spark, tmp_path):
    folder = write_company(spark, str(tmp_path / "company"))
    root = str(tmp_path / "scores")
    streams.score_usage_stream(spark, folder, root)
    spark.createDataFrame([("E7", "C1", "2024-05-02", "cancellation", "Pro", None, "Budget", LOADED)],
                          SCHEMAS["subscription_events"]).write.mode("append").parquet(
        os.path.join(folder, "subscription_events.parquet"))
    found = streams.score_usage_stream(spark, folder, root)["customer_month_usage"]
    assert found.where("customer_id = 'C1' and is_post_churn").count() == 1
    assert compare_frames(found.toPandas(), jobs.customer_month_usage(spark, folder).toPandas()) is None


def test_ingested_tables_equal_full_staging(spark, company, tmp_path):
    root, zone = str(tmp_path), spark.conf.get("spark.sql.session.timeZone")
    for cutoff in ("2025-01-02 12:00:00", "9999-12-31 00:00:00"):
        incremental.ingest_increment(spark, read_feeds(spark, company), cutoff, root)
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")     # lands nothing twice
    try:
        incremental.ingest_increment(spark, read_feeds(spark, company), "9999-12-30 00:00:00", root)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    for table, job in (("staged_usage", jobs.clean_usage), ("staged_events", jobs.stage_subscription_events)):
        wanted = job(spark, company)
        found = incremental.staged_table(spark, root, table)
        assert sorted(found.columns) == sorted(wanted.columns)
        assert compare_frames(found.select(wanted.columns).toPandas(), wanted.toPandas()) is None


def test_increments_need_load_times(spark, company, tmp_path):
    bare = str(tmp_path / "bare")
    shutil.copytree(company, bare, ignore=shutil.ignore_patterns("usage_events.parquet"))
    read_feed(spark, os.path.join(company, "usage_events.parquet"), "usage_events").drop("loaded_at").write.parquet(
        os.path.join(bare, "usage_events.parquet"))
    with pytest.raises(MissingColumnError):
        incremental.ingest_increment(spark, read_feeds(spark, bare), "9999-12-31 00:00:00", str(tmp_path / "root"))


def test_csv_columns_are_matched_by_header(spark, tmp_path):
    path = tmp_path / "customers.csv"
    path.write_text('industry,customer_id,signup_date,company_size_employees,acquisition_channel,initial_plan\n'
                    '"Media, ""Print""\nand Web",C1,7/4/2023,3,Outbound,Pro\n')
    row = read_feed(spark, str(path), "customers", "csv").first()
    assert (row.customer_id, row.signup_date, row.initial_plan, row.industry, row.company_size_employees) == (
        "C1", "7/4/2023", "Pro", 'Media, "Print"\nand Web', 3)
    path.write_text("customer_id,signup_date\nC1,2024-01-01\n")
    with pytest.raises(MissingColumnError):
        read_feed(spark, str(path), "customers", "csv")
    usage = tmp_path / "usage_events.csv"
    usage.write_text("customer_id,usage_month,monthly_logins,active_users,support_tickets\nC1,2024-01,,2,0\n")
    assert cleaning.clean_usage(read_feed(spark, str(usage), "usage_events", "csv")).first().monthly_logins is None


def test_warehouse_is_replaced_and_answers_the_dashboard(spark, company, tmp_path):
    first = {r[0]: r[1] for r in jobs.build_warehouse(spark, company).collect()}
    assert first["customer_dimension"] == len(CUSTOMERS)
    assert {r[0]: r[1] for r in jobs.build_warehouse(spark, company).collect()} == first
    answers = {(r.question, r["item"], r.metric): r.value for r in jobs.refresh_dashboard(spark, company).collect()}
    assert answers["cohort_retention", "2024-Q1/0", "retention_rate"] == 1
    assert answers["mrr_movement", "2024-04", "churn_loss"] == -249
    assert answers["churn_risk", "healthy", "n_customers"] == 1
    # No one who left was a customer long enough for the pre-churn comparison.
    assert {question for question, _, _ in answers} == {
        "cohort_retention", "mrr_movement", "churn_risk", "churn_risk_top"}
    with pytest.raises(DataTestFailure):
        build_warehouse(spark, company, root=str(tmp_path / "strict"), fail_on_error=True)
    assert len(USAGE) == 16
