"""Data-quality checks and reports over raw feeds, staged tables and marts.

Each ``check_*`` operator returns the offending rows or keys; an empty result means the check
passes. Checks that touch the usage feed aggregate per customer before any join, so the
placeholder tenant that carries a large share of usage collapses to one row per task before it
is shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.config import DATE_FORMATS, DEFAULT, EVENT_TYPES, Settings
from churnlens.functions import first_of_month, month_index, parse_mixed_date, strip_blank
from churnlens.functions.dates import format_matches
from churnlens.operators.skew import dealt, looked_up, never_broadcast, orphan_hot_keys, skew_safe_join


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# ---------------------------------------------------------------- generic checks

def check_unique(df: DataFrame, column: str, check: str) -> DataFrame:
    """Non-NULL values of ``column`` held by more than one row, with their row count."""
    return (df.where(F.col(column).isNotNull())
            .groupBy(column).agg(F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_rows") > 1)
            .select(F.lit(check).alias("check"), F.col(column).cast("string").alias("key_value"),
                    F.col("n_rows").cast("long")))


def check_not_null(df: DataFrame, column: str, check: str, record_id: str,
                   record_month: str | None = None) -> DataFrame:
    """Rows with a NULL ``column``, identified by ``record_id`` (and a month for usage rows)."""
    month = F.col(record_month) if record_month else F.lit(None).cast("date")
    return df.where(F.col(column).isNull()).select(
        F.lit(check).alias("check"), F.col(record_id).cast("string").alias("record_id"),
        month.alias("record_month"))


def check_accepted_values(df: DataFrame, column: str, values: tuple[str, ...],
                          check: str) -> DataFrame:
    """Distinct non-NULL values outside ``values`` (case-sensitive), with their row counts."""
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(*values))
            .groupBy(column).agg(F.count(F.lit(1)).cast("long").alias("n_rows"))
            .select(F.lit(check).alias("check"), F.col(column).alias("bad_value"), "n_rows"))


def check_relationship(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-NULL ``key`` has no parent row; the parent must be unique on key."""
    parents = parent.select(key).distinct()
    return skew_safe_join(child.where(F.col(key).isNotNull()), parents, key, "left_anti")


# ---------------------------------------------------------------- declared checks

def unique_key_checks(customers_clean: DataFrame, staged: DataFrame, dimension: DataFrame,
                      month_fact: DataFrame, event_fact: DataFrame) -> DataFrame:
    return _union([
        check_unique(customers_clean, "customer_id", "clean_customers.customer_id"),
        check_unique(staged, "event_id", "stage_subscription_events.event_id"),
        check_unique(dimension, "customer_id", "customer_dimension.customer_id"),
        check_unique(month_fact, "customer_month_key", "customer_month_fact.customer_month_key"),
        check_unique(event_fact, "event_id", "subscription_event_fact.event_id"),
    ])


def required_not_null_checks(customers_clean: DataFrame, staged: DataFrame,
                             usage_clean: DataFrame, dimension: DataFrame,
                             month_fact: DataFrame, event_fact: DataFrame) -> DataFrame:
    return _union([
        check_not_null(customers_clean, "customer_id", "clean_customers.customer_id",
                       "customer_id"),
        check_not_null(customers_clean, "signup_date", "clean_customers.signup_date",
                       "customer_id"),
        check_not_null(staged, "event_id", "stage_subscription_events.event_id", "event_id"),
        check_not_null(staged, "event_date", "stage_subscription_events.event_date",
                       "event_id"),
        check_not_null(usage_clean, "customer_id", "clean_usage.customer_id", "customer_id",
                       "usage_month"),
        check_not_null(usage_clean, "usage_month", "clean_usage.usage_month", "customer_id",
                       "usage_month"),
        check_not_null(usage_clean, "active_users", "clean_usage.active_users", "customer_id",
                       "usage_month"),
        check_not_null(dimension, "customer_id", "customer_dimension.customer_id",
                       "customer_id"),
        check_not_null(month_fact, "customer_month_key",
                       "customer_month_fact.customer_month_key", "customer_id"),
        check_not_null(event_fact, "event_id", "subscription_event_fact.event_id", "event_id"),
    ])


def accepted_value_checks(customers_clean: DataFrame, staged: DataFrame,
                          settings: Settings = DEFAULT) -> DataFrame:
    plans = tuple(p[0] for p in settings.plans)
    return _union([
        check_accepted_values(customers_clean, "initial_plan", plans,
                              "clean_customers.initial_plan"),
        check_accepted_values(staged, "event_type", EVENT_TYPES,
                              "stage_subscription_events.event_type"),
    ])


def check_event_customer_exists(staged: DataFrame, customers_clean: DataFrame) -> DataFrame:
    """Staged events whose customer has no customer record, each repeat reported."""
    return check_relationship(staged, customers_clean, "customer_id") \
        .select("event_id", "customer_id")


def check_fact_customer_exists(month_fact: DataFrame, event_fact: DataFrame,
                               dimension: DataFrame) -> DataFrame:
    """Fact rows whose customer is missing from the customer dimension.

    A customer has few rows in the month fact, which is dealt by customer already: it is joined as it is.
    """
    known = looked_up(dimension.select("customer_id").distinct())
    m = month_fact.where(F.col("customer_id").isNotNull()).join(known, "customer_id", "left_anti").select(
        F.lit("customer_month_fact.customer_id").alias("check"),
        F.col("customer_month_key").alias("record_key"), "customer_id")
    e = check_relationship(event_fact, dimension, "customer_id").select(
        F.lit("subscription_event_fact.customer_id").alias("check"),
        F.col("event_id").alias("record_key"), "customer_id")
    return m.unionByName(e)


def check_usage_customer_exists(usage_clean: DataFrame, customers_clean: DataFrame) -> DataFrame:
    """Usage of ids without a customer record, summarised per id.

    Usage is aggregated per customer first (map-side combined), so the anti join sees one row
    per customer id however many usage rows it has.
    """
    per_id = usage_clean.groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.min("usage_month").alias("first_month"),
        F.max("usage_month").alias("last_month"))
    known = customers_clean.select("customer_id").distinct()
    return per_id.join(never_broadcast(known), "customer_id", "left_anti")


def check_usage_month_unique(usage_clean: DataFrame) -> DataFrame:
    """Customer-months with more than one usage row (error level).

    Nearly every row is a customer-month of its own, so a large feed is dealt out before it is grouped.
    """
    months = usage_clean.select("customer_id", "usage_month")
    return (dealt(months, usage_clean.count(), *months.columns).groupBy(*months.columns)
            .agg(F.count(F.lit(1)).cast("long").alias("n_rows"))
            .where(F.col("n_rows") > 1))


def check_events_before_signup(staged: DataFrame, customers_clean: DataFrame) -> DataFrame:
    """Events dated before their customer's signup day (warning level)."""
    c = customers_clean.select("customer_id", "signup_date")
    return (skew_safe_join(staged.select("event_id", "customer_id", "event_date"), c,
                           "customer_id", "inner")
            .where(F.col("event_date") < F.col("signup_date"))
            .select("event_id", "customer_id", "event_date", "signup_date"))


def check_usage_before_signup(usage_clean: DataFrame, customers_clean: DataFrame) -> DataFrame:
    """Usage months before the customer's signup month (warning level)."""
    c = customers_clean.select("customer_id", "signup_date")
    return (skew_safe_join(usage_clean.select("customer_id", "usage_month"), c,
                           "customer_id", "inner")
            .where(F.col("usage_month") < first_of_month("signup_date"))
            .select("customer_id", "usage_month", "signup_date"))


def usage_test_counts(usage_clean: DataFrame, customers_clean: DataFrame) -> DataFrame:
    """Failures of every test on staged usage, one column each, from one pass over it.

    Usage is first counted by customer and month, so a customer joins with few rows however many it has.
    """
    months = usage_clean.groupBy("customer_id", "usage_month").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("active_users").isNull()).alias("n_unknown"))
    signups = customers_clean.groupBy("customer_id").agg(F.collect_list("signup_date").alias("signups"))
    early = F.size(F.filter("signups", lambda day: F.col("usage_month") < first_of_month(day)))
    failures = {
        "clean_usage.customer_id.not_null": F.when(F.col("customer_id").isNull(), F.col("n_rows")),
        "clean_usage.usage_month.not_null": F.when(F.col("usage_month").isNull(), F.col("n_rows")),
        "clean_usage.active_users.not_null": F.col("n_unknown"),
        "usage_month_unique": (F.col("n_rows") > 1).cast("long"),
        "usage_before_signup": F.when(F.col("signups").isNotNull(), early * F.col("n_rows")),
    }
    return months.join(never_broadcast(signups), "customer_id", "left").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(name) for name, c in failures.items()])


def run_data_tests(customers_clean: DataFrame, staged: DataFrame, usage_clean: DataFrame,
                   dimension: DataFrame, month_fact: DataFrame, event_fact: DataFrame,
                   settings: Settings = DEFAULT) -> DataFrame:
    """The 23 declared data tests: failures, severity and status for each.

    Every test is reduced to a one-row count and the rows are unioned, so the whole suite is a
    single Spark job whose only driver-bound output is 23 rows.
    """
    plans = tuple(p[0] for p in settings.plans)

    def unique(df: DataFrame, col: str) -> DataFrame:
        # Only counted, so 128 bits stand for a key that may be a long text.
        digest = [F.xxhash64(F.lit(seed), col).alias(f"_{seed}") for seed in (1, 2)]
        return (df.where(F.col(col).isNotNull()).groupBy(*digest)
                .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1))

    def orphans(df: DataFrame, parent: DataFrame) -> DataFrame:
        # Counted by customer first, which combines before the shuffle however many rows a customer has.
        rows = df.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n"))
        return rows.join(never_broadcast(parent.select("customer_id").distinct()), "customer_id", "left_anti")

    def accepted(df: DataFrame, col: str, values: tuple[str, ...]) -> DataFrame:
        return df.where(F.col(col).isNotNull() & ~F.col(col).isin(*values)).select(col) \
            .distinct()

    tests: list[tuple[str, str, DataFrame]] = [
        ("clean_customers.customer_id.unique", "error", unique(customers_clean, "customer_id")),
        ("clean_customers.initial_plan.accepted_values", "error",
         accepted(customers_clean, "initial_plan", plans)),
        ("stage_subscription_events.event_id.unique", "error", unique(staged, "event_id")),
        ("stage_subscription_events.customer_id.relationships", "error",
         orphans(staged, customers_clean)),
        ("stage_subscription_events.event_type.accepted_values", "error",
         accepted(staged, "event_type", EVENT_TYPES)),
        ("customer_dimension.customer_id.unique", "error", unique(dimension, "customer_id")),
        ("customer_month_fact.customer_month_key.unique", "error",
         unique(month_fact, "customer_month_key")),
        ("customer_month_fact.customer_id.relationships", "error",
         orphans(month_fact, dimension)),
        ("subscription_event_fact.event_id.unique", "error", unique(event_fact, "event_id")),
        ("subscription_event_fact.customer_id.relationships", "error",
         orphans(event_fact, dimension)),
        ("events_before_signup", "warn", check_events_before_signup(staged, customers_clean)),
    ]
    required = {
        "clean_customers": (customers_clean, ("customer_id", "signup_date")),
        "stage_subscription_events": (staged, ("event_id", "event_date")),
        "customer_dimension": (dimension, ("customer_id",)),
        "customer_month_fact": (month_fact, ("customer_month_key",)),
        "subscription_event_fact": (event_fact, ("event_id",)),
    }

    def missing(table: str, df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        return counts.unpivot([], list(columns), "column", "failures").select(
            F.concat(F.lit(f"{table}."), "column", F.lit(".not_null")).alias("test_name"),
            F.lit("error").alias("severity"), "failures")

    def failures(name: str) -> Column:
        return F.coalesce(F.sum("_n"), F.lit(0)) if name.endswith(".relationships") else F.count(F.lit(1))

    counts = [df.agg(failures(name).cast("long").alias("failures"))
              .select(F.lit(name).alias("test_name"), F.lit(sev).alias("severity"), "failures")
              for name, sev, df in tests]
    counts += [missing(table, *what) for table, what in required.items()]
    on_usage = usage_test_counts(usage_clean, customers_clean)
    counts.append(on_usage.unpivot([], [f"`{c}`" for c in on_usage.columns], "test_name", "failures").select(
        "test_name", F.when(F.col("test_name") == "usage_before_signup", "warn").otherwise("error").alias("severity"),
        "failures"))
    out = _union(counts)
    status = (F.when(F.col("failures") == 0, F.lit("pass"))
              .when(F.col("severity") == "warn", F.lit("warn")).otherwise(F.lit("fail")))
    return out.select("test_name", "severity", "failures", status.alias("status"))


# ---------------------------------------------------------------- reports

def data_quality_profile(customers: DataFrame, events: DataFrame, usage: DataFrame,
                         customers_clean: DataFrame, deduped: DataFrame, staged: DataFrame,
                         after_churn: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Counts of each known defect in the three raw feeds, all 20 metrics always present.

    Each table is profiled by one aggregate whose row is then unpivoted into metric rows.
    """
    catalogue_lower = [p[0].lower() for p in settings.plans]
    catalogue = [p[0] for p in settings.plans]

    def miscased(c: Column) -> Column:
        return F.lower(c).isin(*catalogue_lower) & ~c.isin(*catalogue)

    def date_counts(raw: str) -> list[Column]:
        cols = [F.count_if(format_matches(raw, pattern)
                           & F.try_to_date(F.trim(F.col(raw)), fmt).isNotNull()).alias(name)
                for name, pattern, fmt in DATE_FORMATS]
        cols.append(F.count_if(parse_mixed_date(raw).isNull()).alias("date_unparsed"))
        return cols

    cust = customers.agg(
        F.count(F.lit(1)).alias("rows"), *date_counts("signup_date"),
        F.count_if(miscased(strip_blank("initial_plan"))).alias("plan_miscased"))

    n_dedup = deduped.agg(F.count(F.lit(1))).scalar()
    n_after = after_churn.agg(F.sum("n_events_after_churn")).scalar()
    stage_counts = staged.agg(
        F.count_if(miscased(F.col("plan_from")) | miscased(F.col("plan_to")))
        .alias("plan_miscased"),
        F.count_if(F.col("event_type_matches_derived") == F.lit(False)).alias("mislabeled"),
        F.count_if((F.col("derived_direction") == "no_change")
                   & F.col("event_type").isin("upgrade", "downgrade")).alias("no_op_changes"))
    ev_raw = events.agg(F.count(F.lit(1)).alias("rows"), *date_counts("event_date"))
    ev = ev_raw.select(
        "rows", (F.col("rows") - n_dedup).alias("duplicate_rows"), "date_iso", "date_us",
        "date_dmy", "date_unparsed",
        stage_counts.select("plan_miscased").scalar().alias("plan_miscased"),
        stage_counts.select("mislabeled").scalar().alias("mislabeled"),
        stage_counts.select("no_op_changes").scalar().alias("no_op_changes"),
        F.coalesce(n_after, F.lit(0)).alias("events_after_churn"))

    per_pair = usage.groupBy("customer_id", "usage_month").agg(F.count(F.lit(1)).alias("_n"))
    per_id = per_pair.groupBy("customer_id").agg(F.sum("_n").alias("_n"))
    unknown = per_id.join(never_broadcast(customers_clean.select("customer_id").distinct()),
                          "customer_id", "left_anti").agg(F.sum("_n")).scalar()
    n_pairs = per_pair.agg(F.count(F.lit(1))).scalar()
    us = usage.agg(F.count(F.lit(1)).alias("rows"),
                   F.count_if(F.col("monthly_logins").isNull()).alias("null_logins")) \
        .select("rows", "null_logins", (F.col("rows") - n_pairs).alias("repeated_customer_months"),
                F.coalesce(unknown, F.lit(0)).alias("unknown_customer_rows"))

    def long_form(df: DataFrame, table: str) -> DataFrame:
        cols = df.columns
        return (df.select(*[F.col(c).cast("long") for c in cols])
                .unpivot([], cols, "metric", "value")
                .select(F.lit(table).alias("table_name"), "metric", "value"))

    return _union([long_form(cust, "customers"), long_form(ev, "subscription_events"),
                   long_form(us, "usage_events")])


def late_arrival_report(events: DataFrame, usage: DataFrame) -> DataFrame:
    """How late rows land, in months after their business month, with the worst lag in days."""
    def lateness(df: DataFrame, table: str, business: Column) -> DataFrame:
        # The UTC calendar day of the landing instant, whatever the session time zone.
        loaded = F.date_add(F.lit("1970-01-01").cast("date"),
                            F.floor(F.col("loaded_at").cast("long") / 86400).cast("int"))
        return (df.select(business.alias("_b"), loaded.alias("_l"))
                .select((month_index("_l") - month_index("_b")).alias("months_late"),
                        F.datediff("_l", "_b").alias("_days"))
                .groupBy("months_late")
                .agg(F.count(F.lit(1)).cast("long").alias("n_rows"),
                     F.max("_days").cast("long").alias("max_days_late"))
                .select(F.lit(table).alias("table_name"), "months_late", "n_rows",
                        "max_days_late"))

    ev = lateness(events, "subscription_events", parse_mixed_date("event_date"))
    us = lateness(usage, "usage_events",
                  F.to_date(F.concat(F.col("usage_month"), F.lit("-01")), "yyyy-MM-dd"))
    return ev.unionByName(us)


def usage_correction_report(usage: DataFrame) -> DataFrame:
    """Customer-months delivered more than once, with distinct versions and landing times."""
    version = F.struct("monthly_logins", "active_users", "support_tickets")
    # Versions are first reduced per pair and version map-side, then counted per pair.
    per_version = (usage.groupBy("customer_id", "usage_month", version.alias("_v"))
                   .agg(F.count(F.lit(1)).alias("_n"), F.min("loaded_at").alias("_first"),
                        F.max("loaded_at").alias("_last")))
    return (per_version.groupBy("customer_id", "usage_month")
            .agg(F.sum("_n").cast("long").alias("n_rows"),
                 F.count(F.lit(1)).cast("long").alias("n_versions"),
                 F.min("_first").alias("first_loaded_at"),
                 F.max("_last").alias("last_loaded_at"))
            .where(F.col("n_rows") > 1))


# ---------------------------------------------------------------- quarantine

def split_usage(usage: DataFrame, customers_clean: DataFrame) -> DataFrame:
    """Every raw usage row with ``reason``: the first quarantine reason, NULL when accepted.

    Reasons in order: unknown_customer, repeated_month (every row of a repeated pair),
    null_active_users.
    """
    columns = ["customer_id", "usage_month", "monthly_logins", "active_users", "support_tickets",
               "loaded_at"]
    rows = usage.select(*columns)
    known = customers_clean.select("customer_id").distinct()
    # Set aside first: the placeholder id has a large share of all rows in few months.
    placeholders = F.broadcast(orphan_hot_keys(rows, known, "customer_id"))
    aside = rows.join(placeholders, "customer_id", "left_semi").withColumn("reason", F.lit("unknown_customer"))
    rest = rows.join(placeholders, "customer_id", "left_anti") \
        .join(looked_up(known.withColumn("_known", F.lit(True))), "customer_id", "left") \
        .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("customer_id", "usage_month")))
    reason = (F.when(F.col("_known").isNull(), F.lit("unknown_customer"))
              .when(F.col("usage_month").isNotNull() & (F.col("_n") > 1), F.lit("repeated_month"))
              .when(F.col("active_users").isNull(), F.lit("null_active_users")))
    return aside.unionByName(rest.select(*columns, reason.alias("reason")))


def split_events(deduped: DataFrame, customers_clean: DataFrame) -> DataFrame:
    """Every deduplicated event with ``reason``: the first quarantine reason, NULL when accepted.

    Reasons in order: unknown_customer, unparsed_date, unknown_type, repeated_id (every row of an
    event id that occurs more than once).
    """
    known = customers_clean.select("customer_id").distinct() \
        .withColumn("_known", F.lit(True))
    flagged = skew_safe_join(deduped, known, "customer_id", "left")
    ids = (deduped.groupBy("event_id").agg(F.count(F.lit(1)).alias("_n"))
           .where(F.col("_n") > 1).select("event_id", F.lit(True).alias("_repeated")))
    flagged = flagged.join(never_broadcast(ids), "event_id", "left")
    etype = F.lower(strip_blank("event_type"))
    reason = (F.when(F.col("_known").isNull(), F.lit("unknown_customer"))
              .when(parse_mixed_date("event_date").isNull(), F.lit("unparsed_date"))
              .when(etype.isNull() | ~etype.isin(*EVENT_TYPES), F.lit("unknown_type"))
              .when(F.col("_repeated").isNotNull(), F.lit("repeated_id")))
    return flagged.select("event_id", "customer_id", "event_date", "event_type", "plan_from",
                          "plan_to", "cancellation_reason", reason.alias("reason"))
