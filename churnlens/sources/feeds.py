"""Reading the three raw feeds with declared schemas, dates kept as text.

Feeds may be Parquet (the lake copy) or headered CSV (the exports as delivered). Either way the
declared schema is applied, so a missing required column fails fast instead of surfacing as a
NULL column deep inside a job.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CUSTOMERS_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("signup_date", T.StringType()),
    T.StructField("initial_plan", T.StringType()),
    T.StructField("acquisition_channel", T.StringType()),
    T.StructField("industry", T.StringType()),
    T.StructField("company_size_employees", T.LongType()),
])

EVENTS_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("event_date", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("plan_from", T.StringType()),
    T.StructField("plan_to", T.StringType()),
    T.StructField("cancellation_reason", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

USAGE_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("usage_month", T.StringType()),
    T.StructField("monthly_logins", T.LongType()),
    T.StructField("active_users", T.LongType()),
    T.StructField("support_tickets", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "customers": CUSTOMERS_SCHEMA,
    "subscription_events": EVENTS_SCHEMA,
    "usage_events": USAGE_SCHEMA,
}

# Columns without which a feed cannot be processed at all; loaded_at only feeds lateness and
# incremental jobs, so a feed without it is still readable for a full rebuild.
REQUIRED: dict[str, tuple[str, ...]] = {
    "customers": ("customer_id", "signup_date", "initial_plan", "acquisition_channel",
                  "industry", "company_size_employees"),
    "subscription_events": ("event_id", "customer_id", "event_date", "event_type", "plan_from",
                            "plan_to", "cancellation_reason"),
    "usage_events": ("customer_id", "usage_month", "monthly_logins", "active_users",
                     "support_tickets"),
}


class MissingColumnError(ValueError):
    """A feed lacks a column its jobs depend on."""


@dataclass(frozen=True)
class Feeds:
    customers: DataFrame
    subscription_events: DataFrame
    usage_events: DataFrame


def conform(df: DataFrame, feed: str) -> DataFrame:
    """Check required columns and cast to the declared schema, in declared order.

    An absent optional column (``loaded_at``) is added as NULL so downstream code sees one shape.
    """
    schema = SCHEMAS[feed]
    present = set(df.columns)
    missing = [c for c in REQUIRED[feed] if c not in present]
    if missing:
        raise MissingColumnError(f"{feed} is missing required column(s): {', '.join(missing)}")
    cols = []
    for f in schema.fields:
        src = F.col(f.name) if f.name in present else F.lit(None)
        cols.append(src.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def _typed(name: str, to: T.DataType) -> Column:
    """A text column as the given type; a value that does not fit raises, whatever the session's mode."""
    text, value = F.col(name), F.col(name).try_cast(to)
    misfit = F.concat(F.lit(f"{name} does not hold "), text)
    return F.when(text.isNotNull() & value.isNull(), F.raise_error(misfit).cast(to)) \
        .otherwise(value).alias(name)


def read_feed(spark: SparkSession, path: str, feed: str, fmt: str = "parquet") -> DataFrame:
    """Read one feed from ``path`` (a file or folder) with its declared schema."""
    if feed not in SCHEMAS:
        raise ValueError(f"unknown feed {feed!r}; expected one of {sorted(SCHEMAS)}")
    if fmt == "csv":
        # Columns are matched by their header, which all files of an export must share; quoted values
        # may hold commas, quotes and newlines.
        raw = (spark.read.option("header", True).option("mode", "FAILFAST")
               .option("enforceSchema", False).option("multiLine", True).option("escape", '"').csv(path))
        types = {f.name: f.dataType for f in SCHEMAS[feed].fields}
        return conform(raw.select(*[_typed(c, types[c]) for c in raw.columns if c in types]), feed)
    return conform(spark.read.format(fmt).load(path), feed)


def require_load_times(df: DataFrame, feed: str) -> DataFrame:
    """``df`` itself; raises if a row has no ``loaded_at``, which incremental jobs select rows by."""
    if df.where(F.col("loaded_at").isNull()).limit(1).count():
        raise MissingColumnError(f"{feed} has rows without loaded_at")
    return df


def feed_path(folder: str, feed: str, fmt: str = "parquet") -> str:
    return os.path.join(folder, f"{feed}.{fmt}")


def read_feeds(spark: SparkSession, folder: str, fmt: str = "parquet") -> Feeds:
    """Read ``customers``, ``subscription_events`` and ``usage_events`` from one folder."""
    return Feeds(
        customers=read_feed(spark, feed_path(folder, "customers", fmt), "customers", fmt),
        subscription_events=read_feed(
            spark, feed_path(folder, "subscription_events", fmt), "subscription_events", fmt),
        usage_events=read_feed(spark, feed_path(folder, "usage_events", fmt), "usage_events", fmt),
    )
