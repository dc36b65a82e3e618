"""Incremental maintenance: quarantine splits, usage upserts, feed ingestion, mart refreshes.

Stored tables are plain Parquet folders. Every run writes its output under a run-specific folder
and then records a small commit file; readers only see committed runs. A run that stops midway
leaves an uncommitted folder that the next run with the same number overwrites, so reruns never
lose or double rows.

Upserts rewrite only the hash buckets of the keys a batch touches,
so the work of a batch grows with the batch, not with the table.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.config import DEFAULT, Settings
from churnlens.operators import cleaning, quality
from churnlens.operators.skew import never_broadcast
from churnlens.session import stored
from churnlens.sources.feeds import USAGE_SCHEMA, Feeds, read_feeds, require_load_times
from churnlens.sources.marts import CURRENT, _hadoop_fs, _read_text, _write_text

BUCKET = "_bucket"
# Hash buckets of a stored upsert table; a batch rewrites only the buckets its keys fall in.
DEFAULT_BUCKETS = 64


def _list(spark: SparkSession, path: str) -> list[str]:
    fs, p = _hadoop_fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


# ---------------------------------------------------------------- quarantine

def quarantine_usage(spark: SparkSession, usage: DataFrame, customers_clean: DataFrame,
                     root: str) -> DataFrame:
    """Write accepted usage rows and quarantined rows (with reason) as two tables under ``root``;
    return the quarantined rows."""
    split = stored(quality.split_usage(usage, customers_clean), "split-usage")
    split.where(F.col("reason").isNull()).drop("reason") \
        .write.mode("overwrite").parquet(os.path.join(root, "accepted_usage"))
    split.where(F.col("reason").isNotNull()) \
        .write.mode("overwrite").parquet(os.path.join(root, "quarantined_usage"))
    return spark.read.parquet(os.path.join(root, "quarantined_usage"))


def quarantine_events(spark: SparkSession, deduped: DataFrame, customers_clean: DataFrame,
                      root: str) -> DataFrame:
    """Write accepted and quarantined deduplicated events under ``root``; return the
    quarantined rows."""
    split = stored(quality.split_events(deduped, customers_clean), "split-events")
    split.where(F.col("reason").isNull()).drop("reason") \
        .write.mode("overwrite").parquet(os.path.join(root, "accepted_events"))
    split.where(F.col("reason").isNotNull()) \
        .write.mode("overwrite").parquet(os.path.join(root, "quarantined_events"))
    return spark.read.parquet(os.path.join(root, "quarantined_events"))


# ---------------------------------------------------------------- usage upsert

USAGE_KEY = ("customer_id", "usage_month")


def latest_delivery(usage: DataFrame) -> DataFrame:
    """One row per customer and month: the greatest ``loaded_at`` wins, ties by the greater
    logins, users and tickets (NULL lowest).

    A max over a struct is associative, commutative and idempotent, so merging batches in any
    split or order, or merging one twice, gives the same table. It combines map-side, so even the
    placeholder tenant's many rows per month reduce before the shuffle.
    """
    best = F.max(F.struct("loaded_at", "monthly_logins", "active_users", "support_tickets"))
    return (usage.groupBy(*USAGE_KEY).agg(best.alias("_b"))
            .select(*USAGE_KEY, F.col("_b.monthly_logins").alias("monthly_logins"),
                    F.col("_b.active_users").alias("active_users"),
                    F.col("_b.support_tickets").alias("support_tickets"),
                    F.col("_b.loaded_at").alias("loaded_at")))


def _usage_folders(spark: SparkSession, table: str) -> dict:
    """The table's number of buckets and the folder that holds each bucket's current rows."""
    text = _read_text(spark, os.path.join(table, CURRENT))
    return json.loads(text) if text else {"buckets": None, "folders": {}}


def merge_usage_batch(spark: SparkSession, table: str, batch: DataFrame,
                      buckets: int = DEFAULT_BUCKETS) -> None:
    """Upsert a batch of usage deliveries into the table at ``table``.

    Only the buckets of the batch's customers are read and merged. They are written to a new folder,
    and one small file then switches readers to it, so a stopped run leaves the table as it was. The
    table keeps the number of buckets it was made with; choose it so that a bucket has some 100 MB.
    """
    now = _usage_folders(spark, table)
    bucket = F.pmod(F.xxhash64("customer_id"), F.lit(now["buckets"] or buckets))
    batch = batch.select(*USAGE_KEY, "monthly_logins", "active_users", "support_tickets", "loaded_at")
    touched = {str(r[0]) for r in batch.select(bucket).distinct().collect()}
    rows = batch
    if old := [folder for number, folder in now["folders"].items() if number in touched]:
        rows = batch.unionByName(spark.read.schema(batch.schema).parquet(*old))
    version = os.path.join(table, f"v={uuid.uuid4().hex}")
    latest_delivery(rows).withColumn(BUCKET, bucket).write.partitionBy(BUCKET).parquet(version)
    folders = now["folders"] | {n: os.path.join(version, f"{BUCKET}={n}") for n in touched}
    _write_text(spark, os.path.join(table, CURRENT),
                json.dumps({"buckets": now["buckets"] or buckets, "folders": folders}))


def read_usage_table(spark: SparkSession, table: str) -> DataFrame:
    """The table's current rows, one per customer and month."""
    folders = _usage_folders(spark, table)["folders"].values()
    return spark.read.parquet(*folders) if folders else spark.createDataFrame([], USAGE_SCHEMA)


# ---------------------------------------------------------------- feed ingestion

RAW_EVENT_COLUMNS = cleaning.EVENT_COLUMNS


def _day_sums(rows: DataFrame, columns: list[str], name: str) -> DataFrame:
    """Number of rows and sums of their hashes for each day of loading: equal if the day has the same rows."""
    # A hash skips NULLs, so it is also told where they are.
    values = [*columns, *[F.isnull(c) for c in columns]]
    sums = [F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(38,0)")) for seed in (1, 2)]
    return rows.groupBy("_day").agg(F.struct(F.count(F.lit(1)), *sums).alias(name))


def not_landed(feed: DataFrame, landed: DataFrame | None, columns: list[str]) -> DataFrame:
    """The feed's rows beyond those landed, with ``_copies``, how often each of them is to be landed.

    A day of loading of which nothing has landed is taken as it is, and a day that still has the same rows is left
    out. Only the rows of days that changed since are counted one by one. That count combines map-side, so even a
    group of identical rows holding a large share of a day is never in one task.
    """
    day = F.expr("unix_micros(loaded_at) div 86400000000").alias("_day")
    one = F.lit(1).cast("long")
    rows = feed.select(*columns, day)
    if landed is None:
        return rows.select(*columns, one.alias("_copies"))
    old = expand_copies(landed.select(*columns, "_copies")).select(*columns, day)
    days = stored(_day_sums(rows, columns, "now").join(_day_sums(old, columns, "before"), "_day", "left")
                  .where(~F.col("now").eqNullSafe(F.col("before")))
                  .select("_day", F.col("before").isNull().alias("is_new")), "changed-days")
    changed = days.where(~F.col("is_new"))
    counted = (rows.join(changed, "_day", "left_semi").withColumn("_copies", one)
               .unionByName(old.join(changed, "_day", "left_semi").withColumn("_copies", -one))
               .groupBy(*columns).agg(F.sum("_copies").alias("_copies")).where("_copies > 0"))
    return rows.join(days.where("is_new"), "_day", "left_semi").select(*columns, one.alias("_copies")).unionByName(counted)


def _committed_runs(spark: SparkSession, root: str) -> list[int]:
    return sorted(int(n.split(".")[0]) for n in _list(spark, os.path.join(root, "_commits"))
                  if n.endswith(".json"))


def expand_copies(df: DataFrame) -> DataFrame:
    """One row per copy of each stored row."""
    return df.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))) \
        .drop("_copy", "_copies")


def ingest_increment(spark: SparkSession, feeds: Feeds, cutoff, root: str) -> DataFrame:
    """Land feed rows with ``loaded_at`` up to ``cutoff`` that no committed run has processed.

    The durable record of processed rows is the rows that committed runs landed (see ``not_landed``),
    so rows arriving late with an old ``loaded_at`` are still picked up and no copy is landed twice. Staged events are deduplicated against everything staged before on
    the seven raw columns; staged usage keeps repeats, as full staging does.
    Returns row counts of the two staged tables.
    """
    runs = _committed_runs(spark, root)
    run = (runs[-1] + 1) if runs else 0
    cut = F.lit(cutoff).cast("timestamp")
    tables = {"events": (feeds.subscription_events, list(RAW_EVENT_COLUMNS) + ["loaded_at"]),
              "usage": (feeds.usage_events, ["customer_id", "usage_month", "monthly_logins",
                                             "active_users", "support_tickets", "loaded_at"])}
    for name, (df, cols) in tables.items():
        require_load_times(df, name)
        landed_dirs = [os.path.join(root, "landed", name, f"run={r}") for r in runs]
        landed = spark.read.parquet(*landed_dirs) if landed_dirs else None
        rows = not_landed(df.where(F.col("loaded_at") <= cut), landed, cols)
        landed_path = os.path.join(root, "landed", name, f"run={run}")
        rows.write.mode("overwrite").parquet(landed_path)
        new = spark.read.parquet(landed_path)
        if name == "events":
            key = F.sha2(F.to_json(F.struct(*RAW_EVENT_COLUMNS)), 256)
            raw = new.select(*RAW_EVENT_COLUMNS).distinct().withColumn("_raw_key", key)
            if landed_dirs:
                before = landed.select(key.alias("_raw_key"))
                raw = raw.join(never_broadcast(before), "_raw_key", "left_anti")
            cleaning.derive_direction(cleaning.clean_distinct_events(raw)).write.mode("overwrite").parquet(
                os.path.join(root, "staged_events", f"run={run}"))
        else:
            cleaning.clean_usage(expand_copies(new)) \
                .write.mode("overwrite").parquet(os.path.join(root, "staged_usage",
                                                              f"run={run}"))
    _write_text(spark, os.path.join(root, "_commits", f"{run}.json"),
                json.dumps({"run": run, "cutoff": str(cutoff)}))
    return staged_counts(spark, root)


def staged_table(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    dirs = [os.path.join(root, name, f"run={r}") for r in _committed_runs(spark, root)]
    return spark.read.parquet(*dirs) if dirs else None


def staged_counts(spark: SparkSession, root: str) -> DataFrame:
    events = staged_table(spark, root, "staged_events")
    usage = staged_table(spark, root, "staged_usage")
    n_events = events.count() if events is not None else 0
    n_usage = usage.count() if usage is not None else 0
    out = [("staged_events", n_events), ("staged_usage", n_usage)]
    return spark.createDataFrame(out, "table_name string, row_count long")


def last_cutoff(spark: SparkSession, root: str) -> str | None:
    text = _read_text(spark, os.path.join(root, "_LAST_CUTOFF.json"))
    return json.loads(text)["cutoff"] if text else None


def refresh_marts(spark: SparkSession, folder: str, cutoff, root: str,
                  settings: Settings = DEFAULT) -> DataFrame:
    """Bring the six marts under ``root`` up to date with feed rows landed up to ``cutoff``.

    Late rows can change any past month of a customer (baselines, slopes, cohorts), so the marts
    are rebuilt from all rows up to the cutoff and published atomically; a stopped run leaves
    the previous version in place. The cutoff processed last is remembered beside the marts.
    """
    from churnlens.plans.model import Model
    from churnlens.plans.warehouse import build_marts

    feeds = read_feeds(spark, folder)
    cut = F.lit(cutoff).cast("timestamp")
    events = require_load_times(feeds.subscription_events, "subscription_events")
    usage = require_load_times(feeds.usage_events, "usage_events")
    upto = Feeds(feeds.customers, events.where(F.col("loaded_at") <= cut),
                 usage.where(F.col("loaded_at") <= cut))
    paths = build_marts(Model(spark, upto, settings), root)
    _write_text(spark, os.path.join(root, "_LAST_CUTOFF.json"),
                json.dumps({"cutoff": str(cutoff)}))
    counts = [(name, spark.read.parquet(p).count()) for name, p in paths.items()]
    return spark.createDataFrame(counts, "table_name string, row_count long")
