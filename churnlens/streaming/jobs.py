"""Structured Streaming jobs over the event and usage feeds.

Every query keeps its progress (source offsets, and state where it has any) in a checkpoint
folder, so a restarted query resumes where it stopped without losing or repeating rows.

* ``dedupe_event_stream`` keeps the distinct events with Spark's streaming deduplication: the
  seven business columns' digest is the state key, held in the state store and checkpointed with the
  offsets. Repeats may arrive arbitrarily late, so the state has no watermark.
* The scoring, MRR and alert streams must revise the past when late rows arrive. Each
  micro-batch is first landed under a folder named by its batch id (a replayed batch overwrites
  its own folder, so landing is idempotent). Then only the customer hash buckets that the batch
  touches are recomputed from everything landed so far and rewritten with dynamic partition
  overwrite. Work per batch grows with the customers it touches, not with the table.
"""

from __future__ import annotations

import math
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnlens.config import DEFAULT, Settings
from churnlens.operators import analyses, cleaning, lifecycle, marts, usage
from churnlens.operators.skew import ROWS_PER_TASK, looked_up
from churnlens.session import stored
from churnlens.sources.feeds import SCHEMAS, read_feed
from churnlens.sources.marts import _hadoop_fs, _read_text, _write_text

BUCKET = "_bucket"
# Customer hash buckets of maintained tables; a micro-batch rewrites only those it touches.
BUCKETS = 64


def read_feed_stream(spark: SparkSession, folder: str, feed: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """A feed as a stream, with every file it has.

    A feed is a landing directory ``folder/feed``, a Parquet folder ``folder/feed.parquet`` or a
    single file of that name; which of them it is, is asked of the store that holds it.
    """
    reader = spark.readStream.schema(SCHEMAS[feed])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    for path in (os.path.join(folder, feed), os.path.join(folder, f"{feed}.parquet")):
        fs, at = _hadoop_fs(spark, path)
        if fs.exists(at) and fs.getFileStatus(at).isDirectory():
            return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{feed}.parquet").parquet(folder)


def _bucket(col: str = "customer_id") -> F.Column:
    return F.pmod(F.xxhash64(col), F.lit(BUCKETS))


def _by_bucket(df: DataFrame, n_rows: int) -> DataFrame:
    """A bucketed table dealt so that each task writes one file of one bucket, with about ``ROWS_PER_TASK`` rows at most."""
    parts = math.ceil(n_rows / ROWS_PER_TASK / BUCKETS) or 1
    part = F.col(BUCKET) * parts + F.pmod(F.hash("customer_id"), F.lit(parts))
    return df.repartitionById(BUCKETS * parts, part.cast("int"))


def _overwrite_buckets(df: DataFrame, path: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BUCKET).parquet(path))


def _with_sentinels(df: DataFrame, buckets: list[int]) -> DataFrame:
    """Rows tagged with their bucket, plus one marker row (NULL customer) per touched bucket so
    that a bucket whose rows all disappear is still rewritten, as empty."""
    markers = df.sparkSession.range(1).select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in df.schema.fields],
        F.explode(F.array(*[F.lit(b).cast("long") for b in buckets])).alias(BUCKET))
    return df.withColumn(BUCKET, _bucket()).unionByName(markers)


def _live(df: DataFrame) -> DataFrame:
    """A bucketed table without its marker rows and bucket column."""
    return df.where(F.col("customer_id").isNotNull()).drop(BUCKET)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, at = _hadoop_fs(spark, path)
    return fs.exists(at)


def _read_buckets(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None if it has not been written yet."""
    return spark.read.parquet(path) if path_exists(spark, path) else None


def run_to_end(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------- event dedupe

def dedupe_event_stream(spark: SparkSession, folder: str, root: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the event feed into a table of distinct events under ``root``.

    Runs until the currently available input is processed; calling it again resumes from the
    checkpoint. Returns the table as written.
    """
    src = read_feed_stream(spark, folder, "subscription_events", max_files_per_trigger)
    # The state then holds digests, not texts that can be long.
    key = F.sha2(F.to_json(F.struct(*cleaning.EVENT_COLUMNS)), 256)
    distinct = (src.select(*cleaning.EVENT_COLUMNS).withColumn("_key", key)
                .dropDuplicates(["_key"]).drop("_key"))
    out = os.path.join(root, "distinct_events")
    q = (distinct.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", os.path.join(root, "_checkpoint"))
         .trigger(availableNow=True).start(out))
    run_to_end(q)
    return spark.read.parquet(out)


# ---------------------------------------------------------------- usage scoring and alerts

def _land(batch: DataFrame, batch_id: int, path: str) -> None:
    """Write a micro-batch under its own folder, partitioned by customer bucket; a replayed
    batch overwrites exactly its own folder."""
    (batch.withColumn(BUCKET, _bucket()).write.mode("overwrite").partitionBy(BUCKET)
     .parquet(os.path.join(path, f"batch={batch_id}")))


def _touched_buckets(spark: SparkSession, path: str, batch_id: int) -> list[int]:
    """Buckets present in a landed batch: a folder listing, at most ``BUCKETS`` numbers."""
    names = _hadoop_list(spark, os.path.join(path, f"batch={batch_id}"))
    return sorted(int(n.split("=", 1)[1]) for n in names if n.startswith(f"{BUCKET}="))


def _hadoop_list(spark: SparkSession, folder: str) -> list[str]:
    fs, p = _hadoop_fs(spark, folder)
    return [st.getPath().getName() for st in fs.listStatus(p)] if fs.exists(p) else []


def _landed_rows(spark: SparkSession, path: str, buckets: list[int]) -> DataFrame:
    """Everything landed so far for the given buckets; other buckets' files are not read."""
    return (spark.read.option("basePath", path).parquet(path)
            .where(F.col(BUCKET).isin(buckets)).drop(BUCKET, "batch"))


def _rows_of_buckets(df: DataFrame, buckets: list[int]) -> DataFrame:
    return df.where(_bucket().isin(buckets))


def alerts_from_scores(scored: DataFrame, lifecycle_df: DataFrame,
                       below: float = 60.0) -> DataFrame:
    """First month a subscribed customer's health falls below ``below``, with that month's
    lowest score."""
    low = scored.where((F.col("health_score") < below) & F.col("usage_month").isNotNull())
    first = low.groupBy("customer_id").agg(F.min(F.struct("usage_month", "health_score")).alias("_first"))
    subscribed = lifecycle_df.where(~F.col("is_churned")).select("customer_id")
    return first.join(looked_up(subscribed), "customer_id", "left_semi").select(
        "customer_id", F.col("_first.usage_month").alias("first_alert_month"),
        F.col("_first.health_score").alias("alert_score"))


def subscription_lifecycle(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    """The customer lifecycle from the whole customer and event feeds."""
    customers = cleaning.clean_customers(read_feed(spark, os.path.join(
        folder, "customers.parquet"), "customers"))
    staged = cleaning.stage_subscription_events(read_feed(spark, os.path.join(
        folder, "subscription_events.parquet"), "subscription_events"), settings)
    return lifecycle.customer_lifecycle(customers, lifecycle.event_summary(staged), settings)


def _run_with_customers(spark: SparkSession, root: str, landed: str, customers: DataFrame,
                        start: Callable[[], StreamingQuery], recompute: Callable[[list[int]], None]) -> None:
    """Run a stream whose results also depend on a table of customers, then bring results up to date with it.

    ``customers`` is compared, bucket by bucket, with its state at the end of the last run, and the buckets
    that changed are recomputed, with or without new rows in the stream. If the last run didn't
    reach its end, nobody knows which customers its results are from, so all buckets are.
    """
    states, progress = os.path.join(root, "customer_states"), os.path.join(root, "_run.txt")
    finished = _read_text(spark, progress) == "finished"
    has_landed = path_exists(spark, landed)
    before = _read_buckets(spark, states) if finished else None
    _write_text(spark, progress, "running")
    run_to_end(start())
    now = stored(customers.groupBy(_bucket().alias(BUCKET)).agg(
        F.sum(F.xxhash64(*customers.columns).cast("decimal(38,0)")).alias("state")), "customer-states")
    if before is not None:
        changed = now.join(before.withColumnRenamed("state", "old"), BUCKET, "full").where(
            ~F.col("state").eqNullSafe(F.col("old"))).select(BUCKET).collect()
        recompute(sorted(r[0] for r in changed))
    elif has_landed:
        recompute(list(range(BUCKETS)))
    now.write.mode("overwrite").parquet(states)
    _write_text(spark, progress, "finished")


def score_usage_stream(spark: SparkSession, folder: str, root: str,
                       settings: Settings = DEFAULT, with_alerts: bool = False,
                       max_files_per_trigger: int | None = None) -> dict[str, DataFrame]:
    """Maintain the scored monthly usage (and optionally risk alerts) from the usage stream.

    Customers and events are read in full. Late or corrected usage rows change the baseline,
    slope and score of other months of the same customer, so each batch recomputes the whole
    history of the customers in the buckets it touches. Buckets whose customers changed since the
    last run, for example by a cancellation, are recomputed too, with or without new usage. Without any
    usage the tables are empty.
    """
    lc = stored(subscription_lifecycle(spark, folder, settings), "lifecycle")
    landed = os.path.join(root, "landed_usage")
    scored_path = os.path.join(root, "customer_month_usage")
    alerts_path = os.path.join(root, "risk_alerts")

    def scored_rows(history: DataFrame) -> DataFrame:
        return usage.score_usage(usage.align_usage(cleaning.clean_usage(history), lc), settings)

    def process(batch: DataFrame, batch_id: int) -> None:
        # Scores don't depend on the time of loading, which would fill half of what is landed.
        _land(batch.drop("loaded_at"), batch_id, landed)
        score(_touched_buckets(spark, landed, batch_id))

    def score(buckets: list[int]) -> None:
        if not buckets or not path_exists(spark, landed):
            return
        history = _landed_rows(spark, landed, buckets)
        n_rows = history.count()
        _overwrite_buckets(_by_bucket(_with_sentinels(scored_rows(history), buckets), n_rows), scored_path)
        if with_alerts:
            scored = _live(spark.read.parquet(scored_path).where(F.col(BUCKET).isin(buckets)))
            alerts = _with_sentinels(alerts_from_scores(scored, lc), buckets)
            _overwrite_buckets(_by_bucket(alerts, 0), alerts_path)

    def start() -> StreamingQuery:
        src = read_feed_stream(spark, folder, "usage_events", max_files_per_trigger)
        return (src.writeStream.foreachBatch(process)
                .option("checkpointLocation", os.path.join(root, "_checkpoint"))
                .trigger(availableNow=True).start())

    _run_with_customers(spark, root, landed, lc, start, score)
    found = _read_buckets(spark, scored_path)
    scores = _live(found) if found is not None else scored_rows(spark.createDataFrame([], SCHEMAS["usage_events"]))
    out = {"customer_month_usage": scores}
    if with_alerts:
        found = _read_buckets(spark, alerts_path)
        out["risk_alerts"] = _live(found) if found is not None else alerts_from_scores(scores, lc)
    return out


# ---------------------------------------------------------------- MRR movements

def mrr_stream(spark: SparkSession, folder: str, root: str, settings: Settings = DEFAULT,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintain monthly MRR movements from the event stream, customers read in full.

    A late cancellation can turn a customer's earlier events into after-churn events, so each
    batch recomputes the events of the customers in the buckets it touches from every event landed so
    far (deduplicated as in staging). What is kept of a bucket are its sums by month and movement, so the
    movements of all customers are quickly added up. Customers that changed since the last run are
    taken into account with or without new events.
    """
    customers = stored(cleaning.clean_customers(read_feed(spark, os.path.join(
        folder, "customers.parquet"), "customers")), "customers")
    landed = os.path.join(root, "landed_events")
    sums_path = os.path.join(root, "event_movements")
    moves_path = os.path.join(root, "mrr_movements")
    new_business = stored(analyses.mrr_movements(
        analyses.new_business_contributions(customers, settings)), "new-business")

    def recompute(buckets: list[int]) -> None:
        if buckets and path_exists(spark, landed):
            staged = cleaning.stage_subscription_events(_landed_rows(spark, landed, buckets), settings)
            lc = lifecycle.customer_lifecycle(_rows_of_buckets(customers, buckets),
                                              lifecycle.event_summary(staged), settings)
            events = analyses.event_contributions(marts.subscription_event_fact(staged, lc, settings))
            sums = events.groupBy(_bucket().alias(BUCKET), "month", "movement").agg(
                F.sum("mrr_change").alias("mrr_change"))
            # A row without a movement stands for each bucket, so that an emptied one is rewritten too.
            marks = spark.createDataFrame([(b, None, None, None) for b in buckets],
                                          f"{BUCKET} long, month string, movement string, mrr_change long")
            _overwrite_buckets(stored(sums.unionByName(marks), "event-movements"), sums_path)
        publish()

    def publish() -> None:
        sums = _read_buckets(spark, sums_path)
        moves = new_business if sums is None else new_business.unionByName(
            sums.where("movement is not null").select(*new_business.columns))
        analyses.mrr_movements(moves).write.mode("overwrite").parquet(moves_path)

    def process(batch: DataFrame, batch_id: int) -> None:
        _land(batch, batch_id, landed)
        recompute(_touched_buckets(spark, landed, batch_id))

    def start() -> StreamingQuery:
        src = read_feed_stream(spark, folder, "subscription_events", max_files_per_trigger)
        return (src.writeStream.foreachBatch(process)
                .option("checkpointLocation", os.path.join(root, "_checkpoint"))
                .trigger(availableNow=True).start())

    _run_with_customers(spark, root, landed, customers, start, recompute)
    publish()
    return spark.read.parquet(moves_path)
