"""Session settings suited to the jobs, and tables in the shared output folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed for. Adaptive execution coalesces small shuffle partitions,
# turns joins whose runtime size is small into broadcasts, and splits skewed shuffle partitions.
# On a large cluster, set spark.sql.shuffle.partitions generously (about total shuffle bytes /
# 256 MB, e.g. several tens of thousands for the usage feed at 100 TB) and let adaptive
# execution coalesce towards the advisory size below.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Usage dealt by customer is not dealt anew for a join by customer and month.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    # Keeps the state of streams on disk instead of in the executors' memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def builder(master: str | None = None, app_name: str = "churnlens",
            conf: dict[str, str] | None = None) -> SparkSession.Builder:
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        b = b.config(k, v)
    return b


def output_root(spark: SparkSession, name: str) -> str:
    """A folder for a job's tables that all machines share: under ``spark.churnlens.output.dir`` if that
    is set, else under the checkpoint folder, else under Spark's warehouse folder."""
    base = spark.conf.get("spark.churnlens.output.dir", None)
    if not base:
        ckpt = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
        base = os.path.join(ckpt, "churnlens-output") if ckpt else os.path.join(
            spark.conf.get("spark.sql.warehouse.dir"), "churnlens")
    return os.path.join(base, name)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet to the shared folder and return the written table.

    What builds on it reads only the columns it needs instead of computing the plan again, and a lost
    executor takes nothing with it.
    """
    path = output_root(df.sparkSession, f"steps/{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
