"""Storing the six mart tables as Parquet and exposing them to ad hoc SQL.

Each mart is written to a fresh versioned folder and a small pointer file is switched only after
every mart has been written, so readers never see a half-written warehouse and a rerun after a
failure starts clean. Old versions are left in place for the operator to expire.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Mart tables in build order.
MART_TABLES: tuple[str, ...] = (
    "plan_dimension",
    "calendar_dimension",
    "customer_dimension",
    "customer_month_fact",
    "subscription_event_fact",
    "monthly_cohort_retention",
)

CURRENT = "_CURRENT.json"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file through Hadoop's file system API (works on any shared store).

    The new file replaces the old one in one step, so readers always find one of them.
    """
    fs, jpath = _hadoop_fs(spark, path)
    tmp = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path + "." + uuid.uuid4().hex)
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    option = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = gateway.new_array(option, 1)
    options[0] = option.OVERWRITE
    tmp, jpath = fs.makeQualified(tmp), fs.makeQualified(jpath)
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        jpath.toUri(), spark.sparkContext._jsc.hadoopConfiguration()).rename(tmp, jpath, options)


def _read_text(spark: SparkSession, path: str) -> str | None:
    fs, jpath = _hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def current_version(spark: SparkSession, root: str) -> dict | None:
    text = _read_text(spark, os.path.join(root, CURRENT))
    return json.loads(text) if text else None


def new_version() -> str:
    return uuid.uuid4().hex


def write_marts(spark: SparkSession, marts: dict[str, DataFrame], root: str,
                partition_by: dict[str, str] | None = None, version: str | None = None,
                publish_now: bool = True) -> dict[str, str]:
    """Write every mart under a version folder of ``root``, then publish that version.

    Returns the table-to-path map. With ``publish_now=False`` the caller publishes later, after
    adding tables of the same version.
    """
    version = version or new_version()
    paths: dict[str, str] = {}
    for name in MART_TABLES:
        if name not in marts:
            continue
        path = os.path.join(root, f"v={version}", name)
        # Hex keys fill much of a mart; Spark's default codec leaves them at twice their size.
        writer = marts[name].write.mode("overwrite").option("compression", "zstd")
        if partition_by and name in partition_by:
            writer = writer.partitionBy(partition_by[name])
        writer.parquet(path)
        paths[name] = path
    if publish_now:
        publish(spark, root, version, paths)
    return paths


def publish(spark: SparkSession, root: str, version: str, paths: dict[str, str]) -> None:
    """Point readers of ``root`` at the given version's tables."""
    _write_text(spark, os.path.join(root, CURRENT), json.dumps({"version": version,
                                                                "tables": paths}))


def load_marts(spark: SparkSession, root: str, register: bool = True) -> dict[str, DataFrame]:
    """Read the published marts; optionally register each as a temporary view of its name."""
    meta = current_version(spark, root)
    if meta is None:
        raise FileNotFoundError(f"no published marts under {root}")
    out = {}
    for name, path in meta["tables"].items():
        df = spark.read.parquet(path)
        if register:
            df.createOrReplaceTempView(name)
        out[name] = df
    return out
