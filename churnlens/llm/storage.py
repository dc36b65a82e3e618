"""Intermediate tables in the folder that the driver and all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators.skew import never_broadcast

BROADCAST_ROWS = 500_000


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder name under ``spark.checkpoint.dir``, or under the warehouse if that is unset."""
    base = (spark.conf.get("spark.checkpoint.dir", None)
            or spark.sparkContext.getCheckpointDir()
            or spark.conf.get("spark.sql.warehouse.dir"))
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet and return the written table.

    Later steps then read its few columns instead of running the plan again, and an executor
    that is lost takes nothing with it.
    """
    path = shared_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_stored(left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """Join a large table with a stored table of a few narrow columns.

    The stored table is counted first: up to ``BROADCAST_ROWS`` rows it is sent to every executor,
    and the large side is not shuffled; beyond that both sides are.
    """
    small = right.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    return left.join(F.broadcast(right) if small else never_broadcast(right), on, how)
