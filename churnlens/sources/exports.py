"""Importing the CSV exports, the form in which the source systems deliver, as typed feed tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.sources.feeds import REQUIRED, feed_path, read_feed


def import_exports(spark: SparkSession, folder: str, root: str) -> dict[str, DataFrame]:
    """Store the exports ``customers.csv``, ``subscription_events.csv`` and ``usage_events.csv`` of
    ``folder`` (files, or folders of headed files) as Parquet feeds under ``root`` and return them.

    ``root`` can then be given to every job as its folder of feeds. Fails on a missing column and on a
    value that does not fit its column's type. A file with quoted line breaks cannot be split, so large
    exports should come as several files.
    """
    tables = {}
    for feed in REQUIRED:
        path = os.path.join(root, f"{feed}.parquet")
        rows = read_feed(spark, feed_path(folder, feed, "csv"), feed, "csv")
        rows.select(*REQUIRED[feed]).write.mode("overwrite").parquet(path)
        tables[feed] = spark.read.parquet(path)
    return tables


def profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, filled values (neither NULL nor empty) and distinct filled values of every column."""
    out = None
    for name, df in tables.items():
        filled = {c: F.when(F.col(c).cast("string") != "", F.col(c)) for c in df.columns}
        counts = df.agg(F.count(F.lit(1)).alias("n_rows"), F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.count(v).alias("n_filled"),
                     F.count_distinct(v).alias("n_distinct")) for c, v in filled.items()]).alias("_all"))
        rows = (counts.select("n_rows", F.explode("_all").alias("_c"))
                .select(F.lit(name).alias("table_name"), "_c.column_name", "n_rows", "_c.n_filled",
                        "_c.n_distinct"))
        out = rows if out is None else out.unionByName(rows)
    return out
