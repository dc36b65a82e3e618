"""Distinct active customers of any span of months, from small stored summaries.

Distinct counts of months cannot be added up, as most customers are active in several. So each month and channel
keeps a HyperLogLog sketch of its customers; sketches of several months or channels merge without loss.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.config import DEFAULT, Settings
from churnlens.operators.skew import never_broadcast

# 2^15 registers, 32 KB a sketch: a standard error of about 0.6%.
LOG_REGISTERS = 15


def add_months(dimension: DataFrame, month_fact: DataFrame, path: str) -> DataFrame:
    """Summarise the active customers of the months that the store at ``path`` lacks, and return the store.

    Months already there are neither read from the fact nor written again; if their usage was corrected since,
    begin a new store. Rows without a month only name the channels, so that one without active customers counts
    as zero.
    """
    active = month_fact.where("is_active").select("customer_id", "calendar_month")
    if _exists(dimension.sparkSession, path):
        known = [r[0] for r in read_summaries(dimension.sparkSession, path).where("calendar_month is not null")
                 .select("calendar_month").distinct().collect()]         # at most the calendar's months
        active = active.where(~F.col("calendar_month").isin(known)) if known else active
    member = F.when(F.col("calendar_month").isNotNull(), F.col("customer_id"))
    (dimension.select("customer_id", "acquisition_channel").join(never_broadcast(active), "customer_id", "left")
     .groupBy("calendar_month", "acquisition_channel").agg(F.hll_sketch_agg(member, LOG_REGISTERS).alias("customers"))
     .write.mode("append").partitionBy("calendar_month").parquet(path))
    return read_summaries(dimension.sparkSession, path)


def _exists(spark: SparkSession, path: str) -> bool:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(path, "_SUCCESS"))
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("acquisition_channel string, customers binary, calendar_month date").parquet(path)


def active_customers_any_period(summaries: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Estimated distinct active customers of every period of calendar months, for each channel and for all.

    The row without a channel counts all customers. Only the summaries are read: at most one for each month and
    channel, which are merged month by month from every first month on.
    """
    def by_month(rows: DataFrame, *keys: str) -> DataFrame:
        merged = rows.groupBy(*keys, "calendar_month").agg(F.hll_union_agg("customers").alias("customers"))
        entry = F.when(F.col("calendar_month").isNotNull(), F.struct("calendar_month", "customers"))
        return merged.groupBy(*keys).agg(F.map_from_entries(F.collect_list(entry)).alias("months"))

    everyone = by_month(summaries).select(F.lit(None).cast("string").alias("acquisition_channel"), "months")
    channels = by_month(summaries.where("acquisition_channel is not null"), "acquisition_channel")
    calendar = F.sequence(F.lit(settings.calendar_start), F.lit(settings.calendar_end), F.expr("INTERVAL 1 MONTH"))

    def merge(so_far, month):
        last, new = F.try_element_at(so_far, F.lit(-1)), F.try_element_at(F.col("months"), month)
        return F.array_append(so_far, F.coalesce(F.hll_union(last, new), last, new))

    ahead = F.expr("slice(calendar, first + 1, size(calendar))")
    return (everyone.unionByName(channels).withColumn("calendar", calendar)
            .select("*", F.posexplode("calendar").alias("first", "first_month"))
            .select("acquisition_channel", "first_month", F.explode(F.arrays_zip(
                ahead.alias("last_month"),
                F.aggregate(ahead, F.array().cast("array<binary>"), merge).alias("customers"))).alias("period"))
            .select("acquisition_channel", "first_month", "period.last_month",
                    F.coalesce(F.hll_sketch_estimate("period.customers"), F.lit(0)).cast("long")
                    .alias("est_active_customers")))
