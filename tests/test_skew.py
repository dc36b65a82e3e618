"""The skew-safe joins return exactly what plain joins return."""

import pytest
from pyspark.sql import functions as F

from churnlens.operators.skew import drop_orphan_hot_keys, hot_keys, skew_safe_join
from churnlens.testing import compare_frames


@pytest.fixture(scope="module")
def sides(spark):
    # One placeholder key holds most rows, one real customer is hot too, the rest are cold.
    big = (spark.range(6000).select(
        F.when(F.col("id") < 3000, F.lit("HOT-ORPHAN"))
        .when(F.col("id") < 4500, F.lit("HOT-REAL"))
        .otherwise(F.concat(F.lit("C"), (F.col("id") % 300).cast("string"))).alias("k"),
        F.col("id").alias("v")))
    big = big.unionByName(spark.createDataFrame([(None, -1)], "k string, v long"))
    small = spark.range(250).select(F.concat(F.lit("C"), F.col("id").cast("string")).alias("k"),
                                    (F.col("id") * 10).alias("w")) \
        .unionByName(spark.createDataFrame([("HOT-REAL", 7)], "k string, w long"))
    return big, small


def test_hot_keys_are_bounded(sides):
    big, _ = sides
    keys = {r.k for r in hot_keys(big, "k", max_keys=10, min_rows=100).collect()}
    assert keys == {"HOT-ORPHAN", "HOT-REAL"}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_safe_join_equals_join(sides, how):
    big, small = sides
    got = skew_safe_join(big, small, "k", how, max_keys=10, min_rows=100)
    want = big.join(small, "k", how)
    cols = want.columns
    assert compare_frames(got.select(*cols).toPandas(), want.toPandas()) is None


def test_orphan_hot_keys_are_dropped_before_the_join(sides):
    big, small = sides
    kept = drop_orphan_hot_keys(big, small, "k", max_keys=10, min_rows=100)
    assert kept.where("k = 'HOT-ORPHAN'").count() == 0
    assert kept.where("k = 'HOT-REAL'").count() == 1500
    got = kept.join(small, "k")
    want = big.join(small, "k")
    assert compare_frames(got.toPandas(), want.select(*got.columns).toPandas()) is None


def test_hot_customer_sequence_equals_window(spark):
    # One customer with 3,000 events (many sharing a day, some undated), others with a few.
    from pyspark.sql import Window

    from churnlens.operators.marts import subscription_event_fact

    ids = spark.range(3400)
    staged = ids.select(
        F.format_string("EVT-%010d", (F.col("id") * 7919) % 100003).alias("event_id"),
        F.when(F.col("id") < 3000, F.lit("HOT"))
        .otherwise(F.concat(F.lit("C"), (F.col("id") % 40).cast("string"))).alias("customer_id"),
        F.when(F.col("id") % 97 == 0, F.lit(None).cast("date"))
        .otherwise(F.date_add(F.lit("2023-01-01").cast("date"), (F.col("id") % 300).cast("int")))
        .alias("event_date"),
        F.lit("upgrade").alias("event_type"), F.lit("Starter").alias("plan_from"),
        F.lit("Pro").alias("plan_to"), F.lit("Unknown").alias("cancellation_reason"),
        F.lit("upgrade").alias("derived_direction"),
        F.lit(True).alias("event_type_matches_derived"))
    lifecycle = spark.createDataFrame([("HOT", None)], "customer_id string, churn_date date")
    got = subscription_event_fact(staged, lifecycle).select(
        "event_id", "customer_id", "event_date", "customer_event_seq")
    order = [F.col("event_date").asc_nulls_last(), F.col("event_id").asc()]
    want = staged.select("event_id", "customer_id", "event_date",
                         F.row_number().over(Window.partitionBy("customer_id").orderBy(*order))
                         .cast("long").alias("customer_event_seq"))
    assert compare_frames(got.toPandas(), want.toPandas()) is None
