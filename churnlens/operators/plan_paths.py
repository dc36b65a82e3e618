"""Sequences of plan changes that precede cancellation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.config import DEFAULT, Settings
from churnlens.operators.skew import never_broadcast
from churnlens.session import stored


def _catalogue_name(rank: Column, settings: Settings) -> Column:
    return F.coalesce(*[F.when(rank == r, F.lit(name)) for name, r, _ in settings.plans])


def customer_moves(lifecycle: DataFrame, staged: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Each sequence of plan changes up to the cancellation, with the customers who made exactly it.

    A change sent twice counts once. Customers without a change are not among the rows.
    """
    move = F.concat(_catalogue_name(F.col("plan_from_rank"), settings), F.lit(">"),
                    _catalogue_name(F.col("plan_to_rank"), settings))
    changes = staged.where(F.col("derived_direction").isin("upgrade", "downgrade") & F.col("event_date").isNotNull()) \
        .select("customer_id", F.struct("event_date", "event_id", move.alias("move")).alias("change"))
    held = lifecycle.select("customer_id", "is_churned", "churn_date")
    return (changes.join(never_broadcast(held), "customer_id")
            .where(F.col("churn_date").isNull() | (F.col("change.event_date") <= F.col("churn_date")))
            .groupBy("customer_id", "is_churned").agg(F.sort_array(F.collect_set("change")).alias("changes"))
            .groupBy(F.col("changes.move").alias("moves"))
            .agg(F.count_if("is_churned").alias("n_churned"), F.count_if(~F.col("is_churned")).alias("n_subscribed")))


def paths_to_cancellation(lifecycle: DataFrame, staged: DataFrame, per_thousand: int = 1,
                          settings: Settings = DEFAULT) -> DataFrame:
    """Paths of plan changes, in order but not always in a row, that cancelled customers have in common.

    Returns each path that at least ``per_thousand`` of a thousand cancelled customers have, with its share among
    them and among those who stayed. Sequences are mined by growing prefixes: every path found is extended by each
    change that follows its first occurrence, and equal remainders are counted together.
    """
    churned, subscribed = lifecycle.agg(F.count_if("is_churned"), F.count_if(~F.col("is_churned"))).first()
    level = stored(customer_moves(lifecycle, staged, settings), "moves").select(
        F.array().cast("array<string>").alias("path"), F.col("moves").alias("rest"), "n_churned", "n_subscribed")
    found = []
    while True:
        grown = stored(
            level.select("*", F.explode(F.array_distinct("rest")).alias("move"))
            .select(F.array_append("path", F.col("move")).alias("path"),
                    F.expr("slice(rest, int(array_position(rest, move)) + 1, size(rest))").alias("rest"),
                    "n_churned", "n_subscribed")
            .groupBy("path", "rest").agg(F.sum("n_churned").alias("n_churned"), F.sum("n_subscribed").alias("n_subscribed")),
            "paths")
        frequent = stored(
            grown.groupBy("path").agg(F.sum("n_churned").alias("n_churned"), F.sum("n_subscribed").alias("n_subscribed"))
            .where((F.col("n_churned") > 0) & (F.col("n_churned") * 1000 >= churned * per_thousand)), "frequent-paths")
        found.append(frequent)
        if frequent.isEmpty():
            break
        level = grown.where(F.size("rest") > 0).join(frequent.select("path"), "path", "left_semi")
    return reduce(DataFrame.unionByName, found).select(
        F.array_join("path", ", ").alias("path"), F.size("path").cast("long").alias("n_moves"), "n_churned",
        F.try_divide("n_churned", F.lit(churned)).alias("churned_share"),
        F.try_divide("n_subscribed", F.lit(subscribed)).alias("subscribed_share"))
