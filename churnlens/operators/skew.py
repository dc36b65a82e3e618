"""Joins that stay balanced when one key holds a large share of the rows.

The usage feed reports all unlinked trial workspaces under one placeholder customer id, and any
key can turn hot in principle. A plain shuffle join sends every row of a key to one task, so a
key holding a third of the rows would make one task do a third of the work. Here the rows of hot
keys never shuffle: they are joined map-side against a broadcast of the matching rows of the
other side, while all other rows take the ordinary shuffle join.

Why the broadcast is bounded: at most ``max_keys`` keys are treated as hot (the heaviest ones,
which include every key holding more than ``1 / max_keys`` of the rows), and the other side is
unique on the key, so its broadcast slice has at most ``max_keys`` rows whatever the data size.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# At most this many keys are treated as hot: the heaviest, which include every key holding
# more than 1 / HOT_KEY_LIMIT of the rows ...
HOT_KEY_LIMIT = 100
# ... and only keys holding at least this many rows.
HOT_KEY_MIN_ROWS = 1000
# Rows that a task sorts or groups at once in a large table.
ROWS_PER_TASK = 500_000


def never_broadcast(df: DataFrame) -> DataFrame:
    """``df`` marked so that a join deals both sides by their key and sends ``df`` to nobody whole.

    For every table that grows with the customers. Spark judges a table by the size of its files, and ten
    compressed megabytes can hold millions of customers, which fill the driver's memory when broadcast.
    """
    return df.hint("merge")


def looked_up(df: DataFrame) -> DataFrame:
    """Like ``never_broadcast``, for a table with about one row per key that is joined with many rows per key.

    Each task holds its share of ``df`` in a hash table, so the many rows aren't sorted for the join.
    """
    return df.hint("shuffle_hash")


def dealt(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` to so many tasks that each has few rows, however many (``n_rows``) there are.

    Spark merges the small partitions of a shuffle by their compressed size, and 64 MB can hold ten million rows of
    monthly usage. A table for which the cores at hand suffice is left as it is.
    """
    spark, tasks = df.sparkSession, math.ceil(n_rows / ROWS_PER_TASK)
    if tasks <= spark.sparkContext.defaultParallelism:
        return df
    return df.repartition(max(tasks, int(spark.conf.get("spark.sql.shuffle.partitions"))), *keys)


def hot_keys(df: DataFrame, key: str, max_keys: int = HOT_KEY_LIMIT,
             min_rows: int = HOT_KEY_MIN_ROWS) -> DataFrame:
    """The heaviest keys: the ``max_keys`` keys with most rows, among those with at least
    ``min_rows`` rows.

    Any key holding more than ``1/max_keys`` of all rows is among them, since fewer than
    ``max_keys`` keys can each hold that much. The count is a map-side-combined aggregate and
    the selection a per-partition top-k, so this is one pass over the key column and the result
    has at most ``max_keys`` rows whatever the data size. It only steers how rows are joined;
    every row is still joined.
    """
    return heaviest(df.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows")), key, max_keys, min_rows)


def heaviest(counts: DataFrame, key: str, max_keys: int = HOT_KEY_LIMIT,
             min_rows: int = HOT_KEY_MIN_ROWS) -> DataFrame:
    """``hot_keys`` from a table of keys and their ``n_rows``."""
    return (counts.where(F.col("n_rows") >= min_rows)
            .orderBy(F.col("n_rows").desc(), F.col(key)).limit(max_keys)
            .select(key))


def split_hot(big: DataFrame, key: str, max_keys: int = HOT_KEY_LIMIT,
              min_rows: int = HOT_KEY_MIN_ROWS) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Rows of ``big`` split into (cold rows, hot rows, broadcast hot-key table)."""
    hot = F.broadcast(hot_keys(big, key, max_keys, min_rows))
    return big.join(hot, key, "left_anti"), big.join(hot, key, "left_semi"), hot


def orphan_hot_keys(big: DataFrame, small: DataFrame, key: str,
                    max_keys: int = HOT_KEY_LIMIT, min_rows: int = HOT_KEY_MIN_ROWS,
                    counts: DataFrame | None = None) -> DataFrame:
    """The hot keys of ``big`` that ``small`` lacks, at most ``max_keys``.

    ``counts``, if at hand, holds the keys of ``big`` and their ``n_rows`` and saves a pass over it.
    """
    hot = (hot_keys(big, key, max_keys, min_rows) if counts is None
           else heaviest(counts, key, max_keys, min_rows))
    known = small.select(key).join(F.broadcast(hot), key, "left_semi")
    return hot.join(F.broadcast(known), key, "left_anti")


def drop_orphan_hot_keys(big: DataFrame, small: DataFrame, key: str,
                         max_keys: int = HOT_KEY_LIMIT, min_rows: int = HOT_KEY_MIN_ROWS,
                         counts: DataFrame | None = None) -> DataFrame:
    """``big`` without the rows of hot keys that ``small`` lacks, removed before any shuffle.

    For an inner join to ``small`` (or a semi join) this changes nothing in the result, but a
    placeholder key holding a large share of ``big`` is dropped map-side instead of being sent
    to one reducer. The orphan-key table is small and is broadcast (see ``orphan_hot_keys``).
    """
    orphans = orphan_hot_keys(big, small, key, max_keys, min_rows, counts)
    return big.join(F.broadcast(orphans), key, "left_anti")


def skew_safe_join(big: DataFrame, small: DataFrame, key: str, how: str = "inner",
                   then: Callable[[DataFrame], DataFrame] | None = None,
                   max_keys: int = HOT_KEY_LIMIT,
                   min_rows: int = HOT_KEY_MIN_ROWS) -> DataFrame:
    """``big.join(small, key, how)`` with hot keys of ``big`` joined map-side.

    ``small`` must be unique on ``key``. ``how`` is one of inner, left, left_semi, left_anti;
    each of these keeps or drops a ``big`` row by its own key alone, so the two halves can be
    joined separately and concatenated.

    ``then`` is an optional per-key step (windows or aggregates partitioned by ``key``) applied
    to each half before the concatenation. Every key lies wholly in one half, so the result is
    the same as applying it after the join, but the cold half reuses the join's hash
    partitioning and only the hot rows that survive the join are shuffled again.
    """
    if how not in ("inner", "left", "left_outer", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how!r}")
    cold_rows, hot_rows, hot = split_hot(big, key, max_keys, min_rows)
    small_hot = F.broadcast(small.join(hot, key, "left_semi"))
    cold = cold_rows.join(never_broadcast(small), key, how)
    warm = hot_rows.join(small_hot, key, how)
    if then is not None:
        cold, warm = then(cold), then(warm)
    return cold.unionByName(warm)


def sequence_hot_keys(df: DataFrame, key: str, date_col: str, order: list,
                      out: str = "_seq", parts: int = 64) -> DataFrame:
    """Number each key's rows 1, 2, ... in ``order`` (which starts with ``date_col`` ascending,
    NULL last) without putting a whole key in one task.

    Meant for the rows of hot keys. Each key's rows are cut into ``parts`` date ranges of equal
    width between its first and last date (undated rows form a final part). The cut is monotone
    in the order and needs no sampling, so it is the same on every recomputation. Rows are
    numbered within their (key, part), and the row counts of the key's earlier parts are added
    from a table of at most (keys x parts) rows, which is broadcast.
    """
    span = df.groupBy(key).agg(F.min(date_col).alias("_lo"), F.max(date_col).alias("_hi"))
    width = F.datediff(F.col("_hi"), F.col("_lo")) + F.lit(1)
    part = F.when(F.col(date_col).isNull(), F.lit(parts)).otherwise(
        F.floor(F.datediff(F.col(date_col), F.col("_lo")) * F.lit(parts) / width).cast("int"))
    cut = df.join(F.broadcast(span), key).withColumn("_part", part).drop("_lo", "_hi")
    local = cut.withColumn("_local", F.row_number().over(
        Window.partitionBy(key, "_part").orderBy(*order)))
    counts = cut.groupBy(key, "_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(key, "_part",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (local.join(F.broadcast(offsets), [key, "_part"])
            .withColumn(out, (F.col("_local") + F.col("_offset")).cast("long"))
            .drop("_part", "_local", "_offset"))
