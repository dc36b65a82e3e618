"""Consecutive numbers for the rows of a table in a given order, without sorting them in one task."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.storage import stored


def numbered(rows: DataFrame, order: list[str], name: str = "position") -> DataFrame:
    """The rows with their number from 0 on, in ascending order of some columns (NULL first).

    Rows are dealt to tasks by ranges of the order and written with their place in the range, so keep
    them narrow. Only the number of rows of each range passes the driver. Rows that are equal in
    all these columns are numbered in any order.
    """
    placed = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn(name, F.monotonically_increasing_id()), "numbered")
    part = F.shiftright(name, 33).alias("part")         # where monotonically_increasing_id keeps it
    counts = sorted(placed.groupBy(part).count().collect())
    before = accumulate((count for _, count in counts), initial=0)
    starts = rows.sparkSession.createDataFrame(
        [(p, b - (p << 33)) for (p, _), b in zip(counts, before)], "part long, start long")
    return (placed.withColumn("part", part).join(F.broadcast(starts), "part")
            .withColumn(name, F.col(name) + F.col("start")).select(*rows.columns, name))
