"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.storage import stored


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Each linked node with the smallest node it is connected to: columns ``node``, ``component``.

    Alternates two steps until nothing changes: every node hands its smallest neighbour to its larger
    neighbours, then to its smaller ones. Links turn into stars around the smallest nodes in a
    number of rounds that grows with the logarithm of the graph's size. A node with very many
    neighbours is only ever grouped for its minimum and joined, both of which Spark can split.
    Links that hold a NULL are ignored.
    """
    current = stored(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                     .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
                     .distinct(), "links")
    state = None
    while True:
        both = current.union(current.select("v", "u"))
        smallest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        stars = (both.join(smallest, "u").where("v > u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        smallest = stars.groupBy("u").agg(F.min("v").alias("m"))
        joined = stars.join(smallest, "u")
        current = stored(joined.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                         .union(joined.select("u", F.col("m").alias("v"))).distinct(), "links")
        found = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if found == state:
            break
        state = found
    stars = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.union(stars.select("component", "component").distinct())
