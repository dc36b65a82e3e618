"""A Merkle tree over the rows of a dataset, with a proof for every row.

Rows belong to trees, for example one for each source. In a tree, every ``FAN`` consecutive nodes become
one node, whose digest is the SHA-256 of theirs, until one is left: the tree's root. The roots of
all trees, in the order of their names, form one more tree in the same way. Whoever knows the final root can
verify a single row from its digest and its proof: the digests beside its path to the root.

A row's number in its tree, written in base ``FAN``, is its path. Rows are dealt to tasks once, by blocks of
``BLOCK`` rows of a tree. Inside a block the digits are grouped away one after the other, each time nesting
the child structs in their parent; the finished block holds all digests that its proofs need, and
one explode emits them. A tree of several blocks treats their digests as rows of a smaller tree, whose
proofs continue those of the blocks. So no task holds more than a block, however large a tree is.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.llm.ordering import numbered
from churnlens.llm.storage import join_stored, stored

FAN_BITS = 4
FAN = 1 << FAN_BITS
DIGITS = 3                      # levels of a tree within one block
BLOCK = FAN ** DIGITS

LEVELS = "array<struct<before:string,after:string>>"


def record_digest(*fields: Column) -> Column:
    """The digest of a row: SHA-256 over each field's length in bytes, a colon and its value; - for NULL."""
    return F.sha2(F.concat(*[F.coalesce(F.concat(
        F.octet_length(f.cast("string")).cast("string"), F.lit(":"), f.cast("string")), F.lit("-"))
        for f in fields]), 256)


def digests(nodes: Column) -> Column:
    return F.array_join(F.transform(nodes, lambda n: n["digest"]), "")


def beside(nodes: Column, place: Column) -> Column:
    """The digests before and after one of several sibling nodes."""
    return F.struct(digests(F.slice(nodes, F.lit(1), place)).alias("before"),
                    digests(F.slice(nodes, place + 2, F.size(nodes))).alias("after"))


def blocks_of(nodes: DataFrame) -> DataFrame:
    """One row per block with its ``digest`` and its nested ``nodes``; ``size`` is that of the tree.

    ``nodes`` have tree, rank (in the tree), size (nodes of the tree), digest and ``content``.
    """
    digits = [F.shiftright("rank", FAN_BITS * d).bitwiseAND(FAN - 1).cast("int").alias(f"digit{d}")
              for d in range(DIGITS)]
    blocks = nodes.select("tree", "size", F.shiftright("rank", FAN_BITS * DIGITS).alias("block"),
                          *digits, "digest", "content").repartition("tree", "block")
    for level in range(DIGITS):
        left = [f"digit{d}" for d in range(level + 1, DIGITS)]
        children = F.sort_array(F.collect_list(F.struct(f"digit{level}", "digest", "content")))
        digest = F.when(F.col("size") > FAN ** level, F.sha2(digests(F.col("content")), 256))
        blocks = (blocks.groupBy("tree", "size", "block", *left).agg(children.alias("content"))
                  .withColumn("digest", F.coalesce(digest, F.col("content")[0]["digest"])))
    return blocks


def paths(nodes: Column, size: Column) -> Column:
    """All rows of a block, each with the levels of its proof inside the block."""
    def descend(nodes: Column, level: int, above: list[Column]) -> Column:
        def visit(node: Column, place: Column) -> Column:
            # An array of one element keeps the digests for all rows below this node.
            return F.flatten(F.transform(F.array(beside(nodes, place)), lambda here: descend(
                node["content"], level - 1, [here, *above])))

        def emit(node: Column, place: Column) -> Column:
            grown = sum((size > FAN ** n).cast("int") for n in range(DIGITS))
            return F.struct(node["content"].alias("content"), F.slice(
                F.array(beside(nodes, place), *above), F.lit(1), grown).alias("levels"))

        return F.flatten(F.transform(nodes, visit)) if level else F.transform(nodes, emit)

    return descend(nodes, DIGITS - 1, [])


def prove(nodes: DataFrame, largest: int) -> tuple[DataFrame, DataFrame]:
    """The ``digest`` of every tree, and every node's ``content``, ``levels`` and tree.

    ``largest`` is the size of the largest tree.
    """
    blocks = stored(blocks_of(nodes), "manifest-blocks")
    outer = F.array().cast(LEVELS)
    if largest <= BLOCK:
        roots = blocks.select("tree", "digest")
    else:
        roots, above = prove(blocks.select(
            "tree", F.col("block").alias("rank"), F.ceil(F.col("size") / BLOCK).alias("size"), "digest",
            F.struct("block").alias("content")), math.ceil(largest / BLOCK))
        above = above.select("tree", "content.block", F.col("levels").alias("outer"))
        blocks = join_stored(blocks, stored(above, "manifest-levels"), ["tree", "block"])
        outer = F.col("outer")
    found = blocks.select("tree", outer.alias("outer"), F.explode(paths(F.col("content"), F.col("size"))).alias("path"))
    return roots, found.select("tree", "path.content", F.concat("path.levels", "outer").alias("levels"))


def build_manifest(records: DataFrame, id_column: str = "doc_id", tree_column: str = "source",
                   digest_column: str = "digest", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per record with its proof: the id, the digest, the columns to ``keep``, ``tree_root``
    (of its tree), ``root`` (of all trees) and ``levels``.

    ``levels`` goes from the record to the root; each level has the digests ``before`` and ``after``
    the node on the path, joined. In a tree, records are ordered by id, NULL first; records with equal ids
    by digest. Records with a NULL tree name form the first tree. Other columns are not used. A single record
    is its own root. An empty table gives no rows.
    """
    named = F.coalesce(F.concat(F.lit("="), F.col(tree_column).cast("string")), F.lit(""))
    rows = numbered(records.select(
        named.alias("tree"), F.col(id_column).alias("id"), F.col(digest_column).alias("digest"),
        F.struct(*[F.col(c) for c in dict.fromkeys([id_column, digest_column, *keep])]).alias("content")),
        ["tree", "id", "digest"])
    trees = stored(rows.groupBy("tree").agg(F.min("position").alias("first"), F.count("*").alias("size")), "trees")
    n_trees, largest = trees.agg(F.count("*"), F.coalesce(F.max("size"), F.lit(0))).first()
    nodes = join_stored(rows, trees, "tree").select(
        "tree", (F.col("position") - F.col("first")).alias("rank"), "size", "digest", "content")
    roots, proofs = prove(nodes, largest)
    top = numbered(roots.select("tree", F.col("digest").alias("tree_root")), ["tree"])
    root, above = prove(top.select(
        F.lit("").alias("tree"), F.col("position").alias("rank"), F.lit(n_trees).alias("size"),
        F.col("tree_root").alias("digest"), F.struct("tree", "tree_root").alias("content")), n_trees)
    only = root.select("digest").first()
    above = above.select("content.*", F.lit(only and only[0]).alias("root"), F.col("levels").alias("outer"))
    return join_stored(proofs, stored(above, "tree-levels"), "tree").select(
        "content.*", "tree_root", "root", F.concat("levels", "outer").alias("levels"))


def siblings(levels: Column) -> Column:
    """All digests of a proof in one text, level by level and from left to right."""
    return F.array_join(F.transform(levels, lambda x: F.concat(x["before"], x["after"])), "")


def folded_root(digest: Column, levels: Column) -> Column:
    """The root that follows from a record's digest and its proof."""
    return F.aggregate(levels, digest, lambda node, x: F.sha2(F.concat(x["before"], node, x["after"]), 256))
