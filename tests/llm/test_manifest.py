"""The manifest equals a Merkle tree built row by row, and its proofs notice every change."""

import hashlib

import pytest
from pyspark.sql import functions as F

from churnlens.llm import manifest


def digest_of(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_root(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [digest_of(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0]


@pytest.fixture(scope="module")
def records(spark):
    """Trees of 1, 16, 17 and 300 records, one without a name, and a repeated record."""
    sizes = {"alone": 1, "run": 16, None: 17, "é": 300}
    rows = [(i, name, f"text {i}") for name, size in sizes.items() for i in range(size)] + [(5, "é", "text 5")]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string")
    return df.withColumns({"digest": manifest.record_digest(F.col("text")), "levels": F.lit("a clashing name")})


@pytest.mark.parametrize("digits", [1, 3])
def test_manifest_equals_a_plain_tree(records, monkeypatch, digits):
    monkeypatch.setattr(manifest, "DIGITS", digits)     # with one digit a tree has many blocks
    monkeypatch.setattr(manifest, "BLOCK", 16 ** digits)
    trees: dict = {}
    for r in sorted(records.collect(), key=lambda r: r.doc_id):
        trees.setdefault(r.source, []).append(r.digest)
    roots = {name: plain_root(nodes) for name, nodes in trees.items()}
    order = sorted(roots, key=lambda name: (name is not None, (name or "").encode()))
    root = plain_root([roots[name] for name in order])
    found = manifest.build_manifest(records, keep=("source", "text"))
    got = found.withColumn("folded", manifest.folded_root(F.col("digest"), F.col("levels"))).collect()
    assert len(got) == 335
    for r in got:
        assert (r.tree_root, r.root, r.folded) == (roots[r.source], root, root)
    longest = max(len(r.levels) for r in got)
    assert longest == 3 + 1         # three levels for 301 records and one for the trees


def test_a_changed_record_does_not_verify(records):
    found = manifest.build_manifest(records)
    changed = manifest.folded_root(F.sha2(F.lit("other"), 256), F.col("levels"))
    assert found.where(changed == F.col("root")).count() == 0


def test_record_digest_tells_null_from_empty(spark):
    rows = spark.createDataFrame([(None, "a"), ("", "a"), ("é", None)], "x string, y string")
    got = [r[0] for r in rows.select(manifest.record_digest(F.col("x"), F.col("y"))).collect()]
    assert got == [digest_of("-", "1:a"), digest_of("0:", "1:a"), digest_of("2:é", "-")]


def test_empty_table(records):
    assert manifest.build_manifest(records.limit(0)).count() == 0
