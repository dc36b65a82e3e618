"""Near-duplicate groups against a comparison of all pairs."""

import random

import numpy as np
import pytest
import xxhash

from churnlens.llm import near_duplicates as nd
from churnlens.llm.components import connected_components


def plain_fingerprint(text, shingle):
    words = "".join(c.lower() if c.isascii() else c for c in text).split()
    words = [w for w in words if w]
    if not words:
        return 0
    pieces = [" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in pieces]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(marks, distance):
    """{id: smallest id reachable} over links between (id, fingerprint) pairs."""
    head = {i: i for i, _ in marks}
    changed = True
    while changed:
        changed = False
        for a, x in marks:
            for b, y in marks:
                if (x ^ y).bit_count() <= distance and head[b] > head[a]:
                    head[b], changed = head[a], True
    return head


def test_fingerprints():
    for text in ["", "  \n", "One", "a b c", "a b c d", "A b c D e f a b c d", "é É x\ty"]:
        assert nd.fingerprint(text, 4) % 2**64 == plain_fingerprint(text, 4)


@pytest.mark.parametrize("segments", [2, 3, 5])
def test_groups_equal_all_pairs(spark, segments):
    """Chains, dense groups, pairs just inside and just outside the distance."""
    rng = random.Random(segments)
    marks = []
    for _ in range(12):
        at = rng.getrandbits(64)
        for _ in range(12):
            marks.append(at)
            for bit in rng.sample(range(64), rng.randint(0, 6)):
                at ^= 1 << bit
    marks += [0, 0, 15, 31]
    signed = np.array(marks, np.uint64).view(np.int64).tolist()
    table = spark.createDataFrame([(m,) for m in set(signed)], "fingerprint long")
    found = {r.node: r.component for r in nd.fingerprint_groups(table, 4, segments).collect()}
    assert found == groups_of([(s, s % 2**64) for s in set(signed)], 4)


def test_one_document_of_each_group_stays(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(400)]
    texts = [" ".join(rng.sample(words, 200)) for _ in range(5)]
    rows = [(10 * n + k, text + " end" * k, "x") for n, text in enumerate(texts) for k in range(3)]
    rows += [(90, None, "x"), (91, "", "y"), (92, " ", None), (0, texts[0], "again"), (None, texts[0], "no id")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    groups = nd.near_duplicate_groups(documents).collect()
    marks = [(i, plain_fingerprint(t or "", 4)) for i, t, _ in rows if i is not None]
    wanted = groups_of(marks, 4)
    assert {r.doc_id: r.component_id for r in groups if r.doc_id is not None} == wanted
    assert len(groups) == len(rows)
    kept = nd.keep_one_of_each_group(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(set(wanted.values()))
    assert nd.near_duplicate_groups(documents.limit(0)).count() == 0


def test_components_of_paths_and_stars(spark):
    links = [(n, n + 1) for n in range(1, 60)] + [(100, n) for n in range(101, 160)] + [(7, 7), (None, 5)]
    found = {r.node: r.component for r in
             connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {n: 1 for n in range(1, 61)} | {n: 100 for n in range(100, 160)}


def test_lookup_keys_are_never_broadcast(spark, monkeypatch):
    """Each fingerprint has dozens of them, which Spark doesn't count when it judges a table's size."""
    plans = []

    def watched(links, a, b):
        plans.append(links._jdf.queryExecution().executedPlan().toString())
        return connected_components(links, a, b)

    monkeypatch.setattr(nd, "connected_components", watched)
    nd.fingerprint_groups(spark.createDataFrame([(n,) for n in range(20)], "fingerprint long"), 4, 3)
    assert len(plans) == 2 and not any("BroadcastHashJoin" in plan for plan in plans)
