"""Sketches against exact sets of shingles."""

import re

import pytest
from pyspark.sql import functions as F

from churnlens.llm import sketches


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def words(first: int, last: int) -> str:
    return " ".join(f"w{n * 7919 % 1_000_003}" for n in range(first, last))


def test_estimates_are_close_and_exact_for_short_texts(spark, odd_texts):
    texts = [*odd_texts, words(0, 60), words(30, 90), words(0, 5000), words(2500, 7500), words(0, 20_000)]
    pairs = [(a, b) for a in texts for b in texts]
    a, b = (sketches.sketch(F.col(c)) for c in "ab")
    rows = (spark.createDataFrame(pairs, "a string, b string").select("a", "b", a.alias("x"), b.alias("y"))
            .select("a", "b", sketches.resemblance(F.col("x"), F.col("y")).alias("alike"),
                    sketches.containment(F.col("x"), F.col("y")).alias("within"),
                    sketches.distinct_shingles(F.col("x")).alias("distinct")).collect())
    for r in rows:
        left, right = shingles(r.a), shingles(r.b)
        exact = len(left) < sketches.SIZE and len(right) < sketches.SIZE
        alike = len(left & right) / len(left | right) if left | right else 1
        within = len(left & right) / len(left) if left else 1
        assert r.alike == pytest.approx(alike, abs=1e-12 if exact else 0.15)
        if exact or 2 * len(left) > len(right):
            assert r.within == pytest.approx(within, abs=1e-12 if exact else 0.25)
        assert r.distinct == pytest.approx(len(left), rel=1e-12 if len(left) < sketches.SIZE else 0.35)


def test_long_texts_are_read_in_parts(spark, odd_texts, monkeypatch):
    rows = spark.createDataFrame([(t,) for t in [*odd_texts, words(0, 3000)]], "text string")
    whole = rows.select(sketches.sketch(F.col("text"))).collect()
    monkeypatch.setattr(sketches, "PART", sketches.PART.replace(str(sketches.PART_CHARS), "3"))
    monkeypatch.setattr(sketches, "PART_CHARS", 3)
    assert rows.select(sketches.sketch(F.col("text"))).collect() == whole


def test_merged_sketch_is_that_of_all_shingles(spark):
    texts = [("a", words(0, 400)), ("a", words(300, 900)), ("a", None), (None, words(0, 50)), ("b", "")]
    parts = spark.createDataFrame(texts, "key0 string, text string").withColumn("sketch", sketches.sketch(F.col("text")))
    merged = {r.key0: r.sketch for r in sketches.merge_sketches(parts, ["key0"]).collect()}
    single = {(r.key0, r.text): r.sketch for r in parts.collect()}
    both = set(single["a", words(0, 400)]) | set(single["a", words(300, 900)])
    assert merged == {"a": sorted(both)[:sketches.SIZE], None: single[None, words(0, 50)], "b": []}
    assert sketches.merge_sketches(parts.limit(0), ["key0"]).count() == 0
