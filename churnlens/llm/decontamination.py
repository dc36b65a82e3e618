"""Finds benchmark items in documents.

A document holds an item if one of its windows, as long as the item, is similar to it: the weighted
Jaccard similarity of their five-word shingles, each weighted by how often it occurs, reaches 0.8.
The only window of a document shorter than the item is the document itself.

A window that similar shares at least 0.8 / (1 + 0.8) of both their shingles with the item, so only
windows that hold enough shingles of an item are looked at. Their SimHash fingerprints are looked up
in a multi-index: a fingerprint is cut into blocks, and if two differ in at most ``RADIUS`` bits, some
block differs in at most RADIUS / BLOCKS bits; looking up the small Hamming ball around each block
thus finds every item within the radius. The exact similarity decides.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from churnlens.llm.hashing import StretchHasher, scattered
from churnlens.llm.storage import join_stored, stored
from churnlens.llm.words import PUNCTUATION, Words, chunks

SHINGLE = 5
SIMILARITY = 0.8
BLOCKS = 8
RADIUS = 20      # similar windows differ in about 10 of 64 bits; 20 are over three deviations more
ITEMS_AT_ONCE = 50_000
FILTER_BITS = 22
BALL = [x for x in range(256) if x.bit_count() <= RADIUS // BLOCKS]


def fingerprint(shingles: np.ndarray) -> int:
    bits = np.unpackbits(scattered(shingles).view(np.uint8).reshape(-1, 8), axis=1)
    return int(np.packbits(bits.sum(axis=0, dtype=np.int64) * 2 > len(shingles)).view("<u8")[0])


def similarity(a: Counter, b: Counter) -> float:
    """Weighted Jaccard similarity: the sum of the smaller weights over that of the larger ones."""
    return (a & b).total() / (a | b).total()


class BenchmarkIndex:
    """Benchmark items by their shingles and by blocks of their fingerprints."""

    def __init__(self, items: list[tuple], threshold: float):
        self.threshold = threshold
        self.hasher = StretchHasher()
        self.items: list[tuple[object, int, Counter]] = []
        self.holders: dict[int, set[int]] = defaultdict(set)
        self.blocks: dict[tuple[int, int, int], list[int]] = defaultdict(list)
        self.fingerprints: list[int] = []
        words = Words([text for _, text in items], PUNCTUATION)
        first, shingles = words.runs(self.hasher, words.hashes(self.hasher, lower=True), SHINGLE)
        edges = np.searchsorted(words.text[first], np.arange(1, len(items)))
        for (item_id, _), own in zip(items, np.split(shingles, edges), strict=True):
            if not len(own):
                continue
            number, mark = len(self.items), fingerprint(own)
            self.items.append((item_id, len(own), Counter(own.tolist())))
            self.fingerprints.append(mark)
            for value in set(own.tolist()):
                self.holders[value].add(number)
            for block in range(BLOCKS):
                self.blocks[len(own), block, mark >> 8 * block & 255].append(number)
        self.known = np.array(sorted(self.holders), np.uint64)
        self.filter = np.zeros(1 << FILTER_BITS, bool)
        self.filter[self.known >> np.uint64(64 - FILTER_BITS)] = True

    def needed(self, size: int, item_size: int) -> int:
        """How many shingles a window must share with an item to reach the threshold."""
        return math.ceil(self.threshold / (1 + self.threshold) * (size + item_size) - 1e-9)

    def windows(self, places: np.ndarray, shingles: np.ndarray, last: int) -> set[tuple[int, int, int]]:
        """(first shingle, shingles, shingles of the item) of windows with enough shingles of some item.

        ``places`` are the positions of known ``shingles`` in a text of ``last`` shingles.
        """
        held: dict[int, list[int]] = defaultdict(list)
        for place, value in zip(places.tolist(), shingles.tolist(), strict=True):
            for number in self.holders[value]:
                held[number].append(place)
        found = set()
        for number, hits in held.items():
            item_size = self.items[number][1]
            size = min(item_size, last)
            needed = self.needed(size, item_size)
            for low, high in zip(hits, hits[needed - 1:]):
                for start in range(max(0, high - size + 1), min(low, last - size) + 1):
                    found.add((start, size, item_size))
        return found

    def lookup(self, mark: int, size: int) -> set[int]:
        """Items of a size whose fingerprints lie within the radius."""
        near = {number for block in range(BLOCKS) for flip in BALL
                for number in self.blocks.get((size, block, mark >> 8 * block & 255 ^ flip), ())}
        return {n for n in near if (self.fingerprints[n] ^ mark).bit_count() <= RADIUS}

    def search(self, texts: Iterable[str]) -> Iterator[tuple[int, object, int, int, float]]:
        """(text, item, first word, words, similarity): the best window of each item in each text."""
        before = 0
        for group in chunks(texts):
            words = Words(group, PUNCTUATION)
            first, shingles = words.runs(self.hasher, words.hashes(self.hasher, lower=True), SHINGLE)
            hits = np.flatnonzero(self.filter[shingles >> np.uint64(64 - FILTER_BITS)])
            hits = hits[np.isin(shingles[hits], self.known)]
            text_of = words.text[first]
            edges = np.flatnonzero(np.diff(text_of[hits])) + 1
            for own in np.split(hits, edges) if len(hits) else []:
                text = int(text_of[own[0]])
                begin, end = np.searchsorted(text_of, [text, text + 1])
                best: dict[int, tuple[float, int, int]] = {}
                for start, size, item_size in self.windows(own - begin, shingles[own], int(end - begin)):
                    window = shingles[begin + start:begin + start + size]
                    for number in self.lookup(fingerprint(window), item_size):
                        score = similarity(Counter(window.tolist()), self.items[number][2])
                        if score >= self.threshold:
                            best[number] = max(best.get(number, (0.0, 0, 0)), (score, -start, size))
                for number, (score, start, size) in sorted(best.items()):
                    yield before + text, self.items[number][0], -start, size + SHINGLE - 1, score
            before += len(group)


def find_benchmark_items(documents: DataFrame, benchmark: DataFrame, threshold: float = SIMILARITY,
                         id_column: str = "doc_id", text_column: str = "text",
                         item_column: str = "item_id") -> DataFrame:
    """One row per document and benchmark item found in it.

    Columns: the document's id, the item's id, ``first_word`` and ``n_words`` of the most similar
    window (the first of several) and its ``similarity``. Words are runs of ASCII letters and digits
    and of all other characters beyond ASCII; case does not count. Items of fewer than five words are
    too short to tell and are never found; NULL texts count as empty. Repeated documents and items
    are reported each. Items are searched ``ITEMS_AT_ONCE`` at a time, each time over all documents, and
    what is found is stored before the next are read, so only that many texts are in memory at once.
    """
    schema = T.StructType([
        T.StructField(id_column, documents.schema[id_column].dataType),
        T.StructField(item_column, benchmark.schema[item_column].dataType),
        T.StructField("first_word", T.LongType()), T.StructField("n_words", T.LongType()),
        T.StructField("similarity", T.DoubleType())])

    item_type = to_arrow_type(schema[item_column].dataType)

    def search_for(items: list[tuple]) -> DataFrame:
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = BenchmarkIndex(items, threshold)
            for batch in batches:
                found = list(index.search(t.as_py() or "" for t in batch.column(1)))
                rows, item, first, size, score = zip(*found) if found else ([],) * 5
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(item, item_type),
                     pa.array(first, pa.int64()), pa.array(size, pa.int64()),
                     pa.array(score, pa.float64())], schema.names)

        return documents.select(id_column, text_column).mapInArrow(search, schema)

    rows = benchmark.select(item_column, text_column).toLocalIterator()
    groups = [stored(search_for([(r[0], r[1] or "") for r in group]), "benchmark-items")
              for group in batched(rows, ITEMS_AT_ONCE)]
    result = documents.sparkSession.createDataFrame([], schema)
    for group in groups:
        result = result.union(group)
    return result


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """The documents that hold no benchmark item, with all their columns.

    Rows with equal ids count as one document; those without an id can't be matched and stay.
    """
    found = find_benchmark_items(documents, benchmark, id_column=id_column, text_column=text_column)
    return join_stored(documents, stored(found.select(id_column).distinct(), "contaminated"),
                       id_column, "left_anti")
