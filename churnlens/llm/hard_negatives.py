"""Mines hard negatives: vectors of other labels that are nearly, but not quite, as similar as a positive.

Scores are inner products. The index is an inverted multi-index. Each half of the vectors has its own codebook, and
a pair of codewords, one for each half, forms a cell that lists its vectors. For a query, a codeword bounds the half
scores of all its vectors: the codeword's own score plus the query's length times the codeword's radius.
A heap visits the cells by the sum of both bounds, largest first. As soon as the next sum is below what
a window of scores still needs, no unvisited vector can enter it, and the window is certified.

Vectors are dealt to slices of bounded size and queries to blocks of bounded size. Each task searches one
slice for one block; what the slices find is merged. All results are exact; the codebooks, fitted on a
bounded sample, only decide how many cells are visited.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.llm.storage import stored

CODEWORDS = 16             # of each half
SAMPLE_ROWS = 8192         # vectors that the codebooks are fitted on
SLICE_ROWS = 16_384        # vectors that one task searches
BLOCK_ROWS = 1024          # queries that one task searches for
VISIT_ROWS = 2048          # cells are visited until they hold so many vectors, then scored together

Codebooks = tuple[np.ndarray, np.ndarray]


def fit_codebook(points: np.ndarray, codewords: int, rounds: int = 8) -> np.ndarray:
    """k-means centres, beginning with evenly chosen points; none without points."""
    if not len(points):
        return points
    centres = points[np.linspace(0, len(points) - 1, min(codewords, len(points))).astype(int)]
    for _ in range(rounds):
        nearest = nearest_codeword(points, centres)
        sizes = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


def nearest_codeword(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres ** 2).sum(axis=1) - 2 * points @ centres.T, axis=1)


class MultiIndex:
    """The vectors of one slice, listed by cells."""

    def __init__(self, vectors: np.ndarray, codebooks: Codebooks):
        self.half = codebooks[0].shape[1]
        halves = vectors[:, :self.half], vectors[:, self.half:]
        codes = [nearest_codeword(h, c) for h, c in zip(halves, codebooks)]
        self.codebooks, self.radii = codebooks, []
        for points, code, centres in zip(halves, codes, codebooks):
            radius = np.full(len(centres), -np.inf)     # a codeword without vectors is never visited
            np.maximum.at(radius, code, np.linalg.norm(points - centres[code], axis=1))
            self.radii.append(radius)
        self.width = len(codebooks[1])
        cell = codes[0] * self.width + codes[1]
        self.rows = np.argsort(cell, kind="stable")
        self.starts = np.searchsorted(cell[self.rows], np.arange(len(codebooks[0]) * self.width + 1))

    def visit(self, query: np.ndarray) -> Iterator[tuple[float, np.ndarray]]:
        """(bound, rows): no row of these cells or of later ones has a score above the bound."""
        bounds = []
        for part, centres, radii in zip((query[:self.half], query[self.half:]), self.codebooks, self.radii):
            bounds.append(np.where(radii >= 0, centres @ part + np.linalg.norm(part) * np.maximum(radii, 0), -np.inf))
        first, second = (np.argsort(-b, kind="stable") for b in bounds)
        a, b = bounds[0][first].tolist(), bounds[1][second].tolist()
        heap = [(-(a[0] + b[0]), 0, 0)]
        while heap and heap[0][0] < math.inf:
            bound, i, j = heapq.heappop(heap)
            cell = first[i] * self.width + second[j]
            if self.starts[cell] < self.starts[cell + 1]:
                yield -bound, self.rows[self.starts[cell]:self.starts[cell + 1]]
            if j + 1 < len(b):
                heapq.heappush(heap, (-(a[i] + b[j + 1]), i, j + 1))
            if j == 0 and i + 1 < len(a):
                heapq.heappush(heap, (-(a[i + 1] + b[0]), i + 1, 0))


def best_rows(index: MultiIndex, vectors: np.ndarray, allowed: np.ndarray, query: np.ndarray,
              windows: list[tuple[float, float]], most: int) -> list[list[tuple[float, int]]]:
    """For each window of scores, the ``most`` best (score, row) among the allowed rows, ties by row."""
    found: list[list[tuple[float, int]]] = [[] for _ in windows]
    needed = [low if low <= high else math.inf for low, high in windows]    # what a row must score to enter
    slack = 1e-9 * (1 + float(np.abs(query).sum()) * float(np.abs(vectors).max(initial=0)))

    def score(cells: list[np.ndarray]) -> None:
        rows = np.concatenate(cells)
        rows = rows[allowed[rows]]
        scores = vectors[rows] @ query
        for n, (_, high) in enumerate(windows):
            chosen = np.flatnonzero((scores >= needed[n]) & (scores <= high))
            best = found[n] + list(zip(scores[chosen].tolist(), rows[chosen].tolist()))
            found[n] = heapq.nsmallest(most, best, key=lambda x: (-x[0], x[1]))
            if len(found[n]) == most:
                needed[n] = found[n][-1][0]

    cells, held = [], 0
    for bound, rows in index.visit(query):
        if bound + slack < min(needed):
            break
        cells.append(rows)
        held += len(rows)
        if held >= VISIT_ROWS:
            score(cells)
            cells, held = [], 0
    if cells:
        score(cells)
    return found


def search(rows: DataFrame, queries: DataFrame, codebooks: Codebooks, n_slices: int, n_blocks: int,
           same_label: bool, most: int) -> DataFrame:
    """For each query and window of scores, the best ``most`` rows of the same or of other labels.

    ``rows`` and ``queries`` have number, id, label and vector; queries also have their ``windows``. Columns:
    query (its number), window (its place), id and score of the row found, and ``rank`` from 1 on.
    """
    def one_of(count: int) -> Column:
        return F.pmod(F.xxhash64("number"), F.lit(count)).cast("int")

    def all_of(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    dealt = rows.withColumns({"slice": one_of(n_slices), "block": all_of(n_blocks)})
    asked = queries.withColumns({"slice": all_of(n_slices), "block": one_of(n_blocks)})
    schema = T.StructType([T.StructField("query", T.LongType()), T.StructField("window", T.IntegerType()),
                           T.StructField("id", rows.schema["id"].dataType), T.StructField("number", T.LongType()),
                           T.StructField("score", T.DoubleType())])

    def search_slice(held: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(held) and len(asked):
            held = held.sort_values(["id", "number"])
            vectors, ids = np.stack(held["vector"]), held["id"].to_numpy()
            labels, numbers = held["label"].to_numpy(), held["number"].to_numpy()
            index = MultiIndex(vectors, codebooks)
            for q in asked.itertuples(index=False):
                allowed = (labels == q.label) & (ids != q.id) if same_label else labels != q.label
                windows = [(w["low"], w["high"]) for w in q.windows]
                for n, best in enumerate(best_rows(index, vectors, allowed, q.vector, windows, most)):
                    out += [(q.number, n, ids[row], numbers[row], score) for score, row in best]
        return pd.DataFrame(out, columns=schema.names)

    parts = dealt.groupBy("slice", "block").cogroup(asked.groupBy("slice", "block")).applyInPandas(search_slice, schema)
    order = Window.partitionBy("query", "window").orderBy(F.desc("score"), "id", "number")
    return parts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).drop("number")


def fit_codebooks(rows: DataFrame, dimensions: int) -> Codebooks:
    """Codebooks of both halves, from the ``SAMPLE_ROWS`` vectors with the smallest hashes."""
    sample = rows.orderBy(F.xxhash64("vector"), "number").limit(SAMPLE_ROWS).select("vector").collect()
    points = np.array([r[0] for r in sample], np.float64).reshape(len(sample), dimensions)
    half = dimensions // 2
    return fit_codebook(points[:, :half], CODEWORDS), fit_codebook(points[:, half:], CODEWORDS)


def mine_hard_negatives(vectors: DataFrame, anchors: Column, n_positives: int = 5, n_negatives: int = 3,
                        least_percent: float = 50, most_percent: float = 95, id_column: str = "vec_id",
                        label_column: str = "label", vector_column: str = "embedding") -> DataFrame:
    """Hard negatives for each anchor and each of its positives.

    ``anchors`` is a condition that chooses the anchors among the rows. An anchor's positives are the
    ``n_positives`` other rows of its label with the highest scores. For each of them, the negatives are the
    ``n_negatives`` best rows of other labels that score between two percentages of the positive's score.
    Ties go to the smaller id. Columns: anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score.

    Rows take no part if their id, label, vector or any component is NULL, NaN or infinite. Shorter vectors count
    as continued by zeros. Rows with the anchor's id are never its positives; repeated rows each count.
    Fewer rows than asked for are returned where there are no more. An empty table gives no rows.
    """
    vector = F.col(vector_column).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != math.inf))
    usable = vectors.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & finite)
    rows = stored(usable.select(
        F.monotonically_increasing_id().alias("number"), F.col(id_column).alias("id"), F.col(label_column).alias("label"),
        vector.alias("vector"), F.coalesce(anchors, F.lit(False)).alias("is_anchor")), "vectors")
    n_rows, n_anchors, dimensions = rows.agg(
        F.count("*"), F.count_if("is_anchor"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    even = max(2, dimensions + dimensions % 2)
    rows = rows.withColumn("vector", F.slice(F.concat("vector", F.array_repeat(F.lit(0.0), even)), 1, even))
    queries = stored(rows.where("is_anchor").drop("is_anchor"), "anchors")
    rows = rows.drop("is_anchor")
    settings = (fit_codebooks(rows, even), max(1, math.ceil(n_rows / SLICE_ROWS)), max(1, math.ceil(n_anchors / BLOCK_ROWS)))

    def window(low: Column, high: Column) -> Column:
        return F.struct(low.alias("low"), high.alias("high"))

    any_score = F.array(window(F.lit(-math.inf), F.lit(math.inf)))
    positives = stored(search(rows, queries.withColumn("windows", any_score), *settings, True, n_positives)
                       .select("query", (F.col("rank") - 1).alias("window"), F.col("id").alias("positive_id"),
                               F.col("score").alias("positive_score")), "positives")
    asked = positives.groupBy("query").agg(F.transform(
        F.sort_array(F.collect_list(F.struct("window", "positive_score"))),
        lambda p: window(least_percent * p["positive_score"] / 100, most_percent * p["positive_score"] / 100))
        .alias("windows"))
    queries = queries.join(asked, queries.number == asked["query"]).drop("query")
    negatives = search(rows, queries, *settings, False, n_negatives)
    return (negatives.join(positives, ["query", "window"])
            .join(queries.select(F.col("number").alias("query"), F.col("id").alias("anchor_id")), "query")
            .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
