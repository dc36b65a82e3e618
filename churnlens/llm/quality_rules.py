"""Quality rules for documents: figures of each text, and lines that fill many pages of a host.

Menus, notices and other boilerplate repeat from page to page. Every line is normalised and hashed,
and the distinct documents of each host that hold it are counted. Lines above the limit are taken
out, and a document that then has too little text left is rejected; the others are kept without them.

Equal texts are one document. Edited copies of a page are distinct documents, so a host's large group of
them is rejected like a menu, unless the caller names a column that tells which rows are copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.llm.hashing import StretchHasher, scattered
from churnlens.llm.storage import join_stored, stored
from churnlens.llm.words import CODES, NEWLINE, WHITE_SPACE, Words, chunks

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
LEADING = (np.arange(256) & 0xC0) != 0x80     # every byte but the later ones of a character
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
LINE_LIMIT = 50            # distinct documents of a host that may hold a line
MIN_LEFT = 0.3             # share of a document's words that must be left

FIGURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# A line's hash (with the host), words and place in the text.
LINE = T.StructType([T.StructField(name, T.LongType()) for name in ("line", "n_words", "place")])


def text_figures(texts: list[str], hosts: np.ndarray, hasher: StretchHasher) -> dict[str, np.ndarray | pa.Array]:
    """The figures of each text, and its lines that hold words, as in ``LINE``."""
    words = Words(texts, WHITE_SPACE)
    count = len(texts)
    exact = words.hashes(hasher, lower=False)

    def own(hashes: np.ndarray, text: np.ndarray) -> pd.Series:
        return pd.Series(hashes ^ scattered(text))

    stops = stops_of_all = np.flatnonzero(words.data == NEWLINE)
    starts = np.concatenate(([0], stops[:-1] + 1))
    first = np.searchsorted(words.starts, starts)
    last = np.searchsorted(words.starts, stops)
    full = np.flatnonzero(last > first)
    starts, stops, first, last = starts[full], stops[full], first[full], last[full]
    line_text = words.text[first]
    places = full - np.searchsorted(stops_of_all, words.text_starts)[line_text]
    again = own(hasher(CODES[words.data], starts, stops), line_text).duplicated().to_numpy()

    run, run_hashes = words.runs(hasher, exact, 3)
    run = run[own(run_hashes, words.text[run]).duplicated(keep=False).to_numpy()]
    repeated = np.zeros(len(exact), bool)
    for shift in range(3):
        repeated[run + shift] = True

    lines = hasher(words.hashes(hasher, lower=True), first, last) ^ hosts[line_text]
    edges = np.searchsorted(line_text, np.arange(count + 1))
    columns = [lines.view(np.int64), last - first, places]
    return {
        "n_words": np.bincount(words.text, minlength=count),
        "word_chars": words.total(words.in_word & LEADING[words.data]),
        "n_symbols": words.total(SYMBOLS[words.data]),
        "n_dup_lines": np.bincount(line_text[again], minlength=count),
        "n_repeat_words": np.bincount(words.text[repeated], minlength=count),
        "lines": pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.StructArray.from_arrays(
            [pa.array(x.astype(np.int64)) for x in columns], LINE.names)),
    }


def text_key(text: Column, host: Column) -> Column:
    """Equal texts of a host have the same common lines, so these are found again by this key."""
    return F.xxhash64(host, text)


def document_figures(documents: DataFrame, id_column: str, text_column: str,
                     host_column: str) -> DataFrame:
    """One row per document: ``row`` (its number), id, ``key`` of its text, figures and ``lines``."""
    schema = T.StructType([
        T.StructField("row", T.LongType()), T.StructField(id_column, documents.schema[id_column].dataType),
        T.StructField("key", T.LongType()), *[T.StructField(name, T.LongType()) for name in FIGURES],
        T.StructField("lines", T.ArrayType(LINE))])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = StretchHasher()
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            done = 0
            hosts = batch.column(2).to_numpy(zero_copy_only=False).view(np.uint64)
            for group in chunks(t.as_py() or "" for t in batch.column(1)):
                size = len(group)
                found = text_figures(group, hosts[done:done + size], hasher)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(row, row + size)), batch.column(0).slice(done, size),
                     batch.column(3).slice(done, size), *[pa.array(found[name], pa.int64()) for name in FIGURES],
                     found["lines"]], schema.names)
                done += size
                row += size

    return documents.select(
        id_column, text_column, F.xxhash64(host_column),
        text_key(F.col(text_column), F.col(host_column))).mapInArrow(measure, schema)


def above(lines: DataFrame, limit: int) -> DataFrame:
    """The lines that occur in more rows than the limit."""
    return lines.groupBy("line").count().where(F.col("count") > limit).select("line")


def boilerplate(figures: DataFrame, line_limit: int) -> DataFrame:
    """Lines above the limit: ``row``, ``n_common_words``, ``common_places``; rows without any are left out.

    ``copies`` tells which rows are one document; where it is NULL, rows with the same lines are.
    """
    document = F.coalesce("copies", F.xxhash64("lines.line"))
    lines = figures.select("row", document.alias("document"), F.explode("lines").alias("x")).select("row", "document", "x.*")
    # Only lines in more rows than the limit can be in more documents.
    held = stored(join_stored(lines, stored(above(lines, line_limit), "frequent-lines"), "line"), "held-lines")
    common = stored(above(held.select("line", "document").distinct(), line_limit), "common-lines")
    return join_stored(held, common, "line").groupBy("row").agg(
        F.sum("n_words").alias("n_common_words"), F.collect_list("place").alias("common_places"))


def verdicts(documents: DataFrame, id_column: str, text_column: str, host_column: str,
             line_limit: int = LINE_LIMIT, min_left: float = MIN_LEFT, copies: DataFrame | None = None) -> DataFrame:
    """The rows of ``judge_documents`` with the ``key`` of each text and the places of its common lines."""
    figures = stored(document_figures(documents, id_column, text_column, host_column), "figures")
    counted = figures.withColumn("copies", F.lit(None).cast("long"))
    if copies is not None:
        same, group = copies.columns
        named = stored(copies.where(F.col(same).isNotNull()).select(
            F.col(same).alias(id_column), F.xxhash64(group).alias("copies")).dropDuplicates([id_column]), "copies")
        counted = join_stored(figures, named, id_column, "left")
    common = stored(boilerplate(counted, line_limit), "common-words")
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
    left = F.col("n_words") - F.col("n_common_words")
    return (join_stored(figures.drop("lines"), common, "row", "left").drop("row")
            .withColumn("n_common_words", F.coalesce("n_common_words", F.lit(0)))
            .withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (left >= min_left * F.col("n_words"))))


def judge_documents(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    host_column: str = "source", line_limit: int = LINE_LIMIT,
                    min_left: float = MIN_LEFT, copies: DataFrame | None = None) -> DataFrame:
    """One row per document with its figures and verdict.

    Words are parted by ASCII white space. Columns: the id, n_words, word_chars (characters in words),
    n_symbols, n_dup_lines (lines equal to an earlier one), n_repeat_words (words in runs of three
    that occur again), n_common_words (in lines that more than ``line_limit`` documents of the host hold),
    base_failed (fewer than 50 words, or over half of them repeated) and kept. NULL and empty texts fail. A
    NULL host is a host of its own. Repeated rows and NULL ids stay. An empty table gives no rows.

    ``copies``, if given, has two columns: ids, and the group of copies each belongs to. A group then counts as
    one document for its lines. Without it, only equal texts do, so that the lines of a large group of edited
    copies are above the limit and all its members are rejected.
    """
    return verdicts(documents, id_column, text_column, host_column, line_limit, min_left,
                    copies).drop("key", "common_places")


def keep_good_documents(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                        host_column: str = "source", copies: DataFrame | None = None) -> DataFrame:
    """The documents whose verdict is ``kept``, with all their columns and without their common lines.

    Rows with equal ids count as one document, which is rejected if any of them is. Documents without
    an id can't be matched to their verdict and stay. ``copies`` is as in ``judge_documents``.
    """
    judged = stored(verdicts(documents, id_column, text_column, host_column, copies=copies)
                    .select(F.col(id_column).alias("id"), "key", "kept", "common_places"), "verdicts")
    rejected = stored(judged.where(~F.col("kept")).select(F.col("id").alias(id_column)).distinct(), "rejected")
    common = stored(judged.where("common_places is not null and (kept or id is null)")
                    .select("key", "common_places").dropDuplicates(["key"]), "common-places")
    good = join_stored(documents, rejected, id_column, "left_anti").select(
        F.struct("*").alias("document"), text_key(F.col(text_column), F.col(host_column)).alias("key"))
    text = F.col("document")[text_column]
    own = F.array_join(F.filter(F.split(text, "\n"), lambda _, place: ~F.array_contains(
        "common_places", place.cast("long"))), "\n")
    left = F.when(F.col("common_places").isNull(), text).otherwise(own)
    return join_stored(good, common, "key", "left").select(
        *[(left if c == text_column else F.col("document")[c]).alias(c) for c in documents.columns])
