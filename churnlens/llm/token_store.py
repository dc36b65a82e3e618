"""A store of token ids from which one short document can be read without its neighbours.

Each document's ids are serialized as fixed-width little-endian numbers and compressed as a
zstandard frame of their own. One dictionary, trained on serialized ids, is shared by all frames, so
that short documents compress well too. Frames are gathered into blocks. A block row keeps the
dictionary's hash and an index of each document's offset and size in the payload. Blocks are
written by Spark as Parquet, in ascending order of document id, to any store that Spark can write.

    <path>/dictionary   one row: hash, dictionary, width of an id in bytes
    <path>/blocks       shard, first_id, last_id, start, n_tokens, dictionary_hash, documents, payload
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.llm.bpe import encoder

SAMPLE_DOCUMENTS = 1000
SAMPLE_CHARS = 8000
DICTIONARY_BYTES = 64 << 10
BLOCK_BYTES = 32 << 10
LEVEL = 3


def serialized(ids: np.ndarray, width: int) -> bytes:
    return ids.astype(f"<u{width}").tobytes()


def train_dictionary(documents: DataFrame, tokenizer_path: str, width: int, id_column: str,
                     text_column: str) -> bytes:
    """A dictionary for the store, trained on a bounded sample.

    The sample is the first ``SAMPLE_CHARS`` characters of about ``SAMPLE_DOCUMENTS`` texts, those whose
    id has a hash in the matching share of the hash range. A corpus too small for training serves as
    the dictionary itself. The choice affects the store's size only, never its content.
    """
    rows_in_all = max(SAMPLE_DOCUMENTS, documents.count())
    bound = (2**64 - 1) * SAMPLE_DOCUMENTS // rows_in_all - 2**63
    rows = (documents.where((F.xxhash64(id_column) <= bound) & (F.length(text_column) > 0))
            .select(F.substring(text_column, 1, SAMPLE_CHARS).alias("text"))
            .limit(2 * SAMPLE_DOCUMENTS).collect())
    samples = [serialized(ids, width) for ids in encoder(tokenizer_path).encode(r.text for r in rows)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES]


def dictionary_of(data: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(data) if data else None


def write_token_store(documents: DataFrame, path: str, tokenizer_path: str, end_id: int = 0,
                      id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every whole text, append ``end_id`` and write the store at ``path``.

    A NULL text counts as empty. Rows with equal ids keep an order by text; NULL ids come first.
    An empty table gives a store without blocks.
    """
    spark = documents.sparkSession
    width = 2 if encoder(tokenizer_path).tokenizer.get_vocab_size() <= 1 << 16 else 4
    dictionary = train_dictionary(documents, tokenizer_path, width, id_column, text_column)
    digest = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(digest, dictionary, width)],
                          "hash string, dictionary binary, width int").coalesce(1).write.parquet(
        f"{path}/dictionary")

    name = documents.schema[id_column].dataType
    entry = T.StructType([T.StructField("id", name), T.StructField("offset", T.IntegerType()),
                          T.StructField("size", T.IntegerType()),
                          T.StructField("n_tokens", T.LongType())])
    schema = T.StructType([
        T.StructField("shard", T.IntegerType()), T.StructField("first_id", name),
        T.StructField("last_id", name), T.StructField("start", T.LongType()),
        T.StructField("n_tokens", T.LongType()), T.StructField("dictionary_hash", T.StringType()),
        T.StructField("documents", T.ArrayType(entry)), T.StructField("payload", T.BinaryType())])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(tokenizer_path)
        compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary_of(dictionary))
        shard, start = TaskContext.get().partitionId(), 0
        index: list[dict] = []
        frames: list[bytes] = []
        size = 0

        def block(kind: pa.DataType) -> pa.RecordBatch:
            count = sum(x["n_tokens"] for x in index)
            form = pa.list_(pa.struct([("id", kind), ("offset", pa.int32()), ("size", pa.int32()),
                                       ("n_tokens", pa.int64())]))
            return pa.RecordBatch.from_arrays(
                [pa.array([shard], pa.int32()), pa.array([index[0]["id"]], kind),
                 pa.array([index[-1]["id"]], kind), pa.array([start], pa.int64()),
                 pa.array([count], pa.int64()), pa.array([digest]), pa.array([index], form),
                 pa.array([b"".join(frames)], pa.binary())], schema.names)

        for batch in batches:
            kind = batch.schema.field(0).type
            texts = (t.as_py() or "" for t in batch.column(1))
            for doc, ids in zip(batch.column(0).to_pylist(), tokens.encode(texts), strict=True):
                frame = compressor.compress(serialized(np.append(ids, np.uint32(end_id)), width))
                index.append({"id": doc, "offset": size, "size": len(frame),
                              "n_tokens": len(ids) + 1})
                frames.append(frame)
                size += len(frame)
                if size >= BLOCK_BYTES:
                    yield block(kind)
                    start += sum(x["n_tokens"] for x in index)
                    index, frames, size = [], [], 0
        if index:
            yield block(kind)

    (documents.select(id_column, text_column).repartitionByRange(id_column)
     .sortWithinPartitions(id_column, text_column).mapInArrow(blocks, schema)
     .write.option("compression", "uncompressed").parquet(f"{path}/blocks"))


def unpacked(blocks: DataFrame, dictionary: bytes, width: int) -> DataFrame:
    """One row for each document of ``blocks``: id, start, n_tokens and ids (unsigned 32-bit)."""
    name = blocks.schema["first_id"].dataType
    schema = T.StructType([T.StructField("doc_id", name), T.StructField("start", T.LongType()),
                           T.StructField("n_tokens", T.LongType()),
                           T.StructField("ids", T.BinaryType())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frames = zstandard.ZstdDecompressor(dict_data=dictionary_of(dictionary))
        for batch in batches:
            kind = batch.schema.field(0).type
            for _, start, index, payload in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                view = memoryview(payload)
                ids = [np.frombuffer(frames.decompress(view[x["offset"]:x["offset"] + x["size"]]),
                                     f"<u{width}").astype("<u4").tobytes() for x in index]
                counts = [len(x) // 4 for x in ids]
                starts = start + np.cumsum([0, *counts[:-1]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x["id"] for x in index], kind), pa.array(starts, pa.int64()),
                     pa.array(counts, pa.int64()), pa.array(ids, pa.binary())], schema.names)

    return blocks.select("first_id", "start", "documents", "payload").mapInArrow(read, schema)


def read_dictionary(spark: SparkSession, path: str) -> tuple[bytes, int]:
    row = spark.read.parquet(f"{path}/dictionary").first()
    if hashlib.sha256(row.dictionary).hexdigest() != row.hash:
        raise ValueError(f"the dictionary in {path} does not match its hash")
    return bytes(row.dictionary), row.width


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the store; ``start`` counts the ids of all documents before it.

    The sums over shards run on one row for each written file.
    """
    dictionary, width = read_dictionary(spark, path)
    blocks = spark.read.parquet(f"{path}/blocks")
    order = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = (blocks.groupBy("shard").agg(F.sum("n_tokens").alias("n_tokens"))
              .select("shard", F.coalesce(F.sum("n_tokens").over(order), F.lit(0)).alias("before")))
    placed = blocks.join(shards, "shard").withColumn("start", F.col("start") + F.col("before"))
    return unpacked(placed, dictionary, width)


def read_document(spark: SparkSession, path: str, doc_id) -> DataFrame:
    """The rows of one document. Spark skips files and row groups by the blocks' first and last id;
    ``start`` counts from the start of the document's shard."""
    dictionary, width = read_dictionary(spark, path)
    blocks = (spark.read.parquet(f"{path}/blocks")
              .where((F.col("first_id").isNull() | (F.col("first_id") <= doc_id))
                     & (F.col("last_id") >= doc_id)))
    entry = F.filter("documents", lambda d: d["id"] == doc_id)
    before = F.aggregate(F.filter("documents", lambda d: d["id"] < doc_id), F.lit(0).cast("long"),
                         lambda total, d: total + d["n_tokens"])
    return unpacked(blocks.withColumn("start", F.col("start") + before)
                    .withColumn("documents", entry).where(F.size("documents") > 0),
                    dictionary, width)
