"""The operators applied to whole tables; each job takes (spark, folder of the tables)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm import (chat, decontamination, licenses, near_duplicates, packing, personal_data,
                           quality_rules, secrets, token_counts, token_store)
from churnlens.llm.storage import shared_folder


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 2,048 tokens; a checksum stands for the ids."""
    pieces = packing.pack_documents(table(spark, folder, "documents"),
                                    tokenizer_file("byte_bpe_50k.json"), window=2048, end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document and the near-duplicate group it belongs to."""
    return near_duplicates.near_duplicate_groups(table(spark, folder, "documents"), shingle=4,
                                                 distance=4)


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ids of all documents to a token store and read every document back from it."""
    path = shared_folder(spark, "token-store")
    token_store.write_token_store(table(spark, folder, "documents"), path,
                                  tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return token_store.read_token_store(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def written(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_of(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def span_summary(found: DataFrame, kinds: list[str]) -> DataFrame:
    """Counts of some kinds of spans, a checksum over these spans, and all spans as text."""
    base = F.filter("spans", lambda s: s["kind"].isin(kinds))
    return found.select("doc_id", *map(count_of, kinds), F.sha2(written(base), 256).alias("base_sha256"),
                        written(F.col("spans")).alias("spans"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind and the places where it stands."""
    found = personal_data.find_personal_data(table(spark, folder, "documents"))
    return span_summary(found, ["email", "ip", "card", "phone"])


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by kind and the places where they stand."""
    found = secrets.with_secrets(table(spark, folder, "documents").select("doc_id", "text"))
    return span_summary(found, ["assign", "access", "hex"])


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format plain-text conversations for training and verify them by reading them back."""
    formatted = chat.format_messages(chat.text_messages(conversations),
                                     tokenizer_file("byte_bpe_50k.json"))
    return chat.conversation_digests(formatted)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality figures of every document and whether it is good enough to keep."""
    return quality_rules.judge_documents(table(spark, folder, "documents"))


def unigram_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many pieces a unigram tokenizer cuts every document into."""
    return token_counts.count_tokens(table(spark, folder, "documents"),
                                     tokenizer_file("piece_bpe_32k.model"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document names, by exact phrases and by similar notices."""
    found = licenses.find_licenses(table(spark, folder, "documents"))
    starts = F.transform("phrases", lambda p: p["start"].cast("long"))
    named = F.transform("phrases", lambda p: p["label"])
    similar = F.transform("notices", lambda n: n["label"])

    def labels(of: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(of)), ",")

    best = F.coalesce(F.array_max(F.transform("notices", lambda n: n["score"])), F.lit(0.0))
    return found.select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"),
        F.size("phrases").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(named).alias("base_labels"),
        labels(F.concat(named, similar)).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(best).alias("score"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document holds, with the place and the similarity."""
    return decontamination.find_benchmark_items(table(spark, folder, "documents"),
                                                table(spark, folder, "benchmark"))
