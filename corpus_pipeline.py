"""Turns a table of documents into packed training sequences, stage by stage.

Each stage takes (spark, docs, folder of the tables), works on what the stage before it kept, and is
written to the shared folder before the next one begins, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlens.llm import decontamination, near_duplicates, packing, quality_rules, secrets
from churnlens.llm.jobs import table, tokenizer_file
from churnlens.llm.storage import stored


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, without lines that fill many pages of their host.

    Near duplicates are still among them; for the rules, a group of them is one page.
    """
    groups = near_duplicates.near_duplicate_groups(docs, shingle=4, distance=4)
    return quality_rules.keep_good_documents(docs, copies=groups.select("doc_id", "component_id"))


def near_duplicate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each_group(docs, shingle=4, distance=4)


def benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without items of the benchmark."""
    return decontamination.drop_contaminated(docs, table(spark, folder, "benchmark"))


def secret(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with the secrets in their texts masked."""
    return secrets.mask_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences of 2,048 tokens at most, as pieces of documents."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), window=2048, end_id=1)


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicate),
    ("benchmark items", benchmark),
    ("secrets", secret),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = stored(stage(spark, docs, folder), f"stage-{number}")
    return docs
