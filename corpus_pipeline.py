"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept, and the
folder of input tables. All but the last return documents with the same columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm import line_rules, near_duplicates, packing, repeats, secret_scan
from barsmith.runtime import stored


def _with_length(docs: DataFrame) -> DataFrame:
    """Keep the stored character count true after a stage changed texts."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove failing lines; reject documents that fail the basic limits or lose too many lines."""
    return _with_length(line_rules.keep_clean(docs))


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group whose members share at least 0.8 of their shingles."""
    return near_duplicates.keep_one_of_each(docs, percent=80)


def passage_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that a document with a smaller id has too."""
    return _with_length(repeats.drop_repeats(docs))


def secret_removal(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in texts by a mask."""
    return _with_length(secret_scan.redact_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, placed in sequences of 2048."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_dedup),
    ("repeated passages", passage_dedup),
    ("secrets", secret_removal),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; each one's result is written and read again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
