"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm import (
    cotraining, lexical_search, lexicon, line_rules, near_duplicates, packing, page_text, repeats, secret_scan, suffix_tree, toxicity,
    vectors, whitening,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts by kind, all spans, and a digest of the basic kinds' spans."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = secret_scan.find_secrets(docs, into="secrets").select("doc_id", "secrets")
    basic_kinds = ("assign", "access", "hex")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    basic = F.filter("secrets", lambda s: s.kind.isin(*basic_kinds))
    return found.select(
        "doc_id",
        *map(count, basic_kinds),
        F.sha2(secret_scan.span_list(basic), 256).alias("base_sha256"),
        secret_scan.span_list(F.col("secrets")).alias("spans"),
    )


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line-rule counts and verdict of every document."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return line_rules.judge_lines(docs, into="lines").select(
        "doc_id",
        *(f"lines.{k}" for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost_chars")),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near-duplicates and whether it stands for the group."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats documents with smaller ids, and a digest of what stays."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return repeats.remove_repeats(docs, into="repeats").select(
        "doc_id", "repeats.n_words", "repeats.n_removed", F.sha2("repeats.text", 256).alias("kept_sha256")
    )


def _tokenizer(file: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], file)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces in training sequences of 2048 tokens, with a checksum of each piece's ids."""
    docs = _table(spark, data_dir, "documents")
    return packing.pack(docs, _tokenizer("byte_bpe_50k.json")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document with digests of its ids and of the text decoded from them."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return lexicon.encode_and_decode(docs, _tokenizer("word_bpe_49k.json"), into="tokens").select(
        "doc_id",
        F.size("tokens.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


def _fold(count: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % count


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones that are not held out."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text").withColumn("held_out", _fold(4) == 2)
    labels = _table(spark, data_dir, "labels").where(_fold(4) != 2).select(F.col("doc_id").alias("id"), F.col("toxic").alias("label"))
    model = toxicity.fit(docs.select(F.col("doc_id").alias("id"), "text"), labels)
    scored = toxicity.score(docs, model, into="score")
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under models of the documents that are not held out."""
    return suffix_tree.score(_table(spark, data_dir, "documents"), _fold(7) == 2)


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its number of near-duplicates of the same label and its group."""
    return vectors.near_vectors(_table(spark, data_dir, "embeddings"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, co-trained on its text and its metadata."""
    labels = _table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    return cotraining.quality(_table(spark, data_dir, "documents"), labels)


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's coordinates on the eight leading components, scaled to unit variance."""
    return whitening.whiten(_table(spark, data_dir, "embeddings"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that fit each benchmark item's words best."""
    return lexical_search.search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page, and its length."""
    return page_text.extract_text(_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
