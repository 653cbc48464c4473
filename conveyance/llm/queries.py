"""The operators applied to whole tables of a data folder: ``fn(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from conveyance.llm import (decontamination, language, mixing, quality, secrets, shingle_join,
                            token_alignment, token_counts, toxicity, vector_duplicates, warc)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, with the passages that speak for it."""
    return toxicity.toxic_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def token_counts_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each document under the lower-case word BPE of ``TOKENIZER_DIR``."""
    return token_counts.count_tokens(_table(spark, data_dir, "documents"),
                                     os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def quality_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good each document is by the preferences that the labels express."""
    return quality.ranked_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of them."""
    return language.document_languages(_table(spark, data_dir, "documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds passwords, keys and other secrets."""
    return secrets.secret_report(_table(spark, data_dir, "documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least three quarters of their five-word shingles."""
    return shingle_join.similar_documents(_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document a mix of one and a half times the corpus takes."""
    return mixing.fair_mix(_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "times")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and describe the records read back from them."""
    return warc.read_archives(warc.write_archives(_table(spark, data_dir, "pages"))).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.9."""
    return vector_duplicates.near_duplicate_vectors(_table(spark, data_dir, "embeddings"))


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a copy of a benchmark item, changed words allowed."""
    return decontamination.contaminated_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level BPE and a sentencepiece model of ``TOKENIZER_DIR`` line up in each document."""
    folder = os.environ["TOKENIZER_DIR"]
    return token_alignment.align_documents(_table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                                           os.path.join(folder, "piece_bpe_32k.model"))
