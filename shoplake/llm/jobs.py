"""The corpus jobs: each reads the stored tables it needs and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import (contamination, filter_audit, language_model, line_dedup, mixing, near_text,
                          near_vectors, packing, quality, sharding, token_counts, toxicity)
from shoplake.session import configure


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return configure(spark).read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Eight contiguous shards of the documents with equal bytes."""
    placed = sharding.shard_by_bytes(_table(spark, folder, "documents"), shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"))


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts, distances to the language and the verdict for every document."""
    return quality.quality_report(_table(spark, folder, "documents"))


def deduplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document has and loses, and a checksum of what stays."""
    cleaned = line_dedup.drop_repeated_lines(_table(spark, folder, "documents"))
    return cleaned.select(
        "row.doc_id", "cleaned.n_lines", "cleaned.n_dropped",
        F.sha2(F.coalesce("cleaned.text", F.lit("")), 256).alias("kept_sha256"))


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under the 32k piece vocabulary."""
    return token_counts.count_tokens(_table(spark, folder, "documents"),
                                     _tokenizer("piece_bpe_32k.model"), limit=4096)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return packing.pack(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of nearly equal texts that each document belongs to."""
    return near_text.near_duplicates(_table(spark, folder, "documents"))


def _remainder(parts: int):
    """Which of ``parts`` folds a document is in, from the checksum of its id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % parts


def score_document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out fold."""
    labels = _table(spark, folder, "labels").where(_remainder(4) != 2)
    scored = toxicity.score_toxicity(_table(spark, folder, "documents"), labels)
    return scored.select("doc_id", (_remainder(4) == 2).alias("held_out"), "score", "predicted")


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Sampling weight, probability and draw of every document."""
    return mixing.mixture_report(_table(spark, folder, "documents"))


def group_near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every embedding."""
    return near_vectors.near_duplicates(_table(spark, folder, "embeddings"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model of the documents outside the test fold."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", (_remainder(5) == 1).alias("held_out"))
    return language_model.score(docs)


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in benchmark items, and in which."""
    marked = contamination.find_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    items = F.array_join("found.items", ",")
    return marked.select("row.doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
                         F.sha2(items, 256).alias("items_sha256"), (F.col("found.n_hit") > 0).alias("contaminated"))


def audit_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from each source in every order, and the labelled documents lost."""
    faults = filter_audit.document_faults(_table(spark, folder, "documents"))
    labels = _table(spark, folder, "labels").groupBy(F.col("doc_id").alias("key")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    filters = {"A": "few_words", "B": "few_different", "C": "capitals", "D": "symbols", "E": "copy"}
    return filter_audit.filter_interactions(faults.join(labels, "key", "left"), filters,
                                            {"good_lost": "good", "toxic_lost": "toxic"})
