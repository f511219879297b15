"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes (spark, docs, folder) and returns a DataFrame that is written as
Parquet and read again as the next stage's ``docs``. All stages but the last return
the columns of the documents. Documents without words (null, empty or blank texts) go in
the first stage, or in the second if they lose their last words there. Of repeated rows
one stays. An empty table gives no sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import line_dedup, mixing, near_text, packing, quality
from shoplake.llm.text import BLANK
from shoplake.session import configure, cut_lineage


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, less the lines that many of them share; those left without words go."""
    cleaned = line_dedup.drop_repeated_lines(docs).where(F.col("cleaned.text").rlike(f"[^{BLANK[1:]}"))
    return cleaned.select(cleaned.row.withField("text", cleaned.cleaned.text).alias("row")).select("row.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of near duplicates; ids may be null or repeated."""
    numbered = cut_lineage(docs.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("row")))
    groups = near_text.near_duplicates(numbered.select("number", "row.text"), key="number")
    return numbered.join(groups.where("kept").select("number"), "number", "left_semi").select("row.*")


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """A sample whose sources, languages and topics have their target shares."""
    return mixing.sample_mixture(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 4096 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_repeated_lines),
    ("near duplicates", one_of_each_group),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = configure(spark).read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, folder))
    return docs
