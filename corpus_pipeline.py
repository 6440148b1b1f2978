"""The corpus pipeline: from raw documents to token ids of clean, distinct, uncontaminated texts.

Each stage takes (spark, docs, folder) and returns a DataFrame. ``run`` writes every
stage's result to the shared checkpoint folder and feeds it to the next one, so a
failure costs one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwise.llm import bpe, decontamination, line_dedup, near_duplicates, quality
from orderwise.llm.tables import BLANKS, read_table
from orderwise.session import stored


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules of their language and source; null and empty texts are too short."""
    return quality.keep_good(docs)


def repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages seen earlier; those left with white space only go, and of repeated
    documents of three lines or more the first stays."""
    cut = line_dedup.drop_repeated_lines(docs).where((F.col("removed_lines") == 0) | (F.trim("text", F.lit(BLANKS)) != ""))
    return cut.drop("removed_lines").withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near duplicates, the one with the smallest id; texts without a word have no duplicates."""
    return near_duplicates.keep_first(docs).select(docs.columns)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item; a null or empty text holds none."""
    return decontamination.drop_leaked(docs, read_table(spark, folder, "benchmark")).select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their token ids and the text that the ids decode to; a null or empty text has no tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokens = bpe.encode(docs, vocabulary)
    return bpe.decode(tokens, vocabulary).withColumn("n_tokens", bpe.token_count())


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", repeated_lines),
    ("near duplicates", near_copies),
    ("benchmark decontamination", benchmark_leaks),
    ("token ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of a data folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
