"""Reports over the text tables of a data folder, each through its operator.

Where a result would repeat whole texts, the report gives digests of them, so
that two runs or two systems can be compared row by row.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwise.llm import bpe, decontamination, html_text, line_dedup, near_duplicates, passages, personal_data, quality, ranked_search, token_counts
from orderwise.llm.tables import read_table


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents after the removal of repeated passages, with the number of lines removed."""
    return line_dedup.drop_repeated_lines(read_table(spark, folder, "documents"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded text per document."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokens = bpe.encode(read_table(spark, folder, "documents").select("doc_id", "text"), vocabulary).drop("text")
    return bpe.decode(tokens, vocabulary).select(
        "doc_id",
        bpe.token_count().alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Base counts and verdict of the quality rules per document."""
    return quality.judge(read_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of each document under links of at least 80 % shared two-word shingles."""
    return near_duplicates.groups(read_table(spark, folder, "documents"), near_duplicates.Likeness(shingle=2))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontamination.leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that occur more than once in the documents."""
    return passages.repeated(read_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return html_text.extract(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of personal data per document."""
    found = personal_data.find(read_table(spark, folder, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"] != personal_data.TERM)
    return found.select(
        "doc_id", *map(count, personal_data.KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )


def token_counts_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Size in bytes and in tokens of every document, and whether it exceeds a context of 1,024 tokens."""
    documents = read_table(spark, folder, "documents")
    count = token_counts.token_count(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return documents.select("doc_id", size.alias("n_bytes"), count.alias("n_tokens")).withColumn("over_limit", F.col("n_tokens") > 1024)


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that rank highest for every benchmark item."""
    return ranked_search.search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
