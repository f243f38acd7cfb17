"""Runnable jobs on a folder of corpus tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shelfcast.llm import collocations, decontamination, mixing, ngram_join, quality, repeats, tokens, toxicity, vectors, warc
from shelfcast.llm.storage import table


def mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix with cycling source weights takes of each document."""
    return mixing.mix_sources(table(spark, folder, "documents"))


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as packed token ids; start, length and checksum of each as read back."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return tokens.stored_token_checksums(table(spark, folder, "documents"), path)


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives and read them back: payload size, digest and kind of each record."""
    return warc.archived_pages(table(spark, folder, "pages"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels table."""
    return toxicity.score_toxicity(table(spark, folder, "documents"), table(spark, folder, "labels"))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links and components among vectors of equal label."""
    return vectors.embedding_duplicates(table(spark, folder, "embeddings"))


def ngram_links(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles have a Jaccard similarity of 0.85 or more."""
    return ngram_join.ngram_components(table(spark, folder, "documents"), n=4, percent=85)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items contained in documents, with the place and similarity of each."""
    return decontamination.benchmark_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, co-trained from the labels table."""
    return quality.score_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of each document that repeat a string of 100 bytes seen before, and what is left."""
    return repeats.remove_repeats(table(spark, folder, "documents"))


def phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of two to four words that hold together most strongly, per language."""
    return collocations.collocations(table(spark, folder, "documents"))
