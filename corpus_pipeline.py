"""A training corpus from raw documents, in five stages.

Toxic documents go, one document of each near-duplicate group stays,
documents that contain benchmark items go, sources are mixed to their target
weights, and the rest is written as packed token ids. Each stage reads what
the one before it wrote.

Documents with a null or empty text pass every filter and are kept once by the
mix. A null doc_id is never removed. Identical rows stay or go together. Empty
tables give empty results, and columns beside those of `documents` are carried
along up to the token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import decontamination, mixing, ngram_join, tokens, toxicity
from shelfcast.llm.storage import table
from shelfcast.session import stored


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity score below 0.5."""
    scores = toxicity.score_toxicity(docs, table(spark, sf_dir, "labels"))
    return docs.join(scores.filter("predicted = 1").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group that shares 80% of its five-word shingles."""
    groups = ngram_join.ngram_components(docs)
    return docs.join(groups.filter("component_id <> doc_id").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    leaks = decontamination.benchmark_leaks(docs, table(spark, sf_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Whole documents, each as often as its source's target asks for."""
    return mixing.mixed_documents(docs)


def as_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place, length and checksum of each document in the written files of token ids."""
    return tokens.stored_token_checksums(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("benchmark", without_benchmark),
    ("mix", mixed),
    ("token ids", as_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
