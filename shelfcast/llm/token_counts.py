"""Token totals kept current by signed changes.

A change says what a document counted before and what it counts after: an
insert has no before, a delete no after, a revision both. Each batch is summed
to one signed row per source, language and tokenizer version and committed by
renaming its folder to the batch's name. A batch that is committed already is
left alone, so sending it again changes nothing. Totals are the sums of all
committed batches; no document is ever counted again.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.tokens import encoder

KEYS = ["source", "lang", "tokenizer"]
_STORED = "source string, lang string, tokenizer string, docs long, tokens long"


def signed_changes(changes: DataFrame) -> DataFrame:
    """Sum changes by source, language and tokenizer version.

    changes: rows with the structs `before` and `after`, each with source,
    lang, tokenizer and tokens, or null. Null keys are values of their own;
    null tokens count 0. Groups that a batch leaves as they were have no row.
    """
    images = changes.select(F.explode(F.array(
        F.struct(F.lit(-1).alias("sign"), F.col("before").alias("image")), F.struct(F.lit(1).alias("sign"), F.col("after").alias("image"))
    )).alias("c")).filter("c.image is not null")
    sums = images.groupBy(*(F.col(f"c.image.{k}").alias(k) for k in KEYS)).agg(
        F.sum(F.col("c.sign").cast("long")).alias("docs"), F.sum(F.col("c.sign") * F.coalesce("c.image.tokens", F.lit(0)).cast("long")).alias("tokens")
    )
    return sums.filter("docs <> 0 or tokens <> 0")


def commit_changes(changes: DataFrame, store: str, batch: str) -> bool:
    """Add a batch to the totals in the folder `store`; False if it had been added before."""
    spark = changes.sparkSession
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    target, staged = path(f"{store}/batch={batch}"), path(f"{store}/_staged-{uuid.uuid4().hex}")
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(target):
        return False
    signed_changes(changes).coalesce(1).write.parquet(f"{staged}/batch")  # one row per key
    return bool(files.rename(path(f"{staged}/batch"), target))


def token_totals(spark: SparkSession, store: str) -> DataFrame:
    """source, lang, tokenizer, docs and tokens over all committed batches; groups without documents are left out."""
    rows = spark.read.schema(f"{_STORED}, batch string").parquet(store)
    return rows.groupBy(*KEYS).agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens")).filter("docs <> 0 or tokens <> 0")


def token_numbers(docs: DataFrame, tokenizer: str) -> DataFrame:
    """`docs` (doc_id, source, lang, text) with `tokens` in place of the text; null texts have none."""
    def run(batches):
        tool = encoder(tokenizer)
        for batch in batches:
            n = [len(tool.encode(t.as_py() or "")) // 4 for t in batch.column("text")]
            yield pa.record_batch([batch.column("doc_id").cast(pa.int64()), batch.column("source"), batch.column("lang"), pa.array(n, pa.int64())], names=["doc_id", "source", "lang", "tokens"])

    return docs.select("doc_id", "source", "lang", "text").mapInArrow(run, "doc_id long, source string, lang string, tokens long")
