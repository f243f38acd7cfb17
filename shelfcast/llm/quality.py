"""Document quality by co-training a text view and a metadata view.

Two logistic classifiers see each document from different sides: one its
text's content, the other its page metadata (source, language, length and
layout). In each round, each labels the unlabelled documents it is surest
about, and the other learns from them. At the end both views are calibrated
on labelled documents set aside, combined, and applied to every document.

The classifiers are fitted on bounded samples, taken in the order of a hash:
at most FIT_ROWS labelled and POOL_ROWS unlabelled documents. Features and
scores cover all documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.toxicity import fit_logistic
from shelfcast.llm.words import find_words, text_runs
from shelfcast.session import stored

FIT_ROWS, POOL_ROWS = 50_000, 50_000
#: Rounds of exchange, and how sure a view must be of a label it passes on.
ROUNDS, SURE = 3, 0.98

_KINDS = np.full(256, 6)  # of bytes: white space, lower, upper, digits, sentence signs, other signs, beyond ASCII
for _b in range(128):
    _c = chr(_b)
    _KINDS[_b] = 0 if _c.isspace() else 1 if _c.islower() else 2 if _c.isupper() else 3 if _c.isdigit() else 4 if _c in ".,;:'-?" else 5
_HASHED = 32
_SCHEMA = "doc_id long, content array<double>, page array<double>"


def _features(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(content features, layout features) of adjacent texts."""
    n = np.diff(at)
    texts = np.repeat(np.arange(len(n)), n)
    kinds = np.bincount(texts * 7 + _KINDS[data], minlength=7 * len(n)).reshape(-1, 7)
    words, start, end, bounds = find_words(data, at)
    count = np.diff(bounds)
    owner = np.repeat(np.arange(len(n)), count)
    distinct = np.bincount(owner[np.unique(words ^ owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), return_index=True)[1]], minlength=len(n))
    length = np.bincount(owner, end - start, minlength=len(n))
    square = np.bincount(owner, (end - start) ** 2, minlength=len(n))
    signed = np.bincount(owner, (_KINDS[data[end - 1]] == 5) if len(end) else None, minlength=len(n))
    lines = np.bincount(texts[data == 10], minlength=len(n)) + 1
    some = np.maximum(count, 1)
    mean = length / some
    content = np.column_stack((kinds / np.maximum(n, 1)[:, None], distinct / some, mean, np.sqrt(np.maximum(square / some - mean**2, 0)), signed / some, np.log1p(count), count == 0))
    return content, np.column_stack((np.log1p(n), np.log1p(lines), np.log1p(n / lines)))


def views(docs: DataFrame) -> DataFrame:
    """doc_id with the features of both views, for every row."""

    def run(batches):
        for batch in batches:
            named = [batch.column(c).to_pylist() for c in ("lang_slot", "source_slot", "n_chars")]
            for first, data, at in text_runs(batch.column("text")):
                content, layout = _features(data, at)
                rows = range(first, first + len(layout))
                page = np.zeros((len(layout), 2 * _HASHED + 2))
                for k, i in enumerate(rows):
                    page[k, named[0][i]] = page[k, _HASHED + named[1][i]] = 1
                    page[k, -2:] = np.log1p(max(named[2][i] or 0, 0)), named[2][i] is None
                ids = batch.column("doc_id").slice(first, len(layout)).cast(pa.int64())
                yield pa.record_batch([ids, pa.array(list(content), pa.list_(pa.float64())), pa.array(list(np.column_stack((layout, page))), pa.list_(pa.float64()))], names=["doc_id", "content", "page"])

    slots = [F.pmod(F.xxhash64(c), F.lit(_HASHED)).cast("int").alias(f"{c}_slot") for c in ("lang", "source")]
    return docs.select("doc_id", "text", F.col("n_chars").cast("double"), *slots).mapInArrow(run, _SCHEMA)


def _matrix(rows: pa.ChunkedArray, n: int, width: int = -1) -> np.ndarray:
    return rows.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(n, width)


def _logits(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return np.clip(x @ w[:-1] + w[-1], -30, 30)


def co_train(known: list[np.ndarray], y: np.ndarray, pool: list[np.ndarray], rounds: int = ROUNDS, sure: float = SURE) -> list[np.ndarray]:
    """Weights of both views. known, pool: each view's features of labelled and unlabelled rows."""
    taught = [np.full(len(pool[0]), -1) for _ in known]  # what each view has been told by the other
    weights = []
    for _ in range(rounds + 1):
        weights = [
            fit_logistic(np.concatenate((x, p[t >= 0])), np.concatenate((y, t[t >= 0])).astype(float))
            for x, p, t in zip(known, pool, taught)
        ]
        for v, (p, w) in enumerate(zip(pool, weights)):
            chance = 1 / (1 + np.exp(-_logits(p, w)))
            taught[1 - v] = np.where(chance >= sure, 1, np.where(chance <= 1 - sure, 0, -1))
    return weights


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document from 0 (poor) to 1 (good) by content and page metadata.

    docs: doc_id, text, lang, source and n_chars; labels: doc_id and quality,
    0 or 1; rows with nulls are ignored. Labels are only learned from
    documents whose CRC-32 of the id's decimal text isn't divisible by 5.

    Returns doc_id, held_out (the id is divisible so), score and good (1 from
    a score of 0.5). Null texts count as empty and other nulls as values of
    their own. Repeated rows have equal scores. Without labels of both classes
    every score is the share of good ones, or 0.5 if there are none.
    """
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    found = stored(views(docs).withColumn("fold", fold), "quality")
    marked = labels.select(F.col("doc_id").cast("long"), F.col("quality").cast("int")).filter("doc_id is not null and quality in (0, 1)")
    usable = found.join(marked, "doc_id").filter("fold <> 0").orderBy(F.xxhash64("doc_id")).limit(FIT_ROWS).select("content", "page", "quality", "fold").toArrow()
    pool = found.join(marked, "doc_id", "left_anti").filter("fold <> 0").orderBy(F.xxhash64("doc_id")).limit(POOL_ROWS).select("content", "page").toArrow()

    y, last = usable["quality"].to_numpy(), usable["fold"].to_numpy() == 4
    share = float(y.mean()) if len(y) else 0.5
    if len(set(y[~last])) < 2 or len(set(y[last])) < 2:
        return found.select("doc_id", F.coalesce(F.col("fold") == 0, F.lit(False)).alias("held_out"), F.lit(share).alias("score"), F.lit(int(share >= 0.5)).alias("good"))
    seen = [_matrix(usable[v], len(usable)) for v in ("content", "page")]
    rest = [_matrix(pool[v], len(pool), x.shape[1]) for v, x in zip(("content", "page"), seen)]
    weights = co_train([x[~last] for x in seen], y[~last], rest)
    joint = fit_logistic(np.column_stack([_logits(x[last], w) for x, w in zip(seen, weights)]), y[last].astype(float))

    def logit(view: str, w: np.ndarray):
        terms = F.zip_with(view, F.array(*map(F.lit, map(float, w[:-1]))), lambda a, b: a * b)
        total = F.aggregate(terms, F.lit(0.0), lambda a, b: a + b) + float(w[-1])
        return F.greatest(F.lit(-30.0), F.least(F.lit(30.0), total))

    total = logit("content", weights[0]) * float(joint[0]) + logit("page", weights[1]) * float(joint[1]) + float(joint[2])
    scored = found.select("doc_id", F.coalesce(F.col("fold") == 0, F.lit(False)).alias("held_out"), (1 / (1 + F.exp(-total))).alias("score"))
    return scored.withColumn("good", (F.col("score") >= 0.5).cast("int"))
