"""Mixing sources to target weights.

Every document gets a hash-random key. Within its source, documents are
range-sorted by that key, a distributed prefix sum of their sizes gives each
one its place, and the source is cut at its exact budget. A source whose
budget exceeds its size is repeated: all of it once per full epoch, and the
first part of the order once more.

The key range is divided into equal slices. Because keys are hashes, slices
of one source hold about equally many documents however large the source is,
so no task depends on the size of a single source. Keys come from the
documents' own ids and texts, so reruns agree.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.session import stored

#: Documents that a slice of a source's key range holds at most, about.
SLICE = 20_000


def word_count(text: str | Column = "text") -> Column:
    """Words of a text: maximal runs free of ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text) if isinstance(text, str) else text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1, 2, .. `cycle`, repeating, over the sources by code point, null last.

    `sources` has one row per source, so one task can rank it.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.withColumn("weight", ((rank - 1) % cycle + 1).cast("double"))


def source_targets(sources: DataFrame, max_epochs: float = 3.0) -> DataFrame:
    """Add `target` to rows of (source, source_size, weight).

    Targets share the total of all sizes by weight. None exceeds `max_epochs`
    times its source's size; what that takes away is shared again by weight
    among the others until none is above. Sources fill up in the order of
    cap / weight, so the level at which the rest settles is found with
    running sums over that order.
    """
    w = F.col("weight")
    cap = F.col("source_size") * F.lit(max_epochs)
    order = Window.orderBy(cap / w, F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    ranked = sources.select(
        "*",
        cap.alias("_cap"),
        ((F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0.0)))
         / (F.sum(w).over(everything) - F.coalesce(F.sum(w).over(before), F.lit(0.0)))).alias("_level"),
    )
    # The first source that the level leaves below its cap fixes the level.
    settled = F.min(F.when(F.col("_level") * w < F.col("_cap"), F.struct(F.col("_cap") / w, F.col("_level")))).over(everything)
    return ranked.withColumn("target", F.least(F.col("_cap"), F.coalesce(settled["_level"] * w, F.col("_cap")))).drop("_cap", "_level")


def _place(docs: DataFrame, carried: list[Column], weights, max_epochs: float) -> DataFrame:
    """`carried` with size, source_size, target, goal, epochs and rest.

    rest: words between the document's place in its source's order and the
    cut in the last, partial epoch; negative beyond the cut.
    """
    bits = max(0, math.ceil(math.log2(max(1, docs.count() / SLICE))))
    doc_key = F.xxhash64(F.lit("mix"), "doc_id", "text")
    sized = docs.select(
        *carried,
        word_count().alias("size"),
        doc_key.alias("doc_key"),
        F.coalesce("source", F.lit("")).alias("_source"),
        F.isnull("source").alias("_none"),
        (F.shiftrightunsigned(doc_key, 64 - bits) if bits else F.lit(0).cast("long")).alias("_slice"),
    )
    source, group = ["_source", "_none"], ["_source", "_none", "_slice"]
    slices = stored(sized.groupBy(group).agg(F.sum("size").alias("_sum")), "mixing")
    sources = slices.groupBy(source).agg(F.sum("_sum").alias("source_size")).withColumn("source", F.when(~F.col("_none"), F.col("_source")))
    targets = source_targets(weights(sources), max_epochs).select(*source, "source_size", "target")
    earlier = Window.partitionBy(*source).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.select(*group, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before")).join(targets, source)
    within = Window.partitionBy(*group).orderBy("doc_key", "size").rowsBetween(Window.unboundedPreceding, -1)
    goal = F.round("target").cast("long")
    return (
        sized.join(starts, group)
        .withColumn("_start", F.col("_before") + F.coalesce(F.sum("size").over(within), F.lit(0)))
        .withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(goal / F.col("source_size"))).otherwise(0).cast("long"))
        .withColumn("rest", goal - F.col("epochs") * F.col("source_size") - F.col("_start"))
    )


def mix_sources(docs: DataFrame, weights=cyclic_weights, max_epochs: float = 3.0) -> DataFrame:
    """How many words of each document a mix with the given source weights takes.

    docs: rows with doc_id, text and source; other columns are ignored.
    weights: adds `weight` (> 0) to the table of sources and their sizes.

    Returns doc_id, size, source_size, target and taken (repeats counted).
    The cut falls inside a document, so a source's taken words add up to its
    rounded target. A null source is a source of its own. Null and empty
    texts have size 0 and nothing is taken of them. Rows that repeat an id
    count for themselves; identical rows share their places in the order in
    no fixed way, which leaves the set of results the same. An empty table
    gives an empty result.
    """
    placed = _place(docs, [F.col("doc_id")], weights, max_epochs)
    part = F.greatest(F.lit(0).cast("long"), F.least("rest", "size"))
    return placed.select("doc_id", "size", "source_size", "target", (F.col("epochs") * F.col("size") + part).alias("taken"))


def mixed_documents(docs: DataFrame, weights=cyclic_weights, max_epochs: float = 3.0) -> DataFrame:
    """The mix itself: each document as often as the mix takes it, with all its columns.

    Documents stay whole: the one at the cut is taken once more if at least
    half of it lies within the budget. Documents without words cost no budget
    and are kept once.
    """
    placed = _place(docs, [F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_row")], weights, max_epochs)
    copies = F.when(F.col("size") > 0, F.col("epochs") + (2 * F.col("rest") >= F.col("size")).cast("long")).otherwise(1)
    return (
        placed.withColumn("_copies", copies.cast("int")).filter("_copies > 0")
        .select(F.explode(F.array_repeat("_row", F.col("_copies"))).alias("_row")).select("_row.*")
    )
