"""Exact Jaccard join of word n-gram sets through prefix trees.

Texts become sets of n-gram hashes. Two filters leave the few sets that can
have a partner at all, and a prefix tree then finds the true links.

1. Sets with the same elements are one node from here on.
2. Each set sends its smallest hashes, its prefix, to be grouped. Similar sets
   must share a known number of these, so a set whose prefix holds fewer
   n-grams known elsewhere links with nothing. A gram is reduced to one row
   per task before it moves, however common it is.
3. The remaining sets are ordered anew, common grams last, and gathered with
   sets of about their size that share one of their first grams, in bounded
   chunks.
4. In a chunk the sets, ordered by frequency and then by hash, form a tree
   whose nodes hold runs of grams. A set walks down the tree level by level;
   what it has in common with a node is counted once for all sets below it,
   and a subtree is left as soon as the grams remaining there can't reach the
   required overlap. A chunk returns only the links that connect its sets.
5. Clusters of more than two chunks are compared chunk by chunk, only as far as
   they aren't connected yet.

Sets move as compressed text, a third of the size of their hashes, and become
sets again in the task that compares them.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.components import connected_components
from shelfcast.llm.sieve import likely_in
from shelfcast.llm.storage import whole_groups
from shelfcast.llm.words import distinct, mix, shingle_hashes, word_hashes
from shelfcast.session import stored

#: Grams in a chunk of sets (about 8 MB); a larger set is a chunk of its own.
CHUNK = 1 << 20
#: Grams that are common enough to come last in the order, at most.
COMMON = 1 << 17
#: Grams in a node of the tree.
RUN = 32


def _sets(texts: pa.Array, n: int):
    """Yields (index, ordered distinct hashes) of each text."""
    for first, words, bounds in word_hashes(texts):
        grams, at = shingle_hashes(words, bounds, n)
        for i in range(len(at) - 1):
            yield first + i, distinct(grams[at[i] : at[i + 1]])


def _unpacked(texts: pa.Array | pa.ChunkedArray, n: int) -> list[np.ndarray]:
    """The set of each compressed text."""
    return [s for _, s in _sets(pa.array([zlib.decompress(t) for t in texts.to_pylist()], pa.large_string()), n)]


def _set_key(grams: np.ndarray) -> int:
    return int(mix(np.array([mix(grams ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64) + np.uint64(len(grams))])).view(np.int64)[0])


def _spare(n, percent: int):
    """How many of its `n` grams a set may have that a similar one lacks."""
    return (100 - percent) * n // 100


def _needed(percent: int) -> str:
    """SQL: prefix grams that a set of n grams and any similar, perhaps smaller, set both send at least."""
    return f"({100 - percent} * ((n * {percent} + 99) div 100) div 100) div 2 + 1"


def gram_sets(docs: DataFrame, n: int) -> DataFrame:
    """(doc_id, n_shingles, set_key) of each row; equal sets have equal keys, an empty set has none."""

    def run(batches):
        for batch in batches:
            found = [(len(s), _set_key(s) if len(s) else None) for _, s in _sets(batch.column("text"), n)]
            size, key = zip(*found) if found else ((), ())
            yield pa.record_batch([batch.column("doc_id").cast(pa.int64()), pa.array(size, pa.int64()), pa.array(key, pa.int64())], names=["doc_id", "n_shingles", "set_key"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, set_key long")


_KNOWN = "gram long, set_key long, known int"


def _rows(gram, set_key, known) -> pa.RecordBatch:
    return pa.record_batch([pa.array(gram, pa.int64()), pa.array(set_key, pa.int64()), pa.array(known, pa.int32())], names=["gram", "set_key", "known"])


def _credit(set_key: np.ndarray) -> pa.RecordBatch:
    """One row per set with the number of grams behind it; `gram` only spreads these rows."""
    keys, n = np.unique(set_key, return_counts=True)
    return _rows(keys, keys, n)


def _firsts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1]))) if len(values) else np.zeros(0, np.int64)


def known_grams(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """(set_key, known), to be summed by set: how many of a set's prefix grams other sets send too."""

    def send(batches):
        for batch in batches:
            seen, grams, keys = set(), [], []
            for _, s in _sets(batch.column("text"), n):
                if len(s) and (key := _set_key(s)) not in seen:
                    seen.add(key)
                    spare = _spare(len(s), percent)
                    grams.append(s[: spare + spare // 2 + 1].view(np.int64))
                    keys.append(np.full(len(grams[-1]), key))
            if not grams:
                continue
            gram, key = np.concatenate(grams), np.concatenate(keys)
            order = np.lexsort((key, gram))
            gram, key = gram[order], key[order]
            at = _firsts(gram)
            size = np.diff(np.append(at, len(gram)))
            # One row stands for the gram; known = -1 says that its sets here are already credited.
            yield _rows(gram[at], key[at], np.where(size > 1, -1, 0))
            yield _credit(key[np.repeat(size > 1, size)])

    def gather(batches):
        for rows in whole_groups(batches, "gram"):
            gram, key, known = (rows[c].to_numpy() for c in ("gram", "set_key", "known"))
            yield _rows(gram[known > 0], key[known > 0], known[known > 0])
            gram, key, known = gram[known <= 0], key[known <= 0], known[known <= 0]
            if not len(gram):
                continue
            at = _firsts(gram)
            size = np.diff(np.append(at, len(gram)))
            shared = (np.minimum.reduceat(key, at) != np.maximum.reduceat(key, at)) | (np.minimum.reduceat(known, at) < 0)
            yield _credit(key[np.repeat(shared, size) & (known == 0)])

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select("text").mapInArrow(send, _KNOWN).repartition(parts, "gram").sortWithinPartitions("gram")
    return rows.mapInArrow(gather, _KNOWN).select("set_key", "known")


def _common_grams(full: DataFrame, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Grams in so many sets that at most COMMON can be, in order, and the number of sets of each."""

    def count(batches):
        for batch in batches:
            grams = [np.zeros(0, np.uint64), *_unpacked(batch.column("packed"), n)]
            gram, times = np.unique(np.concatenate(grams).view(np.int64), return_counts=True)
            yield pa.record_batch([pa.array(gram), pa.array(times, pa.int64())], names=["gram", "times"])

    total = full.agg(F.sum("n")).first()[0] or 0
    counts = full.select("packed").mapInArrow(count, "gram long, times long").groupBy("gram").agg(F.sum("times").alias("times"))
    rows = counts.filter(F.col("times") > max(2, total // COMMON)).toPandas().sort_values("gram")
    return rows["gram"].to_numpy(np.int64), rows["times"].to_numpy(np.int64)


def _clusters(full: DataFrame, n: int, percent: int) -> DataFrame:
    """(set_key, cluster): sets of about equal size that share one of their rarest grams; a set can be in several.

    Similar sets share one of the first grams of any common order. Here common
    grams come last, so those of a passage that many texts hold seldom count.
    A cluster bears the smallest key of its sets, which makes the many grams
    that near copies share one cluster.
    """
    common, times = _common_grams(full, n)
    # A little wider than the ratio of similar sizes, so that these are never two bands apart.
    width = (math.log(100 / percent) or 1.0) * (1 + 1e-9)

    def send(batches):
        for batch in batches:
            tie, key, own = [], [], []
            for k, grams in zip(batch.column("set_key").to_pylist(), _unpacked(batch.column("packed"), n)):
                gram = grams.view(np.int64)
                weight = np.zeros(len(gram), np.int64)
                if len(common):
                    at = np.minimum(np.searchsorted(common, gram), len(common) - 1)
                    weight = np.where(common[at] == gram, times[at], 0)
                first = gram[np.lexsort((gram, weight))[: _spare(len(gram), percent) + 1]].view(np.uint64)
                band = int(math.log(len(gram)) / width)
                for b in (band, band + 1):
                    tie.append(mix(first + np.uint64(b * 0x9E3779B97F4A7C15 % 2**64)).view(np.int64))
                    key.append(np.full(len(first), k))
                    own.append(np.full(len(first), b == band))
            if tie:
                yield pa.record_batch([pa.array(np.concatenate(c)) for c in (tie, key, own)], names=["tie", "set_key", "own"])

    ties = stored(full.select("set_key", "packed").mapInArrow(send, "tie long, set_key long, own boolean"), "gram-ties")
    leaders = ties.groupBy("tie").agg(F.min("set_key").alias("cluster"), F.max("set_key").alias("last"), F.max("own").alias("own"), F.count(F.lit(1)).alias("sets"))
    leaders = stored(leaders.filter("own and cluster <> last").select("tie", "cluster", "sets"), "gram-leaders")
    # Ties of very many sets are few, so they are sent to the sets; the others meet theirs by a shuffle.
    many = F.lit(max(2, ties.count() // COMMON))
    often = F.broadcast(leaders.filter(F.col("sets") > many).select("tie", "cluster"))
    seldom = ties.join(often, "tie", "left_anti").join(leaders.filter(F.col("sets") <= many), "tie")
    return ties.join(often, "tie").select("set_key", "cluster").union(seldom.select("set_key", "cluster")).distinct()


class Tree:
    """A prefix tree over sets of gram numbers, each in one common order; a node holds RUN grams."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        self.levels: list[tuple] = []  # each set's node, the nodes' grams and their bounds
        node, left = np.zeros(len(sets), np.int64), np.arange(len(sets))
        for a in range(0, int(self.sizes.max(initial=0)), RUN):
            left = left[self.sizes[left] > a]
            runs: dict[tuple, int] = {}
            grams: list[np.ndarray] = []
            for i in left.tolist():
                own = sets[i][a : a + RUN]
                key = int(node[i]), own.tobytes()
                if key not in runs:
                    runs[key] = len(runs)
                    grams.append(own)
                node[i] = runs[key]
            self.levels.append((node.copy(), np.concatenate(grams), np.cumsum([0, *map(len, grams)])))

    def similar(self, marked: np.ndarray, size: int, percent: int, left: np.ndarray) -> np.ndarray:
        """Which of the sets `left` are similar to one of `size` grams, which `marked` has as true."""
        common, found = np.zeros(len(left), np.int64), []
        for depth, (path, grams, at) in enumerate(self.levels, 1):
            if not len(left):
                break
            node, back = np.unique(path[left], return_inverse=True)
            length = at[node + 1] - at[node]
            first = np.cumsum(length) - length
            here = np.repeat(at[node] - first, length) + np.arange(length.sum())
            common = common + np.add.reduceat(marked[grams[here]], first, dtype=np.int64)[back]
            rest = np.maximum(self.sizes[left] - depth * RUN, 0)
            able = (100 + percent) * np.minimum(common + rest, size) >= percent * (size + self.sizes[left])
            found.append(left[able & (rest == 0)])
            left, common = left[able & (rest > 0)], common[able & (rest > 0)]
        return np.concatenate(found) if found else left


def _links(sets: list[np.ndarray], labels: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Similar pairs enough to connect all sets that similar pairs connect; equal labels are connected already.

    Similar sets share one of their rarest grams, so a set looks only at the
    branches that hold one of its own, and at none it is connected with.
    """
    _, number, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(times), np.int32)
    rank[np.argsort(-times, kind="stable")] = np.arange(len(times), dtype=np.int32)
    ranked = [np.sort(r) for r in np.split(rank[number], np.cumsum([len(s) for s in sets])[:-1])]
    rare = [r[-(_spare(len(r), percent) + 1) :] for r in ranked]
    holder = np.repeat(np.arange(len(sets)), [len(r) for r in rare])
    holder = holder[np.argsort(np.concatenate(rare), kind="stable")]
    at = np.cumsum(np.bincount(np.concatenate(rare) + 1, minlength=len(times) + 1))
    tree, marked = Tree(ranked), np.zeros(len(times), bool)
    group = np.unique(labels, return_inverse=True)[1]
    found, parts = [], len(set(group.tolist()))
    for i, grams in enumerate(ranked):
        if parts == 1:
            break
        near = np.zeros(len(sets), bool)
        for g in rare[i][at[rare[i] + 1] - at[rare[i]] > 1]:
            near[holder[at[g] : at[g + 1]]] = True
        left = np.flatnonzero(near & (group != group[i]))
        if not len(left):
            continue
        marked[grams] = True
        for j in tree.similar(marked, len(grams), percent, left).tolist():
            if group[i] != group[j]:
                group[group == group[j]] = group[i]
                found.append((i, j))
                parts -= 1
        marked[grams] = False
    return found


def _joined(tasks: DataFrame, n: int, percent: int) -> DataFrame:
    """tasks: rows (task, node, label, packed); returns the links (node, other) of each task."""

    def run(batches):
        for rows in whole_groups(batches, "task"):
            task, node, label = (rows[c].to_numpy() for c in ("task", "node", "label"))
            cuts = np.append(_firsts(task), len(task))
            out = []
            for a, b in zip(cuts[:-1], cuts[1:]):
                if b - a > 1:
                    links = _links(_unpacked(rows["packed"][a:b], n), label[a:b], percent)
                    out += [(int(node[a + i]), int(node[a + j])) for i, j in links]
            left, right = zip(*out) if out else ((), ())
            yield pa.record_batch([pa.array(left, pa.int64()), pa.array(right, pa.int64())], names=["node", "other"])

    parts = int(tasks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return tasks.repartition(parts, "task").sortWithinPartitions("task").mapInArrow(run, "node long, other long")


def ngram_components(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by the Jaccard similarity of their word n-gram sets.

    docs: rows with doc_id (integer) and text; other columns are ignored.
    Words are lower-cased (A-Z) and parted by ASCII white space. A text with
    fewer than `n` words has its whole sequence as its one gram. Two
    documents link when 100 * common grams >= percent * all their grams.
    Null texts and texts without words have an empty set and link with none.

    Returns one row per input row: doc_id, n_shingles (size of the set) and
    component_id (the smallest doc_id reachable by links, itself included).
    Rows with a null doc_id lend their links to no one. An empty table gives
    an empty result.
    """
    own = stored(gram_sets(docs, n), "gram-sets")
    sets = own.filter("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("n")).filter("node is not null")
    known = known_grams(docs, n, percent).groupBy("set_key").agg(F.sum("known").alias("known"))
    able = stored(sets.join(known, "set_key").filter(F.col("known") >= F.expr(_needed(percent))).select("set_key", "node", "n"), "gram-able")

    def pack(batches):
        for batch in batches:
            packed = [zlib.compress((t or "").encode(), 1) for t in batch.column("text").to_pylist()]
            yield pa.record_batch([batch.column("node"), pa.array(packed, pa.binary())], names=["node", "packed"])

    texts = likely_in(docs.select(F.col("doc_id").cast("long").alias("node"), "text"), "node", able.select("node"))
    full = stored(texts.mapInArrow(pack, "node long, packed binary").join(able, "node"), "gram-texts")
    near = stored(_clusters(full, n, percent), "gram-clusters")
    weight = near.join(able, "set_key").groupBy("cluster").agg(F.sum("n").alias("grams"))
    near = near.join(weight.select("cluster", F.ceil(F.col("grams") / CHUNK).cast("int").alias("chunks")), "cluster")
    full = full.join(near, "set_key")
    full = full.withColumn("own", F.pmod(F.xxhash64("node"), "chunks").cast("int")).withColumn("label", F.col("node"))

    def dealt(rows: DataFrame, partners) -> DataFrame:
        pairs = rows.withColumn("with", F.explode(partners))
        return pairs.select(F.xxhash64("cluster", F.least("own", "with"), F.greatest("own", "with")).alias("task"), "node", "label", "packed")

    every = F.sequence(F.lit(0), F.col("chunks") - 1)
    # A chunk with itself and with the first one; the first one with each.
    links = stored(_joined(dealt(full, F.when(F.col("own") == 0, every).otherwise(F.array(F.lit(0), "own"))), n, percent), "gram-links")
    component = stored(connected_components(links), "gram-groups")
    apart = full.filter("chunks > 2").drop("label").join(component.withColumnRenamed("id", "node"), "node", "left").withColumn("label", F.coalesce("component", "node")).drop("component")
    split = apart.groupBy("cluster").agg(F.min("label").alias("a"), F.max("label").alias("b")).filter("a <> b").select("cluster")
    rest = apart.join(split, "cluster").filter("own > 0")
    if rest.limit(1).count():
        others = F.filter(every, lambda c: (c > 0) & (c != F.col("own")))
        component = connected_components(links.union(_joined(dealt(rest, others), n, percent)))

    groups = sets.join(component.withColumnRenamed("id", "node"), "node", "left").select("set_key", F.coalesce("component", "node").alias("component_id"))
    return own.join(groups, "set_key", "left").select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
