"""Near-duplicate vectors by Euclidean p-stable hashing.

Vectors are scaled to length 1. Each of several tables hashes a vector by a
few random projections, shifted and cut into cells of equal width; vectors
that are close fall into the same cells in at least one table with high
probability. Vectors that share a bucket are then compared exactly.

Rows with equal vectors are hashed once and counted. A large bucket is dealt
out as pairs of bounded chunks, so no task holds more than two of them. Tasks
return a count per vector and the links of a spanning forest, never all pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.components import connected_components, spanning_forest
from shelfcast.llm.storage import whole_groups
from shelfcast.llm.words import mix
from shelfcast.session import stored

#: With these, a pair at cosine 0.98 shares a bucket in some table with a chance of 0.995; closer pairs more surely.
TABLES, PROJECTIONS, WIDTH = 16, 7, 1.0
#: Distinct vectors compared with each other at once.
CHUNK = 2048


def _keys(unit: np.ndarray, seed: int = 7) -> np.ndarray:
    """A 64-bit bucket key per vector and table."""
    random = np.random.default_rng([seed, unit.shape[1]])
    lines = random.standard_normal((unit.shape[1], TABLES * PROJECTIONS))
    cells = np.floor((unit @ lines + random.uniform(0, WIDTH, TABLES * PROJECTIONS)) / WIDTH).astype(np.int64)
    keys = np.zeros((len(unit), TABLES), np.uint64)
    for k in range(PROJECTIONS):
        keys = mix(keys * np.uint64(31) + cells[:, k::PROJECTIONS][:, :TABLES].view(np.uint64) + np.uint64(k + 1))
    return keys.view(np.int64)


def _unit(values: list) -> np.ndarray | None:
    """The vector at length 1 in double precision, or None if it links with nothing."""
    if not values or None in values:
        return None
    v = np.array(values, np.float64)
    if not np.isfinite(v).all() or not v.any():
        return None
    v = v / np.abs(v).max()  # keeps the squares finite
    return v / math.sqrt(v @ v)


def _hashed(batches):
    for batch in batches:
        ids, units = [], []
        for i, v in zip(batch.column("node"), batch.column("embedding")):
            if (u := _unit(v.as_py())) is not None:
                ids.append(i.as_py())
                units.append(u)
        for size in {len(u) for u in units}:
            own = [k for k, u in enumerate(units) if len(u) == size]
            keys = _keys(np.array([units[k] for k in own]))
            yield pa.record_batch([pa.array([ids[k] for k in own], pa.int64()), pa.array([units[k] for k in own], pa.list_(pa.float64())), pa.array(list(keys), pa.list_(pa.int64()))], names=["node", "unit", "keys"])


def _compare(least: float):
    """Compares the chunks of each group: rows (node, other or null, links)."""

    def out(rows):
        node, other, links = zip(*rows) if rows else ((), (), ())
        return pa.record_batch([pa.array(node, pa.int64()), pa.array(other, pa.int64()), pa.array(links, pa.int64())], names=["node", "other", "links"])

    def run(batches):
        for rows in whole_groups(batches, "task"):
            task = rows["task"].to_numpy()
            cuts = np.concatenate((np.flatnonzero(np.concatenate(([True], task[1:] != task[:-1]))), [len(task)]))
            node, weight, side, table = (rows[c].to_numpy() for c in ("node", "copies", "side", "table"))
            units, keys = rows["unit"].combine_chunks(), rows["keys"].combine_chunks()
            found = []
            for a, b in zip(cuts[:-1], cuts[1:]):
                if b - a < 2:
                    continue
                x = units[a:b].flatten().to_numpy().reshape(b - a, -1)
                k = keys[a:b].flatten().to_numpy().reshape(b - a, TABLES)
                left = np.flatnonzero(side[a:b] == 0)
                right = np.flatnonzero(side[a:b] == 1)
                alone = not len(right)
                right = left if alone else right
                near = x[left] @ x[right].T >= least
                if alone:
                    near = np.triu(near, 1)
                i, j = np.nonzero(near)
                i, j = left[i], right[j]
                t = int(table[a])
                new = ~(k[i, :t] == k[j, :t]).any(axis=1)  # an earlier table has counted the others
                i, j = i[new], j[new]
                if len(i):
                    links = np.bincount(i, weight[a:b][j], b - a) + np.bincount(j, weight[a:b][i], b - a)
                    found += [(int(node[a + q]), None, int(links[q])) for q in np.flatnonzero(links)]
                    found += [(int(node[a + p]), int(node[a + q]), 0) for p, q in spanning_forest(zip(i.tolist(), j.tolist()), b - a)]
            yield out(found)

    return run


def embedding_duplicates(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """Links between vectors of one label whose cosine is at least `least`, and their components.

    vectors: rows with vec_id (integer), embedding (array of numbers) and
    label; other columns are ignored. Vectors compare only when their labels
    are equal and not null, and their lengths are equal. Null, empty and zero
    vectors and those with a null or non-finite component link with nothing.

    Returns one row per input row: vec_id, n_links (other vectors linked
    directly), component_id (smallest vec_id reachable by links, itself
    included) and kept (vec_id = component_id). Rows that repeat a vec_id are
    vectors of their own for n_links and share their component if linked.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long"), "label", F.col("embedding").cast("array<double>").alias("embedding"))
    same = ["label", "embedding"]
    nodes = stored(rows.filter("label is not null").groupBy(*same).agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies")), "vectors")
    hashed = nodes.filter("node is not null").mapInArrow(_hashed, "node long, unit array<double>, keys array<long>")
    hashed = stored(hashed.join(nodes.select("node", "label", "copies"), "node"), "vectors")

    members = hashed.select("node", "label", F.size("unit").alias("width"), F.posexplode("keys").alias("table", "key"))
    bucket = F.xxhash64("label", "width", "table", "key")
    buckets = members.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    chunks = F.ceil(F.col("n") / CHUNK).cast("int")
    dealt = (
        members.select("node", "table", bucket.alias("bucket")).join(buckets, "bucket")
        .select("node", "table", "bucket", chunks.alias("chunks"), F.pmod(F.xxhash64("node"), chunks).cast("int").alias("own"))
        .select("*", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("with"))
        .select("node", "table", F.xxhash64("bucket", F.least("own", "with"), F.greatest("own", "with")).alias("task"), (F.col("own") > F.col("with")).cast("int").alias("side"))
    )
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = stored(dealt.join(hashed.select("node", "unit", "keys", "copies"), "node").repartition(n, "task").sortWithinPartitions("task").mapInArrow(_compare(least), "node long, other long, links long"), "vector-links")

    component = connected_components(found.filter("other is not null").select("node", "other"))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    valid = hashed.select("node", F.lit(True).alias("valid"))
    about = nodes.join(valid, "node", "left").join(counts, "node", "left").join(component.withColumnRenamed("id", "node"), "node", "left")
    own = rows.join(about.filter("valid"), same, "left")
    return own.select(
        "vec_id", (F.coalesce(F.col("copies") - 1, F.lit(0)) + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "node", "vec_id").alias("component_id"),
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
