"""Connected components of a graph of links, computed as joins.

Each step points every node's larger neighbours at its smallest neighbour,
then every node and its smaller neighbours at the smallest of those, until
nothing moves. The steps needed grow with the logarithm of the longest chain.
Each step is written to the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.session import stored


def spanning_forest(pairs, n: int) -> list[tuple[int, int]]:
    """Pairs enough to connect what all `pairs` of numbers below `n` connect."""
    root = list(range(n))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    out = []
    for a, b in pairs:
        x, y = find(a), find(b)
        if x != y:
            root[max(x, y)] = min(x, y)
            out.append((a, b))
    return out


def _towards_smallest(links: DataFrame, whole: bool) -> DataFrame:
    """links: (a, b) with a > b. whole: look at all neighbours of a node and move the larger ones only."""
    near = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if whole else links
    least = near.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    moved = near.join(least, "a")
    if whole:
        return moved.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    return moved.filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in the pairs of longs `links` has as its first two columns.

    component is the smallest id that links lead to. Pairs may repeat, come
    in either direction, or join an id to itself (which leaves it out unless
    another pair has it); pairs with a null are ignored.
    """
    a, b = (F.col(f"`{c}`").cast("long") for c in links.columns[:2])
    links = stored(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"), (a.isNotNull() & b.isNotNull()).alias("whole")).filter("whole and a <> b").select("a", "b").distinct(), "links")
    mark = None
    while True:
        links = stored(_towards_smallest(_towards_smallest(links, True), False), "links")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark or not now[0]:
            break
        mark = now
    roots = links.select("b").distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots.select("b", "b"))
