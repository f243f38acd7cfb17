"""Dense 1-based positions in a global sort order, computed in parallel.

`row_number()` over an unpartitioned window moves every row into one task.
Here the rows are range-partitioned on the sort key (Spark samples the key
to balance the ranges), sorted within each range, and numbered locally with
`monotonically_increasing_id`, whose low bits count rows in partition order.
The numbered rows are checkpointed so that ranges and local numbers stay
fixed, then each range's row count gives its offset; the table of offsets
has one row per range, so it is safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.session import cut_lineage

_LOCAL_BITS = 33


def global_position(df: DataFrame, order: list[Column], out: str, ranges: int | None = None, total: str | None = None) -> DataFrame:
    """Add `out` = 1-based position of each row under `order`, and the number of all rows as `total`, if named.

    `order` should be a total order (end with a unique column) so positions
    are reproducible.
    """
    spark = df.sparkSession
    n_ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = (
        df.repartitionByRange(n_ranges, *order)
        .sortWithinPartitions(*order)
        .withColumn("_range", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.col("_range").cast("bigint"), _LOCAL_BITS))
    )
    fixed = cut_lineage(numbered)
    sizes = fixed.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_range",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
        F.sum("_size").over(Window.partitionBy()).alias("_total"),
    )
    placed = fixed.join(F.broadcast(offsets), "_range").withColumn(out, F.col("_offset") + F.col("_local") + 1)
    return (placed.withColumn(total, F.col("_total")) if total else placed).drop("_range", "_local", "_offset", "_total")


def running_total(df: DataFrame, order: list[Column], value: str, out: str) -> DataFrame:
    """Add `out` = the sum of `value` over all rows before each row under `order` (0 for the first).

    Rows are dealt into ranges as for `global_position`, summed within each
    range, and moved up by the totals of the ranges before it.
    """
    n_ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fixed = cut_lineage(df.repartitionByRange(n_ranges, *order).withColumn("_range", F.spark_partition_id()))

    def before(total: Column, window: Window) -> Column:
        return F.coalesce(F.sum(total).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    totals = fixed.groupBy("_range").agg(F.sum(value).alias("_total"))
    offsets = totals.select("_range", before(F.col("_total"), Window.orderBy("_range")).alias("_offset"))
    within = before(F.col(value), Window.partitionBy("_range").orderBy(*order))
    return fixed.withColumn(out, within).join(F.broadcast(offsets), "_range").withColumn(out, F.col(out) + F.col("_offset")).drop("_range", "_offset")
