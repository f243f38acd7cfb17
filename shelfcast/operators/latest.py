"""Latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep, per key, the first row under `order` (give descending columns for "latest").

    `row_number() = 1` lets Spark plan a group limit on both sides of the
    shuffle, so each map task forwards at most one row per key.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Each SKU's newest stock count.

    Ties on the date go to the highest on-hand figure, then on-order,
    reorder point and safety stock, a null counting as lowest; rows equal in
    all of these are identical, so the choice among them does not matter.
    """
    return latest_per_key(
        snapshots,
        ["product_id"],
        [
            F.col("snapshot_date").desc_nulls_last(),
            F.col("on_hand_qty").desc_nulls_last(),
            F.col("on_order_qty").desc_nulls_last(),
            F.col("reorder_point_qty").desc_nulls_last(),
            F.col("safety_stock_qty").desc_nulls_last(),
        ],
    )
