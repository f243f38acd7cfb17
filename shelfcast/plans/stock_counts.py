"""Stock counts against the goods that came and went between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.sources.tables import RetailTables


def stock_count_reconciliation(t: RetailTables) -> DataFrame:
    """Each stock count beside what the count before it, deliveries and sales let expect.

    Repeated rows count once; of several counts on a day the highest holds. A
    movement belongs to the first count on or after its day. Instead of
    matching days to intervals, counts and daily movements are put in one order
    per product and the movements added up; the difference of two totals is
    what happened in between. A product brings one row per day at most.
    """
    counts = t.fact_inventory_snapshot.select("product_id", F.col("snapshot_date").alias("day"), F.col("on_hand_qty").alias("counted"))
    received = (
        t.fact_purchase_order.distinct().where(F.col("received_date").isNotNull())
        .select("product_id", F.col("received_date").alias("day"), F.col("quantity").alias("received"))
    )
    dated = t.fact_order.groupBy("order_id").agg(F.min("order_date").alias("day")).where(F.col("day").isNotNull())
    # Dealt out by order, lines are told from their repeats and joined to their orders without moving again.
    sold = (
        t.fact_order_line.repartition("order_id").distinct().join(dated.hint("merge"), "order_id")
        .select("product_id", "day", (F.col("quantity") - F.col("returned_qty")).alias("sold"))
    )
    events = counts.unionByName(received, allowMissingColumns=True).unionByName(sold, allowMissingColumns=True)
    days = events.groupBy("product_id", "day").agg(F.max("counted").alias("counted"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("received", "sold")])
    in_order = Window.partitionBy("product_id").orderBy("day")
    totals = days.withColumns({c: F.sum(c).over(in_order) for c in ("received", "sold")}).where(F.col("counted").isNotNull())
    rows = totals.select(
        "product_id",
        F.col("day").alias("snapshot_date"),
        F.lag("day").over(in_order).alias("previous_date"),
        F.lag("counted").over(in_order).alias("opening_qty"),
        *[(F.col(c) - F.lag(c).over(in_order)).alias(f"{c}_units") for c in ("received", "sold")],
        F.col("counted").alias("counted_qty"),
    ).where(F.col("previous_date").isNotNull())
    costs = t.dim_product.select("product_id", "unit_cost_minor").distinct()
    rows = rows.join(costs, "product_id").withColumn("expected_qty", F.col("opening_qty") + F.col("received_units") - F.col("sold_units"))
    difference = F.col("counted_qty") - F.col("expected_qty")
    return rows.select(
        "product_id", "snapshot_date", "previous_date", "opening_qty", "received_units", "sold_units", "expected_qty", "counted_qty",
        difference.alias("difference_units"), (difference * F.col("unit_cost_minor")).alias("difference_value_minor"),
    )
