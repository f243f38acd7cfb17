"""Which products sell, sell together, and tie up stock."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.columns import ratio
from shelfcast.operators.latest import latest_snapshot
from shelfcast.operators.ranking import running_total
from shelfcast.operators.spread import spread_join
from shelfcast.plans.commercial import line_economics
from shelfcast.session import cut_lineage
from shelfcast.sources.tables import RetailTables


def products_bought_together(t: RetailTables, least: int = 10) -> DataFrame:
    """Pairs of products that share `least` orders or more, and how much more often than by chance.

    A basket is an order's set of catalogue products; unknown orders, repeated
    rows, quantities and returns don't matter. Pairs are made within a basket,
    one at a time, and counted before the shuffle, so a product on a tenth of
    all orders costs no task more than others. affinity_ratio is 1 where two
    products meet as often as independent ones would.
    """
    items = t.fact_order_line.select("order_id", "product_id")
    known = spread_join(items, t.dim_product.select("product_id").distinct(), "product_id", by="order_id")
    known = known.join(t.fact_order.select("order_id").hint("merge"), "order_id", "left_semi")  # leaves each basket in one task
    baskets = cut_lineage(known.groupBy("order_id").agg(F.sort_array(F.collect_set("product_id")).alias("items")))
    single = baskets.select(F.explode("items").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    firsts = baskets.select("items", F.posexplode("items").alias("i", "product_a"))
    pairs = firsts.select("product_a", F.explode(F.slice("items", F.col("i") + 2, F.size("items"))).alias("product_b"))
    together = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets_together")).where(F.col("baskets_together") >= least)
    rows = (
        together.join(single.select(F.col("product").alias("product_a"), F.col("n").alias("baskets_a")), "product_a")
        .join(single.select(F.col("product").alias("product_b"), F.col("n").alias("baskets_b")), "product_b")
        .crossJoin(F.broadcast(baskets.agg(F.count(F.lit(1)).alias("n"))))
    )
    both = F.col("baskets_together").cast("double")
    return rows.select(
        "product_a", "product_b", "baskets_together", "baskets_a", "baskets_b",
        (both / F.col("baskets_a")).alias("confidence_a_to_b"),
        (both / F.col("baskets_b")).alias("confidence_b_to_a"),
        (both * F.col("n") / (F.col("baskets_a").cast("double") * F.col("baskets_b"))).alias("affinity_ratio"),
    )


def product_abc_classes(t: RetailTables, a_share: float = 0.8, b_share: float = 0.95) -> DataFrame:
    """Every catalogue product's class by its place in the range's sales, beside its stock value.

    sales_share_above is the share of sales made by better sellers: class A
    is below `a_share`, B below `b_share`, C the rest and whatever has no
    positive sales. The running total goes over distinct amounts, so products
    with equal sales share a class, however many there are.
    """
    sales = line_economics(t).where(F.col("order_date").isNotNull()).groupBy("product_id").agg(F.sum("net_sales_minor").alias("net_sales_minor"))
    latest = latest_snapshot(t.fact_inventory_snapshot).select("product_id", "on_hand_qty")
    products = cut_lineage(
        t.dim_product.select("product_id", "category", "unit_cost_minor").join(sales, "product_id", "left").join(latest, "product_id", "left")
        .withColumn("net_sales_minor", F.coalesce("net_sales_minor", F.lit(0)))
    )
    amounts = products.groupBy("net_sales_minor").agg(F.sum("net_sales_minor").alias("amount"))
    above = running_total(amounts, [F.col("net_sales_minor").desc()], "amount", "above").drop("amount")
    total = products.where(F.col("net_sales_minor") > 0).agg(F.sum("net_sales_minor").alias("total"))
    share, sold = F.col("sales_share_above"), F.col("net_sales_minor") > 0
    return (
        spread_join(products, above, "net_sales_minor", by="product_id").crossJoin(F.broadcast(total))
        .withColumn("sales_share_above", ratio("above", "total"))
        .select(
            "product_id", "category", "net_sales_minor", "sales_share_above",
            F.when(sold & (share < a_share), "A").when(sold & (share < b_share), "B").otherwise("C").alias("abc_class"),
            (F.col("on_hand_qty").cast("long") * F.col("unit_cost_minor")).alias("stock_value_minor"),
        )
    )
