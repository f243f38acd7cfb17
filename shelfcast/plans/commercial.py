"""Line economics and the margin marts: per SKU-day and per promotion x category."""

from __future__ import annotations

from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.columns import line_measures, ratio
from shelfcast.operators.spread import dealt, spread_join, spread_parts, tasks_for
from shelfcast.sources.tables import RetailTables

MONEY = ("gross_sales_minor", "net_sales_minor", "cogs_minor", "gross_margin_minor")

PRODUCT_DAILY_COLUMNS = (
    "metric_date", "product_id", "product_name", "category", "supplier_id",
    "units_ordered", "returned_units", "net_units", "gross_sales_minor",
    "net_sales_minor", "cogs_minor", "gross_margin_minor", "gross_margin_rate", "orders",
)


def line_economics(t: RetailTables) -> DataFrame:
    """Each order line paired with its order row(s), with exact money measures.

    An inner join on order_id: lines of unknown orders drop, and a line whose
    order id appears on two order rows is paired with both. The product table
    is not read, so unknown products stay.
    """
    return _economics(t.fact_order_line, t.fact_order, tasks_for(t.fact_order_line))


def _economics(lines: DataFrame, orders: DataFrame, tasks: int | None, *keep: str) -> DataFrame:
    """Lines joined to their orders by so many tasks, with money measures and the columns `keep`.

    Orders grow with the lines, and their files are many times smaller than
    their rows in memory, so the planner is told not to send all of them to
    every task. The merge join also leaves the pairs of an order in one task,
    where sums per order need no further exchange.
    """
    orders = orders.select("order_id", "order_date", "customer_id", "promotion_code")
    pairs = dealt(lines, tasks, "order_id").join(dealt(orders, tasks, "order_id").hint("merge"), "order_id")
    return pairs.select(
        *keep,
        "order_id", "line_no", "order_date", "customer_id", "promotion_code", "product_id",
        "quantity", "returned_qty", "unit_price_minor", "unit_cost_minor",
        *[c.alias(name) for name, c in line_measures().items()],
    )


SUMMED = ("quantity", "returned_qty", "net_units", *MONEY)


def _order_grain(pairs: DataFrame, keys: list) -> DataFrame:
    """Pairs summed to (keys, order): the first of two aggregation levels.

    Counting distinct orders as the rows of this level keeps every exchange
    keyed on the order as well, so a SKU on a tenth of all lines, or one
    busy customer, never concentrates in one task before the map-side
    partial aggregates shrink it.
    """
    return pairs.groupBy(*keys, F.col("order_id").alias("_order")).agg(
        *[F.sum(c).alias(c) for c in SUMMED],
        F.sum("unit_price_minor").alias("_price_total"),
        F.count("unit_price_minor").alias("_pairs"),
    )


def _merged_sums() -> list:
    return [
        F.sum("quantity").alias("units_ordered"),
        F.sum("returned_qty").alias("returned_units"),
        F.sum("net_units").alias("net_units"),
        *[F.sum(m).alias(m) for m in MONEY],
        F.count(F.lit(1)).alias("orders"),
    ]


def merged_orders(parts: DataFrame, keys: list[str]) -> DataFrame:
    """Order-grain sums of several batches, with one row per key and order again."""
    return parts.groupBy(*keys, "_order").agg(*[F.sum(c).alias(c) for c in parts.columns if c not in (*keys, "_order")])


def daily_orders(pairs: DataFrame) -> DataFrame:
    """Economics pairs summed to (order day, SKU, order); undated pairs and null products drop."""
    dated = pairs.where(F.col("order_date").isNotNull() & F.col("product_id").isNotNull())
    return _order_grain(dated, [F.col("order_date").alias("metric_date"), "product_id"])


def product_daily_from_orders(per_order: DataFrame, products: DataFrame, tasks: int | None = None) -> DataFrame:
    """(order day, SKU) figures with product labels from sums per order.

    The distinct order count is the row count. Aggregation runs on keys only;
    the labels are joined to the much smaller aggregate afterwards, and the
    inner join to the product table drops unknown products. A product's sales
    of one day fit a task, so `tasks` may be set where there are many.
    """
    daily = dealt(per_order, tasks, "metric_date", "product_id").groupBy("metric_date", "product_id").agg(*_merged_sums())
    labels = products.select("product_id", "product_name", "category", "supplier_id")
    return daily.join(labels, "product_id").select(
        "metric_date", "product_id", "product_name", "category", "supplier_id",
        "units_ordered", "returned_units", "net_units", *MONEY,
        ratio("gross_margin_minor", "net_sales_minor").alias("gross_margin_rate"),
        "orders",
    )


def product_daily(t: RetailTables) -> DataFrame:
    """Units, returns, sales, cost of goods and margin per (order day, SKU)."""
    return product_daily_from_orders(daily_orders(line_economics(t)), t.dim_product, tasks_for(t.fact_order_line))


def product_daily_approx_orders(t: RetailTables) -> DataFrame:
    """product_daily for very large line tables, whose order count may be approximate.

    The join leaves each order's pairs in one task, so telling orders apart by
    their ids there moves no row and is cheaper than any sketch or hash, which
    would have to be exchanged. The count is therefore free of error.
    """
    return product_daily_from_orders(daily_orders(line_economics(t)), t.dim_product, tasks_for(t.fact_order_line))


def promotion_orders(t: RetailTables) -> DataFrame:
    """Economics pairs summed to (promotion code, category, order).

    Lines get their category first, while they are narrow; the join to the
    orders then leaves them where the sums per order are made.
    """
    tasks = tasks_for(t.fact_order_line)
    parts = max(spread_parts(t.spark), isqrt(tasks or 0))  # the commonest product's lines grow with the table
    lines = spread_join(t.fact_order_line, t.dim_product.select("product_id", "category"), "product_id", by="order_id", parts=parts)
    labelled = _economics(lines, t.fact_order, tasks, "category")
    code = F.coalesce(F.col("promotion_code"), F.lit("NO_PROMOTION")).alias("promotion_code")
    return _order_grain(labelled, [code, "category"])


def promotion_margin_from_orders(per_order: DataFrame) -> DataFrame:
    """(promotion code, category) figures from sums per order."""
    return (
        per_order.groupBy("promotion_code", "category")
        .agg(*_merged_sums(), F.sum("_price_total").alias("_price_total"), F.sum("_pairs").alias("_pairs"))
        .select(
            "promotion_code", "category", "orders", "units_ordered", "returned_units",
            "net_units", *MONEY,
            ratio("gross_margin_minor", "net_sales_minor").alias("gross_margin_rate"),
            ratio("returned_units", "units_ordered").alias("unit_return_rate"),
            ratio("_price_total", "_pairs").alias("average_realized_unit_price_minor"),
        )
    )


def promotion_margin(t: RetailTables) -> DataFrame:
    """Realised margin, return rate and mean line price per promotion and category.

    Descriptive only: an order counts once in every category it touches, and
    the average price is a plain mean per line, not weighted by quantity.
    """
    return promotion_margin_from_orders(promotion_orders(t))
