"""Loading orders and order lines that arrive as file streams, with quarantine.

Batches are stored as they arrive. What becomes of a row depends on rows that
may come later (a line can precede its order), so outcomes are worked out
over everything that has arrived, and the result doesn't depend on how the
feed was cut into batches:

* An order loads if its required columns are present and no earlier such row
  has its id; otherwise its outcome is `rule` or `key`.
* A line that misses a column or fails a row rule is `rule`. Of the others
  with one (order_id, line_no), the first whose order loads and whose product
  is known is loaded, later ones are `key` and the rest `reference`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.references import mark_missing
from shelfcast.plans.quality import row_is_valid
from shelfcast.session import stored
from shelfcast.sources.schema import SCHEMAS
from shelfcast.sources.warehouse import current_table_set, publish_table_set
from shelfcast.streaming.batches import BatchedResult
from shelfcast.streaming.marts import ARRIVAL


def _columns(table: str) -> list[str]:
    return [f.name for f in SCHEMAS[table].fields]


def _first(valid: Column, *keys: str) -> Column:
    """Place of the first valid row with the same keys."""
    return F.min(F.when(valid, F.struct(*ARRIVAL))).over(Window.partitionBy(*keys))


def order_outcomes(orders: DataFrame) -> DataFrame:
    """Orders with `outcome`: loaded, rule or key."""
    rows = orders.withColumn("_valid", row_is_valid("fact_order"))
    rows = rows.withColumn("_first", _first(F.col("_valid"), "order_id", "_valid"))
    loaded = F.when(F.struct(*ARRIVAL) == F.col("_first"), "loaded").otherwise("key")
    return rows.withColumn("outcome", F.when(F.col("_valid"), loaded).otherwise("rule")).drop("_valid", "_first")


def line_outcomes(lines: DataFrame, loaded_orders: DataFrame, products: DataFrame) -> DataFrame:
    """Lines with `outcome`: loaded, rule, key or reference."""
    rows = mark_missing(lines.withColumn("_valid", row_is_valid("fact_order_line")), "product_id", lines, products, "_no_product")
    rows = rows.join(loaded_orders.select("order_id", F.lit(True).alias("_order")).hint("merge"), "order_id", "left")
    fit = F.col("_valid") & ~F.col("_no_product") & F.col("_order").isNotNull()
    rows = rows.withColumn("_first", _first(fit, "order_id", "line_no", "_valid"))
    place = F.struct(*ARRIVAL)
    outcome = F.when(~F.col("_valid"), "rule").when(place == F.col("_first"), "loaded").when(place > F.col("_first"), "key").otherwise("reference")
    return rows.withColumn("outcome", outcome).drop("_valid", "_no_product", "_order", "_first")


def load_order_feed(orders: DataFrame, lines: DataFrame, products: DataFrame, root: str, checkpoint: str) -> dict[str, DataFrame]:
    """Take in all that both streams have now, then publish the tables that follow from it.

    Returns the stored fact_order, fact_order_line (loaded rows) and
    quarantined_fact_order, quarantined_fact_order_line (the others, with
    their outcome). A later call resumes from `checkpoint` and publishes a
    new set, so lines whose order has come by then move to the loaded ones.
    """
    def arrived(stream: DataFrame, table: str) -> DataFrame:
        batches = BatchedResult(f"{root}/{table}", stream, lambda rows: rows, lambda rows: rows)
        return batches.catch_up(stream, f"{checkpoint}/{table}").read(stream.sparkSession)

    # Outcomes are stored, since loaded and quarantined tables are both taken from them.
    known_orders = stored(order_outcomes(arrived(orders, "fact_order")), "order-outcomes")
    known_lines = stored(line_outcomes(arrived(lines, "fact_order_line"), known_orders.where("outcome = 'loaded'"), products), "line-outcomes")
    outcomes = {"fact_order": known_orders, "fact_order_line": known_lines}
    tables = {name: rows.where("outcome = 'loaded'").select(*_columns(name)) for name, rows in outcomes.items()}
    tables |= {f"quarantined_{name}": rows.where("outcome <> 'loaded'").select(*_columns(name), "outcome") for name, rows in outcomes.items()}
    publish_table_set(tables, f"{root}/tables")
    return current_table_set(products.sparkSession, f"{root}/tables")


def feed_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, outcome, rows) of the tables that load_order_feed returns."""
    parts = [
        tables[f"{prefix}{name}"].groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "outcome", "rows")
        for name in ("fact_order", "fact_order_line") for prefix, outcome in (("", F.lit("loaded")), ("quarantined_", F.col("outcome")))
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
