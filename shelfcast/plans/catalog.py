"""The nine marts by name, ad hoc SQL registration, and cross-mart checks."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.spread import tasks_for
from shelfcast.plans import commercial, customers, forecast, inventory, reports, views
from shelfcast.session import cut_lineage, stored
from shelfcast.sources.schema import TABLE_NAMES
from shelfcast.sources.tables import RetailTables, load_tables

# The nine analytical views, in dependency order.
MARTS: dict[str, Callable[[RetailTables], DataFrame]] = {
    "product_daily": commercial.product_daily,
    "promotion_margin": commercial.promotion_margin,
    "customer_rfm": customers.customer_rfm,
    "customer_cohort": customers.customer_cohort,
    "supplier_reliability": inventory.supplier_reliability,
    "inventory_action": inventory.inventory_action,
    "demand_daily": forecast.demand_daily,
    "forecast_evaluation": forecast.forecast_evaluation,
    "replenishment_recommendation": inventory.replenishment_recommendation,
}


def register_marts(spark: SparkSession, source: str) -> DataFrame:
    """Register the six tables of the folder `source` and nine `mart_*` views for ad hoc SQL.

    The views are SQL text over the files (see `views`): each query lists the
    files anew and reads what they hold then. Registering again replaces the
    names, and fits the number of tasks that join order lines and expand the
    demand history to the files' present size. Returns (name, row_count) for the fifteen names.
    """
    t = load_tables(spark, source)
    marts = views.MARTS | {"demand_daily": views.demand_daily(forecast.history_tasks(t))}
    tasks = tasks_for(t.fact_order_line)
    texts = {name: views.table_view(source, name) for name in TABLE_NAMES} | {f"mart_{name}": views.dealt_pairs(text, tasks) for name, text in marts.items()}
    for name, text in texts.items():
        spark.sql(f"create or replace temporary view {name} as {text}")
    return reduce(DataFrame.unionByName, [spark.sql(f"select '{name}' as name, count(*) as row_count from {name}") for name in texts])


def sales_reconciliation(t: RetailTables) -> DataFrame:
    """Net sales and margin totals of five views against the line-level totals.

    The customer view's totals are those of customer_rfm's rows, which do
    not depend on the quintile scores, so its metrics are summed without
    ranking customers. The line view is summed per order once, for its own
    totals and for both customer views.
    """
    orders = stored(customers.order_sums(t), "order-sums")
    sources = {
        "line_economics": orders,
        "product_daily": commercial.product_daily(t),
        "promotion_margin": commercial.promotion_margin(t),
        "customer_rfm": customers.customer_metrics(t, orders),
        "customer_cohort": customers.customer_cohort(t, orders),
    }
    totals = [
        df.agg(
            F.coalesce(F.sum("net_sales_minor"), F.lit(0)).cast("bigint").alias("net_sales_minor"),
            F.coalesce(F.sum("gross_margin_minor"), F.lit(0)).cast("bigint").alias("gross_margin_minor"),
        ).select(F.lit(name).alias("source"), "net_sales_minor", "gross_margin_minor")
        for name, df in sources.items()
    ]
    wide = reduce(lambda a, b: a.unionByName(b), totals)
    long = wide.unpivot("source", ["net_sales_minor", "gross_margin_minor"], "measure", "total")
    base = long.where(F.col("source") == "line_economics").select("measure", F.col("total").alias("_base"))
    return long.join(F.broadcast(base), "measure").select(
        "source", "measure", "total", (F.col("total") - F.col("_base")).alias("difference")
    )


@dataclass(frozen=True)
class Dashboard:
    """The six outputs behind the inventory dashboard, from one computation."""

    evidence: DataFrame
    kpis: DataFrame
    action_mix: DataFrame
    queue: DataFrame
    supplier_ranking: DataFrame
    category_comparison: DataFrame


def inventory_dashboard(t: RetailTables) -> Dashboard:
    """Compute supplier reliability, forecast scores and recommendations once
    (checkpointed, so every output reads the same rows) and derive the six
    dashboard outputs from them."""
    reliability = cut_lineage(inventory.supplier_reliability(t))
    evaluation = cut_lineage(forecast.forecast_evaluation(t))
    recs = cut_lineage(inventory.replenishment_recommendation(t))
    return Dashboard(
        evidence=reports.evidence_summary(t, recs, evaluation),
        kpis=reports.inventory_kpis(recs, reliability),
        action_mix=reports.action_mix(recs),
        queue=reports.replenishment_queue(recs, evaluation),
        supplier_ranking=reports.supplier_ranking(reliability),
        category_comparison=reports.category_forecast_comparison(evaluation),
    )
