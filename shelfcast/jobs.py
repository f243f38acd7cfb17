"""Runnable jobs: each takes a SparkSession and the folder holding the six
tables (`<source>/<table>.parquet`) and returns its result as a DataFrame.

Jobs that write (warehouses, quarantines, exports, mart sets) place their
output in a new folder under the session's checkpoint directory, which on a
cluster is shared storage; pass an explicit target to the functions in
`shelfcast.sources` to write elsewhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.latest import latest_snapshot
from shelfcast.plans import assortment, catalog, commercial, customers, demand_model, forecast, inventory, quality, reports, stock_counts
from shelfcast.session import cut_lineage, stored, work_dir
from shelfcast.sources import export, warehouse
from shelfcast.sources.schema import KEYS
from shelfcast.sources.tables import load_tables, read_row_counts
from shelfcast.streaming import marts as stream_marts
from shelfcast.streaming import order_feed


def _t(spark: SparkSession, source: str):
    return load_tables(spark, source)


# --- loading, writing and data quality -------------------------------------

def load_tables_job(spark: SparkSession, source: str) -> DataFrame:
    """Rows read per table under the declared schemas, every file of a table checked."""
    return read_row_counts(spark, source)


def write_warehouse(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Persist the six tables as read into a new warehouse folder."""
    target = target or work_dir(spark, "warehouse")
    return warehouse.write_warehouse(_t(spark, source), target)


def build_warehouse(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Write the warehouse only if all 58 constraints hold on the feed."""
    t = _t(spark, source)
    target = target or work_dir(spark, "warehouse")
    return warehouse.build_warehouse(t, target, quality.data_quality_report(t))


def check_not_null(spark: SparkSession, source: str) -> DataFrame:
    """Rows with a null in each of the 31 required columns."""
    return quality.check_not_null(_t(spark, source))


def check_primary_keys(spark: SparkSession, source: str) -> DataFrame:
    """Rows in excess of one per value of each table's declared key."""
    return quality.check_primary_keys(_t(spark, source))


def check_foreign_keys(spark: SparkSession, source: str) -> DataFrame:
    """Child rows whose reference is missing from the parent table, per reference."""
    return quality.check_foreign_keys(_t(spark, source))


def check_rules(spark: SparkSession, source: str) -> DataFrame:
    """Rows breaking each of the 15 range and cross-column rules."""
    return quality.check_rules(_t(spark, source))


def data_quality_report(spark: SparkSession, source: str) -> DataFrame:
    """Violations of all 58 warehouse constraints in one table."""
    return quality.data_quality_report(_t(spark, source))


def quarantine_load(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Split the feed into accepted warehouse tables and rejected rows with reasons."""
    target = target or work_dir(spark, "quarantine")
    stage = warehouse.stage_split(target)
    result = quality.quarantine(_t(spark, source), stage=stage)
    summary = cut_lineage(result.summary)
    stage.publish(spark)
    return summary


def clean_replenishment_recommendation(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Replenishment computed only from rows that pass every constraint."""
    target = target or work_dir(spark, "quarantine")
    stage = warehouse.stage_split(target)
    quality.quarantine(_t(spark, source), stage=stage)
    stage.publish(spark)
    clean = load_tables(spark, f"{target}/accepted")
    return inventory.replenishment_recommendation(clean).select(
        "snapshot_date", "product_id", "recommended_safety_stock_qty",
        "recommended_reorder_point_qty", "recommended_reorder_qty", "recommended_action",
    )


def register_marts(spark: SparkSession, source: str) -> DataFrame:
    """Register the six tables and nine mart views for ad hoc SQL; row count per name."""
    return catalog.register_marts(spark, source)


def materialize_marts(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    """Write the nine marts as one committed set of tables."""
    t = _t(spark, source)
    root = root or work_dir(spark, "marts")
    orders = stored(customers.order_sums(t), "order-sums")  # read by both customer marts
    shared = {"customer_rfm": orders, "customer_cohort": orders}
    frames = {name: build(t, shared[name]) if name in shared else build(t) for name, build in catalog.MARTS.items()}
    _, counts = warehouse.publish_table_set(frames, root)
    return counts.withColumnRenamed("name", "mart_name")


# --- commercial and customer marts ----------------------------------------

def line_economics(spark: SparkSession, source: str) -> DataFrame:
    """Each order line with its order's date, customer and promotion, and exact money measures."""
    return commercial.line_economics(_t(spark, source))


def product_daily(spark: SparkSession, source: str) -> DataFrame:
    """Units, returns, sales, cost of goods and margin per SKU per order day."""
    return commercial.product_daily(_t(spark, source))


def product_daily_approx_orders(spark: SparkSession, source: str) -> DataFrame:
    """product_daily with the distinct order count taken on hashed order ids."""
    return commercial.product_daily_approx_orders(_t(spark, source))


def promotion_margin(spark: SparkSession, source: str) -> DataFrame:
    """Margin, unit return rate and mean line price per promotion code and category."""
    return commercial.promotion_margin(_t(spark, source))


def customer_rfm(spark: SparkSession, source: str) -> DataFrame:
    """Recency, frequency and monetary quintiles and a segment for every customer with sales."""
    return customers.customer_rfm(_t(spark, source))


def customer_rfm_approx(spark: SparkSession, source: str) -> DataFrame:
    """customer_rfm with quintiles from approximate quantile cut points."""
    return customers.customer_rfm_approx(_t(spark, source))


def rfm_quintile_scores(spark: SparkSession, source: str) -> DataFrame:
    """The three RFM quintile scores with the values they rank."""
    return customers.rfm_quintile_scores(_t(spark, source))


def rfm_segment_summary(spark: SparkSession, source: str) -> DataFrame:
    """Customers, orders, net sales and margin per RFM segment, with shares."""
    return customers.rfm_segment_summary(_t(spark, source))


def customer_cohort(spark: SparkSession, source: str) -> DataFrame:
    """Retention, orders and revenue of each monthly acquisition cohort per activity month."""
    return customers.customer_cohort(_t(spark, source))


def customer_cohort_approx(spark: SparkSession, source: str) -> DataFrame:
    """customer_cohort with HyperLogLog++ distinct customer and order counts."""
    return customers.customer_cohort_approx(_t(spark, source))


def sales_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Net sales and margin totals of five views against the line-level totals."""
    return catalog.sales_reconciliation(_t(spark, source))


# --- demand and forecasting -----------------------------------------------

def dense_daily_demand(spark: SparkSession, source: str) -> DataFrame:
    """Net units for every catalogue product on every day of the order history."""
    return forecast.dense_daily_demand(_t(spark, source))


def trailing_demand_stats(spark: SparkSession, source: str) -> DataFrame:
    """Prior-only 7-day mean, 28-day deviation, history count and error per SKU-day."""
    return forecast.trailing_demand_stats(_t(spark, source))


def seasonal_naive_forecast(spark: SparkSession, source: str) -> DataFrame:
    """Each SKU-day predicted by the same SKU's demand seven days earlier."""
    return forecast.seasonal_naive_forecast(_t(spark, source))


def demand_daily(spark: SparkSession, source: str) -> DataFrame:
    """Dense daily demand per SKU with labels and prior-only statistics."""
    return forecast.demand_daily(_t(spark, source))


def demand_daily_range(spark: SparkSession, source: str, start=None, end=None) -> DataFrame:
    """demand_daily for [start, end]; without bounds, the last 14 days of history."""
    t = _t(spark, source)
    if start is None and end is None:
        return forecast.demand_daily_last_days(t, 14)
    return forecast.demand_daily(t, start=start, end=end)


def holdout_predictions(spark: SparkSession, source: str) -> DataFrame:
    """Final-week SKU-days both baselines can predict, one row per baseline."""
    return forecast.holdout_predictions(_t(spark, source))


def forecast_evaluation(spark: SparkSession, source: str) -> DataFrame:
    """Walk-forward MAE, WAPE and bias of both baselines per SKU and per category."""
    return forecast.forecast_evaluation(_t(spark, source))


def evaluation_report(spark: SparkSession, source: str) -> DataFrame:
    """All forecast scores in a stable order with ISO dates and rounded metrics."""
    return reports.evaluation_report(forecast.forecast_evaluation(_t(spark, source)))


def category_forecast_comparison(spark: SparkSession, source: str) -> DataFrame:
    """Category-level scores of both baselines side by side."""
    return reports.category_forecast_comparison(forecast.forecast_evaluation(_t(spark, source)))


def sku_baseline_scores(spark: SparkSession, source: str) -> DataFrame:
    """Per SKU, both baselines' holdout scores and the last scored date."""
    return reports.sku_baseline_scores(forecast.forecast_evaluation(_t(spark, source)))


def _export(spark: SparkSession, source: str, target: str | None):
    t = _t(spark, source)
    evaluation = cut_lineage(forecast.forecast_evaluation(t))
    scores = reports.evaluation_report(evaluation)
    summary = forecast.history_summary(t)
    metadata = export.evaluation_metadata(scores, summary, source)
    target = target or work_dir(spark, "evaluation")
    return scores, export.export_evaluation(scores, metadata, target)


def export_evaluation_json(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Write scores and metadata as JSON; return the metadata row."""
    return _export(spark, source, target)[1]


def forecast_evaluation_report(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Score both baselines, export scores and metadata as JSON; return the score rows."""
    scores, _ = _export(spark, source, target)
    return scores.drop("report_position")


# --- inventory and replenishment ------------------------------------------

def latest_inventory_snapshot(spark: SparkSession, source: str) -> DataFrame:
    """Each SKU's newest stock count."""
    return latest_snapshot(_t(spark, source).fact_inventory_snapshot)


def supplier_reliability(spark: SparkSession, source: str) -> DataFrame:
    """Actual lead time, on-time rate, lateness and volume per supplier."""
    return inventory.supplier_reliability(_t(spark, source))


def inventory_action(spark: SparkSession, source: str) -> DataFrame:
    """Each SKU's latest stock position against its stored reorder settings."""
    return inventory.inventory_action(_t(spark, source))


def asof_policy_demand(spark: SparkSession, source: str) -> DataFrame:
    """Each SKU's latest snapshot with the last demand-history row on or before it."""
    return inventory.asof_policy_demand(_t(spark, source))


def replenishment_recommendation(spark: SparkSession, source: str) -> DataFrame:
    """Point-in-time safety stock, reorder point, quantity and action per SKU."""
    return inventory.replenishment_recommendation(_t(spark, source))


def stored_vs_computed_policy(spark: SparkSession, source: str) -> DataFrame:
    """Stored and demand-based thresholds and actions per SKU, and whether they agree."""
    return inventory.stored_vs_computed_policy(_t(spark, source))


def reorder_units_by_supplier(spark: SparkSession, source: str) -> DataFrame:
    """Per usual supplier: SKUs and units to reorder beside measured punctuality."""
    return inventory.reorder_units_by_supplier(_t(spark, source))


def evidence_summary(spark: SparkSession, source: str) -> DataFrame:
    """One row: history range and size, latest recommended snapshot, last scored date."""
    t = _t(spark, source)
    return reports.evidence_summary(
        t, inventory.replenishment_recommendation(t), forecast.forecast_evaluation(t)
    )


def inventory_kpis(spark: SparkSession, source: str) -> DataFrame:
    """One row of headline inventory figures."""
    t = _t(spark, source)
    return reports.inventory_kpis(inventory.replenishment_recommendation(t), inventory.supplier_reliability(t))


def action_mix(spark: SparkSession, source: str) -> DataFrame:
    """SKU count per recommended action, largest first."""
    return reports.action_mix(inventory.replenishment_recommendation(_t(spark, source)))


def replenishment_queue(spark: SparkSession, source: str) -> DataFrame:
    """The 15 most urgent SKUs with policy and point-in-time forecast evidence."""
    t = _t(spark, source)
    return reports.replenishment_queue(inventory.replenishment_recommendation(t), forecast.forecast_evaluation(t))


def replenishment_queue_full(spark: SparkSession, source: str) -> DataFrame:
    """Every recommended SKU in urgency order with point-in-time evidence."""
    t = _t(spark, source)
    return reports.replenishment_queue_full(
        inventory.replenishment_recommendation(t), forecast.forecast_evaluation(t)
    )


def supplier_ranking(spark: SparkSession, source: str) -> DataFrame:
    """Suppliers from least to most punctual."""
    return reports.supplier_ranking(inventory.supplier_reliability(_t(spark, source)))


def lagged_snapshot_skus(spark: SparkSession, source: str) -> DataFrame:
    """SKUs whose latest stock count predates their forecast evidence."""
    t = _t(spark, source)
    return reports.lagged_snapshot_skus(inventory.replenishment_recommendation(t), forecast.forecast_evaluation(t))


def inventory_dashboard(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    """The data behind the inventory dashboard, from one computation.

    The evidence summary, KPIs, action mix, supplier ranking and category
    comparison are written as one committed table set under `root`; the
    replenishment queue is returned.
    """
    board = catalog.inventory_dashboard(_t(spark, source))
    warehouse.publish_table_set(
        {
            "evidence_summary": board.evidence,
            "inventory_kpis": board.kpis,
            "action_mix": board.action_mix,
            "supplier_ranking": board.supplier_ranking,
            "category_forecast_comparison": board.category_comparison,
        },
        root or work_dir(spark, "dashboard"),
    )
    return board.queue




# --- streams and incremental maintenance -----------------------------------

def _kept_current(spark: SparkSession, source: str, table: str, purpose: str, target: str | None, result) -> DataFrame:
    """`result(stream, folder)` after every file of `table` has arrived."""
    root = target or work_dir(spark, purpose)
    stream = stream_marts.table_stream(spark, source, table)
    return result(stream, f"{root}/batches").catch_up(stream, f"{root}/checkpoint").read(spark)


def product_daily_stream(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Per-SKU daily margin maintained while order lines arrive as a stream."""
    t = _t(spark, source)
    return _kept_current(spark, source, "fact_order_line", "product-daily", target, lambda s, to: stream_marts.product_daily(s, t, to))


def promotion_margin_stream(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Promotion and category margin maintained while order lines arrive as a stream."""
    t = _t(spark, source)
    return _kept_current(spark, source, "fact_order_line", "promotion-margin", target, lambda s, to: stream_marts.promotion_margin(s, t, to))


def supplier_reliability_stream(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Supplier punctuality maintained while purchase orders arrive as a stream."""
    suppliers = _t(spark, source).dim_supplier
    return _kept_current(spark, source, "fact_purchase_order", "supplier-reliability", target, lambda s, to: stream_marts.supplier_reliability(s, suppliers, to))


def latest_inventory_stream(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Each SKU's newest stock count maintained while counts arrive as a stream."""
    return _kept_current(spark, source, "fact_inventory_snapshot", "latest-inventory", target, stream_marts.latest_inventory)


def _last_write(spark: SparkSession, source: str, table: str, target: str | None) -> DataFrame:
    return _kept_current(spark, source, table, f"last-{table}", target, lambda s, to: stream_marts.last_write(s, table, list(KEYS[table]), to))


def purchase_order_upsert(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """One current row per purchase order, the last arrival winning."""
    return _last_write(spark, source, "fact_purchase_order", target)


def inventory_snapshot_upsert(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """One row per (day, SKU) stock count, a later recount replacing an earlier one."""
    return _last_write(spark, source, "fact_inventory_snapshot", target)


def order_feed_stream_load(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Load orders and lines arriving as file streams, quarantining bad rows."""
    root = target or work_dir(spark, "order-feed")
    orders, lines = (stream_marts.table_stream(spark, source, name) for name in ("fact_order", "fact_order_line"))
    return order_feed.feed_summary(order_feed.load_order_feed(orders, lines, _t(spark, source).dim_product, f"{root}/feed", f"{root}/checkpoint"))


def supplier_lead_time_drift(spark: SparkSession, source: str) -> DataFrame:
    """Supplier punctuality per month of ordering, and its change month to month."""
    return inventory.supplier_lead_time_drift(_t(spark, source))


def open_purchase_order_exposure(spark: SparkSession, source: str) -> DataFrame:
    """Units still on open purchase orders per SKU, how overdue, beside its stock count."""
    return inventory.open_purchase_order_exposure(_t(spark, source))


def category_demand_calendar(spark: SparkSession, source: str) -> DataFrame:
    """Dense daily net units per category with prior-only statistics."""
    return forecast.category_demand_calendar(_t(spark, source))


def products_bought_together(spark: SparkSession, source: str) -> DataFrame:
    """Pairs of products that share ten orders or more, and how much more often than by chance."""
    return assortment.products_bought_together(_t(spark, source))


def product_abc_classes(spark: SparkSession, source: str) -> DataFrame:
    """Every product's class A, B or C by its share of sales, beside its stock value."""
    return assortment.product_abc_classes(_t(spark, source))


def stock_count_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Each stock count against the count before it, the deliveries and the sales in between."""
    return stock_counts.stock_count_reconciliation(_t(spark, source))


def demand_model_forecast(spark: SparkSession, source: str) -> DataFrame:
    """The scored week's demand per product and day, predicted by one model for all products."""
    return demand_model.demand_model_forecast(_t(spark, source))
