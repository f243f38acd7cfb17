"""Supplier punctuality, stock state and point-in-time replenishment policy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.columns import URGENT_ACTIONS, reorder_gap, stock_action
from shelfcast.operators.latest import latest_snapshot
from shelfcast.operators.series import MEAN_DAYS, STD_DAYS, sample_stddev
from shelfcast.plans.forecast import daily_net_units, order_date_bounds, orders_between
from shelfcast.sources.tables import RetailTables

TARGET_SERVICE_LEVEL = 0.95
# z for a 95% one-sided service level; a fixed constant, not derived from the level.
SERVICE_LEVEL_Z = 1.645


def supplier_reliability(t: RetailTables) -> DataFrame:
    """Actual lead time, on-time rate, lateness and volume per purchase-order supplier.

    Rows are taken as stored. Open orders (no received date) count in the
    order and unit totals but in none of the three averages, even when
    overdue. Late days are floored at 0 and averaged over received orders.
    """
    po = t.fact_purchase_order
    received = F.col("received_date").isNotNull()
    per_supplier = po.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("purchase_orders"),
        F.avg(F.datediff("received_date", "ordered_date").cast("double")).alias("actual_lead_time_days"),
        F.avg(F.when(received, (F.col("received_date") <= F.col("expected_date")).cast("double"))).alias(
            "on_time_delivery_rate"
        ),
        F.avg(
            F.when(received, F.greatest(F.datediff("received_date", "expected_date"), F.lit(0)).cast("double"))
        ).alias("average_late_days"),
        F.sum("quantity").alias("units_ordered"),
    )
    suppliers = t.dim_supplier.select(
        "supplier_id", "supplier_name", F.col("lead_time_days").alias("contracted_lead_time_days")
    )
    return per_supplier.join(suppliers, "supplier_id").select(
        "supplier_id", "supplier_name", "contracted_lead_time_days", "purchase_orders",
        "actual_lead_time_days", "on_time_delivery_rate", "average_late_days",
        F.col("units_ordered").cast("bigint"),
    )


def supplier_lead_time_drift(t: RetailTables) -> DataFrame:
    """Supplier punctuality per month of ordering, to see it change over time.

    Same rules as supplier_reliability (rows as stored, open orders only in
    the totals), grouped by supplier and the month of `ordered_date`, with
    the change in on-time rate against the supplier's previous month that
    has received orders. The window over months is per supplier, and a
    supplier has at most one row per month.
    """
    po = t.fact_purchase_order.where(F.col("ordered_date").isNotNull())
    received = F.col("received_date").isNotNull()
    monthly = po.groupBy("supplier_id", F.trunc("ordered_date", "month").alias("order_month")).agg(
        F.count(F.lit(1)).alias("purchase_orders"),
        F.count_if(received).alias("received_orders"),
        F.avg(F.datediff("received_date", "ordered_date").cast("double")).alias("actual_lead_time_days"),
        F.avg(F.when(received, (F.col("received_date") <= F.col("expected_date")).cast("double"))).alias(
            "on_time_delivery_rate"
        ),
        F.sum("quantity").cast("bigint").alias("units_ordered"),
    )
    suppliers = t.dim_supplier.select(
        "supplier_id", "supplier_name", F.col("lead_time_days").alias("contracted_lead_time_days")
    )
    history = Window.partitionBy("supplier_id").orderBy("order_month")
    previous_rate = F.last(F.col("on_time_delivery_rate"), ignorenulls=True).over(history.rowsBetween(Window.unboundedPreceding, -1))
    return monthly.join(suppliers, "supplier_id").select(
        "supplier_id", "supplier_name", "order_month", "contracted_lead_time_days", "purchase_orders",
        "received_orders", "actual_lead_time_days",
        (F.col("actual_lead_time_days") - F.col("contracted_lead_time_days")).alias("lead_time_gap_days"),
        "on_time_delivery_rate",
        (F.col("on_time_delivery_rate") - previous_rate).alias("on_time_rate_change"),
        "units_ordered",
    )


def open_purchase_order_exposure(t: RetailTables) -> DataFrame:
    """Units still on open purchase orders per SKU, and how overdue they are.

    A purchase order is sent again when received, so each order id is first
    reduced to its current state: received if any of its rows has a received
    date, else open (an order-independent rule, so no file order is needed).
    Open orders are then summed per product, overdue meaning an expected date
    before the as-of date, the newest stock count date in the feed. The SKU's
    latest stock count is attached for comparison with its stored on-order
    figure; SKUs without a count keep null stock columns.
    """
    po = t.fact_purchase_order
    current = po.groupBy("purchase_order_id").agg(
        F.max("product_id").alias("product_id"),
        F.max("expected_date").alias("expected_date"),
        F.max("received_date").alias("received_date"),
        F.max("quantity").alias("quantity"),
    )
    as_of = t.fact_inventory_snapshot.agg(F.max("snapshot_date").alias("as_of_date"))
    open_orders = current.where(F.col("received_date").isNull()).crossJoin(F.broadcast(as_of))
    overdue = F.col("expected_date") < F.col("as_of_date")
    per_product = open_orders.groupBy("product_id", "as_of_date").agg(
        F.count(F.lit(1)).alias("open_orders"),
        F.sum("quantity").cast("bigint").alias("open_units"),
        F.count_if(overdue).alias("overdue_orders"),
        F.coalesce(F.sum(F.when(overdue, F.col("quantity"))), F.lit(0)).cast("bigint").alias("overdue_units"),
        F.min("expected_date").alias("oldest_expected_date"),
    )
    latest = latest_snapshot(t.fact_inventory_snapshot).select("product_id", "on_hand_qty", "on_order_qty")
    products = t.dim_product.select("product_id", "product_name", "supplier_id")
    return (
        per_product.join(products, "product_id")
        .join(latest, "product_id", "left")
        .select(
            "product_id", "product_name", "supplier_id", "as_of_date", "open_orders", "open_units",
            "overdue_orders", "overdue_units", "oldest_expected_date",
            F.greatest(F.datediff("as_of_date", "oldest_expected_date"), F.lit(0)).alias("max_days_overdue"),
            "on_hand_qty", "on_order_qty",
        )
    )


def _latest_with_dimensions(t: RetailTables) -> DataFrame:
    latest = latest_snapshot(t.fact_inventory_snapshot)
    products = t.dim_product.select("product_id", "product_name", "category", "supplier_id")
    suppliers = t.dim_supplier.select("supplier_id", "supplier_name", "lead_time_days")
    return latest.join(products, "product_id").join(suppliers, "supplier_id")


def inventory_action(t: RetailTables) -> DataFrame:
    """Each SKU's latest stock position against its stored reorder point and safety stock."""
    s = _latest_with_dimensions(t)
    position = F.col("on_hand_qty") + F.col("on_order_qty")
    return s.select(
        "snapshot_date", "product_id", "product_name", "category", "supplier_id",
        "supplier_name", "lead_time_days", "on_hand_qty", "on_order_qty",
        "reorder_point_qty", "safety_stock_qty",
        reorder_gap(F.col("reorder_point_qty"), position).alias("reorder_gap_qty"),
        stock_action(F.col("on_hand_qty"), position, F.col("reorder_point_qty"), F.col("safety_stock_qty")).alias(
            "inventory_action"
        ),
    )


def policy_demand(t: RetailTables, latest: DataFrame | None = None) -> DataFrame:
    """Demand statistics as of each SKU's latest snapshot, from 28 days of facts.

    The demand history is dense and runs from the first to the last order
    date, so the last history day on or before a snapshot is
    least(snapshot_date, last order date), and a snapshot before the first
    order date has none. Its prior-only statistics need only the sparse
    sales of the 28 days before it: with n7 = min(7, days since the first
    order day) and n28 likewise, mean = S7 / n7 and the deviation follows from
    the integer sums S1, S2 over the 28 days (missing days are zeros). This
    equals taking the row from the full dense history (see `asof_join`)
    without building it. Products unknown to the catalogue drop.
    """
    latest = latest_snapshot(t.fact_inventory_snapshot) if latest is None else latest
    bounds = order_date_bounds(t)
    known = t.dim_product.select("product_id")
    policy = (
        latest.select("product_id", "snapshot_date")
        .join(known, "product_id")
        .crossJoin(F.broadcast(bounds))
        .where(F.col("snapshot_date") >= F.col("first_day"))
        .withColumn("policy_demand_date", F.least(F.col("snapshot_date"), F.col("last_day")))
    )
    # Only the facts of the 28 days before the earliest policy day onwards matter.
    earliest = policy.agg(F.date_sub(F.min("policy_demand_date"), STD_DAYS).alias("_from"))
    facts = daily_net_units(t, orders_between(t, earliest.scalar()))
    d = F.col("policy_demand_date")
    joined = policy.join(
        facts,
        (policy["product_id"] == facts["product_id"])
        & (facts["metric_date"] >= F.date_sub(d, STD_DAYS))
        & (facts["metric_date"] < d),
        "left",
    ).select(
        policy["*"],
        facts["metric_date"],
        F.coalesce(facts["net_units"], F.lit(0)).alias("net_units"),
    )
    in7 = F.col("metric_date") >= F.date_sub(d, MEAN_DAYS)
    sums = joined.groupBy("product_id", "snapshot_date", "policy_demand_date", "first_day").agg(
        F.sum(F.when(in7, F.col("net_units")).otherwise(F.lit(0))).alias("_s7"),
        F.sum("net_units").alias("_s1"),
        F.sum(F.col("net_units") * F.col("net_units")).alias("_s2"),
    )
    days_before = F.datediff(d, F.col("first_day"))
    n7 = F.least(F.lit(MEAN_DAYS), days_before).cast("bigint")
    n28 = F.least(F.lit(STD_DAYS), days_before).cast("bigint")
    return sums.select(
        "product_id",
        "snapshot_date",
        "policy_demand_date",
        F.try_divide(F.col("_s7").cast("double"), F.nullif(n7, F.lit(0)).cast("double")).alias("forecast_7d_mean"),
        sample_stddev(n28, F.col("_s1"), F.col("_s2")).alias("demand_stddev_28d"),
        n7.alias("forecast_history_days"),
    )


def asof_policy_demand(t: RetailTables) -> DataFrame:
    """Each SKU's latest snapshot with the last demand-history row on or before it."""
    return policy_demand(t)


def replenishment_recommendation(
    t: RetailTables,
    service_level: float = TARGET_SERVICE_LEVEL,
    z: float = SERVICE_LEVEL_Z,
) -> DataFrame:
    """Safety stock, reorder point, quantity and action from computed thresholds.

    With mean mu and deviation sigma of the policy demand row (null sigma
    taken as 0) and contracted lead time L: safety stock = ceil(z sigma
    sqrt(L)); reorder point = ceil(mu L + z sigma sqrt(L)), rounded once.
    SKUs need seven days of history before the policy day and L >= 0.
    """
    latest = latest_snapshot(t.fact_inventory_snapshot)
    demand = policy_demand(t, latest).where(F.col("forecast_history_days") == MEAN_DAYS)
    products = t.dim_product.select("product_id", "product_name", "category", "supplier_id")
    suppliers = t.dim_supplier.select("supplier_id", "supplier_name", "lead_time_days")
    base = (
        latest.select("product_id", "on_hand_qty", "on_order_qty")
        .join(demand, "product_id")
        .join(products, "product_id")
        .join(suppliers, "supplier_id")
        .where(F.col("lead_time_days") >= 0)
    )
    sigma = F.coalesce(F.col("demand_stddev_28d"), F.lit(0.0))
    lead = F.col("lead_time_days")
    buffer = F.lit(z) * sigma * F.sqrt(lead.cast("double"))
    safety = F.ceil(buffer).cast("int")
    reorder_point = F.ceil(F.col("forecast_7d_mean") * lead + buffer).cast("int")
    position = F.col("on_hand_qty") + F.col("on_order_qty")
    policy = base.select(
        "snapshot_date", "product_id", "product_name", "category", "supplier_id",
        "supplier_name", "lead_time_days", "on_hand_qty", "on_order_qty", "policy_demand_date",
        F.col("forecast_7d_mean").alias("policy_demand_mean_7d"),
        F.col("forecast_history_days").alias("policy_history_days"),
        sigma.alias("demand_stddev_28d"),
        F.lit(service_level).alias("target_service_level"),
        F.lit(z).alias("service_level_z"),
        safety.alias("recommended_safety_stock_qty"),
        reorder_point.alias("recommended_reorder_point_qty"),
        position.alias("inventory_position_qty"),
    )
    rp = F.col("recommended_reorder_point_qty")
    return policy.select(
        "*",
        reorder_gap(rp, F.col("inventory_position_qty")).alias("recommended_reorder_qty"),
        stock_action(
            F.col("on_hand_qty"), F.col("inventory_position_qty"), rp, F.col("recommended_safety_stock_qty")
        ).alias("recommended_action"),
    )


def stored_vs_computed_policy(t: RetailTables) -> DataFrame:
    """Stored thresholds and action beside the demand-based ones, per SKU in both."""
    stored = inventory_action(t).select(
        "product_id", "snapshot_date",
        F.col("reorder_point_qty").alias("stored_reorder_point_qty"),
        F.col("safety_stock_qty").alias("stored_safety_stock_qty"),
        F.col("inventory_action").alias("stored_action"),
    )
    computed = replenishment_recommendation(t).select(
        "product_id", "recommended_reorder_point_qty", "recommended_safety_stock_qty", "recommended_action"
    )
    return stored.join(computed, "product_id").select(
        "product_id", "snapshot_date", "stored_reorder_point_qty", "recommended_reorder_point_qty",
        "stored_safety_stock_qty", "recommended_safety_stock_qty", "stored_action",
        "recommended_action", (F.col("stored_action") == F.col("recommended_action")).alias("agree"),
    )


def reorder_units_by_supplier(t: RetailTables, recs: DataFrame | None = None,
                              reliability: DataFrame | None = None) -> DataFrame:
    """Per usual supplier: SKUs to replenish, urgent SKUs and units, beside punctuality."""
    recs = replenishment_recommendation(t) if recs is None else recs
    reliability = supplier_reliability(t) if reliability is None else reliability
    per_supplier = recs.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("skus"),
        F.count_if(F.col("recommended_action").isin(*URGENT_ACTIONS)).alias("urgent_skus"),
        F.sum("recommended_reorder_qty").cast("bigint").alias("reorder_units"),
    )
    suppliers = t.dim_supplier.select(
        "supplier_id", "supplier_name", F.col("lead_time_days").alias("contracted_lead_time_days")
    )
    punctuality = reliability.select("supplier_id", "actual_lead_time_days", "on_time_delivery_rate")
    return (
        per_supplier.join(suppliers, "supplier_id")
        .join(punctuality, "supplier_id", "left")
        .select(
            "supplier_id", "supplier_name", "skus", "urgent_skus", "reorder_units",
            "contracted_lead_time_days", "actual_lead_time_days", "on_time_delivery_rate",
        )
    )
