"""Report queries behind the inventory dashboard and the evaluation export.

Each takes the mart DataFrames it reads as arguments, so a caller can
compute supplier_reliability, forecast_evaluation and
replenishment_recommendation once and derive every report from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.columns import URGENT_ACTIONS, action_rank
from shelfcast.operators.ranking import global_position
from shelfcast.plans.forecast import BASELINES, history_summary
from shelfcast.sources.tables import RetailTables

QUEUE_LIMIT = 15
QUEUE_COLUMNS = (
    "queue_position", "product_id", "product_name", "category", "supplier_name", "on_hand_qty",
    "on_order_qty", "policy_demand_mean_7d", "demand_stddev_28d", "recommended_safety_stock_qty",
    "recommended_reorder_point_qty", "recommended_reorder_qty", "recommended_action",
    "policy_samples", "policy_mae", "policy_wape", "seasonal_samples", "seasonal_mae", "seasonal_wape",
)


def _positioned(df: DataFrame, order: list, name: str = "position") -> DataFrame:
    """Add a 1-based position in `order` with a single-task window.

    Used only on outputs with a fixed bound (at most four actions, at most
    600 suppliers), never on tables that grow with the data.
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def evidence_summary(t: RetailTables, recs: DataFrame, evaluation: DataFrame) -> DataFrame:
    """One row: demand-history range and size, latest recommended snapshot, last scored date."""
    latest = recs.agg(F.max("snapshot_date").alias("latest_snapshot_date"))
    scored = evaluation.agg(F.max("holdout_end").alias("last_scored_date"))
    return history_summary(t).crossJoin(latest).crossJoin(scored)


def inventory_kpis(recs: DataFrame, reliability: DataFrame) -> DataFrame:
    """One row: SKUs, urgent SKUs, total reorder units, mean supplier on-time rate."""
    rec = recs.agg(
        F.count(F.lit(1)).alias("skus"),
        F.count_if(F.col("recommended_action").isin(*URGENT_ACTIONS)).alias("urgent_skus"),
        F.coalesce(F.sum("recommended_reorder_qty"), F.lit(0)).cast("bigint").alias("total_reorder_units"),
    )
    rate = reliability.agg(
        F.coalesce(F.avg("on_time_delivery_rate"), F.lit(0.0)).alias("average_on_time_rate")
    )
    return rec.crossJoin(rate)


def action_mix(recs: DataFrame) -> DataFrame:
    """SKU count per recommended action, largest first, ties by action name."""
    counts = recs.groupBy("recommended_action").agg(F.count(F.lit(1)).alias("skus"))
    return _positioned(counts, [F.col("skus").desc(), F.col("recommended_action").asc()]).orderBy("position")


def sku_evidence(evaluation: DataFrame) -> DataFrame:
    """Per SKU, both baselines' scores side by side with the last scored date."""
    sku = evaluation.where(F.col("evaluation_grain") == "sku")

    def pick(baseline: str, column: str):
        return F.max(F.when(F.col("baseline") == baseline, F.col(column)))

    return sku.groupBy("product_id").agg(
        F.max("category").alias("category"),
        F.max("holdout_end").alias("evidence_end"),
        pick(BASELINES[0], "evaluated_sku_days").alias("policy_samples"),
        pick(BASELINES[0], "mae_units").alias("policy_mae"),
        pick(BASELINES[0], "wape").alias("policy_wape"),
        pick(BASELINES[0], "mean_error_units").alias("policy_bias"),
        pick(BASELINES[1], "evaluated_sku_days").alias("seasonal_samples"),
        pick(BASELINES[1], "mae_units").alias("seasonal_mae"),
        pick(BASELINES[1], "wape").alias("seasonal_wape"),
        pick(BASELINES[1], "mean_error_units").alias("seasonal_bias"),
    )


def sku_baseline_scores(evaluation: DataFrame) -> DataFrame:
    return sku_evidence(evaluation).select(
        "product_id", "category", "evidence_end", "policy_samples", "policy_mae", "policy_wape",
        "policy_bias", "seasonal_samples", "seasonal_mae", "seasonal_wape", "seasonal_bias",
    )


def _queue_rows(recs: DataFrame, evaluation: DataFrame) -> DataFrame:
    """Recommendations with SKU evidence attached only if known by the snapshot date."""
    evidence = sku_evidence(evaluation).select(
        "product_id", "evidence_end", "policy_samples", "policy_mae", "policy_wape",
        "seasonal_samples", "seasonal_mae", "seasonal_wape",
    )
    cond = (recs["product_id"] == evidence["product_id"]) & (evidence["evidence_end"] <= recs["snapshot_date"])
    return recs.join(evidence, cond, "left").select(
        recs["*"],
        *[evidence[c] for c in ("policy_samples", "policy_mae", "policy_wape",
                                "seasonal_samples", "seasonal_mae", "seasonal_wape")],
    )


def _queue_order() -> list:
    return [
        action_rank(F.col("recommended_action")).asc(),
        F.col("recommended_reorder_qty").desc(),
        F.col("product_name").asc(),
        F.col("product_id").asc(),
    ]


def replenishment_queue(recs: DataFrame, evaluation: DataFrame, limit: int = QUEUE_LIMIT) -> DataFrame:
    """The `limit` most urgent SKUs with policy and point-in-time forecast evidence.

    A top-k: Spark keeps the best `limit` rows per task before merging, so
    no task sorts the whole recommendation table.
    """
    rows = _queue_rows(recs, evaluation).orderBy(*_queue_order()).limit(limit)
    return rows.withColumn(
        "queue_position", F.row_number().over(Window.orderBy(*_queue_order())).cast("int")
    ).select(*QUEUE_COLUMNS)


def replenishment_queue_full(recs: DataFrame, evaluation: DataFrame) -> DataFrame:
    """Every recommended SKU in urgency order with point-in-time evidence.

    The recommendation table grows with the catalogue, so positions come
    from a distributed global sort (see `global_position`).
    """
    ranked = global_position(_queue_rows(recs, evaluation), _queue_order(), "queue_position")
    ranked = ranked.withColumn("queue_position", F.col("queue_position").cast("int"))
    return ranked.select(*QUEUE_COLUMNS).orderBy("queue_position")


def supplier_ranking(reliability: DataFrame) -> DataFrame:
    """Suppliers from least to most punctual (unknown rate first), then by name and id."""
    ranked = _positioned(
        reliability,
        [F.col("on_time_delivery_rate").asc_nulls_first(), F.col("supplier_name").asc(), F.col("supplier_id").asc()],
    )
    return ranked.select(
        "position", "supplier_id", "supplier_name", "contracted_lead_time_days", "actual_lead_time_days",
        "on_time_delivery_rate", "average_late_days", "purchase_orders",
    ).orderBy("position")


def category_forecast_comparison(evaluation: DataFrame) -> DataFrame:
    """Category-level scores of both baselines, ordered by category then baseline."""
    return (
        evaluation.where(F.col("evaluation_grain") == "category")
        .select("category", "baseline", "holdout_start", "holdout_end", "evaluated_sku_days",
                "mae_units", "wape", "mean_error_units")
        .orderBy("category", "baseline")
    )


def evaluation_report(evaluation: DataFrame) -> DataFrame:
    """All scores in a stable order, ISO date strings, metrics rounded half-even to 12 places."""
    order = [
        F.col("evaluation_grain").asc_nulls_first(), F.col("category").asc_nulls_first(),
        F.col("product_id").asc_nulls_first(), F.col("baseline").asc_nulls_first(),
    ]
    rounded = evaluation.select(
        "evaluation_grain", "category", "product_id", "baseline",
        F.date_format("holdout_start", "yyyy-MM-dd").alias("holdout_start"),
        F.date_format("holdout_end", "yyyy-MM-dd").alias("holdout_end"),
        "evaluated_sku_days", "actual_units",
        *[F.bround(c, 12).alias(c) for c in ("mae_units", "wape", "mean_error_units")],
    )
    ranked = global_position(rounded, order, "report_position")
    return ranked.select(
        F.col("report_position").cast("int"), "evaluation_grain", "category", "product_id", "baseline", "holdout_start",
        "holdout_end", "evaluated_sku_days", "actual_units", "mae_units", "wape", "mean_error_units",
    ).orderBy("report_position")


def lagged_snapshot_skus(recs: DataFrame, evaluation: DataFrame) -> DataFrame:
    """Recommended SKUs whose latest stock count predates their forecast evidence."""
    evidence = sku_evidence(evaluation).select("product_id", "evidence_end")
    return (
        recs.join(evidence, "product_id")
        .where(F.col("evidence_end") > F.col("snapshot_date"))
        .select(
            "product_id", "snapshot_date", "policy_demand_date", "evidence_end",
            F.datediff("evidence_end", "snapshot_date").alias("lag_days"),
        )
    )
