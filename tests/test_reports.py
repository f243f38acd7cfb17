"""Report queries: evidence guard, empty scores, ordering and one-row summaries."""

from __future__ import annotations

import datetime as dt

from small_tables import make_tables, series_tables
from shelfcast.plans import forecast, inventory, reports

D = dt.date
STEP = [2] * 7 + [4] * 7


def test_lagged_snapshot_gets_no_scores(spark):
    t = series_tables(spark, STEP, snapshot_day=10)
    recs = inventory.replenishment_recommendation(t)
    evaluation = forecast.forecast_evaluation(t)
    (row,) = reports.replenishment_queue(recs, evaluation).collect()
    assert row.policy_samples is None and row.seasonal_mae is None
    (lag,) = reports.lagged_snapshot_skus(recs, evaluation).collect()
    assert (lag.lag_days, lag.policy_demand_date) == (3, D(2026, 7, 11))


def test_current_snapshot_gets_scores(spark):
    t = series_tables(spark, STEP)
    recs = inventory.replenishment_recommendation(t)
    (row,) = reports.replenishment_queue(recs, forecast.forecast_evaluation(t)).collect()
    assert row.policy_samples == 7 and row.seasonal_samples == 7
    assert reports.lagged_snapshot_skus(recs, forecast.forecast_evaluation(t)).count() == 0


def test_queue_keeps_rows_without_any_scores(spark):
    t = series_tables(spark, STEP)
    recs = inventory.replenishment_recommendation(t)
    empty = forecast.forecast_evaluation(t).limit(0)
    (row,) = reports.replenishment_queue_full(recs, empty).collect()
    assert row.queue_position == 1 and row.policy_mae is None


def test_queue_order_and_positions(spark):
    products = [(f"P{i}", f"Name {i % 3}", "home", "S1", 10, 20) for i in range(6)]
    orders = [(f"O{d}", D(2025, 1, 1) + dt.timedelta(days=d), "C", None) for d in range(9)]
    lines = [(f"O{d}", i + 1, f"P{i}", 1 + (i + d) % 3, 0, 20, 10) for d in range(9) for i in range(6)]
    counts = [(D(2025, 1, 9), f"P{i}", [0, 5, 0, 40, 2, 100][i], 0, 10, 4) for i in range(6)]
    t = make_tables(spark, dim_supplier=[("S1", "Sup", 4)], dim_product=products, fact_order=orders,
                    fact_order_line=lines, fact_inventory_snapshot=counts)
    recs = inventory.replenishment_recommendation(t)
    full = reports.replenishment_queue_full(recs, forecast.forecast_evaluation(t)).collect()
    assert [r.queue_position for r in full] == list(range(1, 7))
    rank = {a: i for i, a in enumerate(("stockout", "reorder", "watch", "healthy"))}
    keys = [(rank[r.recommended_action], -r.recommended_reorder_qty, r.product_name, r.product_id) for r in full]
    assert keys == sorted(keys)
    top = reports.replenishment_queue(recs, forecast.forecast_evaluation(t), limit=3).collect()
    assert [r.product_id for r in top] == [r.product_id for r in full[:3]]
    mix = reports.action_mix(recs).collect()
    assert sum(r.skus for r in mix) == 6 and [r.position for r in mix] == list(range(1, len(mix) + 1))


def test_one_order_history(spark):
    t = series_tables(spark, [3])
    recs = inventory.replenishment_recommendation(t)
    evaluation = forecast.forecast_evaluation(t)
    (s,) = reports.evidence_summary(t, recs, evaluation).collect()
    assert s.history_start == s.history_end == D(2026, 7, 1)
    assert (s.history_days, s.products, s.sku_days) == (1, 1, 1)
    assert s.latest_snapshot_date is None and s.last_scored_date is None
    (k,) = reports.inventory_kpis(recs, inventory.supplier_reliability(t)).collect()
    assert (k.skus, k.urgent_skus, k.total_reorder_units, k.average_on_time_rate) == (0, 0, 0, 0.0)


def test_evaluation_report_rounds_and_orders(spark):
    t = series_tables(spark, STEP)
    rows = reports.evaluation_report(forecast.forecast_evaluation(t)).collect()
    assert [r.report_position for r in rows] == [1, 2, 3, 4]
    assert [(r.evaluation_grain, r.baseline) for r in rows] == [
        ("category", "seasonal_naive_7d"), ("category", "trailing_mean_7d"),
        ("sku", "seasonal_naive_7d"), ("sku", "trailing_mean_7d"),
    ]
    assert rows[1].holdout_start == "2026-07-08" and rows[1].mae_units == round(8 / 7, 12)


def test_supplier_reliability_counts_open_orders_only_in_totals(spark):
    pos = [("A", "S1", "P1", D(2025, 1, 1), D(2025, 1, 6), D(2025, 1, 5), 10),
           ("B", "S1", "P1", D(2025, 1, 1), D(2025, 1, 6), D(2025, 1, 9), 10),
           ("C", "S1", "P1", D(2025, 1, 1), D(2025, 1, 6), None, 10)]
    t = make_tables(spark, dim_supplier=[("S1", "Sup", 5)], fact_purchase_order=pos)
    (r,) = inventory.supplier_reliability(t).collect()
    assert (r.purchase_orders, r.actual_lead_time_days, r.on_time_delivery_rate, r.average_late_days) == (3, 6.0, 0.5, 1.5)
    (rank,) = reports.supplier_ranking(inventory.supplier_reliability(t)).collect()
    assert rank.position == 1


def test_stock_actions_against_stored_thresholds(spark):
    counts = [(D(2025, 1, 1), "P1", 0, 100, 45, 22), (D(2025, 1, 1), "P2", 5, 40, 45, 22)]
    products = [("P1", "One", "home", "S1", 1, 2), ("P2", "Two", "home", "S1", 1, 2)]
    t = make_tables(spark, dim_supplier=[("S1", "Sup", 5)], dim_product=products, fact_inventory_snapshot=counts)
    got = {r.product_id: (r.inventory_action, r.reorder_gap_qty) for r in inventory.inventory_action(t).collect()}
    assert got == {"P1": ("stockout", 0), "P2": ("watch", 0)}


def test_dashboard_outputs_equal_their_own_reports(spark):
    from shelfcast.plans import catalog

    t = series_tables(spark, STEP)
    board = catalog.inventory_dashboard(t)
    recs = inventory.replenishment_recommendation(t)
    evaluation = forecast.forecast_evaluation(t)
    reliability = inventory.supplier_reliability(t)
    pairs = [
        (board.evidence, reports.evidence_summary(t, recs, evaluation)),
        (board.kpis, reports.inventory_kpis(recs, reliability)),
        (board.action_mix, reports.action_mix(recs)),
        (board.queue, reports.replenishment_queue(recs, evaluation)),
        (board.supplier_ranking, reports.supplier_ranking(reliability)),
        (board.category_comparison, reports.category_forecast_comparison(evaluation)),
    ]
    for got, want in pairs:
        assert sorted(got.collect()) == sorted(want.collect())


def test_summaries_without_products(spark):
    """Orders alone make no history: dates are null and counts 0."""
    from shelfcast.sources import export

    t = make_tables(spark, fact_order=[("O1", D(2025, 1, 1), "C", None), ("O2", D(2025, 1, 9), "C", None)])
    evaluation = forecast.forecast_evaluation(t)
    (s,) = reports.evidence_summary(t, inventory.replenishment_recommendation(t), evaluation).collect()
    assert tuple(s) == (None, None, 0, 0, 0, None, None)
    (meta,) = export.evaluation_metadata(reports.evaluation_report(evaluation), forecast.history_summary(t), "x").collect()
    assert "2025-01" not in str(meta)


def test_headline_figures_ranking_and_mix_by_hand(spark):
    """Made-up recommendations and suppliers with every figure worked out by hand."""
    recs = spark.createDataFrame(
        [("reorder", 5), ("healthy", 0), ("stockout", 7), ("healthy", 0), ("watch", 0), ("reorder", 1)], "recommended_action string, recommended_reorder_qty int"
    )
    suppliers = spark.createDataFrame(
        [("S1", "Bo", 5, 4.0, 0.5, 1.0, 2), ("S2", "Al", 5, 6.0, 1.0, 0.0, 1), ("S3", "Cy", 5, None, None, None, 3), ("S4", "Al", 5, 7.0, 0.5, 2.0, 4), ("S0", "Al", 5, 7.0, 0.5, 2.0, 4)],
        "supplier_id string, supplier_name string, contracted_lead_time_days int, actual_lead_time_days double, on_time_delivery_rate double, average_late_days double, purchase_orders long",
    )
    assert tuple(reports.inventory_kpis(recs, suppliers).first()) == (6, 3, 13, 0.625)
    assert [tuple(r) for r in reports.action_mix(recs).select("position", "recommended_action", "skus").collect()] == [
        (1, "healthy", 2), (2, "reorder", 2), (3, "stockout", 1), (4, "watch", 1)
    ]
    assert [(r.position, r.supplier_id) for r in reports.supplier_ranking(suppliers).collect()] == [(1, "S3"), (2, "S0"), (3, "S4"), (4, "S1"), (5, "S2")]


def test_category_comparison_by_hand(spark):
    """Demand 2 for a week, then 4: the mean lags by 2, 12/7, ... and last week's value by 2 every day."""
    rows = reports.category_forecast_comparison(forecast.forecast_evaluation(series_tables(spark, STEP))).collect()
    naive, mean = rows
    assert (naive.category, naive.baseline, naive.evaluated_sku_days, naive.mae_units, naive.wape, naive.mean_error_units) == ("home", "seasonal_naive_7d", 7, 2.0, 0.5, -2.0)
    assert (mean.baseline, round(mean.mae_units, 12), round(mean.wape, 12), round(mean.mean_error_units, 12)) == ("trailing_mean_7d", round(8 / 7, 12), round(2 / 7, 12), round(-8 / 7, 12))
    assert {(r.holdout_start, r.holdout_end) for r in rows} == {(D(2026, 7, 8), D(2026, 7, 14))}


def test_units_to_reorder_by_supplier_by_hand(spark):
    recs = spark.createDataFrame([("S1", "reorder", 5), ("S1", "healthy", 0), ("S2", "stockout", 9)], "supplier_id string, recommended_action string, recommended_reorder_qty int")
    t = make_tables(spark, dim_supplier=[("S1", "One", 5), ("S2", "Two", 6), ("S3", "Idle", 7)],
                    fact_purchase_order=[("A", "S1", "P", D(2025, 1, 1), D(2025, 1, 6), D(2025, 1, 5), 10)])
    got = inventory.reorder_units_by_supplier(t, recs).orderBy("supplier_id").collect()
    assert [tuple(r) for r in got] == [("S1", "One", 2, 1, 5, 5, 4.0, 1.0), ("S2", "Two", 1, 1, 9, 6, None, None)]
