"""Baskets, sales classes, stock reconciliation and the demand model on small made-up tables."""

from __future__ import annotations

import datetime as dt

import pytest
from small_tables import make_tables, series_tables

from shelfcast.plans import assortment, demand_model, forecast, stock_counts
from shelfcast.sources.tables import load_tables

D = dt.date


def test_pairs_with_a_product_in_every_basket(spark):
    """30 orders hold the bag, 15 of them bread and 12 of those butter as well."""
    lines = [(f"O{i}", 1, "bag", 1, 0, 5, 1) for i in range(30)] + [(f"O{i}", 2, "bread", 2, 0, 5, 1) for i in range(15)]
    lines += [(f"O{i}", 3, "butter", 1, 1, 5, 1) for i in range(12)] + [("O1", 4, "bread", 1, 0, 5, 1), ("O99", 1, "bag", 1, 0, 5, 1), ("O2", 5, "unknown", 1, 0, 5, 1)]
    t = make_tables(spark, dim_product=[(p, p, "food", "S", 1, 5) for p in ("bag", "bread", "butter")],
                    fact_order=[(f"O{i}", D(2025, 1, 1), "C", None) for i in range(31)], fact_order_line=lines)
    got = {(r.product_a, r.product_b): tuple(r)[2:] for r in assortment.products_bought_together(t).collect()}
    assert got == {
        ("bag", "bread"): (15, 30, 15, 0.5, 1.0, 1.0), ("bag", "butter"): (12, 30, 12, 0.4, 1.0, 1.0), ("bread", "butter"): (12, 15, 12, 0.8, 1.0, 2.0),
    }
    assert assortment.products_bought_together(t, least=13).count() == 1


def test_equal_sales_share_a_class(spark):
    sales = {"P1": 50, "P2": 20, "P3": 20, "P4": 7, "P5": 3, "P6": 0, "P7": -4}
    lines = [("O", i, p, max(v, 1), max(v, 1) - v, 1, 1) for i, (p, v) in enumerate(sales.items()) if v]
    t = make_tables(spark, dim_product=[(p, p, "c", "S", 3, 5) for p in sales], fact_order=[("O", D(2025, 1, 1), "C", None)],
                    fact_order_line=lines, fact_inventory_snapshot=[(D(2025, 1, 1), "P1", 9, 0, 1, 1), (D(2025, 1, 2), "P1", 4, 0, 1, 1)])
    got = {r.product_id: (r.net_sales_minor, r.sales_share_above, r.abc_class, r.stock_value_minor) for r in assortment.product_abc_classes(t).collect()}
    assert got == {
        "P1": (50, 0.0, "A", 12), "P2": (20, 0.5, "A", None), "P3": (20, 0.5, "A", None), "P4": (7, 0.9, "B", None),
        "P5": (3, 0.97, "C", None), "P6": (0, 1.0, "C", None), "P7": (-4, 1.0, "C", None),
    }


def test_counts_explain_movements_between_them(spark):
    t = make_tables(
        spark, dim_product=[("P", "P", "c", "S", 10, 20)], fact_order=[("O1", D(2025, 1, 2), "C", None), ("O1", D(2025, 1, 9), "C", None), ("O2", D(2025, 1, 5), "C", None), ("O3", None, "C", None)],
        fact_order_line=[("O1", 1, "P", 4, 1, 20, 10), ("O1", 1, "P", 4, 1, 20, 10), ("O2", 1, "P", 2, 0, 20, 10), ("O3", 1, "P", 50, 0, 20, 10)],
        fact_inventory_snapshot=[(D(2025, 1, 1), "P", 10, 0, 1, 1), (D(2025, 1, 3), "P", 6, 0, 1, 1), (D(2025, 1, 3), "P", 8, 0, 1, 1), (D(2025, 1, 5), "P", 11, 0, 1, 1)],
        fact_purchase_order=[("A", "S", "P", D(2025, 1, 1), D(2025, 1, 4), D(2025, 1, 4), 5), ("B", "S", "P", D(2025, 1, 1), D(2025, 1, 4), None, 7)],
    )
    got = [tuple(r)[1:] for r in stock_counts.stock_count_reconciliation(t).orderBy("snapshot_date").collect()]
    assert got == [(D(2025, 1, 3), D(2025, 1, 1), 10, 0, 3, 7, 8, 1, 10), (D(2025, 1, 5), D(2025, 1, 3), 8, 5, 2, 11, 11, 0, 0)]


def test_model_sees_nothing_of_the_day_it_predicts(spark):
    demand = [3, 1, 4, 1, 5, 9, 2, 6, 5, 3, 5, 8, 9, 7, 9, 3, 2, 3, 8, 4, 6, 2, 6, 4]
    before = demand_model.demand_model_forecast(series_tables(spark, demand)).orderBy("metric_date").collect()
    after = demand_model.demand_model_forecast(series_tables(spark, [*demand[:-3], 90, 80, 70])).orderBy("metric_date").collect()
    assert len(before) == 7 and [r.prediction for r in before[:5]] == [r.prediction for r in after[:5]]
    assert before[5].prediction != after[5].prediction
    assert demand_model.demand_model_forecast(series_tables(spark, demand[:7])).count() == 0
    assert demand_model.demand_model_forecast(series_tables(spark, demand[:8])).count() == 1


def test_model_beats_last_weeks_demand(spark, data_dir):
    t = load_tables(spark, f"{data_dir}/sf0.01")
    naive = {(r.metric_date, r.product_id): r for r in forecast.holdout_predictions(t).where("baseline = 'seasonal_naive_7d'").collect()}
    rows = demand_model.demand_model_forecast(t).collect()
    assert len(rows) == len(naive) and all(r.prediction >= 0 for r in rows)
    ours = sum((r.prediction - r.net_units) ** 2 for r in rows)
    assert ours <= sum((r.prediction - r.net_units) ** 2 for r in naive.values())
    weekly = t.fact_order.selectExpr("max(order_date) - interval 371 days as a", "max(order_date) - interval 7 days as b").crossJoin(forecast.daily_net_units(t))
    average = weekly.where("metric_date > a and metric_date <= b").selectExpr("sum(net_units) / 52").first()[0]
    assert average / 3 <= sum(r.prediction for r in rows) <= 3 * average
