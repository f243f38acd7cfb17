"""Forecast scoring and demand history on hand-built single-SKU series."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from small_tables import series_tables
from shelfcast.operators.asof import asof_join
from shelfcast.operators.latest import latest_snapshot
from shelfcast.plans import forecast, inventory

STEP = [2] * 7 + [4] * 7


def _scores(t):
    rows = forecast.forecast_evaluation(t).collect()
    return {(r.evaluation_grain, r.baseline): r for r in rows}


def test_step_series_scores(spark):
    scores = _scores(series_tables(spark, STEP))
    assert len(scores) == 4
    for grain in ("sku", "category"):
        s = scores[(grain, "seasonal_naive_7d")]
        assert (s.evaluated_sku_days, s.actual_units) == (7, 28)
        assert s.mae_units == pytest.approx(2) and s.wape == pytest.approx(0.5)
        assert s.mean_error_units == pytest.approx(-2)
        tr = scores[(grain, "trailing_mean_7d")]
        assert tr.mae_units == pytest.approx(8 / 7) and tr.wape == pytest.approx(2 / 7)
        assert tr.mean_error_units == pytest.approx(-8 / 7)


def test_zero_demand_has_null_wape(spark):
    rows = forecast.forecast_evaluation(series_tables(spark, [0] * 14)).collect()
    assert len(rows) == 4
    assert all(r.actual_units == 0 and r.mae_units == 0 and r.wape is None for r in rows)


def test_short_history_scores_nothing(spark):
    assert forecast.forecast_evaluation(series_tables(spark, [2] * 7)).count() == 0


def test_ten_days_give_a_partial_window(spark):
    rows = forecast.forecast_evaluation(series_tables(spark, [2] * 10)).collect()
    assert {r.evaluated_sku_days for r in rows} == {3}
    assert all(r.mae_units == 0 and r.wape == 0 for r in rows)


def test_no_leakage_from_later_days(spark):
    base = forecast.demand_daily(series_tables(spark, STEP)).select("metric_date", "forecast_7d_mean")
    changed = forecast.demand_daily(series_tables(spark, STEP[:-1] + [99])).select("metric_date", "forecast_7d_mean")
    assert sorted(base.collect()) == sorted(changed.collect())


def test_prior_only_statistics(spark):
    rows = {r.metric_date.day: r for r in forecast.demand_daily(series_tables(spark, STEP)).collect()}
    assert rows[1].forecast_history_days == 0 and rows[1].forecast_7d_mean is None
    assert rows[2].demand_stddev_28d is None and rows[3].demand_stddev_28d == 0
    assert rows[14].forecast_7d_mean == pytest.approx(26 / 7)
    assert rows[14].absolute_forecast_error == pytest.approx(abs(4 - 26 / 7))


def test_bounded_range_equals_slice_of_full_history(spark):
    t = series_tables(spark, STEP + [1, 5, 0, 3])
    full = forecast.demand_daily(t).where(F.col("metric_date").between("2026-07-10", "2026-07-15"))
    part = forecast.demand_daily(t, start="2026-07-10", end="2026-07-15")
    assert sorted(full.collect()) == sorted(part.collect())
    assert forecast.demand_daily(t, start="2026-07-15", end="2026-07-10").count() == 0


def test_product_never_sold_and_day_without_orders_are_zero(spark):
    t = series_tables(spark, [3, 0, 2])
    t = t.with_table("dim_product", t.dim_product.union(
        spark.createDataFrame([("SKU-2", "Unsold", "home", "SUP-1", 1, 2)], t.dim_product.schema)))
    t = t.with_table("fact_order", t.fact_order.where(F.col("order_id") != "ORD-0001"))
    rows = forecast.dense_daily_demand(t).collect()
    assert len(rows) == 6
    assert {(r.product_id, r.metric_date.day): r.net_units for r in rows}[("SKU-2", 2)] == 0
    assert {(r.product_id, r.metric_date.day): r.net_units for r in rows}[("SKU-1", 2)] == 0


def test_replenishment_on_step_series(spark):
    t = series_tables(spark, STEP)
    (r,) = inventory.replenishment_recommendation(t).collect()
    assert r.policy_demand_mean_7d == pytest.approx(26 / 7)
    assert r.demand_stddev_28d == pytest.approx(1.037749, abs=1e-6)
    assert (r.recommended_safety_stock_qty, r.recommended_reorder_point_qty) == (4, 23)
    assert (r.recommended_reorder_qty, r.recommended_action) == (13, "reorder")
    (a,) = inventory.inventory_action(t).collect()
    assert (a.reorder_gap_qty, a.inventory_action) == (0, "healthy")


def test_replenishment_on_constant_demand(spark):
    (r,) = inventory.replenishment_recommendation(series_tables(spark, [3] * 14)).collect()
    assert r.demand_stddev_28d == 0
    assert (r.recommended_safety_stock_qty, r.recommended_reorder_point_qty, r.recommended_reorder_qty) == (0, 15, 5)


def test_replenishment_needs_seven_days_before_the_policy_day(spark):
    assert inventory.replenishment_recommendation(series_tables(spark, [2] * 7)).count() == 0


def test_snapshot_after_last_order_uses_last_day_and_before_first_drops(spark):
    t = series_tables(spark, STEP, snapshot_day=20)
    (r,) = inventory.replenishment_recommendation(t).collect()
    assert r.policy_demand_date.day == 14
    early = series_tables(spark, STEP, snapshot_day=-1)
    assert inventory.asof_policy_demand(early).count() == 0


def test_sparse_policy_statistics_equal_general_asof_join(spark, data_dir):
    from shelfcast.sources.tables import load_tables

    t = load_tables(spark, f"{data_dir}/sf0.001")
    shortcut = inventory.policy_demand(t)
    latest = latest_snapshot(t.fact_inventory_snapshot).select("product_id", "snapshot_date")
    history = forecast.demand_daily(t).select(
        "product_id", "metric_date", "forecast_7d_mean", "demand_stddev_28d", "forecast_history_days"
    )
    general = asof_join(latest, history, ["product_id"], "snapshot_date", "metric_date")
    got = {r.product_id: r for r in shortcut.collect()}
    want = {r.product_id: r for r in general.collect()}
    assert got.keys() == want.keys() and got
    for pid, w in want.items():
        g = got[pid]
        assert g.policy_demand_date == w.metric_date
        assert g.forecast_history_days == w.forecast_history_days
        for a, b in ((g.forecast_7d_mean, w.forecast_7d_mean), (g.demand_stddev_28d, w.demand_stddev_28d)):
            assert (a is None and b is None) or math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)


def test_deviation_of_very_large_sales_does_not_overflow(spark):
    from shelfcast.operators.series import sample_stddev

    # Made-up 28-day sums for a SKU selling about 4e9 units a day.
    from decimal import Decimal

    row = spark.createDataFrame(
        [(28, 28 * 4_000_000_000, Decimal(28 * 4_000_000_000 ** 2 + 1))], "n bigint, s1 bigint, s2 decimal(38,0)"
    )
    (r,) = row.select(sample_stddev(F.col("n"), F.col("s1"), F.col("s2")).alias("sd")).collect()
    assert r.sd == pytest.approx(math.sqrt(28 / (28 * 27)), rel=1e-9)
