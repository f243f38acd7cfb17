"""Shapes of the physical plans that matter at scale."""

from __future__ import annotations

import os
import re

import pytest

from shelfcast.operators import spread
from shelfcast.operators.latest import latest_snapshot
from shelfcast.operators.references import mark_missing
from shelfcast.plans import catalog, commercial, forecast, inventory, quality, stock_counts
from shelfcast.sources.tables import load_tables
from shelfcast.streaming import marts


@pytest.fixture(scope="module")
def tables(spark):
    return load_tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dense_series_shares_one_exchange_for_grid_and_windows(tables):
    plan = _plan(forecast.demand_daily(tables))
    windows_and_above = plan.split("Generate")[0]
    assert "Exchange" not in windows_and_above
    assert len(re.findall(r"Exchange hashpartitioning\(product_id#\d+, \d+\)", plan)) == 1


def test_scans_read_only_needed_columns(tables):
    plan = _plan(commercial.product_daily(tables))
    line_schema = re.search(r"fact_order_line.parquet\].*?ReadSchema: struct<([^>]*)>", plan, re.S)
    assert line_schema is not None
    assert "line_no" not in line_schema.group(1)


def test_latest_row_is_limited_before_the_shuffle(tables):
    plan = _plan(latest_snapshot(tables.fact_inventory_snapshot))
    assert plan.count("WindowGroupLimit") == 2


@pytest.mark.parametrize("build, bounds", [
    (forecast.forecast_evaluation, 1),
    (inventory.replenishment_recommendation, 1),
    (lambda t: forecast.demand_daily(t, start="2025-06-01", end="2025-06-10"), 2),
])
def test_order_scans_get_the_date_bounds(tables, build, bounds):
    scans = [line for line in _plan(build(tables)).splitlines() if "fact_order.parquet" in line and "order_id" in line]
    assert scans
    for line in scans:
        assert [f"{side}ThanOrEqual(order_date" in line for side in ("Greater", "Less")] == [True, bounds == 2], line


@pytest.mark.parametrize("build, key", [
    (commercial.promotion_margin, "product_id"),
])
def test_common_keys_are_spread_over_tasks(spark, tables, build, key):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joins = [line for line in _plan(build(tables)).splitlines() if "SortMergeJoin" in line]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert any(key in line for line in joins)
    assert all("_part" in line for line in joins if key in line), joins


@pytest.mark.parametrize("build", [
    catalog.sales_reconciliation,
    commercial.promotion_margin,
    commercial.product_daily_approx_orders,
    forecast.seasonal_naive_forecast,
    commercial.product_daily,
])
def test_orders_are_never_sent_whole_to_every_task(tables, build):
    assert not re.search(r"BroadcastHashJoin \[order_id", _plan(build(tables)))


def test_views_never_send_the_orders_whole_to_every_task(spark):
    catalog.register_marts(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    assert not re.search(r"BroadcastHashJoin \[order_id", _plan(spark.table("mart_product_daily")))


def test_the_demand_view_has_as_many_tasks_as_its_rows_need(spark, tables, monkeypatch):
    monkeypatch.setattr(forecast, "TASK_ROWS", 1000)
    catalog.register_marts(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    assert f", {forecast.history_tasks(tables)}), REPARTITION_BY_NUM" in _plan(spark.table("mart_demand_daily"))


def test_quarantine_moves_lines_once(tables):
    plan = _plan(quality.classify(tables.fact_order_line, "fact_order_line", {"fact_order": tables.fact_order, "dim_product": tables.dim_product}))
    moved = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(moved) == 2 and all("(order_id" in line for line in moved), moved  # the lines, and the ids of their orders


def test_missing_references_are_marked(spark):
    rows, parents = (spark.createDataFrame([(x,) for x in ids], "id string") for ids in (["a", "b", "b", None], ["a", "c"]))
    assert sorted((r.id or "", r.missing) for r in mark_missing(rows, "id", rows, parents, "missing").collect()) == [("", True), ("a", False), ("b", True), ("b", True)]


def test_kept_daily_sales_are_moved_once(spark, tables, tmp_path):
    result = marts.product_daily(tables.fact_order_line, tables, str(tmp_path / "kept"))
    result.apply(tables.fact_order_line, 0)
    assert _plan(result.read(spark)).count("Exchange hashpartitioning(metric_date") == 1


def test_rolling_statistics_cost_the_same_for_any_span(tables):
    frames = re.findall(r"specifiedwindowframe\(RowFrame, ([^)]*\)?)", _plan(forecast.trailing_demand_stats(tables)))
    assert frames and not [f for f in frames if f.startswith(("-28, -1", "-7, -1"))], frames


def test_the_calendar_is_expanded_by_as_many_tasks_as_its_rows_need(tables, monkeypatch):
    monkeypatch.setattr(forecast, "TASK_ROWS", 1000)
    parts = forecast.history_tasks(tables)
    assert re.search(rf"Exchange hashpartitioning\(product_id#\d+, {parts}\), REPARTITION_BY_NUM", _plan(forecast.demand_daily(tables)))


@pytest.mark.parametrize("build", [forecast.demand_daily, forecast.trailing_demand_stats])
def test_the_rows_of_the_expanded_calendar_are_not_sorted(tables, build):
    last_steps, calendar, _ = _plan(build(tables)).partition("Generate posexplode")
    assert calendar and not re.search("Sort|Window", last_steps), last_steps


@pytest.mark.parametrize("build", [forecast.demand_daily, forecast.trailing_demand_stats])
def test_daily_sales_are_summed_in_as_many_tasks_as_their_lines_need(tables, monkeypatch, build):
    monkeypatch.setattr(spread, "TASK_ROWS", 500)
    tasks = spread.tasks_for(tables.fact_order_line)
    assert re.search(rf"Exchange hashpartitioning\(product_id#\d+, metric_date#\d+, {tasks}\), REPARTITION_BY_NUM", _plan(build(tables)))


def test_repeated_lines_are_dropped_where_they_meet_their_order(tables):
    assert not re.search(r"Exchange hashpartitioning\([^)]*line_no", _plan(stock_counts.stock_count_reconciliation(tables)))


@pytest.mark.parametrize("build", [
    commercial.product_daily,
    commercial.product_daily_approx_orders,
    commercial.promotion_margin,
    forecast.demand_daily,
    forecast.seasonal_naive_forecast,
    forecast.trailing_demand_stats,
])
def test_lines_meet_orders_in_as_many_tasks_as_their_rows_need(tables, monkeypatch, build):
    monkeypatch.setattr(spread, "TASK_ROWS", 500)
    tasks = spread.tasks_for(tables.fact_order_line)
    assert tasks == tables.fact_order_line.count() // 500 + 1
    assert len(set(re.findall(rf"Exchange hashpartitioning\(order_id#\d+, {tasks}\), REPARTITION_BY_NUM", _plan(build(tables))))) == 2


def test_quarantine_has_as_many_tasks_as_its_rows_need(tables, monkeypatch):
    monkeypatch.setattr(spread, "TASK_ROWS", 500)
    plan = _plan(quality.classify(tables.fact_order_line, "fact_order_line", {"fact_order": tables.fact_order, "dim_product": tables.dim_product}))
    tasks = spread.tasks_for(tables.fact_order_line)
    assert len(re.findall(rf"Exchange hashpartitioning\(order_id#\d+, {tasks}\)", plan)) == 2


def test_views_join_lines_in_as_many_tasks_as_their_rows_need(spark, tables, monkeypatch):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    small = catalog.register_marts(spark, folder).collect()
    rows = spark.table("mart_promotion_margin").collect()
    monkeypatch.setattr(spread, "TASK_ROWS", 500)
    assert sorted(catalog.register_marts(spark, folder).collect()) == sorted(small)
    assert f", {spread.tasks_for(tables.fact_order_line)}), REPARTITION_BY_NUM" in _plan(spark.table("mart_promotion_margin"))
    assert sorted(spark.table("mart_promotion_margin").collect()) == sorted(rows)


def test_views_spread_the_lines_of_a_common_product(spark):
    catalog.register_marts(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    assert re.search(r"SortMergeJoin \[product_id#\d+, part#\d+\]", _plan(spark.table("mart_promotion_margin")))
