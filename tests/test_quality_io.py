"""Constraint checks with planted violations, the quarantine, appends and writes."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from small_tables import make_tables
from shelfcast.plans import quality
from shelfcast.sources import export, warehouse
from shelfcast.sources.schema import SCHEMAS
from shelfcast.sources.tables import load_tables

D = dt.date

CLEAN = dict(
    dim_supplier=[("S1", "Supplier", 5)],
    dim_product=[("P1", "One", "home", "S1", 100, 200)],
    fact_order=[("O1", D(2025, 1, 1), "C1", None)],
    fact_order_line=[("O1", 1, "P1", 2, 0, 200, 100)],
    fact_inventory_snapshot=[(D(2025, 1, 1), "P1", 5, 0, 4, 2)],
    fact_purchase_order=[("PO1", "S1", "P1", D(2025, 1, 1), D(2025, 1, 6), None, 10)],
)

# One planted violation per constraint kind, each a made-up bad row.
DIRTY = dict(
    dim_supplier=CLEAN["dim_supplier"] + [("S2", "Bad lead", 0)],
    dim_product=CLEAN["dim_product"] + [("P2", "Cheap", "home", "S9", 100, 100), ("P1", "Dup", "home", "S1", 1, 2)],
    fact_order=CLEAN["fact_order"] + [("O2", None, "C2", None), ("O1", D(2025, 1, 2), "C1", None)],
    fact_order_line=CLEAN["fact_order_line"] + [("O1", 0, "P1", 1, 2, 200, None), ("O9", 5, "PX", 1, 0, 200, 100)],
    fact_inventory_snapshot=CLEAN["fact_inventory_snapshot"] + [(D(2025, 1, 2), "P1", -1, None, 4, 2)],
    fact_purchase_order=CLEAN["fact_purchase_order"] + [("PO2", "S1", "P1", D(2025, 1, 5), D(2025, 1, 1), D(2025, 1, 4), 0)],
)


def _violations(df):
    return {(r.table_name, r.constraint_name): r.violations for r in df.collect()}


def test_clean_tables_have_no_violations(spark):
    report = quality.data_quality_report(make_tables(spark, **CLEAN))
    rows = report.collect()
    assert len(rows) == 58
    assert all(r.violations == 0 for r in rows)


def test_each_planted_violation_is_reported(spark):
    v = _violations(quality.data_quality_report(make_tables(spark, **DIRTY)))
    expected = {
        ("dim_supplier", "lead_time_days > 0"): 1,
        ("dim_product", "list_price_minor > unit_cost_minor"): 1,
        ("dim_product", "primary key (product_id)"): 1,
        ("dim_product", "supplier_id references dim_supplier"): 1,
        ("fact_order", "order_date not null"): 1,
        ("fact_order", "primary key (order_id)"): 1,
        ("fact_order_line", "line_no > 0"): 1,
        ("fact_order_line", "returned_qty between 0 and quantity"): 1,
        ("fact_order_line", "unit_cost_minor not null"): 1,
        ("fact_order_line", "order_id references fact_order"): 1,
        ("fact_order_line", "product_id references dim_product"): 1,
        ("fact_inventory_snapshot", "on_hand_qty >= 0"): 1,
        ("fact_inventory_snapshot", "on_order_qty not null"): 1,
        ("fact_purchase_order", "quantity > 0"): 1,
        ("fact_purchase_order", "expected_date >= ordered_date"): 1,
        ("fact_purchase_order", "received_date >= ordered_date"): 1,
    }
    for key, n in expected.items():
        assert v[key] == n, key
    assert sum(v.values()) == sum(expected.values())


def test_null_rule_input_passes_the_rule(spark):
    v = _violations(quality.check_rules(make_tables(spark, **DIRTY)))
    assert v[("fact_order_line", "unit_cost_minor > 0")] == 0
    assert v[("fact_inventory_snapshot", "on_order_qty >= 0")] == 0


def test_quarantine_leaves_tables_that_pass_every_constraint(spark):
    result = quality.quarantine(make_tables(spark, **DIRTY))
    assert all(r.violations == 0 for r in quality.data_quality_report(result.accepted).collect())
    summary = {r.table_name: r for r in result.summary.collect()}
    for r in summary.values():
        assert r.rows_read == r.rows_repeated + r.rows_accepted + r.rows_rejected
    assert summary["dim_product"].rows_accepted == 0
    reasons = {(r.reason) for r in result.rejected["fact_order_line"].collect()}
    assert reasons == {"rule", "reference"}


def test_validated_append_rejects_and_changes_nothing(spark):
    t = make_tables(spark, **CLEAN)
    bad = spark.createDataFrame([("O1", 2, "P1", 1, 2, 200, 100)], t.fact_order_line.schema)
    with pytest.raises(quality.ConstraintViolation, match="returned_qty between 0 and quantity"):
        quality.validated_append(t, "fact_order_line", bad)
    clash = spark.createDataFrame([("O1", 1, "P1", 1, 0, 200, 100)], t.fact_order_line.schema)
    with pytest.raises(quality.ConstraintViolation, match="primary key"):
        quality.validated_append(t, "fact_order_line", clash)
    orphan = spark.createDataFrame([("O7", 1, "P1", 1, 0, 200, 100)], t.fact_order_line.schema)
    with pytest.raises(quality.ConstraintViolation, match="order_id references fact_order"):
        quality.validated_append(t, "fact_order_line", orphan)
    assert t.fact_order_line.count() == 1
    good = spark.createDataFrame([("O1", 2, "P1", 1, 0, 200, 100)], t.fact_order_line.schema)
    assert quality.validated_append(t, "fact_order_line", good).fact_order_line.count() == 2


def test_old_violations_do_not_block_a_clean_batch(spark):
    t = make_tables(spark, **DIRTY)
    good = spark.createDataFrame([("O1", 7, "P1", 1, 0, 200, 100)], t.fact_order_line.schema)
    assert quality.validated_append(t, "fact_order_line", good).fact_order_line.count() == 4


def test_warehouse_round_trip_and_refusal(spark, tmp_path):
    t = make_tables(spark, **DIRTY)
    target = str(tmp_path / "wh")
    written = {r.table_name: r.rows_written for r in warehouse.write_warehouse(t, target).collect()}
    back = load_tables(spark, target)
    for name, df in t.items():
        assert written[name] == df.count()
        assert sorted(back.table(name).collect()) == sorted(df.collect())
        assert back.table(name).schema == df.schema
    with pytest.raises(warehouse.TargetExists):
        warehouse.write_warehouse(t, target)


def test_build_warehouse_is_all_or_nothing(spark, tmp_path):
    dirty = make_tables(spark, **DIRTY)
    target = str(tmp_path / "dirty")
    rows = warehouse.build_warehouse(dirty, target, quality.data_quality_report(dirty)).collect()
    assert all(r.rows_written == 0 for r in rows) and not os.path.exists(target)
    clean = make_tables(spark, **CLEAN)
    target = str(tmp_path / "clean")
    rows = warehouse.build_warehouse(clean, target, quality.data_quality_report(clean)).collect()
    assert all(r.rows_written == r.rows_read for r in rows) and os.path.isdir(target)


def test_mart_sets_switch_whole(spark, tmp_path):
    root = str(tmp_path / "marts")
    a = spark.range(3).withColumnRenamed("id", "x")
    warehouse.publish_table_set({"m1": a, "m2": a}, root)
    warehouse.publish_table_set({"m1": a.limit(1), "m2": a.limit(1)}, root)
    current = warehouse.current_table_set(spark, root)
    assert {k: v.count() for k, v in current.items()} == {"m1": 1, "m2": 1}


def test_export_keeps_nulls_and_rejects_nan(spark, tmp_path):
    scores = spark.createDataFrame(
        [("sku", "home", "P1", "trailing_mean_7d", "2025-01-01", "2025-01-07", 7, 0, 0.0, None, 0.0)],
        "evaluation_grain string, category string, product_id string, baseline string, holdout_start string, "
        "holdout_end string, evaluated_sku_days bigint, actual_units bigint, mae_units double, wape double, "
        "mean_error_units double",
    )
    summary = spark.createDataFrame(
        [(D(2025, 1, 1), D(2025, 1, 7), 7, 1, 7)],
        "history_start date, history_end date, history_days bigint, products bigint, sku_days bigint",
    )
    meta = export.evaluation_metadata(scores, summary, "input")
    target = tmp_path / "out"
    (row,) = export.export_evaluation(scores, meta, str(target)).collect()
    assert (row.schema_version, row.metric_decimal_places, row.score_rows) == (1, 12, 1)
    lines = [json.loads(x) for f in (target / "scores").glob("*.json") for x in f.read_text().splitlines()]
    assert lines[0]["wape"] is None and "wape" in lines[0]
    bad = scores.withColumn("mae_units", F.lit(float("nan")))
    with pytest.raises(export.NonFiniteMetric):
        export.export_evaluation(bad, meta, str(tmp_path / "bad"))
    assert not (tmp_path / "bad").exists()


def test_views_show_files_that_arrive_later(spark, tmp_path):
    from shelfcast.plans import catalog

    target = str(tmp_path / "it's a `warehouse`")
    warehouse.write_warehouse(make_tables(spark, **CLEAN), target)
    counts = {r.name: r.row_count for r in catalog.register_marts(spark, target).collect()}
    assert len(counts) == 15 and counts["fact_order_line"] == 1 and counts["mart_customer_rfm"] == 1
    before = {name: spark.table(name).collect() for name in counts}

    def arrive(table, *rows):
        spark.createDataFrame(rows, SCHEMAS[table]).write.mode("append").parquet(f"{target}/{table}.parquet")

    # Two weeks of orders by a second customer, a new product and supplier, and its count and purchase.
    days = [dt.date(2025, 3, 1) + dt.timedelta(days=i) for i in range(14)]
    arrive("dim_supplier", ("S9", "Later", 4))
    arrive("dim_product", ("P9", "Nine", "garden", "S9", 100, 200))
    arrive("fact_order", *[(f"N{i}", day, "C9", "LATE") for i, day in enumerate(days)])
    arrive("fact_order_line", *[(f"N{i}", 1, "P9", 2 + i % 3, 0, 200, 100) for i in range(14)])
    arrive("fact_inventory_snapshot", (days[-1], "P9", 5, 0, 9, 4))
    arrive("fact_purchase_order", ("PO9", "S9", "P9", days[0], days[4], days[6], 10))
    after = {name: spark.table(name).collect() for name in counts}
    assert [name for name in counts if sorted(map(str, after[name])) == sorted(map(str, before[name]))] == []
    assert spark.sql("select sum(units_ordered) from mart_product_daily where product_id = 'P9'").first()[0] == sum(2 + i % 3 for i in range(14))


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_mart_views_equal_the_jobs(spark, data_dir, folder):
    from frames import difference
    from shelfcast.plans import catalog

    source = f"{data_dir}/{folder}"
    catalog.register_marts(spark, source)
    tables = load_tables(spark, source)
    for name, build in catalog.MARTS.items():
        view, job = spark.table(f"mart_{name}"), build(tables)
        assert view.dtypes == job.dtypes, name
        assert difference(view.toPandas(), job.toPandas()) is None, name


def test_every_file_needs_the_declared_columns(spark, tmp_path):
    from shelfcast.sources.tables import read_row_counts

    folder = str(tmp_path / "feed")
    for name, df in make_tables(spark, **CLEAN).items():
        df.write.parquet(f"{folder}/{name}.parquet")
    counts = {r.table_name: r.row_count for r in read_row_counts(spark, folder).collect()}
    assert set(counts) == set(SCHEMAS) and counts["fact_order_line"] == 1
    # All promotion codes are null here, which is fine as long as the column is there.
    orders = f"{folder}/fact_order.parquet"
    late = spark.createDataFrame([("O7", dt.date(2025, 1, 2), "C1")], "order_id string, order_date date, customer_id string")
    late.write.mode("append").parquet(orders)
    with pytest.raises(ValueError, match="fact_order.*promotion_code"):
        read_row_counts(spark, folder)


def test_unreadable_values_fail_the_load(spark, tmp_path):
    from shelfcast.sources.tables import read_row_counts

    folder = str(tmp_path / "feed")
    for name, df in make_tables(spark, **CLEAN).items():
        if name == "dim_supplier":  # made up: a lead time that is no number
            df = spark.createDataFrame([("S1", "One", "5"), ("S2", "Two", "soon")], "supplier_id string, supplier_name string, lead_time_days string")
        df.write.parquet(f"{folder}/{name}.parquet")
    with pytest.raises(Exception, match="soon"):
        read_row_counts(spark, folder).collect()


def test_loader_enforces_declared_columns_and_types(spark, tmp_path):
    from shelfcast.sources.schema import TABLE_NAMES
    from shelfcast.sources.tables import read_table

    folder = str(tmp_path / "feed")
    t = make_tables(spark, **CLEAN)
    for name, df in t.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    # An extra column is dropped; the declared ones keep their types.
    spark.createDataFrame([("S9", "Extra", 3, "x")], "supplier_id string, supplier_name string, "
                          "lead_time_days int, note string").write.mode("append").parquet(f"{folder}/dim_supplier.parquet")
    loaded = load_tables(spark, folder)
    assert loaded.dim_supplier.columns == [f.name for f in SCHEMAS["dim_supplier"].fields]
    assert loaded.dim_supplier.count() == 2
    assert [n for n, _ in loaded.items()] == list(TABLE_NAMES)
    # A missing column fails the load.
    spark.createDataFrame([("P1", "One")], "product_id string, product_name string").write.parquet(
        f"{folder}/short/dim_product.parquet")
    with pytest.raises(ValueError, match="missing columns"):
        read_table(spark, f"{folder}/short", "dim_product")
    # A value that cannot be read as its type fails when the rows are read.
    spark.createDataFrame([("S1", "Bad", "abc")], "supplier_id string, supplier_name string, lead_time_days string") \
        .write.parquet(f"{folder}/bad/dim_supplier.parquet")
    with pytest.raises(Exception):
        read_table(spark, f"{folder}/bad", "dim_supplier").collect()


def test_build_warehouse_refuses_an_existing_target(spark, tmp_path):
    clean = make_tables(spark, **CLEAN)
    target = tmp_path / "exists"
    target.mkdir()
    (target / "keep.txt").write_text("made by the test")
    with pytest.raises(warehouse.TargetExists):
        warehouse.build_warehouse(clean, str(target), quality.data_quality_report(clean))
    assert (target / "keep.txt").read_text() == "made by the test"
