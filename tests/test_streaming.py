"""Streams over small files: several micro-batches, late rows and restarts."""

from __future__ import annotations

import datetime as dt

from small_tables import make_tables
from shelfcast.plans import commercial, inventory
from shelfcast.operators.latest import latest_snapshot
from shelfcast.streaming import marts
from shelfcast.streaming.order_feed import feed_summary, load_order_feed

D = dt.date
SUP = [("S1", "Supplier", 5), ("S2", "Other", 3)]
PROD = [("P1", "One", "home", "S1", 100, 200), ("P2", "Two", "bags", "S2", 50, 90)]
ORDERS = [(f"O{i}", D(2025, 1, 1 + i % 5), f"C{i % 3}", "SALE" if i % 2 else None) for i in range(10)]
LINES = [(f"O{i}", j, "P1" if (i + j) % 2 else "P2", 1 + j, j % 2, 200, 100) for i in range(10) for j in (1, 2)]


def _write_chunks(spark, rows, schema, folder, chunks):
    """Write rows as separate files, one per chunk, in order."""
    size = -(-len(rows) // chunks)
    for k in range(chunks):
        part = rows[k * size:(k + 1) * size]
        if part:
            spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(folder)


def _stream(spark, folder, table):
    return marts.table_stream(spark, str(folder), table, files_per_batch=1)


def test_product_daily_over_batches_with_restart(spark, tmp_path):
    t = make_tables(spark, dim_supplier=SUP, dim_product=PROD, fact_order=ORDERS, fact_order_line=LINES)
    landing, target, checkpoint = (str(tmp_path / name) for name in ("lines", "pd", "ck"))
    # Later days first, then rows for earlier days arrive late.
    late_first = sorted(LINES, key=lambda r: -int(r[0][1:]) % 5)
    for rows, chunks, batches in ((late_first[:12], 3, 3), (late_first[12:], 2, 5)):
        _write_chunks(spark, rows, t.fact_order_line.schema, landing, chunks)
        stream = _stream(spark, landing, "fact_order_line")
        table = marts.product_daily(stream, t, target).catch_up(stream, checkpoint)
        assert table.kept(spark).select("batch").distinct().count() == batches
    # A batch keeps no more rows than it brought.
    assert table.kept(spark).count() <= len(LINES)
    assert table.read(spark).columns == list(commercial.PRODUCT_DAILY_COLUMNS)
    assert sorted(table.read(spark).collect()) == sorted(commercial.product_daily(t).collect())


def test_replayed_batch_counts_once(spark, tmp_path):
    t = make_tables(spark, dim_supplier=SUP, dim_product=PROD, fact_order=ORDERS, fact_order_line=LINES)
    first, batch = (spark.createDataFrame(rows, t.fact_order_line.schema) for rows in (LINES[:13], LINES[13:]))
    table = marts.product_daily(first, t, str(tmp_path / "pd"))
    assert table.read(spark).count() == 0
    for rows, batch_id in ((first, 0), (batch.limit(2), 1), (batch, 1), (batch, 1)):
        table.apply(rows, batch_id)
    assert sorted(table.read(spark).collect()) == sorted(commercial.product_daily(t).collect())


def test_promotion_and_supplier_streams_equal_batch_marts(spark, tmp_path):
    pos = [(f"PO{i}", "S1" if i % 3 else "S2", "P1", D(2025, 1, 1), D(2025, 1, 6),
            None if i % 4 == 0 else D(2025, 1, 4 + i % 5), 10 + i) for i in range(12)]
    t = make_tables(spark, dim_supplier=SUP, dim_product=PROD, fact_order=ORDERS, fact_order_line=LINES, fact_purchase_order=pos)
    _write_chunks(spark, LINES, t.fact_order_line.schema, str(tmp_path / "lines"), 4)
    _write_chunks(spark, pos, t.fact_purchase_order.schema, str(tmp_path / "po"), 3)
    stream = _stream(spark, tmp_path / "lines", "fact_order_line")
    promotions = marts.promotion_margin(stream, t, str(tmp_path / "pm")).catch_up(stream, str(tmp_path / "ck1")).read(spark)
    assert sorted(promotions.collect()) == sorted(commercial.promotion_margin(t).collect())

    def suppliers(t):
        stream = _stream(spark, tmp_path / "po", "fact_purchase_order")
        return marts.supplier_reliability(stream, t.dim_supplier, str(tmp_path / "sr")).catch_up(stream, str(tmp_path / "ck2")).read(spark)

    assert sorted(suppliers(t).collect()) == sorted(inventory.supplier_reliability(t).collect())
    # The lead time changes, then one more order arrives.
    later = ("PO99", "S1", "P1", D(2025, 2, 1), D(2025, 2, 6), D(2025, 2, 4), 5)
    _write_chunks(spark, [later], t.fact_purchase_order.schema, str(tmp_path / "po"), 1)
    t = make_tables(spark, dim_supplier=[("S1", "Supplier", 8), SUP[1]], dim_product=PROD, fact_purchase_order=[*pos, later])
    assert sorted(suppliers(t).collect()) == sorted(inventory.supplier_reliability(t).collect())


def test_late_older_count_never_replaces_newer(spark, tmp_path):
    schema = make_tables(spark).fact_inventory_snapshot.schema
    rows = [(D(2025, 1, 5), "P1", 7, 0, 4, 2), (D(2025, 1, 9), "P2", 3, 1, 4, 2),
            (D(2025, 1, 1), "P1", 99, 0, 4, 2), (D(2025, 1, 5), "P1", 8, 0, 4, 2)]
    _write_chunks(spark, rows, schema, str(tmp_path / "snap"), 4)
    stream = _stream(spark, tmp_path / "snap", "fact_inventory_snapshot")
    got = marts.latest_inventory(stream, str(tmp_path / "t")).catch_up(stream, str(tmp_path / "ck")).read(spark).collect()
    assert sorted(got) == sorted(latest_snapshot(spark.createDataFrame(rows, schema)).collect())
    assert {r.product_id: r.on_hand_qty for r in got} == {"P1": 8, "P2": 3}


def test_last_write_wins_in_arrival_order(spark, tmp_path):
    schema = make_tables(spark).fact_purchase_order.schema
    rows = [("PO1", "S1", "P1", D(2025, 1, 1), D(2025, 1, 6), None, 10),
            ("PO2", "S1", "P1", D(2025, 1, 1), D(2025, 1, 6), None, 5),
            ("PO1", "S1", "P1", D(2025, 1, 1), D(2025, 1, 6), D(2025, 1, 5), 10)]
    _write_chunks(spark, rows, schema, str(tmp_path / "po"), 3)
    stream = _stream(spark, tmp_path / "po", "fact_purchase_order")
    table = marts.last_write(stream, "fact_purchase_order", ["purchase_order_id"], str(tmp_path / "t")).catch_up(stream, str(tmp_path / "ck"))
    assert table.read(spark).schema == schema
    assert {r.purchase_order_id: r.received_date for r in table.read(spark).collect()} == {"PO1": D(2025, 1, 5), "PO2": None}


def test_order_feed_holds_lines_until_their_order_arrives(spark, tmp_path):
    t = make_tables(spark, dim_supplier=SUP, dim_product=PROD)

    def arrive(orders, lines):
        _write_chunks(spark, orders, t.fact_order.schema, str(tmp_path / "o"), 1)
        _write_chunks(spark, lines, t.fact_order_line.schema, str(tmp_path / "l"), 1)
        tables = load_order_feed(_stream(spark, tmp_path / "o", "fact_order"), _stream(spark, tmp_path / "l", "fact_order_line"),
                                 t.dim_product, str(tmp_path / "feed"), str(tmp_path / "ck"))
        return tables, {(r.table_name, r.outcome): r.rows for r in feed_summary(tables).collect()}

    # Lines for O1 (order not yet there), a repeated key, an unknown product and a quantity of 0.
    _, got = arrive([("O0", D(2025, 1, 1), "C", None)], [
        ("O1", 1, "P1", 1, 0, 10, 5), ("O0", 1, "PX", 1, 0, 10, 5), ("O0", 1, "P1", 1, 0, 10, 5), ("O0", 1, "P2", 1, 0, 10, 5),
        ("O0", 2, "PX", 1, 0, 10, 5), ("O0", 3, "P1", 0, 0, 10, 5)])
    assert got == {("fact_order", "loaded"): 1, ("fact_order_line", "loaded"): 1, ("fact_order_line", "key"): 1,
                   ("fact_order_line", "rule"): 1, ("fact_order_line", "reference"): 3}
    # The order of the held line arrives, with a repeated order id, one without a date, and a line of no order.
    tables, got = arrive([("O1", D(2025, 1, 2), "C", None), ("O0", D(2025, 1, 3), "C", None), ("O5", None, "C", None)], [("O7", 1, "P1", 1, 0, 10, 5)])
    assert got == {("fact_order", "loaded"): 2, ("fact_order", "key"): 1, ("fact_order", "rule"): 1, ("fact_order_line", "loaded"): 2,
                   ("fact_order_line", "key"): 1, ("fact_order_line", "rule"): 1, ("fact_order_line", "reference"): 3}
    assert {(r.order_id, r.product_id) for r in tables["fact_order_line"].collect()} == {("O0", "P1"), ("O1", "P1")}
    assert {r.order_date for r in tables["fact_order"].collect()} == {D(2025, 1, 1), D(2025, 1, 2)}
