"""Small hand-built retail tables."""

from __future__ import annotations

import datetime as dt

from shelfcast.sources.schema import SCHEMAS, TABLE_NAMES
from shelfcast.sources.tables import RetailTables


def make_tables(spark, **rows) -> RetailTables:
    """RetailTables from lists of tuples in declared column order; missing tables are empty."""
    frames = {name: spark.createDataFrame(rows.get(name, []), SCHEMAS[name]) for name in TABLE_NAMES}
    return RetailTables(**frames)


START = dt.date(2026, 7, 1)


def series_tables(spark, demand: list[int], snapshot_day: int | None = None, lead_time: int = 5,
                  on_hand: int = 10, on_order: int = 0, reorder_point: int = 5, safety: int = 2) -> RetailTables:
    """One SKU with one order per day from 2026-07-01 carrying the given net demand.

    A zero-demand day is one unit ordered and one returned. One stock count
    is taken on `snapshot_day` (default: the last day).
    """
    orders, lines = [], []
    for i, units in enumerate(demand):
        oid = f"ORD-{i:04d}"
        orders.append((oid, START + dt.timedelta(days=i), "CUS-1", None))
        qty, ret = (units, 0) if units > 0 else (1, 1)
        lines.append((oid, 1, "SKU-1", qty, ret, 200, 100))
    day = len(demand) - 1 if snapshot_day is None else snapshot_day
    return make_tables(
        spark,
        dim_supplier=[("SUP-1", "Supplier One", lead_time)],
        dim_product=[("SKU-1", "Product One", "home", "SUP-1", 100, 200)],
        fact_order=orders,
        fact_order_line=lines,
        fact_inventory_snapshot=[(START + dt.timedelta(days=day), "SKU-1", on_hand, on_order, reorder_point, safety)],
    )
