"""Margin and customer marts on small hand-built tables."""

from __future__ import annotations

import datetime as dt

import pytest

from small_tables import make_tables
from shelfcast.plans import commercial

D = dt.date
SUP = [("SUP-1", "Supplier", 5)]
PROD = [("SKU-1", "One", "home", "SUP-1", 100, 200), ("SKU-2", "Two", "bags", "SUP-1", 50, 90)]


def test_same_sku_twice_all_returned(spark):
    t = make_tables(
        spark, dim_supplier=SUP, dim_product=PROD,
        fact_order=[("O1", D(2025, 1, 1), "C1", None)],
        fact_order_line=[("O1", 1, "SKU-1", 2, 2, 200, 100), ("O1", 2, "SKU-1", 1, 1, 200, 100)],
    )
    (r,) = commercial.product_daily(t).collect()
    assert (r.orders, r.net_sales_minor, r.gross_margin_rate) == (1, 0, None)
    assert (r.units_ordered, r.returned_units, r.gross_sales_minor) == (3, 3, 600)


def test_average_price_is_per_line(spark):
    t = make_tables(
        spark, dim_supplier=SUP, dim_product=PROD,
        fact_order=[("O1", D(2025, 1, 1), "C1", None)],
        fact_order_line=[("O1", 1, "SKU-1", 1, 0, 100, 50), ("O1", 2, "SKU-1", 9, 0, 200, 50)],
    )
    (r,) = commercial.promotion_margin(t).collect()
    assert r.promotion_code == "NO_PROMOTION"
    assert r.average_realized_unit_price_minor == 150
    assert r.unit_return_rate == 0


def test_repeated_order_rows_count_lines_twice_and_unknowns_drop(spark):
    t = make_tables(
        spark, dim_supplier=SUP, dim_product=PROD,
        fact_order=[("O1", D(2025, 1, 1), "C1", "P"), ("O1", D(2025, 1, 1), "C1", "P")],
        fact_order_line=[("O1", 1, "SKU-1", 1, 0, 200, 100), ("O9", 1, "SKU-1", 1, 0, 200, 100),
                         ("O1", 2, "SKU-X", 1, 0, 200, 100), ("O1", 3, None, 1, 0, 200, 100)],
    )
    assert commercial.line_economics(t).count() == 6
    (r,) = commercial.product_daily(t).collect()
    assert (r.units_ordered, r.orders) == (2, 1)
