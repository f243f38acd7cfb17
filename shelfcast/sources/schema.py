"""Declared schemas and constraints of the six warehouse tables.

The feed arrives without the warehouse constraints applied, so the
constraints are kept here as data: the quality checks, the quarantine and
the validated append all read the same catalogue.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DateType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


# Column order and types of each table, as declared by the warehouse schema.
SCHEMAS: dict[str, T.StructType] = {
    "dim_supplier": _schema(("supplier_id", S), ("supplier_name", S), ("lead_time_days", I)),
    "dim_product": _schema(
        ("product_id", S),
        ("product_name", S),
        ("category", S),
        ("supplier_id", S),
        ("unit_cost_minor", L),
        ("list_price_minor", L),
    ),
    "fact_order": _schema(
        ("order_id", S), ("order_date", D), ("customer_id", S), ("promotion_code", S)
    ),
    "fact_order_line": _schema(
        ("order_id", S),
        ("line_no", I),
        ("product_id", S),
        ("quantity", I),
        ("returned_qty", I),
        ("unit_price_minor", L),
        ("unit_cost_minor", L),
    ),
    "fact_inventory_snapshot": _schema(
        ("snapshot_date", D),
        ("product_id", S),
        ("on_hand_qty", I),
        ("on_order_qty", I),
        ("reorder_point_qty", I),
        ("safety_stock_qty", I),
    ),
    "fact_purchase_order": _schema(
        ("purchase_order_id", S),
        ("supplier_id", S),
        ("product_id", S),
        ("ordered_date", D),
        ("expected_date", D),
        ("received_date", D),
        ("quantity", I),
    ),
}

# Parents are listed before their children; loads and the quarantine follow this order.
TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)

# The only columns the warehouse lets be null.
NULLABLE: dict[str, frozenset[str]] = {
    "fact_order": frozenset({"promotion_code"}),
    "fact_purchase_order": frozenset({"received_date"}),
}

# Declared primary keys.
KEYS: dict[str, tuple[str, ...]] = {
    "dim_supplier": ("supplier_id",),
    "dim_product": ("product_id",),
    "fact_order": ("order_id",),
    "fact_order_line": ("order_id", "line_no"),
    "fact_inventory_snapshot": ("snapshot_date", "product_id"),
    "fact_purchase_order": ("purchase_order_id",),
}


@dataclass(frozen=True)
class Reference:
    """A declared foreign key: child_table.column must exist in parent's key."""

    table: str
    column: str
    parent: str

    @property
    def name(self) -> str:
        return f"{self.column} references {self.parent}"


REFERENCES: tuple[Reference, ...] = (
    Reference("dim_product", "supplier_id", "dim_supplier"),
    Reference("fact_order_line", "order_id", "fact_order"),
    Reference("fact_order_line", "product_id", "dim_product"),
    Reference("fact_inventory_snapshot", "product_id", "dim_product"),
    Reference("fact_purchase_order", "supplier_id", "dim_supplier"),
    Reference("fact_purchase_order", "product_id", "dim_product"),
)

# Row rules of the warehouse schema, as Spark SQL predicates. A rule that
# evaluates to null (an input is null) passes, as a SQL CHECK does.
RULES: dict[str, tuple[str, ...]] = {
    "dim_supplier": ("lead_time_days > 0",),
    "dim_product": ("unit_cost_minor > 0", "list_price_minor > unit_cost_minor"),
    "fact_order": (),
    "fact_order_line": (
        "line_no > 0",
        "quantity > 0",
        "returned_qty between 0 and quantity",
        "unit_price_minor > 0",
        "unit_cost_minor > 0",
    ),
    "fact_inventory_snapshot": (
        "on_hand_qty >= 0",
        "on_order_qty >= 0",
        "reorder_point_qty >= 0",
        "safety_stock_qty >= 0",
    ),
    "fact_purchase_order": (
        "quantity > 0",
        "expected_date >= ordered_date",
        "received_date >= ordered_date",
    ),
}


def required_columns(table: str) -> list[str]:
    """Columns of `table` that must not be null, in declared order."""
    skip = NULLABLE.get(table, frozenset())
    return [f.name for f in SCHEMAS[table].fields if f.name not in skip]


def key_constraint_name(table: str) -> str:
    return f"primary key ({', '.join(KEYS[table])})"


def references_of(table: str) -> list[Reference]:
    return [r for r in REFERENCES if r.table == table]
