"""Column expressions shared by several marts.

Everything here is a built-in Spark expression, so it runs inside
whole-stage code generation with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ordered replenishment actions, most urgent first.
ACTIONS: tuple[str, ...] = ("stockout", "reorder", "watch", "healthy")
URGENT_ACTIONS: tuple[str, ...] = ("stockout", "reorder")


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as double; null when the denominator is 0 or null."""
    num = F.col(numerator) if isinstance(numerator, str) else numerator
    den = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.try_divide(num.cast("double"), F.nullif(den, F.lit(0)).cast("double"))


def line_measures() -> dict[str, Column]:
    """Per-line measures in exact integer minor units.

    net = quantity - returned_qty; any null input makes a measure null.
    """
    qty = F.col("quantity")
    net = qty - F.col("returned_qty")
    price = F.col("unit_price_minor")
    cost = F.col("unit_cost_minor")
    return {
        "net_units": net,
        "gross_sales_minor": qty.cast("bigint") * price,
        "net_sales_minor": net.cast("bigint") * price,
        "cogs_minor": net.cast("bigint") * cost,
        "gross_margin_minor": net.cast("bigint") * (price - cost),
    }


def stock_action(on_hand: Column, position: Column, reorder_point: Column, safety: Column) -> Column:
    """First true rule wins; a comparison with null is not true."""
    return (
        F.when(on_hand == 0, F.lit("stockout"))
        .when(position < reorder_point, F.lit("reorder"))
        .when(on_hand < safety, F.lit("watch"))
        .otherwise(F.lit("healthy"))
    )


def reorder_gap(reorder_point: Column, position: Column) -> Column:
    """max(reorder point - position, 0); 0 when either side is null."""
    return F.coalesce(F.greatest(reorder_point - position, F.lit(0)), F.lit(0)).cast("int")


def action_rank(action: Column) -> Column:
    """Position of an action in urgency order, 0 for the most urgent."""
    expr = F.lit(len(ACTIONS))
    for i, name in reversed(list(enumerate(ACTIONS))):
        expr = F.when(action == name, F.lit(i)).otherwise(expr)
    return expr


def ntile_of_rank(rank: Column, n: Column, buckets: int) -> Column:
    """The bucket `ntile(buckets)` gives to 1-based position `rank` of `n` rows.

    The first n mod b buckets hold floor(n/b)+1 rows, the rest floor(n/b).
    """
    q = F.floor(n / buckets)
    r = n - q * buckets
    big = r * (q + 1)
    first = F.floor((rank - 1) / (q + 1)) + 1
    rest = r + F.floor((rank - 1 - big) / F.when(q > 0, q).otherwise(F.lit(1))) + 1
    return F.when(rank <= big, first).otherwise(rest).cast("int")
