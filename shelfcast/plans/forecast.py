"""Dense demand history, its prior-only statistics, and walk-forward scoring.

The demand history is the net units (ordered minus returned) of every
product of the catalogue on every day from the first to the last order
date, zero on days without sales. Returns have no date of their own and
reduce the original order day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.series import MEAN_DAYS, SEASON_DAYS, STD_DAYS, dense_daily, trailing_stats
from shelfcast.operators.spread import dealt, tasks_for
from shelfcast.sources.tables import RetailTables

HOLDOUT_DAYS = 7
#: Rows of the dense history that one task expands.
TASK_ROWS = 2_000_000
BASELINES = ("trailing_mean_7d", "seasonal_naive_7d")
LABELS = ("product_name", "category", "supplier_id")

DEMAND_COLUMNS = (
    "metric_date", "product_id", "product_name", "category", "supplier_id", "net_units",
    "forecast_7d_mean", "demand_stddev_28d", "forecast_history_days", "absolute_forecast_error",
)


def order_date_bounds(t: RetailTables) -> DataFrame:
    """One row: first_day and last_day, the earliest and latest non-null order dates."""
    return t.fact_order.agg(
        F.min("order_date").alias("first_day"), F.max("order_date").alias("last_day")
    )


def orders_between(t: RetailTables, first: Column | None, last: Column | None = None) -> DataFrame:
    """(order_id, order_date) from `first` to `last`, each a constant, a scalar subquery or None.

    Spark works a subquery out first and hands its value to the scan, which
    then skips row groups by their date statistics. It would merge two
    subqueries over one table into a struct, which no scan takes, so give one.
    """
    orders = t.fact_order.select("order_id", "order_date")
    orders = orders if first is None else orders.where(F.col("order_date") >= first)
    return orders if last is None else orders.where(F.col("order_date") <= last)


def history_summary(t: RetailTables) -> DataFrame:
    """One row: history_start, history_end, history_days, products and sku_days
    (days x products, the row count of the dense history, without building it)."""
    products = t.dim_product.agg(F.count(F.lit(1)).alias("products"))
    # Without products there is no history, whatever the orders.
    first, last = (F.when(F.col("products") > 0, F.col(c)) for c in ("first_day", "last_day"))
    days = F.coalesce(F.datediff(last, first) + 1, F.lit(0)).cast("bigint")
    return order_date_bounds(t).crossJoin(products).select(
        first.alias("history_start"),
        last.alias("history_end"),
        days.alias("history_days"),
        "products",
        (days * F.col("products")).alias("sku_days"),
    )


def history_tasks(t: RetailTables) -> int:
    """Tasks to expand the whole dense history with, TASK_ROWS rows each."""
    rows = history_summary(t).first()["sku_days"] or 0
    return max(t.spark.sparkContext.defaultParallelism, rows // TASK_ROWS + 1)


def daily_net_units(t: RetailTables, orders: DataFrame | None = None) -> DataFrame:
    """Sparse (product_id, metric_date, net_units) from lines of dated orders.

    Every (line, order row) pair counts, so an order id sent twice counts
    its lines twice. Lines with a null product are skipped; unknown products
    are left for the caller's product join to drop. Lines are summed by as
    many tasks as they need; a product's lines of one day fit a task.
    """
    orders = t.fact_order if orders is None else orders
    dated = orders.where(F.col("order_date").isNotNull()).select("order_id", "order_date")
    lines = t.fact_order_line.where(F.col("product_id").isNotNull()).select(
        "order_id", "product_id", (F.col("quantity") - F.col("returned_qty")).alias("_net")
    )
    tasks = tasks_for(t.fact_order_line)
    dated = dealt(dated, tasks, "order_id").hint("merge")  # orders grow with the lines: never sent whole to every task
    sales = dealt(lines, tasks, "order_id").join(dated, "order_id").select("product_id", F.col("order_date").alias("metric_date"), "_net")
    return dealt(sales, tasks, "product_id", "metric_date").groupBy("product_id", "metric_date").agg(F.sum("_net").alias("net_units"))


def _as_date(value: dt.date | str | None) -> Column | None:
    if value is None:
        return None
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value))


def demand_series(
    t: RetailTables,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    tail_days: int | None = None,
    lookback: int = STD_DAYS,
    labels: tuple[str, ...] = LABELS,
) -> DataFrame:
    """Dense demand history with prior-only statistics, limited to a date range.

    Rows are returned for metric_date from `start` (or the last `tail_days`
    days of the history) to `end`. The range limits the rows returned, never
    the history the statistics see: the grid starts `lookback` days earlier,
    which is all the 28-day deviation and the weekly lag can reach, and the
    facts feeding it are cut to the same span before the line join.
    """
    bounds = order_date_bounds(t)
    lo, hi = F.col("first_day"), F.col("last_day")
    first = None
    if tail_days is not None:
        start_col = F.date_sub(hi, tail_days - 1)
        first = bounds.select(F.date_sub("last_day", tail_days - 1 + lookback)).scalar()
    elif start is not None:
        start_col = _as_date(start)
        first = F.date_sub(start_col, lookback)
    else:
        start_col = lo
    end_col = F.least(hi, _as_date(end)) if end is not None else hi
    span = bounds.select(
        F.greatest(lo, F.date_sub(start_col, lookback)).alias("_grid_from"),
        start_col.alias("_from"),
        end_col.alias("_to"),
    )
    orders = orders_between(t, first, _as_date(end))
    seeds = t.dim_product.select("product_id", *labels).crossJoin(F.broadcast(span))
    whole = tail_days is None and start is None
    series = dense_daily(
        seeds,
        daily_net_units(t, orders),
        key="product_id",
        first_day=F.col("_grid_from"),
        last_day=F.col("_to"),
        value="net_units",
        labels=(*labels, "_from"),
        parts=history_tasks(t) if whole else None,
    )
    stats = trailing_stats(series, "net_units")
    if whole:
        return stats.drop("_from")
    return stats.where(F.col("metric_date") >= F.col("_from")).drop("_from")


def dense_daily_demand(t: RetailTables) -> DataFrame:
    """Every catalogue product on every day of the order history, with net units."""
    return demand_series(t, labels=()).select("metric_date", "product_id", "net_units")


def trailing_demand_stats(t: RetailTables) -> DataFrame:
    """Prior-only 7-day mean, 28-day deviation, history count and absolute error per SKU-day."""
    return demand_series(t, labels=()).select(
        "metric_date", "product_id", "net_units", "forecast_7d_mean", "demand_stddev_28d",
        "forecast_history_days", "absolute_forecast_error",
    )


def seasonal_naive_forecast(t: RetailTables) -> DataFrame:
    """Each SKU-day predicted by the same SKU's demand seven days earlier."""
    return demand_series(t, labels=()).select(
        "metric_date", "product_id", "net_units",
        F.col("seasonal_naive").alias("forecast_seasonal_naive"),
    )


def demand_daily(t: RetailTables, start=None, end=None) -> DataFrame:
    """Dense daily demand per SKU with labels and prior-only statistics.

    `start` and `end` (dates or ISO strings, inclusive, each optional) limit
    the rows returned; every row's statistics are those of the full history.
    """
    if start is not None and end is not None and _as_date_value(start) > _as_date_value(end):
        return demand_series(t).limit(0).select(*DEMAND_COLUMNS)
    return demand_series(t, start=start, end=end).select(*DEMAND_COLUMNS)


def _as_date_value(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def demand_daily_last_days(t: RetailTables, days: int = 14) -> DataFrame:
    """The last `days` days of demand_daily, computed from a grid of days + 28."""
    return demand_series(t, tail_days=days).select(*DEMAND_COLUMNS)


def category_demand_calendar(t: RetailTables) -> DataFrame:
    """Dense daily net units per category, zero-filled, with prior-only statistics.

    Same calendar and rules as demand_daily, keyed by the category as stored
    (so spelling variants stay apart): every category of the catalogue gets
    every day from the first to the last order date. Sales are summed per
    (category, day) before the exchange, so a category's grid carries at most
    one fact row per day.
    """
    bounds = order_date_bounds(t)
    categories = t.dim_product.select("product_id", "category")
    facts = (
        daily_net_units(t)
        .join(categories, "product_id")
        .groupBy("category", "metric_date")
        .agg(F.sum("net_units").alias("net_units"))
    )
    seeds = categories.select("category").distinct().crossJoin(F.broadcast(bounds))
    series = dense_daily(seeds, facts, "category", F.col("first_day"), F.col("last_day"), "net_units")
    return trailing_stats(series, "net_units").select(
        "metric_date", "category", "net_units", "forecast_7d_mean", "demand_stddev_28d", "forecast_history_days",
    )


def _holdout(t: RetailTables, holdout_days: int) -> DataFrame:
    """Final-week SKU-days that both baselines can predict, with exact error terms."""
    series = demand_series(
        t, tail_days=holdout_days, lookback=max(MEAN_DAYS, SEASON_DAYS), labels=("category",)
    )
    eligible = series.where(
        (F.col("forecast_history_days") == MEAN_DAYS) & F.col("seasonal_naive").isNotNull()
    )
    # Both predictions as (scaled error, scale): the trailing mean is S7 / 7,
    # so its error is (S7 - 7 * actual) / 7 with an exact integer numerator.
    actual = F.col("net_units")
    options = F.array(
        F.struct(
            F.lit(BASELINES[0]).alias("baseline"),
            (F.col("trailing_sum_7d") - actual * MEAN_DAYS).alias("scaled_error"),
            F.lit(MEAN_DAYS).cast("bigint").alias("scale"),
            F.col("forecast_7d_mean").alias("prediction"),
        ),
        F.struct(
            F.lit(BASELINES[1]).alias("baseline"),
            (F.col("seasonal_naive") - actual).alias("scaled_error"),
            F.lit(1).cast("bigint").alias("scale"),
            F.col("seasonal_naive").cast("double").alias("prediction"),
        ),
    )
    return eligible.select(
        "metric_date", "product_id", "category", "net_units", F.explode(options).alias("p")
    ).select("metric_date", "product_id", "category", "net_units", "p.*")


def holdout_predictions(t: RetailTables, holdout_days: int = HOLDOUT_DAYS) -> DataFrame:
    """One row per eligible final-week SKU-day and baseline, with prediction and actual."""
    return _holdout(t, holdout_days).select(
        "metric_date", "product_id", "category", "net_units", "baseline", "prediction"
    )


def forecast_evaluation(t: RetailTables, holdout_days: int = HOLDOUT_DAYS) -> DataFrame:
    """Walk-forward MAE, WAPE and bias of both baselines per SKU and per category.

    Category rows pool their SKU-days' errors; they neither average SKU
    scores nor forecast category totals. WAPE is a fraction, null at zero
    actual demand, and may exceed 1.
    """
    rows = _holdout(t, holdout_days)
    grouped = rows.groupingSets(
        [["category", "product_id", "baseline"], ["category", "baseline"]],
        "category", "product_id", "baseline",
    ).agg(
        F.grouping("product_id").alias("_category_grain"),
        F.min("metric_date").alias("holdout_start"),
        F.max("metric_date").alias("holdout_end"),
        F.count(F.lit(1)).alias("evaluated_sku_days"),
        F.sum("net_units").alias("actual_units"),
        F.sum(F.abs("scaled_error")).alias("_abs"),
        F.sum("scaled_error").alias("_err"),
        F.max("scale").alias("_scale"),
    )
    per_day = F.col("_scale") * F.col("evaluated_sku_days")
    return grouped.select(
        F.when(F.col("_category_grain") == 1, F.lit("category")).otherwise(F.lit("sku")).alias("evaluation_grain"),
        "category", "product_id", "baseline", "holdout_start", "holdout_end",
        "evaluated_sku_days", "actual_units",
        (F.col("_abs").cast("double") / per_day.cast("double")).alias("mae_units"),
        F.try_divide(
            F.col("_abs").cast("double"),
            F.nullif(F.col("actual_units"), F.lit(0)).cast("double") * F.col("_scale").cast("double"),
        ).alias("wape"),
        (F.col("_err").cast("double") / per_day.cast("double")).alias("mean_error_units"),
    )
