"""Marts and tables kept current while the rows of one table arrive as files.

The other tables are taken as they stand. Late rows for earlier days count
like any other; nothing is dropped for lateness. Each function returns a
`BatchedResult`, to which batches are applied by hand or from a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.columns import ratio
from shelfcast.operators.spread import dealt, tasks_for
from shelfcast.plans import commercial
from shelfcast.sources.schema import SCHEMAS
from shelfcast.sources.tables import RetailTables, table_path
from shelfcast.sources.warehouse import is_directory, path_exists
from shelfcast.streaming.batches import BatchedResult

#: Place of a row in its feed: file time, file name, row in the file.
ARRIVAL = ("_arrival_time", "_arrival_file", "_arrival_row")


def table_stream(spark: SparkSession, source: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """New Parquet files of `table` as a stream, with the declared schema and
    the arrival position of each row (file time, file name, row in file).

    `source` is either the table's own folder of files, or a folder holding
    `<table>.parquet` (a file, or a folder of files) among other tables.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    own = table_path(source, table)
    if is_directory(spark, own):
        folder = own
    elif path_exists(spark, own):
        folder = source
        reader = reader.option("pathGlobFilter", f"{table}.parquet")
    else:
        folder = source
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder).select(
        "*",
        F.col("_metadata.file_modification_time").alias("_arrival_time"),
        F.col("_metadata.file_name").alias("_arrival_file"),
        F.col("_metadata.row_index").alias("_arrival_row"),
    )


def latest_inventory(incoming: DataFrame, target: str) -> BatchedResult:
    """Each SKU's newest count, ties going to the highest figures, so that a
    late, older count never replaces a newer one."""
    figures = [f.name for f in SCHEMAS["fact_inventory_snapshot"].fields if f.name != "product_id"]

    def newest(rows: DataFrame) -> DataFrame:
        return rows.groupBy("product_id").agg(F.max(F.struct(*figures)).alias("m")).select("m.snapshot_date", "product_id", *[f"m.{c}" for c in figures[1:]])

    return BatchedResult(target, incoming, newest, newest)


def last_write(incoming: DataFrame, table: str, keys: list[str], target: str) -> BatchedResult:
    """One row per key of a feed that sends rows again: the last in arrival order."""
    columns = [f.name for f in SCHEMAS[table].fields]
    rest = [*ARRIVAL, *[c for c in columns if c not in keys]]

    def last(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys).agg(F.max(F.struct(*rest)).alias("m")).select(*keys, "m.*")

    return BatchedResult(target, incoming, last, lambda kept: last(kept).select(*columns))


def supplier_reliability(incoming: DataFrame, suppliers: DataFrame, target: str) -> BatchedResult:
    """Supplier punctuality from sums per supplier id; names and contracted
    lead times are the current ones, whenever the orders arrived."""
    here = F.col("received_date").isNotNull()
    means = {
        "actual_lead_time_days": F.datediff("received_date", "ordered_date"),
        "on_time_delivery_rate": F.when(here, (F.col("received_date") <= F.col("expected_date")).cast("int")),
        "average_late_days": F.when(here, F.greatest(F.datediff("received_date", "expected_date"), F.lit(0))),
    }

    def sums(orders: DataFrame) -> DataFrame:
        return orders.groupBy("supplier_id").agg(
            F.count(F.lit(1)).alias("purchase_orders"), F.sum("quantity").alias("units_ordered"),
            *[F.sum(value).alias(name) for name, value in means.items()], *[F.count(value).alias(f"{name}_of") for name, value in means.items()],
        )

    def figures(kept: DataFrame) -> DataFrame:
        total = kept.groupBy("supplier_id").agg(*[F.sum(c).alias(c) for c in kept.columns if c != "supplier_id"])
        current = suppliers.select("supplier_id", "supplier_name", F.col("lead_time_days").alias("contracted_lead_time_days"))
        return total.join(current, "supplier_id").select(
            "supplier_id", "supplier_name", "contracted_lead_time_days", "purchase_orders", *[ratio(name, f"{name}_of").alias(name) for name in means], "units_ordered"
        )

    return BatchedResult(target, incoming, sums, figures)


def product_daily(incoming: DataFrame, t: RetailTables, target: str) -> BatchedResult:
    """Per-SKU daily margin of order lines as they arrive; kept per day, SKU and
    order, since the lines of one order may come in several batches."""
    keys = ["metric_date", "product_id"]

    def figures(kept: DataFrame) -> DataFrame:
        # A product's sales of one day fit a task, so one exchange serves the sums per order and per day.
        tasks = tasks_for(kept)
        placed = kept.repartition(tasks, *keys) if tasks else kept.repartition(*keys)
        return commercial.product_daily_from_orders(commercial.merged_orders(placed, keys), t.dim_product)

    return BatchedResult(
        target, incoming,
        lambda lines: commercial.daily_orders(commercial.line_economics(t.with_table("fact_order_line", lines))).drop("_price_total", "_pairs"),
        figures,
    )


def promotion_margin(incoming: DataFrame, t: RetailTables, target: str) -> BatchedResult:
    """Promotion and category margin of order lines as they arrive, kept per order as well."""
    return BatchedResult(
        target, incoming,
        lambda lines: commercial.promotion_orders(t.with_table("fact_order_line", lines)),
        lambda kept: commercial.promotion_margin_from_orders(
            commercial.merged_orders(dealt(kept, tasks_for(kept), "_order"), ["promotion_code", "category"])
        ),
    )
