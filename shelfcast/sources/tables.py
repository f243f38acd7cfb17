"""Loading the six tables under their declared types."""

from __future__ import annotations

from dataclasses import dataclass, fields, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.session import cut_lineage
from shelfcast.sources.schema import SCHEMAS, TABLE_NAMES


@dataclass(frozen=True)
class RetailTables:
    """The six warehouse tables as DataFrames with the declared schemas."""

    dim_supplier: DataFrame
    dim_product: DataFrame
    fact_order: DataFrame
    fact_order_line: DataFrame
    fact_inventory_snapshot: DataFrame
    fact_purchase_order: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def items(self) -> list[tuple[str, DataFrame]]:
        return [(f.name, getattr(self, f.name)) for f in fields(self)]

    def with_table(self, name: str, df: DataFrame) -> "RetailTables":
        return replace(self, **{name: conform(name, df)})

    @property
    def spark(self) -> SparkSession:
        return self.fact_order.sparkSession


def conform(name: str, df: DataFrame) -> DataFrame:
    """Select the declared columns of `name` by name and cast them to their types.

    A missing column fails; extra columns are dropped. Casts run under the
    session's ANSI setting, so a value that cannot be read as its type fails
    the query instead of turning into null. No row is removed or changed.
    """
    schema = SCHEMAS[name]
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"{name}: missing columns {missing}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(source: str, name: str) -> str:
    return f"{source.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read one table from `<source>/<name>.parquet` under its declared schema.

    The first file's own columns are read first, so that a missing column is
    an error rather than a column of nulls; `read_row_counts` checks every
    file. A table with zero rows is fine.
    """
    return conform(name, spark.read.parquet(table_path(source, name)))


def read_row_counts(spark: SparkSession, source: str) -> DataFrame:
    """Rows of each table of `source`, after reading every declared value of every file.

    A value that can't be read as its declared type fails. So does a file
    without a declared column, which Spark would read as nulls: files in which
    a column has no value at all are found on the way, and only their own
    columns are looked up. Returns table_name and row_count.
    """
    def per_file(name: str) -> DataFrame:
        df = read_table(spark, source, name).withColumn("file", F.col("_metadata.file_path"))
        empty = F.array_compact(F.array(*[F.when(F.count(c) == 0, F.lit(c)) for c in df.columns if c != "file"]))
        return df.groupBy("file").agg(F.count(F.lit(1)).alias("rows"), empty.alias("empty")).select(F.lit(name).alias("table_name"), "*")

    files = cut_lineage(reduce(DataFrame.unionByName, map(per_file, TABLE_NAMES)))
    for row in files.filter(F.size("empty") > 0).toLocalIterator():
        if missing := set(row["empty"]) - set(spark.read.parquet(row["file"]).columns):
            raise ValueError(f"{row['table_name']}: {row['file']} lacks the columns {sorted(missing)}")
    counts = files.groupBy("table_name").agg(F.sum("rows").alias("rows"))
    names = spark.createDataFrame([(n,) for n in TABLE_NAMES], "table_name string")
    return names.join(F.broadcast(counts), "table_name", "left").select("table_name", F.coalesce("rows", F.lit(0)).cast("long").alias("row_count"))


def load_tables(spark: SparkSession, source: str) -> RetailTables:
    """Read the six tables of the warehouse directory `source`."""
    return RetailTables(**{name: read_table(spark, source, name) for name in TABLE_NAMES})


def tables_from_frames(frames: dict[str, DataFrame]) -> RetailTables:
    """Build RetailTables from already-loaded DataFrames, conforming each."""
    return RetailTables(**{name: conform(name, frames[name]) for name in TABLE_NAMES})


def table_row_counts(t: RetailTables) -> DataFrame:
    """One row per table with its row count, computed in a single job.

    Every declared column is read and cast on the way, so a value that cannot
    be read as its type fails the count.
    """
    parts = [
        df.groupBy().agg(
            F.greatest(F.count(F.lit(1)), F.count(F.nullif(F.xxhash64(*df.columns), F.lit(0)))).alias("row_count")
        ).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in t.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
