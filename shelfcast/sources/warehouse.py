"""Persisting tables: all-or-nothing warehouse writes and atomic mart refreshes.

Every write goes to a fresh staging folder beside its target and becomes
visible by a single rename (or, for mart sets, by a single commit marker),
so a run that fails or is stopped leaves nothing a reader could take for a
complete result. File-system calls use Hadoop's FileSystem API, so the same
code works on local disk, HDFS or an object store connector.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.sources.tables import RetailTables, load_tables, table_path, table_row_counts


class TargetExists(FileExistsError):
    """Raised when a write would replace an existing warehouse."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def _rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(s, d):
        raise OSError(f"could not publish {src} as {dst}")


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def _read_text(spark: SparkSession, path: str) -> str:
    """Contents of a small marker file, read through the file system API."""
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(p), "UTF-8"))
    try:
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
    finally:
        reader.close()
    return "\n".join(lines)


def _list_names(spark: SparkSession, folder: str) -> list[str]:
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def _staging_path(target: str) -> str:
    return f"{target.rstrip('/')}.staging-{uuid.uuid4().hex}"


def write_warehouse(t: RetailTables, target: str) -> DataFrame:
    """Write the six tables under `target`, refusing an existing target.

    Tables are written into a staging folder and published by renaming it
    to `target`. Returns one row per table with rows_written, counted from
    the published files.
    """
    spark = t.spark
    if path_exists(spark, target):
        raise TargetExists(f"warehouse target already exists: {target}")
    staging = _staging_path(target)
    for name, df in t.items():
        df.write.mode("errorifexists").parquet(table_path(staging, name))
    _rename(spark, staging, target)
    return table_row_counts(load_tables(spark, target)).withColumnRenamed("row_count", "rows_written")


def build_warehouse(t: RetailTables, target: str, report: DataFrame) -> DataFrame:
    """Write the warehouse only if `report` (every constraint) shows no violation.

    All or nothing across the six tables; an existing target is refused
    before anything is read. Returns (table_name, rows_read, rows_written).
    """
    spark = t.spark
    if path_exists(spark, target):
        raise TargetExists(f"warehouse target already exists: {target}")
    violations = report.agg(F.coalesce(F.sum("violations"), F.lit(0)).alias("v")).first()["v"]
    counts = table_row_counts(t).withColumnRenamed("row_count", "rows_read")
    if violations == 0:
        written = write_warehouse(t, target)
        return counts.join(written, "table_name").select("table_name", "rows_read", "rows_written")
    return counts.select("table_name", "rows_read", F.lit(0).cast("bigint").alias("rows_written"))


def stage_split(target: str) -> Callable[[str, DataFrame], tuple[DataFrame, DataFrame]]:
    """A quarantine stage that writes each table's classified rows once.

    The rows are written partitioned by `reason` into a staging folder; the
    `reason=accepted` part is then moved to `<staging>/accepted/<table>.parquet`
    and the rest, usually few rows, written to `<staging>/rejected/<table>.parquet`
    with its table_name and reason. Both are read back so later tables build on
    stored rows. Call `publish()` on the returned function to rename the
    staging folder to `target` once every table is written.
    """
    staging = _staging_path(target)

    def stage(table: str, classified: DataFrame) -> tuple[DataFrame, DataFrame]:
        spark = classified.sparkSession
        split = f"{staging}/split/{table}"
        classified.write.mode("errorifexists").partitionBy("reason").parquet(split)
        acc_path = table_path(f"{staging}/accepted", table)
        rej_path = table_path(f"{staging}/rejected", table)
        columns = [c for c in classified.columns if c != "reason"]
        if path_exists(spark, f"{split}/reason=accepted"):
            _rename(spark, f"{split}/reason=accepted", acc_path)
        else:
            spark.createDataFrame([], classified.drop("reason").schema).write.parquet(acc_path)
        rejected = spark.read.schema(classified.schema).parquet(split) if _list_names(spark, split) else classified.limit(0)
        rejected.withColumn("table_name", F.lit(table)).write.parquet(rej_path)
        fs, left = _fs(spark, split)
        fs.delete(left, True)  # written above; both parts are stored by now
        accepted = spark.read.parquet(acc_path).select(*columns)
        rejected = spark.read.parquet(rej_path)
        return accepted, rejected

    def publish(spark: SparkSession) -> None:
        _rename(spark, staging, target)

    stage.publish = publish
    stage.staging = staging
    return stage


# --- mart sets: versioned folders and commit markers ----------------------

_COMMITS = "_commits"


def publish_table_set(frames: dict[str, DataFrame], root: str) -> tuple[str, DataFrame]:
    """Write every frame as a table of a new set under `root`, then commit the set.

    Readers resolve the newest commit marker (see `current_table_set`), so
    they see either the previous set or this one in full; a stopped run
    leaves an uncommitted folder that no reader resolves. Returns the set
    folder and (name, rows_written) counted from the written tables.
    """
    spark = next(iter(frames.values())).sparkSession
    set_id = f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex}"
    folder = f"{root.rstrip('/')}/sets/{set_id}"
    for name, df in frames.items():
        df.write.mode("errorifexists").parquet(f"{folder}/{name}")
    marker_tmp = f"{root.rstrip('/')}/_tmp/{set_id}"
    _write_text(spark, marker_tmp, folder)
    _rename(spark, marker_tmp, f"{root.rstrip('/')}/{_COMMITS}/{set_id}")
    counts = [
        spark.read.parquet(f"{folder}/{name}").agg(F.count(F.lit(1)).alias("rows_written"))
        .select(F.lit(name).alias("name"), "rows_written")
        for name in frames
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return folder, out


def current_table_set(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The tables of the newest committed set under `root` (empty if none)."""
    commits = _list_names(spark, f"{root.rstrip('/')}/{_COMMITS}")
    if not commits:
        return {}
    folder = _read_text(spark, f"{root.rstrip('/')}/{_COMMITS}/{commits[-1]}").strip()
    return {name: spark.read.parquet(f"{folder}/{name}") for name in _list_names(spark, folder)}


def reopen_warehouse(spark: SparkSession, target: str) -> RetailTables:
    """The tables of a warehouse written by `write_warehouse`, under their declared types."""
    return load_tables(spark, target)
