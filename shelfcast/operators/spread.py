"""Dealing the rows of large tables over tasks: by their number, and where one key holds a large share of them."""

from __future__ import annotations

from math import isqrt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


#: Rows of a large table that one task joins, sorts and sums.
TASK_ROWS = 500_000


def tasks_for(rows: DataFrame) -> int | None:
    """Tasks that take TASK_ROWS of `rows` each; None if the planner's own, one per core, are as small.

    The planner sizes tasks by compressed bytes, and their number has a fixed
    limit, so it would give them more memory to fill as tables grow. `rows`
    should be a table as read, whose files state their number of rows; those
    of a stream can't be counted.
    """
    if rows.isStreaming:
        return None
    tasks = rows.count() // TASK_ROWS + 1
    return tasks if tasks > rows.sparkSession.sparkContext.defaultParallelism else None


def dealt(rows: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """`rows` dealt by `keys` over so many tasks, or left to the planner."""
    return rows.repartition(tasks, *keys) if tasks else rows


def spread_parts(spark: SparkSession) -> int:
    """Parts that `spread_join` splits keys into: the square root of the number of shuffle partitions."""
    return max(2, isqrt(int(spark.conf.get("spark.sql.shuffle.partitions"))))


def spread_join(facts: DataFrame, lookup: DataFrame, key: str, by: str, how: str = "inner", parts: int | None = None) -> DataFrame:
    """`facts` joined to `lookup` on `key`, the facts of each key spread over `parts` tasks.

    The facts of a key are told apart by a hash of `by` (a column that varies
    within the key, such as the order), and every lookup row is repeated once
    per part. parts defaults to the square root of the number of shuffle
    partitions, so both the repetition and the share of the commonest key in a
    task stay small as a cluster grows. The repeated lookup isn't broadcast:
    the planner judges it by its files, which hold each row once.
    """
    parts = parts or spread_parts(facts.sparkSession)
    repeated = lookup.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).hint("merge")
    dealt = facts.withColumn("_part", F.pmod(F.xxhash64(by), F.lit(parts)).cast("int"))
    return dealt.join(repeated, [key, "_part"], how).drop("_part")
