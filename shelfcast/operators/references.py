"""Looking up which references of a large table have no parent row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.session import stored


def mark_missing(rows: DataFrame, column: str, values: DataFrame, parents: DataFrame, flag: str) -> DataFrame:
    """`rows` with `flag`: true where `column` is null or not in the same column of `parents`.

    `values` holds every value of the column, repeats allowed, such as the
    table that `rows` come from. The values without a parent are stored first;
    they are few as a rule, and then no row has to move to be compared.
    """
    absent = stored(values.select(column).distinct().join(parents.select(column), column, "left_anti").where(F.col(column).isNotNull()), "missing-references")
    found: Column = F.col(column).isNull() | F.col(flag).isNotNull()
    return rows.join(absent.withColumn(flag, F.lit(True)), column, "left").withColumn(flag, found)
