"""Dense daily series and prior-only rolling statistics.

A dense series gives every key a row for every calendar day, with zero on
days without facts. Only seed rows and the sparse daily facts are exchanged
and sorted. Running totals are taken over the facts and laid out as one array
per key with an entry for each day, so its length is that of the calendar.
The calendar is expanded last, with `posexplode`, and every figure of a day is
read from these arrays: the dense rows, by far the most, are never sorted.

Rolling statistics are computed from exact integer sums: the mean is
S7 / n7, and the sample variance over the previous up-to-28 days is
(n * S2 - S1^2) / (n * (n - 1)), so a constant series has a deviation of
exactly 0 and results do not depend on summation order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MEAN_DAYS = 7
STD_DAYS = 28
SEASON_DAYS = 7


#: Running totals of `dense_daily`, an array per key: null values, sum and sum of squares up to each day.
TOTALS = ("_nulls", "_sum", "_squares")


def sample_stddev(n: Column, s1: Column, s2: Column) -> Column:
    """Sample standard deviation from count n, sum s1 and sum of squares s2 (integers).

    n * s2 - s1^2 is formed in decimal(38, 0), exact far beyond what 64-bit
    integers hold, so a best-selling SKU cannot overflow it. Where 64 bits are
    enough, they give the same number much faster.
    """
    wide = "decimal(38,0)"
    fits = (n <= 2**7) & (F.abs(s1) <= 2**31) & (s2 <= 2**55)
    short = n.cast("bigint") * s2.cast("bigint") - s1.cast("bigint") * s1.cast("bigint")
    long = n.cast(wide) * s2.cast(wide) - s1.cast(wide) * s1.cast(wide)
    numerator = F.when(fits, short.cast("double")).otherwise(long.cast("double"))
    denominator = n.cast("double") * (n - 1).cast("double")
    return F.when(n >= 2, F.sqrt(F.greatest(numerator, F.lit(0.0)) / denominator))


def _total(name: str, back: int) -> Column:
    """The running total `name` as it was `back` days before the row's day; 0 before the first day."""
    return F.coalesce(F.get(name, F.col("_at") - back), F.lit(0).cast("bigint"))


def _value(back: int = 0) -> Column:
    """The value of the day `back` days before the row's day; null before the first day."""
    known = (F.col("_at") >= back) & (_total("_nulls", back) == _total("_nulls", back + 1))
    return F.when(known, _total("_sum", back) - _total("_sum", back + 1))


def dense_daily(
    seeds: DataFrame,
    facts: DataFrame,
    key: str,
    first_day: Column,
    last_day: Column,
    value: str = "value",
    labels: Sequence[str] = (),
    parts: int | None = None,
) -> DataFrame:
    """One row per (key, day) for day from `first_day` to `last_day` of each seed row.

    `seeds` has one row per key plus the bound columns referenced by
    `first_day` / `last_day` and the label columns; `facts` has (key,
    metric_date, value) with at most one row per (key, day), on days of the
    key's calendar only. Output columns: key, labels, metric_date, value (0
    where no fact), and for `trailing_stats` the day's position `_at` and the
    key's TOTALS. `parts` sets the number of partitions; the planner would
    choose it by the rows before the calendar is expanded.
    """
    seed_rows = seeds.select(
        F.col(key),
        F.struct(*labels, first_day.alias("_first"), last_day.alias("_last")).alias("_seed"),
        F.lit(None).cast("date").alias("_day"),
        F.lit(None).cast("bigint").alias("_v"),
    )
    fact_rows = facts.select(
        F.col(key),
        F.lit(None).cast(seed_rows.schema["_seed"].dataType).alias("_seed"),
        F.col("metric_date").alias("_day"),
        F.col(value).cast("bigint").alias("_v"),
    )
    both = seed_rows.unionByName(fact_rows)
    both = both.repartition(parts, key) if parts else both.repartition(key)
    by_day = Window.partitionBy(key).orderBy("_day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    v = F.col("_v")
    totals = (F.count_if(F.col("_day").isNotNull() & v.isNull()), F.sum(v), F.sum(v * v))
    sums = both.withColumns(
        {"_next": F.lead("_day").over(by_day)}
        | {name: F.coalesce(total.over(so_far), F.lit(0)) for name, total in zip(TOTALS, totals)}
    )
    # A fact's totals hold from its day until the day before the next fact.
    fact = F.when(F.col("_day").isNotNull(), F.struct("_day", "_next", *TOTALS))
    per_key = sums.groupBy(key).agg(
        F.collect_list("_seed").alias("_seeds"), F.sort_array(F.collect_list(fact)).alias("_facts")
    )
    end = F.date_add("_last", 1)
    before_facts = F.datediff(F.coalesce(F.get("_facts", F.lit(0))["_day"], end), "_first")

    def each_day(name: str) -> Column:
        spans = F.transform("_facts", lambda f: F.array_repeat(f[name], F.datediff(F.coalesce(f["_next"], end), f["_day"])))
        return F.flatten(F.concat(F.array(F.array_repeat(F.lit(0).cast("bigint"), before_facts)), spans))

    series = per_key.select(key, "_facts", F.inline("_seeds")).select(
        key, *labels, "_first", "_last", *[each_day(name).alias(name) for name in TOTALS]
    )
    calendar = F.when(F.col("_first") <= F.col("_last"), F.sequence("_first", "_last"))
    return series.select(key, *labels, *TOTALS, F.posexplode(calendar).alias("_at", "metric_date")).select(
        key, *labels, "metric_date", _value().alias(value), "_at", *TOTALS
    )


def trailing_stats(series: DataFrame, value: str = "net_units") -> DataFrame:
    """Add prior-only statistics to a series of `dense_daily`.

    forecast_history_days: earlier days among the previous 7 (0 to 7);
    forecast_7d_mean: their mean, null when none; demand_stddev_28d: sample
    deviation of the previous up-to-28 days, null with fewer than 2;
    absolute_forecast_error: |value - mean|; seasonal_naive: the value 7 days
    earlier. The current day never enters its own statistics.

    A sum over a span of days is the difference of two running totals, so its
    cost doesn't depend on the length of the span.
    """

    def before(total: str, days: int) -> Column:
        return _total(total, 1) - _total(total, days + 1)

    def known_days(days: int) -> Column:
        return F.least("_at", F.lit(days)).cast("bigint") - before("_nulls", days)

    history = known_days(MEAN_DAYS)
    total = F.when(history > 0, before("_sum", MEAN_DAYS))
    mean = total.cast("double") / F.nullif(history, F.lit(0)).cast("double")
    return series.withColumns(
        {
            "forecast_history_days": history,
            "seasonal_naive": _value(SEASON_DAYS),
            "forecast_7d_mean": mean,
            "demand_stddev_28d": sample_stddev(known_days(STD_DAYS), before("_sum", STD_DAYS), before("_squares", STD_DAYS)),
            "absolute_forecast_error": F.abs(F.col(value).cast("double") - mean),
            "trailing_sum_7d": total,
        }
    ).drop("_at", *TOTALS)
