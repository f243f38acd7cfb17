"""One demand model for all products, learnt from the days before the scored week."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.series import MEAN_DAYS, STD_DAYS
from shelfcast.plans.forecast import HOLDOUT_DAYS, demand_series, order_date_bounds
from shelfcast.session import cut_lineage
from shelfcast.sources.tables import RetailTables

#: Days of all products that the model is fitted on.
FIT_DAYS = 56


def demand_model_forecast(t: RetailTables, holdout_days: int = HOLDOUT_DAYS, fit_days: int = FIT_DAYS) -> DataFrame:
    """Net units of every product on each scored day, predicted by one linear model.

    It is fitted on the `fit_days` days of all products before the first
    scored day and knows, of the days before the one in question, the mean of
    a week and of four weeks and the demand a week earlier, and the weekday. The
    scored days are those of forecast_evaluation, which gives no rows for a
    history of a week or less; neither does this. A prediction is never
    negative: where the line falls below 0, it is 0.
    """
    series = demand_series(t, tail_days=holdout_days + fit_days + STD_DAYS, lookback=MEAN_DAYS, labels=("category",))
    month = Window.partitionBy("product_id").orderBy("metric_date").rowsBetween(-STD_DAYS, -1)
    known = {
        "week": F.coalesce("forecast_7d_mean", F.lit(0.0)),
        "month": F.coalesce(F.avg("net_units").over(month), F.lit(0.0)),
        "week_ago": F.coalesce(F.col("seasonal_naive"), F.lit(0)).cast("double"),
    } | {f"day_{i}": (F.weekday("metric_date") == i).cast("double") for i in range(6)}
    first = order_date_bounds(t).select(F.greatest(F.date_sub("last_day", holdout_days - 1), F.date_add("first_day", MEAN_DAYS)).alias("first_scored"))
    days = series.withColumns(known).crossJoin(F.broadcast(first)).where(F.datediff("first_scored", "metric_date") <= fit_days)
    days = cut_lineage(days.select("metric_date", "product_id", "category", "net_units", "first_scored", *known))

    scored = days.where(F.col("metric_date") >= F.col("first_scored"))
    result = ["metric_date", "product_id", "category", "net_units"]
    if scored.isEmpty():
        return scored.select(*result, F.lit(0.0).alias("prediction"))
    rows = VectorAssembler(inputCols=list(known), outputCol="features").transform(days.where(F.col("metric_date") < F.col("first_scored")))
    # A little shrinkage keeps the fit defined where a history is short or constant.
    model = LinearRegression(labelCol="net_units", regParam=1e-3, solver="normal").fit(rows)
    line = reduce(add, (F.lit(float(w)) * F.col(c) for c, w in zip(known, model.coefficients)), F.lit(float(model.intercept)))
    return scored.select(*result, F.greatest(line, F.lit(0.0)).alias("prediction"))
