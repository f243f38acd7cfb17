"""JSON export of forecast scores with a self-describing metadata record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.sources.warehouse import TargetExists, _rename, _staging_path, path_exists

SCHEMA_VERSION = 1
METRIC_DECIMAL_PLACES = 12
METRICS = ("mae_units", "wape", "mean_error_units")

# Carried in the metadata record: the days each score looks at, and its formula over the scored SKU-days.
PROTOCOL = {"scored_days": 7, "trailing_mean_days": 7, "seasonal_lag_days": 7, "days_ahead": 1}
METRIC_NOTES = {
    "mae_units": "avg(abs(predicted - actual))",
    "wape": "sum(abs(predicted - actual)) / sum(actual)",
    "mean_error_units": "avg(predicted - actual)",
}

METADATA_COLUMNS = (
    "schema_version", "metric_decimal_places", "history_start", "history_end",
    "sku_days", "products", "last_scored_date", "score_rows",
)


class NonFiniteMetric(ValueError):
    """Raised when a score metric is NaN or infinite; nothing is written."""


def evaluation_metadata(scores: DataFrame, summary: DataFrame, source: str) -> DataFrame:
    """One metadata row from the score rows and the evidence summary (see reports)."""
    spark = scores.sparkSession
    counted = scores.agg(
        F.max("holdout_end").alias("_last"), F.count(F.lit(1)).alias("score_rows")
    )
    return summary.crossJoin(counted).select(
        F.lit(SCHEMA_VERSION).alias("schema_version"),
        F.lit(METRIC_DECIMAL_PLACES).alias("metric_decimal_places"),
        "history_start",
        "history_end",
        "sku_days",
        "products",
        F.to_date("_last").alias("last_scored_date"),
        "score_rows",
        F.lit(source).alias("source_location"),
        F.lit(f"Apache Spark {spark.version}").alias("engine_version"),
        F.struct(*[F.lit(v).alias(k) for k, v in PROTOCOL.items()]).alias("protocol"),
        F.struct(*[F.lit(v).alias(k) for k, v in METRIC_NOTES.items()]).alias("metrics"),
    )


def export_evaluation(scores: DataFrame, metadata: DataFrame, target: str) -> DataFrame:
    """Write scores and the metadata record as JSON under `target`, keeping nulls.

    Non-finite metrics are counted first; if any exists nothing is written
    and NonFiniteMetric is raised. Both datasets are written to a staging
    folder published by one rename. Returns the metadata row (its compared
    columns).
    """
    spark = scores.sparkSession
    if path_exists(spark, target):
        raise TargetExists(f"export target already exists: {target}")
    bad = F.lit(False)
    for m in METRICS:
        v = F.col(m)
        bad = bad | (v.isNotNull() & (F.isnan(v) | (F.abs(v) == F.lit(float("inf")))))
    count = scores.agg(F.count_if(bad).alias("n")).first()["n"]
    if count:
        raise NonFiniteMetric(f"{count} score rows have a NaN or infinite metric")
    staging = _staging_path(target)
    writer_opts = {"ignoreNullFields": "false"}
    scores.write.options(**writer_opts).json(f"{staging}/scores")
    metadata.coalesce(1).write.options(**writer_opts).json(f"{staging}/metadata")
    _rename(spark, staging, target)
    return metadata.select(*METADATA_COLUMNS)
