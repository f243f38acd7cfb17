"""Warehouse constraints as data-quality jobs.

Parquet tables enforce neither NOT NULL, CHECK, PRIMARY KEY nor FOREIGN
KEY, so the constraints of the warehouse schema (see `sources.schema`) are
evaluated as jobs: counting violations, splitting a feed into accepted and
rejected rows, and guarding appends.

Counting is arranged so each table is scanned once for its row-level
constraints (nulls and rules in one aggregate), and keys and references are
pre-aggregated per value before any join, so a value repeated on a third of
the rows (the carrier bag on order lines) costs one row per map task.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.references import mark_missing
from shelfcast.operators.spread import tasks_for
from shelfcast.session import cut_lineage
from shelfcast.sources.schema import (
    KEYS,
    REFERENCES,
    RULES,
    TABLE_NAMES,
    key_constraint_name,
    references_of,
    required_columns,
)
from shelfcast.sources.tables import RetailTables, conform

CHECK_COLUMNS = ("table_name", "constraint_name", "violations")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _row_constraints(table: str, nulls: bool, rules: bool) -> list[tuple[str, str, Column]]:
    """(kind, constraint name, violation predicate) for row-level constraints."""
    out: list[tuple[str, str, Column]] = []
    if nulls:
        out += [("not_null", f"{c} not null", F.col(c).isNull()) for c in required_columns(table)]
    if rules:
        # A rule that evaluates to null passes, as a SQL CHECK does.
        out += [("check", r, F.coalesce(~F.expr(r), F.lit(False))) for r in RULES[table]]
    return out


def _count_row_violations(t: RetailTables, nulls: bool, rules: bool) -> DataFrame:
    parts = []
    for table in TABLE_NAMES:
        checks = _row_constraints(table, nulls, rules)
        if not checks:
            continue
        counts = t.table(table).agg(
            *[F.count_if(pred).alias(f"c{i}") for i, (_, _, pred) in enumerate(checks)]
        )
        stack = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(kind).alias("kind"),
                        F.lit(name).alias("constraint_name"),
                        F.col(f"c{i}").alias("violations"),
                    )
                    for i, (kind, name, _) in enumerate(checks)
                ]
            )
        )
        parts.append(counts.select(F.lit(table).alias("table_name"), stack.alias("v")).select("table_name", "v.*"))
    return _union(parts)


def check_not_null(t: RetailTables) -> DataFrame:
    """Rows with a null in each of the 31 required columns."""
    return _count_row_violations(t, nulls=True, rules=False).select(*CHECK_COLUMNS)


def check_rules(t: RetailTables) -> DataFrame:
    """Rows breaking each of the 15 range and cross-column rules (null passes)."""
    return _count_row_violations(t, nulls=False, rules=True).select(*CHECK_COLUMNS)


def _key_violations(df: DataFrame, table: str) -> DataFrame:
    keys = list(KEYS[table])
    per_key = (
        df.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return per_key.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("violations")).select(
        F.lit(table).alias("table_name"),
        F.lit("primary_key").alias("kind"),
        F.lit(key_constraint_name(table)).alias("constraint_name"),
        "violations",
    )


def check_primary_keys(t: RetailTables) -> DataFrame:
    """Rows in excess of one per declared key value (null key parts left out)."""
    return _union([_key_violations(t.table(n), n) for n in TABLE_NAMES]).select(*CHECK_COLUMNS)


def _reference_violations(t: RetailTables) -> DataFrame:
    parts = []
    for ref in REFERENCES:
        child = (
            t.table(ref.table)
            .where(F.col(ref.column).isNotNull())
            .groupBy(F.col(ref.column).alias("_value"))
            .agg(F.count(F.lit(1)).alias("_n"))
        )
        parent = t.table(ref.parent).select(F.col(KEYS[ref.parent][0]).alias("_value"))
        orphans = child.join(parent, "_value", "left_anti")
        parts.append(
            orphans.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("violations")).select(
                F.lit(ref.table).alias("table_name"),
                F.lit("foreign_key").alias("kind"),
                F.lit(ref.name).alias("constraint_name"),
                "violations",
            )
        )
    return _union(parts)


def check_foreign_keys(t: RetailTables) -> DataFrame:
    """Child rows whose non-null reference matches no parent key."""
    return _reference_violations(t).select(*CHECK_COLUMNS)


def data_quality_report(t: RetailTables) -> DataFrame:
    """All 58 constraints with their kind and violation count, zero counts included."""
    rows = _count_row_violations(t, nulls=True, rules=True)
    keys = _union([_key_violations(t.table(n), n) for n in TABLE_NAMES])
    refs = _reference_violations(t)
    return _union([rows, keys, refs]).select("table_name", "kind", "constraint_name", "violations")


def row_is_valid(table: str) -> Column:
    """True when a row has every required column and passes every rule."""
    preds = [pred for _, _, pred in _row_constraints(table, nulls=True, rules=True)]
    return ~reduce(lambda a, b: a | b, preds) if preds else F.lit(True)


ACCEPTED = "accepted"


@dataclass(frozen=True)
class QuarantineResult:
    """Accepted rows as six tables, rejected rows per table with a reason, and counts."""

    accepted: RetailTables
    rejected: dict[str, DataFrame]
    summary: DataFrame


def classify(raw: DataFrame, table: str, parents: dict[str, DataFrame]) -> DataFrame:
    """The distinct rows of `raw` with `reason`: 'accepted', 'rule', 'key' or 'reference'.

    One shuffle by the key's id serves to remove exact repeats, to count the
    valid rows sharing a key and to look up a line's order among the accepted
    ones. Suppliers and products are looked up as `mark_missing` says.
    """
    keys = list(KEYS[table])
    valid = row_is_valid(table)
    tasks, ids = tasks_for(raw), [k for k in keys if k.endswith("_id")]
    rows = (raw.repartition(tasks, *ids) if tasks else raw.repartition(*ids)).distinct().withColumn("_valid", valid)
    rows = rows.withColumn("_key_rows", F.count_if("_valid").over(Window.partitionBy(*keys)))
    missing = F.lit(False)
    for i, ref in enumerate(sorted(references_of(table), key=lambda r: r.parent.startswith("dim_"))):
        flag = f"_ref{i}"
        parent_keys = parents[ref.parent].select(F.col(KEYS[ref.parent][0]).alias(ref.column)).distinct()
        if ref.parent.startswith("dim_"):  # a product may be on a large share of all lines, an order is not
            rows = mark_missing(rows, ref.column, raw, parent_keys, flag)
        else:
            rows = rows.join(parent_keys.withColumn(flag, F.lit(False)).hint("merge"), ref.column, "left").withColumn(flag, F.col(flag).isNull())
        missing = missing | F.col(flag)
    reason = (
        F.when(~F.col("_valid"), F.lit("rule"))
        .when(F.col("_key_rows") > 1, F.lit("key"))
        .when(missing, F.lit("reference"))
        .otherwise(F.lit(ACCEPTED))
    )
    return rows.select(*raw.columns, reason.alias("reason"))


def quarantine(t: RetailTables, stage=None) -> QuarantineResult:
    """Split each raw table into rows that satisfy every constraint and rejected rows.

    Per table: exact repeats are reduced to one; then a row is rejected as
    'rule' (null required column or failed rule), then as 'key' if its key
    still occurs more than once among valid rows (every such row), then as
    'reference' if a referenced key is missing from the parent's accepted
    rows. Parents are processed first, so rejections cascade to children.

    `stage(table, classified)` may persist each table's classified rows and
    return the stored (accepted, rejected) DataFrames, so children read
    their parents' stored rows instead of recomputing them.
    """
    accepted: dict[str, DataFrame] = {}
    rejected: dict[str, DataFrame] = {}
    summaries = []
    for table in TABLE_NAMES:
        raw = t.table(table)
        classified = classify(raw, table, accepted)
        if stage is not None:
            accepted[table], rejected[table] = stage(table, classified)
        else:
            accepted[table] = classified.where(F.col("reason") == ACCEPTED).drop("reason")
            rejected[table] = classified.where(F.col("reason") != ACCEPTED)
        totals = (
            raw.agg(F.count(F.lit(1)).alias("rows_read"))
            .crossJoin(accepted[table].agg(F.count(F.lit(1)).alias("rows_accepted")))
            .crossJoin(rejected[table].agg(F.count(F.lit(1)).alias("rows_rejected")))
        )
        summaries.append(
            totals.select(
                F.lit(table).alias("table_name"),
                "rows_read",
                (F.col("rows_read") - F.col("rows_accepted") - F.col("rows_rejected")).alias("rows_repeated"),
                "rows_accepted",
                "rows_rejected",
            )
        )
    return QuarantineResult(RetailTables(**accepted), rejected, _union(summaries))


class ConstraintViolation(ValueError):
    """Raised when a batch would break a warehouse constraint."""


def validated_append(t: RetailTables, table: str, batch: DataFrame) -> RetailTables:
    """Append `batch` to `table` only if every constraint still holds for its rows.

    The batch must have non-null required columns, pass the row rules, keep
    the declared key unique across old and new rows, and reference only keys
    present in the current parent tables. Existing violations among the old
    rows do not block a clean batch. On any violation nothing changes and
    ConstraintViolation names the violated constraints. The batch is stored
    before it is checked, and the rows added are the stored ones, so a source
    that changes in between can't slip rows past the checks.
    """
    new = cut_lineage(conform(table, batch))
    old = t.table(table)
    problems: list[str] = []
    checks = _row_constraints(table, nulls=True, rules=True)
    row_counts = new.agg(*[F.count_if(pred).alias(f"c{i}") for i, (_, _, pred) in enumerate(checks)])
    keys = list(KEYS[table])
    batch_keys = new.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    within = batch_keys.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("within"))
    clash = batch_keys.join(old.select(*keys).distinct(), keys, "left_semi").agg(
        F.count(F.lit(1)).alias("clash")
    )
    verdict = row_counts.crossJoin(within).crossJoin(clash)
    ref_cols = []
    for j, ref in enumerate(references_of(table)):
        parent = t.table(ref.parent).select(F.col(KEYS[ref.parent][0]).alias(ref.column)).distinct()
        orphans = new.where(F.col(ref.column).isNotNull()).join(parent, ref.column, "left_anti")
        verdict = verdict.crossJoin(orphans.agg(F.count(F.lit(1)).alias(f"r{j}")))
        ref_cols.append((f"r{j}", ref.name))
    row = verdict.first()
    for i, (_, name, _) in enumerate(checks):
        if row[f"c{i}"]:
            problems.append(name)
    if row["within"] or row["clash"]:
        problems.append(key_constraint_name(table))
    for col, name in ref_cols:
        if row[col]:
            problems.append(name)
    if problems:
        raise ConstraintViolation(f"{table}: batch rejected, violates {', '.join(problems)}")
    return t.with_table(table, old.unionByName(new))
