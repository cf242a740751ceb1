"""Aggregations: order-grain payment totals, high-water marks and check counts.

All of them are hash aggregates with a partial (map-side) step, so a hot key such as a
consolidated order is combined before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.entities import BEFORE_ALL


def payment_summary(payments: DataFrame, status: str | None = None) -> DataFrame:
    """Per order: exact total of `amount` as decimal(22,2) and the latest `payment_ts`.

    Every status counts unless `status` names the only one to count (matched exactly).
    """
    rows = payments if status is None else payments.where(F.col("payment_status") == F.lit(status))
    return rows.groupBy("order_id").agg(
        F.sum("amount").cast("decimal(22,2)").alias("total_paid"),
        F.max("payment_ts").alias("latest_payment_ts"),
    )


def high_watermark(df: DataFrame, ts_col: str, name: str = "max_ts") -> DataFrame:
    """Exactly one row: the greatest non-null value, null on empty input."""
    return df.agg(F.max(ts_col).alias(name))


def row_counts(tables: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """One `(table_name, row_count)` row per named table."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name, df in tables]
    return reduce(DataFrame.unionByName, parts)


def change_checks(checks: Sequence[tuple[str, DataFrame, Column]]) -> DataFrame:
    """One labelled count per `(source, table, predicate)`; a count may be 0."""
    parts = [
        df.where(cond).agg(F.count(F.lit(1)).alias("changed_rows")).select(F.lit(label).alias("source"), "changed_rows")
        for label, df, cond in checks
    ]
    return reduce(DataFrame.unionByName, parts)


def stored_marks(control: DataFrame, key: str = "source_name") -> dict[str, object]:
    """Stored marks of a small control table, collected to the driver by source name."""
    return {r[key]: r["last_watermark"] for r in control.select(key, "last_watermark").collect()}


def mark_or_floor(marks: dict[str, object], source: str) -> Column:
    """A source's mark as a literal; a missing row or null mark means 1900-01-01."""
    value = marks.get(source)
    if value is None:
        return F.lit(BEFORE_ALL).cast("timestamp_ntz")
    return F.lit(value).cast("timestamp_ntz")


def rows_since_watermark(df: DataFrame, control: DataFrame, source: str, ts_col: str) -> DataFrame:
    """Rows changed after the stored mark of `source`; the literal filter reaches the scan."""
    mark = mark_or_floor(stored_marks(control), source)
    return df.where(F.col(ts_col) > mark)


def source_watermarks(sources: Sequence[tuple[str, str, DataFrame]], control: DataFrame) -> DataFrame:
    """Per source: the greatest value of its column above its stored mark, null if none."""
    marks = stored_marks(control)
    parts = [
        df.where(F.col(column) > mark_or_floor(marks, name))
        .agg(F.max(column).alias("last_watermark"))
        .select(F.lit(name).alias("source_name"), F.lit(column).alias("watermark_column"), "last_watermark")
        for name, column, df in sources
    ]
    return reduce(DataFrame.unionByName, parts)
