"""Data-quality rules, fingerprints and the valid/rejected split."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.entities import CUSTOMERS, EMAIL_PATTERN, Entity
from ledgerflow.functions.text import fingerprint

REASON_SEPARATOR = "; "
DATA_QUALITY = "DATA_QUALITY"
HELPER_COLUMNS = ("dq_reason", "dq_pass", "dq_record_id", "error_type")


def validate(df: DataFrame, rules: list[tuple[str, Column]]) -> DataFrame:
    """Evaluate ordered `(reason, failure condition)` rules on every row.

    `dq_reason` joins the reasons of all failing rules in rule order with "; "; `dq_pass` is
    true exactly when no rule fails. A rule whose condition is null does not fail.
    """
    reasons = [F.when(cond, F.lit(reason)) for reason, cond in rules]
    reason = F.concat_ws(REASON_SEPARATOR, *reasons)
    return df.withColumn("dq_reason", reason).withColumn("dq_pass", F.col("dq_reason") == F.lit(""))


def customer_rules(as_of: dt.date | str) -> list[tuple[str, Column]]:
    """The eight customer rules, in order. A null e-mail reports only that it is null."""
    email = F.col("email")
    return [
        ("customer_id is null", F.col("customer_id").isNull()),
        ("customer_name is null", F.col("customer_name").isNull()),
        ("email is null", email.isNull()),
        ("invalid email", email.isNotNull() & ~email.rlike(EMAIL_PATTERN)),
        ("country is null", F.col("country").isNull()),
        ("signup_date is null", F.col("signup_date").isNull()),
        ("updated_at is null", F.col("updated_at").isNull()),
        ("signup_date is future", F.col("signup_date") > F.lit(str(as_of)).cast("date")),
    ]


def validate_entity(df: DataFrame, entity: Entity, as_of: dt.date | str | None = None) -> DataFrame:
    """Apply an entity's declared rules; customers also need the `as_of` date."""
    if entity.name == CUSTOMERS.name:
        if as_of is None:
            raise ValueError("customer rules need an as_of date")
        return validate(df, customer_rules(as_of))
    return validate(df, entity.rules())


def row_fingerprint(df: DataFrame, columns: list[str] | None = None, name: str = "dq_record_id") -> DataFrame:
    """Add a SHA-256 fingerprint of the given columns (default: all) as `dq_record_id`."""
    cols = list(columns) if columns is not None else [c for c in df.columns if c not in HELPER_COLUMNS]
    return df.withColumn(name, fingerprint(df, cols))


def split_valid(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Passing rows without helper columns; failing rows keep them, tagged DATA_QUALITY."""
    helpers = [c for c in HELPER_COLUMNS if c in df.columns]
    valid = df.where(F.col("dq_pass")).drop(*helpers)
    rejected = df.where(~F.col("dq_pass")).withColumn("error_type", F.lit(DATA_QUALITY))
    return valid, rejected


def tagged_split(df: DataFrame) -> DataFrame:
    """Every row once, with `passed` and the error helpers set only on failing rows."""
    failing = ~F.col("dq_pass")
    data = [c for c in df.columns if c not in HELPER_COLUMNS]
    return df.select(
        *data,
        F.col("dq_pass").alias("passed"),
        F.when(failing, F.col("dq_reason")).alias("dq_reason"),
        F.when(failing, F.col("dq_record_id")).alias("dq_record_id"),
        F.when(failing, F.lit(DATA_QUALITY)).alias("error_type"),
    )


def rule_failures(df: DataFrame, bronze_columns: list[str]) -> DataFrame:
    """Quarantine rows: failing bronze rows with reason, fingerprint and error type."""
    failing = row_fingerprint(df.where(~F.col("dq_pass")), bronze_columns)
    return failing.select(
        *bronze_columns,
        "dq_reason",
        "dq_pass",
        "dq_record_id",
        F.lit(DATA_QUALITY).alias("error_type"),
    )
