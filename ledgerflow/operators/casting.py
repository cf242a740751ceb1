"""Typing of landed text and lineage stamping (the bronze projection)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.entities import INGESTED_AT, LANDED_AT, LANDED_FILE, SOURCE_FILE, Entity
from ledgerflow.functions.parse import parse_as


def _as_column(value: Column | str | None, type_: str) -> Column:
    if isinstance(value, Column):
        return value.cast(type_)
    return F.lit(value).cast(type_)


def cast_to_schema(df: DataFrame, entity: Entity) -> DataFrame:
    """Cast every entity column from text to its declared type; bad text becomes null.

    Columns other than the entity's are carried through unchanged, after the typed ones.
    """
    typed = [parse_as(F.col(c), t).alias(c) for c, t in entity.columns]
    rest = [F.col(c) for c in df.columns if c not in entity.column_names]
    return df.select(*typed, *rest)


def with_lineage(df: DataFrame, ingested_at: Column | str | None, source_file: Column | str | None) -> DataFrame:
    """Add `_ingested_at` and `_source_file`: literals in batch loads, columns in streams."""
    return df.withColumns(
        {
            INGESTED_AT: _as_column(ingested_at, "timestamp_ntz"),
            SOURCE_FILE: _as_column(source_file, "string"),
        }
    )


def type_landed(df: DataFrame, entity: Entity) -> DataFrame:
    """Bronze rows from a landed table: typed entity columns plus lineage.

    `_ingested_at` is when the file landed and `_source_file` names it. No row is dropped.
    """
    typed = cast_to_schema(df, entity)
    return with_lineage(typed, F.col(LANDED_AT), F.col(LANDED_FILE)).select(*entity.bronze_columns)
