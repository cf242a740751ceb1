"""Keyed merges as pure functions returning a table's next state.

Plain Parquet has no row-level MERGE, so each merge is expressed with joins and unions and
the caller stores the result as a new table version. None of these merges deletes a row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUCCESS = "SUCCESS"


def _aligned(df: DataFrame, like: DataFrame) -> DataFrame:
    """Columns of `df` matched by name to `like`'s order and types."""
    types = {f.name: f.dataType for f in like.schema.fields}
    return df.select(*[F.col(c).cast(types[c]).alias(c) for c in like.columns])


def upsert_if_newer(target: DataFrame, source: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Insert new keys; replace a row only when the source version is strictly greater.

    A full outer join on the key: an equal version, or an older one, leaves the target row.
    """
    keys = list(keys)
    source = _aligned(source, target)
    data = [c for c in target.columns if c not in keys]
    t = target.select(*keys, F.struct(*data).alias("_t"))
    s = source.select(*keys, F.struct(*data).alias("_s"))
    j = t.join(s, keys, "full_outer")
    take_source = F.col("_t").isNull() | (F.col("_s").isNotNull() & (F.col(f"_s.{version}") > F.col(f"_t.{version}")))
    if version in keys:
        take_source = F.col("_t").isNull()
    picked = F.when(take_source, F.col("_s")).otherwise(F.col("_t"))
    return j.select(*keys, picked.alias("_row")).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in data]).select(*target.columns)


def with_replaced(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The source rows, each with the target row of its key as `replaced`, or null for a new key."""
    old = target.select(*keys, F.struct(*target.columns).alias("replaced"))
    return source.join(old, list(keys), "left").select(*source.columns, "replaced")


def only_newer(rows: DataFrame, version: str) -> DataFrame:
    """Of rows beside what they would replace, those with a new key or a greater version."""
    return rows.where(F.col("replaced").isNull() | (F.col(version) > F.col(f"replaced.{version}")))


def newer_rows(target: DataFrame, source: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """The source rows that `upsert_if_newer` would take, with the target row that each one replaces.

    `replaced` is null for a new key. With the changed rows at hand, what depends on them need not compare tables.
    """
    return only_newer(with_replaced(target, source, keys), version)


def insert_new(target: DataFrame, rows: DataFrame, match: Sequence[str]) -> DataFrame:
    """Insert-only merge: add each row whose match columns are not yet in the target.

    The batch is reduced to one row per match key first, so a batch holding the same error
    twice inserts it once; existing rows never change.
    """
    match = list(match)
    rows = _aligned(rows, target)
    new = rows.dropDuplicates(match).join(target.select(*match), match, "left_anti")
    return target.unionByName(new)


def upsert_all(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Serving merge: a source row always replaces the target row of its key; columns by name."""
    keys = list(keys)
    source = _aligned(source, target)
    return target.join(source.select(*keys), keys, "left_anti").unionByName(source)


def seed_control(target: DataFrame, seeds: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the seed rows whose key is absent; existing rows are never reset."""
    return insert_new(target, seeds, keys)


def advance_watermarks(control: DataFrame, marks: DataFrame, key: str = "source_name") -> DataFrame:
    """Move each mark forward, with status SUCCESS, only to a non-null greater mark.

    A null stored mark moves to any non-null new mark. Sources without a control row are not
    added; the rest keep their row, status included.
    """
    new = marks.select(F.col(key), F.col("last_watermark").alias("_new"))
    j = control.join(new, [key], "left")
    moves = F.col("_new").isNotNull() & (F.col("last_watermark").isNull() | (F.col("_new") > F.col("last_watermark")))
    return j.select(
        *[
            F.when(moves, F.col("_new")).otherwise(F.col("last_watermark")).alias(c)
            if c == "last_watermark"
            else F.when(moves, F.lit(SUCCESS)).otherwise(F.col("status")).alias(c)
            if c == "status"
            else F.col(c)
            for c in control.columns
        ]
    )
