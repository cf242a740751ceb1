"""Top-1 per key: the newest version of each key, with a total tie-break.

The shape `row_number() over (partition by key order by ...) = 1` lets Spark plan a partial
`WindowGroupLimit` before the shuffle, so a hot key sends at most one row per map partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.entities import INGESTED_AT, Entity


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key under `order_by`."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def newest_first(columns: Sequence[str], keys: Sequence[str], version: str) -> list[Column]:
    """Newest version, then newest `_ingested_at`, then every other column descending, nulls last."""
    leading = [version, INGESTED_AT] if INGESTED_AT in columns else [version]
    rest = [c for c in columns if c not in leading and c not in keys]
    return [F.col(c).desc_nulls_last() for c in [*leading, *rest]]


def latest_version(df: DataFrame, entity: Entity) -> DataFrame:
    """One row per entity key: the newest valid version under the total order."""
    return latest_per_key(df, entity.key, newest_first(df.columns, entity.key, entity.version))
