"""Loading the shop's landed tables and the standard two-step scenario.

A folder of landed tables holds one Parquet table per entity (`landed_<entity>.parquet`),
each row one landed CSV line as text plus `source_file` and `landed_at`. Bronze rows are the
typed form of those rows. Jobs that show incremental behaviour run twice: first on what had
landed before a cut-off (state S1), then on everything, merging into S1 (state S2).
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.entities import CUSTOMERS, ENTITIES, LANDED_AT, Entity
from ledgerflow.operators.casting import type_landed
from ledgerflow.plans import silver as silver_jobs
from ledgerflow.sources.tables import TableStore, fresh_workspace

# Validation date of the customer rules for runs over the whole year.
AS_OF = "2025-01-01"
# Cut-off between the first and second run of the two-step scenario.
SPLIT = "2024-07-01 00:00:00"
# Stamp of the full fact built over the first state, and of the second run.
FIRST_RUN_TS = "2024-07-01 00:00:00"
RUN_TS = "2025-01-02 00:00:00"


def landed(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def landed_window(df: DataFrame, before: str | None = None, since: str | None = None) -> DataFrame:
    """Rows landed before `before` and/or on or after `since`."""
    if before is not None:
        df = df.where(F.col(LANDED_AT) < F.lit(before).cast("timestamp_ntz"))
    if since is not None:
        df = df.where(F.col(LANDED_AT) >= F.lit(since).cast("timestamp_ntz"))
    return df


def bronze(spark: SparkSession, folder: str, entity: Entity, before: str | None = None, since: str | None = None) -> DataFrame:
    """Typed bronze rows of an entity, optionally restricted by landing time."""
    return type_landed(landed_window(landed(spark, folder, entity.landed_table), before, since), entity)


def all_bronze(spark: SparkSession, folder: str, before: str | None = None, since: str | None = None) -> dict[str, DataFrame]:
    return {name: bronze(spark, folder, e, before, since) for name, e in ENTITIES.items()}


def saving(store: TableStore, run: str, tables: Collection[str]) -> silver_jobs.Save:
    """Store the named tables and the steps they share; the others are only computed if something reads them."""
    steps = {step for step, ends in silver_jobs.SHARED_STEPS.items() if not set(ends).isdisjoint(tables)}
    return lambda name, df: store.write(name, run, df) if name in steps or name in tables else df


def silver_once(
    spark: SparkSession, folder: str, before: str | None = None, as_of: str = AS_OF, tables: Collection[str] = silver_jobs.SILVER_TABLES
) -> silver_jobs.State:
    """Silver state of one run over all rows landed before `before` (all rows if None).

    Each of the named silver tables is stored once and read back, so later jobs scan stored files
    instead of re-deriving the whole chain, and a lost executor recomputes from them.
    """
    store = TableStore(spark, fresh_workspace(spark, "silver"))
    return silver_jobs.run_silver(all_bronze(spark, folder, before), None, as_of, saving(store, "run", tables))


def two_step(
    spark: SparkSession, folder: str, as_of: str = AS_OF, split: str = SPLIT, tables: Collection[str] = silver_jobs.SILVER_TABLES
) -> tuple[silver_jobs.State, silver_jobs.State]:
    """States S1 (rows landed before `split`) and S2 (all rows, merged into S1), stored.

    S1 stands for the rows that it has seen, so the second run reads only later ones; of customers it needs every row.
    """
    store = TableStore(spark, fresh_workspace(spark, "two-step"))
    s1 = silver_jobs.run_silver(all_bronze(spark, folder, split), None, as_of, saving(store, "s1", tables))
    later = {**all_bronze(spark, folder, since=split), "customers": bronze(spark, folder, CUSTOMERS)}
    s2 = silver_jobs.run_silver(later, s1, as_of, saving(store, "s2", tables))
    return s1, s2
