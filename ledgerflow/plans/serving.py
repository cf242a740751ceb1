"""Serving: staging of exported fact files and the upsert into the serving table.

Staging is append-only and never cleared; each load appends the new export files and then, for every order
those files touch, upserts the newest of its stored and its new snapshots. The result doesn't depend on
how files are split into loads, and rerunning a load adds nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.entities import FACT_COLUMN_NAMES, fact_schema_ddl
from ledgerflow.functions.text import stamped_time
from ledgerflow.operators.aggregates import row_counts
from ledgerflow.operators.merge import upsert_all
from ledgerflow.operators.sales import latest_staged, order_lookup
from ledgerflow.plans.landed import SPLIT, landed
from ledgerflow.sources.tables import PartStore, Version, try_read_table
from ledgerflow.streaming.files import batches_after, load_staged

EXPORT_FILE = "export_file"
STAGING = "stg_fact_sales_incremental"


def export_run_time(path: F.Column) -> F.Column:
    """The run time in an export path's `run=yyyyMMddHHmmss` folder."""
    stamp = F.regexp_extract(path, r"run=([0-9]{14})", 1)
    return stamped_time(stamp)


def exported(spark: SparkSession, folder: str) -> DataFrame:
    return landed(spark, folder, "fact_exports")


def latest_staged_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The newest exported snapshot of each order, over all exported rows."""
    return latest_staged(exported(spark, folder).select(*FACT_COLUMN_NAMES))


def upsert_serving(spark: SparkSession, folder: str, split: str = SPLIT) -> DataFrame:
    """Newest snapshots of later export runs upserted over those of earlier runs."""
    rows = exported(spark, folder)
    early = export_run_time(F.col(EXPORT_FILE)) < F.lit(split).cast("timestamp_ntz")
    target = latest_staged(rows.where(early).select(*FACT_COLUMN_NAMES))
    source = latest_staged(rows.where(~early | early.isNull()).select(*FACT_COLUMN_NAMES))
    return upsert_all(target, source, ["order_id"])


@dataclass(frozen=True)
class Served:
    """The serving table as of one load, and the last batch of staging that it reflects."""

    table: Version
    batch: int = -1


def serve_fact_sales(spark: SparkSession, exports: str, store: PartStore, before: Served | None, run: str) -> Served:
    """Load new export files into staging and upsert each touched order's newest snapshot.

    Staging is appended by a file stream with its own checkpoint, so every export file is loaded once. All
    batches that the state `before` doesn't reflect are served, whichever run staged them, so that a
    load that failed midway is made good by the next one. The stored row of an order is the newest of all its
    earlier snapshots; only it competes with the new ones, and staging is not ranked again.
    """
    before = before or Served({})
    load_staged(spark, exports, fact_schema_ddl(), staging_path(store), f"{store.root}/_checkpoints/{STAGING}")
    new, batch = batches_after(try_read_table(spark, staging_path(store)), before.batch)
    if new is None:
        return before
    new = new.select(*FACT_COLUMN_NAMES)
    return Served(store.choose("fact_sales", before.table, run, new, ["order_id"], latest_staged), batch)


def staging_path(store: PartStore) -> str:
    return f"{store.root}/{STAGING}"


def serving_tables(store: PartStore, served: Served) -> dict[str, DataFrame]:
    """The `serving` and `staging` tables."""
    empty = store.spark.createDataFrame([], fact_schema_ddl())
    staged = try_read_table(store.spark, staging_path(store))
    return {"serving": store.read(served.table, empty), "staging": empty if staged is None else staged.select(*FACT_COLUMN_NAMES)}


def serving_counts(serving: DataFrame, staging: DataFrame) -> DataFrame:
    """Row counts of the serving table and of staging."""
    return row_counts([("fact_sales", serving), (STAGING, staging)])


def serving_lookup(serving: DataFrame, order_id: str) -> DataFrame:
    return order_lookup(serving, order_id)
