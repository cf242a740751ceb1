"""Extraction reports over the landed change capture, which stands in for the live source.

The landed rows of an entity are its change capture: typed, they give the source table at
any instant (`source_as_of`) and the rows changed in a mark window.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.entities import CUSTOMERS, ENTITIES, LANDED_AT, ORDERS
from ledgerflow.operators.casting import cast_to_schema
from ledgerflow.plans.landed import SPLIT, landed
from ledgerflow.sources import extract as ex
from ledgerflow.sources.landing import read_landing, write_landing
from ledgerflow.sources.tables import fresh_workspace

# Fixed upper bound of the extraction run.
UPPER = "2024-07-31 00:00:00"
# The landing day and run time of the landing example.
LANDING_DAY = "2024-03-15"
LANDING_RUN_TS = "2024-03-16 01:10:00"


def typed_capture(spark: SparkSession, folder: str, entity) -> DataFrame:
    """An entity's landed rows typed, with `landed_at` kept."""
    return cast_to_schema(landed(spark, folder, entity.landed_table), entity)


def extract_full_snapshot(spark: SparkSession, folder: str, instant: str = SPLIT) -> DataFrame:
    """The customers source table as it stood at an instant."""
    capture = typed_capture(spark, folder, CUSTOMERS).select(*CUSTOMERS.column_names, LANDED_AT)
    snapshot = ex.source_as_of(capture, CUSTOMERS.key, CUSTOMERS.version, instant, [LANDED_AT])
    return ex.extract_full(snapshot.select(*CUSTOMERS.column_names))


def extraction_control(spark: SparkSession, folder: str) -> DataFrame:
    return landed(spark, folder, "extract_control")


def extract_incremental_window(spark: SparkSession, folder: str, upper: str = UPPER) -> DataFrame:
    """Order changes after the stored extraction mark of orders, up to the upper bound."""
    marks = {r["source_table"]: r["last_watermark"] for r in extraction_control(spark, folder).collect()}
    capture = typed_capture(spark, folder, ORDERS).select(*ORDERS.column_names)
    return ex.extract_incremental(capture, ORDERS.version, marks.get("orders"), upper)


def captured_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """All captured changes of a source table, in its own columns."""
    entity = ENTITIES[name]
    return typed_capture(spark, folder, entity).select(*entity.column_names)


def extract_active_sources(spark: SparkSession, folder: str, upper: str = UPPER) -> DataFrame:
    """Each active source's window extracted, landed as CSV, with its next mark stored."""
    root = fresh_workspace(spark, "extract")
    source = partial(captured_source, spark, folder)
    control = extraction_control(spark, folder)
    report = ex.extract_active_sources(spark, control, source, upper, f"{root}/landing", f"{root}/state", upper)
    return report.drop("previous_watermark")


def land_extract_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Orders landed on one day written as a stamped CSV extract, twice, then read back."""
    root = fresh_workspace(spark, "landing")
    rows = landed(spark, folder, ORDERS.landed_table).where(F.to_date(LANDED_AT) == F.lit(LANDING_DAY).cast("date"))
    text = rows.select(*ORDERS.column_names)
    target = f"{root}/orders/incremental"
    write_landing(text, target, "orders", LANDING_RUN_TS)
    path = write_landing(text, target, "orders", LANDING_RUN_TS)
    return read_landing(spark, path, ORDERS.column_names).select(*ORDERS.column_names)
