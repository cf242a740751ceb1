"""Processing-state reports: seeding, the control report, marks and their advance.

Control tables hold one row per source, so they are the only tables collected to the
driver; every mark is then applied as a literal filter that reaches the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.entities import BEFORE_ALL, PROCESS_SEEDS
from ledgerflow.operators import aggregates
from ledgerflow.operators.merge import advance_watermarks as advance
from ledgerflow.operators.merge import seed_control
from ledgerflow.plans.landed import landed, silver_once
from ledgerflow.plans.silver import SALES_TABLES, State

CONTROL_SCHEMA = "source_name string, watermark_column string, last_watermark timestamp_ntz, status string"


def process_seeds(spark: SparkSession) -> DataFrame:
    """The five processing-state seeds at 1900-01-01 and SUCCESS."""
    rows = [(name, column, BEFORE_ALL, "SUCCESS") for name, column in PROCESS_SEEDS]
    return spark.createDataFrame(rows, "source_name string, watermark_column string, last_watermark string, status string").select(
        "source_name", "watermark_column", F.col("last_watermark").cast("timestamp_ntz"), "status"
    )


def seeded(spark: SparkSession, control: DataFrame) -> DataFrame:
    return seed_control(control, process_seeds(spark), ["source_name"])


def process_control(spark: SparkSession, folder: str) -> DataFrame:
    return landed(spark, folder, "process_control")


def seed_control_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Stored processing marks plus a seed for each source without a row."""
    return seeded(spark, process_control(spark, folder))


def control_report(spark: SparkSession, folder: str) -> DataFrame:
    """The processing marks, sorted by source name."""
    return process_control(spark, folder).orderBy("source_name")


def rows_since_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Silver orders changed after the stored processing mark of orders."""
    orders = silver_once(spark, folder, tables=["fact_orders"])["fact_orders"]
    return aggregates.rows_since_watermark(orders, process_control(spark, folder), "orders", "updated_at")


def watermark_sources(state: State) -> list[tuple[str, str, DataFrame]]:
    """Each source's name, mark column and the silver table the mark follows."""
    return [
        ("customers", "effective_from", state["dim_customers"]),
        ("products", "updated_at", state["dim_products"]),
        ("orders", "updated_at", state["fact_orders"]),
        ("payments", "payment_ts", state["fact_payments"]),
        ("shipments", "event_ts", state["fact_shipment_events"]),
    ]


def source_watermarks(spark: SparkSession, folder: str) -> DataFrame:
    """Per source, the greatest change time above its stored mark."""
    state = silver_once(spark, folder, tables=SALES_TABLES)
    return aggregates.source_watermarks(watermark_sources(state), process_control(spark, folder))


def advance_watermarks(spark: SparkSession, folder: str) -> DataFrame:
    """Stored marks moved forward to the new source marks; never inserted, never lowered."""
    control = process_control(spark, folder)
    marks = aggregates.source_watermarks(watermark_sources(silver_once(spark, folder, tables=SALES_TABLES)), control)
    return advance(control, marks)
