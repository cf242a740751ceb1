"""Bronze reports over a folder of landed tables: typed rows and their checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.entities import CUSTOMERS, ENTITIES, ORDERS, PAYMENTS, PRODUCTS, SHIPMENTS, Entity
from ledgerflow.operators import aggregates
from ledgerflow.operators.casting import cast_to_schema, with_lineage
from ledgerflow.plans.landed import bronze
from ledgerflow.sources.landing import landing_time, read_landing
from ledgerflow.sources.tables import replace_table
from ledgerflow.streaming.files import bronze_stream, ingest_available


def type_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Landed customers cast to their declared types, with lineage."""
    return bronze(spark, folder, CUSTOMERS)


def type_products(spark: SparkSession, folder: str) -> DataFrame:
    """Landed products cast to their declared types, with lineage."""
    return bronze(spark, folder, PRODUCTS)


def type_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Landed orders cast to their declared types, with lineage."""
    return bronze(spark, folder, ORDERS)


def type_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Landed payments cast to their declared types, with lineage."""
    return bronze(spark, folder, PAYMENTS)


def type_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """Landed shipment events cast to their declared types, with lineage."""
    return bronze(spark, folder, SHIPMENTS)


def high_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """The greatest payment time in bronze payments; one null row when there is none."""
    return aggregates.high_watermark(bronze(spark, folder, PAYMENTS), "payment_ts")


# Chosen source changes whose arrival the check counts: guest account, gift card and the
# consolidated trade order.
GUEST_CUSTOMER = 100001
GIFT_CARD = "P00000000"
TRADE_ORDER = "O0000000000"


def change_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled counts of bronze rows showing chosen changes arrived, repeats counted."""
    return aggregates.change_checks(
        [
            ("customers", bronze(spark, folder, CUSTOMERS), F.col("customer_id") == F.lit(GUEST_CUSTOMER)),
            ("products", bronze(spark, folder, PRODUCTS), F.col("product_id") == F.lit(GIFT_CARD)),
            (
                "orders",
                bronze(spark, folder, ORDERS),
                (F.col("order_id") == F.lit(TRADE_ORDER)) & (F.col("order_status") == F.lit("SHIPPED")),
            ),
            ("payments", bronze(spark, folder, PAYMENTS), F.col("order_id") == F.lit(TRADE_ORDER)),
            ("shipments", bronze(spark, folder, SHIPMENTS), F.col("order_id") == F.lit(TRADE_ORDER)),
        ]
    )


def entity_landing(landing_root: str, entity: Entity, kind: str | None = None) -> str:
    """Folder of an entity's landed files: `<root>/landing/<entity>[/<kind>]`."""
    base = f"{landing_root.rstrip('/')}/landing/{entity.name}"
    return base if kind is None else f"{base}/{kind}"


def bronze_initial(spark: SparkSession, entity: Entity, path: str, out: str, root: str | None = None) -> int:
    """One-time typed load of an entity's initial files, replacing the bronze table.

    Reads headered text, types it and stamps lineage, then overwrites the table, schema
    included. Returns the number of rows written.
    """
    rows = read_landing(spark, path, entity.column_names, root)
    typed = cast_to_schema(rows, entity)
    stamped = with_lineage(typed, landing_time(F.col("source_file")), F.col("source_file")).select(*entity.bronze_columns)
    stored = replace_table(stamped, out)
    return stored.count()


def bronze_incremental(spark: SparkSession, entity: Entity, path: str, out: str, checkpoint: str, root: str | None = None) -> None:
    """Append every landed file of `path` not seen before to the bronze table, then stop."""
    ingest_available(bronze_stream(spark, path, entity, root), out, checkpoint, query_name=f"bronze_{entity.name}")


def bronze_initial_load(spark: SparkSession, landing_root: str, bronze_root: str) -> DataFrame:
    """Initial load of all five entities, run twice: rows written per entity."""
    counts = []
    for _ in range(2):
        counts = [
            (
                e.name,
                bronze_initial(spark, e, entity_landing(landing_root, e, "initial"), f"{bronze_root}/{e.name}", landing_root),
            )
            for e in ENTITIES.values()
        ]
    return spark.createDataFrame(counts, "entity string, rows_written bigint")


def stream_all(spark: SparkSession, landing_root: str, bronze_root: str, kind: str | None = None) -> None:
    """Run the file ingestion of every entity until nothing new is left."""
    for e in ENTITIES.values():
        bronze_incremental(
            spark,
            e,
            entity_landing(landing_root, e, kind),
            f"{bronze_root}/{e.name}",
            f"{bronze_root}/_checkpoints/{e.name}",
            landing_root,
        )


def appended_per_file(spark: SparkSession, bronze_root: str) -> DataFrame:
    """Rows appended per entity and landed file, read back from the bronze tables."""
    parts = [
        spark.read.parquet(f"{bronze_root}/{e.name}")
        .groupBy(F.col("_source_file").alias("source_file"))
        .agg(F.count(F.lit(1)).alias("rows_appended"))
        .select(F.lit(e.name).alias("entity"), "source_file", "rows_appended")
        for e in ENTITIES.values()
    ]
    return reduce(DataFrame.unionByName, parts)
