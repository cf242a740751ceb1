"""Data-quality reports: rule results, fingerprints, splits and quarantines."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.entities import CUSTOMERS, ORDERS, PAYMENTS, PRODUCTS, SHIPMENTS, Entity
from ledgerflow.operators.merge import insert_new
from ledgerflow.operators.quality import row_fingerprint as fingerprint_rows
from ledgerflow.operators.quality import rule_failures, tagged_split, validate_entity
from ledgerflow.plans.landed import AS_OF, bronze, silver_once
from ledgerflow.plans.silver import silver_customers
from ledgerflow.sources.tables import TableStore, fresh_workspace


def _validated(spark: SparkSession, folder: str, entity: Entity) -> DataFrame:
    return validate_entity(bronze(spark, folder, entity), entity, AS_OF if entity is CUSTOMERS else None)


def validate_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Every bronze customer with the reasons of all failed rules and a pass flag."""
    return _validated(spark, folder, CUSTOMERS)


def validate_products(spark: SparkSession, folder: str) -> DataFrame:
    """Every bronze product with its rule failures: nulls and a negative price."""
    return _validated(spark, folder, PRODUCTS)


def validate_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Every bronze order with its rule failures: nulls and a non-positive quantity."""
    return _validated(spark, folder, ORDERS)


def validate_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Every bronze payment with its rule failures: nulls and a non-positive amount."""
    return _validated(spark, folder, PAYMENTS)


def validate_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """Every bronze shipment event with its rule failures; the carrier may be null."""
    return _validated(spark, folder, SHIPMENTS)


def row_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """Every bronze customer with a SHA-256 fingerprint of its eleven bronze columns."""
    return fingerprint_rows(bronze(spark, folder, CUSTOMERS), CUSTOMERS.bronze_columns)


def split_valid_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze customers split into passing rows and rejected rows tagged DATA_QUALITY."""
    checked = fingerprint_rows(_validated(spark, folder, CUSTOMERS), CUSTOMERS.bronze_columns)
    return tagged_split(checked)


def silver_customers_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The customer quality job from an empty quarantine, run twice: the quarantine after it.

    The second run over the same input must insert nothing.
    """
    store = TableStore(spark, fresh_workspace(spark, "customer-quality"))
    rows = bronze(spark, folder, CUSTOMERS)
    first = silver_customers(rows, {}, AS_OF, store.saver("r1"))
    second = silver_customers(rows, first, AS_OF, store.saver("r2"))
    return second["customers_quarantine"]


def quarantine_rule_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Insert-only quarantine of failing order rows, keyed by fingerprint, after a rerun."""
    store = TableStore(spark, fresh_workspace(spark, "order-quarantine"))
    failures = rule_failures(_validated(spark, folder, ORDERS), ORDERS.bronze_columns)
    first = store.write("orders_quarantine", "r1", failures.dropDuplicates(["dq_record_id"]))
    return store.write("orders_quarantine", "r2", insert_new(first, failures, ["dq_record_id"]))


QUARANTINES = (
    ("customers", "customers_quarantine", "dq_reason"),
    ("products", "products_quarantine", "dq_reason"),
    ("orders", "orders_quarantine", "dq_reason"),
    ("orders", "order_errors", "error_reason"),
    ("payments", "payments_quarantine", "dq_reason"),
    ("payments", "payment_errors", "error_reason"),
    ("shipments", "shipments_quarantine", "dq_reason"),
    ("shipments", "shipment_errors", "error_reason"),
)


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined rows per entity, error type and reason after one silver run.

    Rule failures count by their joined reason text; integrity errors by their reason.
    """
    state = silver_once(spark, folder, tables=["fact_orders", *(table for _, table, _ in QUARANTINES)])
    parts = [
        state[table]
        .groupBy("error_type", F.col(reason).alias("reason"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(entity).alias("entity"), "error_type", "reason", "rows")
        for entity, table, reason in QUARANTINES
    ]
    return reduce(DataFrame.unionByName, parts)
