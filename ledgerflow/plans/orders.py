"""Silver reports: parent checks, orphan errors, merges and the five silver jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.entities import ORDERS, PAYMENTS, PRODUCTS, SHIPMENTS
from ledgerflow.operators import integrity
from ledgerflow.operators.dedup import latest_version
from ledgerflow.operators.history import current_versions
from ledgerflow.operators.merge import insert_new
from ledgerflow.operators.merge import upsert_if_newer as merge_if_newer
from ledgerflow.plans import silver as jobs
from ledgerflow.plans.landed import SPLIT, bronze, silver_once, two_step
from ledgerflow.plans.history import build_history, valid_customers


def _parents(spark: SparkSession, folder: str, before: str | None = None) -> tuple[DataFrame, DataFrame]:
    dim = build_history(valid_customers(spark, folder, before=before))
    products = jobs.silver_products(bronze(spark, folder, PRODUCTS, before), {})["dim_products"]
    return dim, products


def _newest_orders(spark: SparkSession, folder: str, before: str | None = None) -> DataFrame:
    valid, _ = jobs.valid_rows(bronze(spark, folder, ORDERS, before), ORDERS)
    return latest_version(valid, ORDERS)


def orphan_orders_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Newest valid orders whose customer has no open version."""
    dim, _ = _parents(spark, folder)
    return integrity.orphans(
        _newest_orders(spark, folder), current_versions(dim), ["customer_id"], integrity.CUSTOMER_MISSING, keep=["order_id"]
    )


def orphan_orders_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Newest valid orders whose product is not in the product dimension."""
    _, products = _parents(spark, folder)
    return integrity.orphans(_newest_orders(spark, folder), products, ["product_id"], integrity.PRODUCT_MISSING, keep=["order_id"])


def _integrity_errors(spark: SparkSession, folder: str, before: str | None = None) -> DataFrame:
    dim, products = _parents(spark, folder, before)
    return integrity.order_integrity_errors(_newest_orders(spark, folder, before), current_versions(dim), products)


def order_integrity_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Both kinds of order orphan errors, stacked; an order missing both gives two rows."""
    return _integrity_errors(spark, folder)


def exclude_rejected_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Newest valid orders without any integrity error."""
    return integrity.exclude_rejected(_newest_orders(spark, folder), _integrity_errors(spark, folder), ["order_id"])


def silver_products(spark: SparkSession, folder: str) -> DataFrame:
    """The current product dimension from all bronze products."""
    return jobs.silver_products(bronze(spark, folder, PRODUCTS), {})["dim_products"]


def silver_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Clean silver orders from all bronze orders."""
    dim, products = _parents(spark, folder)
    return jobs.silver_orders(bronze(spark, folder, ORDERS), dim, products, {})["fact_orders"]


def _newest(spark: SparkSession, folder: str, entity) -> DataFrame:
    valid, _ = jobs.valid_rows(bronze(spark, folder, entity), entity)
    return latest_version(valid, entity)


def silver_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Payments of silver orders; failed and pending payments stay."""
    return jobs.silver_payments(bronze(spark, folder, PAYMENTS), silver_orders(spark, folder), {})["fact_payments"]


def silver_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """Shipment events of silver orders; a null carrier is kept."""
    return jobs.silver_shipments(bronze(spark, folder, SHIPMENTS), silver_orders(spark, folder), {})[
        "fact_shipment_events"
    ]


def orphan_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Newest valid payments whose order is not a silver order, kept whole and tagged."""
    return integrity.child_orphans(_newest(spark, folder, PAYMENTS), silver_orders(spark, folder))


def orphan_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """Newest valid shipment events whose order is not a silver order, kept whole and tagged."""
    return integrity.child_orphans(_newest(spark, folder, SHIPMENTS), silver_orders(spark, folder))


def distinct_parent_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct order ids referenced by the newest valid payments."""
    return integrity.distinct_keys(_newest(spark, folder, PAYMENTS), ["order_id"])


def upsert_if_newer(spark: SparkSession, folder: str) -> DataFrame:
    """Newest valid orders landed after the cut-off merged, if strictly newer, into those before."""
    def newest(before=None, since=None):
        valid, _ = jobs.valid_rows(bronze(spark, folder, ORDERS, before, since), ORDERS)
        return latest_version(valid, ORDERS)

    return merge_if_newer(newest(before=SPLIT), newest(since=SPLIT), ORDERS.key, ORDERS.version)


def quarantine_new_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Order errors of the first period, plus the not-yet-recorded errors over all rows."""
    first = _integrity_errors(spark, folder, SPLIT).dropDuplicates(jobs.ERROR_MATCH["order_errors"])
    return insert_new(first, _integrity_errors(spark, folder), jobs.ERROR_MATCH["order_errors"])


def _orphan_payments_before(spark: SparkSession, folder: str, before: str | None) -> DataFrame:
    state = silver_once(spark, folder, before, tables=["fact_orders"])
    valid, _ = jobs.valid_rows(bronze(spark, folder, PAYMENTS, before), PAYMENTS)
    return integrity.child_orphans(latest_version(valid, PAYMENTS), state["fact_orders"])


def quarantine_payment_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Insert-only payment orphan table after the first-period and the full-period inserts."""
    match = jobs.ERROR_MATCH["payment_errors"]
    first = _orphan_payments_before(spark, folder, SPLIT).dropDuplicates(match)
    return insert_new(first, _orphan_payments_before(spark, folder, None), match)


def healed_orphan_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders rejected for a missing customer in the first state and clean in the second."""
    s1, s2 = two_step(spark, folder, tables=["stg_customers_valid", "dim_customers", "dim_products", "fact_orders", "order_errors"])
    missing = s1["order_errors"].where(F.col("error_reason") == F.lit(integrity.CUSTOMER_MISSING))
    healed = missing.join(s2["fact_orders"].select("order_id"), "order_id", "left_semi")
    return healed.select("order_id", "error_reason").distinct()

