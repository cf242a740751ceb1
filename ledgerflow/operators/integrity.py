"""Referential-integrity checks between child and parent tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REFERENTIAL_INTEGRITY = "REFERENTIAL_INTEGRITY"
CUSTOMER_MISSING = "customer_id does not exist"
PRODUCT_MISSING = "product_id does not exist"
ORDER_MISSING = "order_id does not exist in fact_orders"


def orphans(
    child: DataFrame,
    parent: DataFrame,
    keys: Sequence[str],
    reason: str,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Child rows whose key matches no parent row, tagged as integrity errors.

    `keep` selects the child columns to report (default: all, in their order).
    """
    missing = child.join(parent.select(*keys), list(keys), "left_anti")
    cols = list(keep) if keep is not None else child.columns
    return missing.select(
        *cols,
        F.lit(REFERENTIAL_INTEGRITY).alias("error_type"),
        F.lit(reason).alias("error_reason"),
    )


def exclude_rejected(df: DataFrame, rejected: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose key appears nowhere among the rejected rows."""
    return df.join(rejected.select(*keys), list(keys), "left_anti")


def distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The distinct non-null key set of a table."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.select(*keys).where(cond).distinct()


def order_integrity_errors(orders: DataFrame, current_customers: DataFrame, products: DataFrame) -> DataFrame:
    """Bag union of orders without a current customer and orders without a product."""
    by_customer = orphans(orders, current_customers, ["customer_id"], CUSTOMER_MISSING, keep=["order_id"])
    by_product = orphans(orders, products, ["product_id"], PRODUCT_MISSING, keep=["order_id"])
    return by_customer.unionByName(by_product)


def child_orphans(child: DataFrame, orders: DataFrame) -> DataFrame:
    """Payment or shipment rows whose order is not a silver order, `order_id` first."""
    cols = ["order_id"] + [c for c in child.columns if c != "order_id"]
    return orphans(child, orders, ["order_id"], ORDER_MISSING, keep=cols)
