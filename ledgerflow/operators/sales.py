"""The order-level sales fact and its incremental maintenance.

Payments and shipments are reduced to the order grain before joining, so no join fans out.
The two `order_id` joins come first and share the orders' partitioning; customers and
products follow, each a left join that never drops an order. Adaptive execution turns a
small dimension join into a broadcast at run time and splits skewed keys (a guest account or
a gift card used by many orders).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.entities import BEFORE_ALL, FACT_COLUMN_NAMES, FACT_COLUMNS, INGESTED_AT
from ledgerflow.operators.aggregates import payment_summary
from ledgerflow.operators.dedup import latest_per_key
from ledgerflow.operators.history import current_versions


def latest_shipment(events: DataFrame) -> DataFrame:
    """Each order's newest event; at the same instant the greater event id wins."""
    newest = latest_per_key(
        events,
        ["order_id"],
        [F.col("event_ts").desc_nulls_last(), F.col("shipment_event_id").desc_nulls_last()],
    )
    return newest.select(
        "order_id",
        F.col("status").alias("shipment_status"),
        F.col("carrier").alias("shipment_carrier"),
        F.col("event_ts").alias("latest_shipment_ts"),
    )


def enrich_orders(
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    paid: DataFrame,
    shipped: DataFrame,
) -> DataFrame:
    """Left-join each order to its payment summary, latest shipment, customer and product."""
    o = orders.select(
        "order_id",
        "order_date",
        "order_status",
        "customer_id",
        "product_id",
        "quantity",
        F.col("updated_at").alias("order_updated_at"),
    )
    c = customers.select("customer_id", "customer_name", "city", "state", "country", "effective_from")
    p = products.select(
        "product_id",
        "product_name",
        "category",
        "price",
        F.col("updated_at").alias("product_updated_at"),
    )
    joined = (
        o.join(paid.select("order_id", "total_paid", "latest_payment_ts"), "order_id", "left")
        .join(shipped.select("order_id", "shipment_status", "shipment_carrier", "latest_shipment_ts"), "order_id", "left")
        .join(c, "customer_id", "left")
        .join(p, "product_id", "left")
    )
    return joined.select(
        "order_id",
        "order_date",
        "order_status",
        "customer_id",
        "customer_name",
        "city",
        "state",
        "country",
        "effective_from",
        "product_id",
        "product_name",
        "category",
        "price",
        "product_updated_at",
        "quantity",
        "order_updated_at",
        "total_paid",
        "latest_payment_ts",
        "shipment_status",
        "shipment_carrier",
        "latest_shipment_ts",
    )


def gross_revenue(price: Column, quantity: Column) -> Column:
    return (price * quantity).cast("decimal(24,2)")


def last_change(*cols: Column) -> Column:
    """The greatest non-null timestamp, null only if all are null."""
    return F.greatest(*cols)


def sales_measures(enriched: DataFrame) -> DataFrame:
    """Revenue, amount paid (0.00 when unpaid) and the overall last-change time."""
    return enriched.select(
        "order_id",
        gross_revenue(F.col("price"), F.col("quantity")).alias("gross_revenue"),
        F.coalesce(F.col("total_paid"), F.lit(0).cast("decimal(22,2)")).cast("decimal(22,2)").alias("total_paid"),
        last_change(
            F.col("order_updated_at"),
            F.col("effective_from"),
            F.col("product_updated_at"),
            F.col("latest_payment_ts"),
            F.col("latest_shipment_ts"),
        ).alias("updated_at"),
    )


def fact_rows(enriched: DataFrame, run_ts: str) -> DataFrame:
    """The 21 fact columns from enriched orders, stamped with `run_ts`."""
    fact = enriched.select(
        "order_id",
        "order_date",
        "order_status",
        "customer_id",
        "customer_name",
        "city",
        "state",
        "country",
        "product_id",
        "product_name",
        "category",
        F.col("price").alias("unit_price"),
        "quantity",
        gross_revenue(F.col("price"), F.col("quantity")).alias("gross_revenue"),
        F.coalesce(F.col("total_paid"), F.lit(0).cast("decimal(22,2)")).cast("decimal(22,2)").alias("total_paid"),
        "latest_payment_ts",
        "shipment_status",
        "shipment_carrier",
        "latest_shipment_ts",
        last_change(
            F.col("order_updated_at"),
            F.col("effective_from"),
            F.col("product_updated_at"),
            F.col("latest_payment_ts"),
            F.col("latest_shipment_ts"),
        ).alias("updated_at"),
        F.lit(run_ts).cast("timestamp_ntz").alias(INGESTED_AT),
    )
    types = dict(FACT_COLUMNS)
    return fact.select(*[F.col(c).cast(types[c]).alias(c) for c in FACT_COLUMN_NAMES])


def fact_sales(
    orders: DataFrame,
    customer_dim: DataFrame,
    products: DataFrame,
    payments: DataFrame,
    shipments: DataFrame,
    run_ts: str,
) -> DataFrame:
    """One fact row per silver order, from the current customer and today's price."""
    enriched = enrich_orders(
        orders,
        current_versions(customer_dim),
        products,
        payment_summary(payments),
        latest_shipment(shipments),
    )
    return fact_rows(enriched, run_ts)


def _changed(before: DataFrame, after: DataFrame, keys: Sequence[str], report: str) -> DataFrame:
    """For keys whose row is new or differs (null-safely) between two states, the values of
    `report` on either side. The states are joined once for both sides."""
    keys = list(keys)
    data = [c for c in after.columns if c not in keys]
    b = before.select(*keys, F.struct(*data).alias("_b"))
    a = after.select(*keys, F.struct(*data).alias("_a"))
    j = a.join(b, keys, "full_outer").where(~F.col("_a").eqNullSafe(F.col("_b")))
    values = j.select(report) if report in keys else j.select(F.explode(F.array(f"_a.{report}", f"_b.{report}")).alias(report))
    return values.where(F.col(report).isNotNull())


def affected_orders(
    before: dict[str, DataFrame],
    after: dict[str, DataFrame],
) -> DataFrame:
    """Orders of the later state touched by any change between two silver states.

    A change is detected by comparing rows, not times, so late rows count: an order row new
    or replaced; its customer's open version new or different; its product row new or
    replaced; or one of its payments or shipment events new or replaced (old and new order
    of a moved row both count). Each input is a dict with `orders`, `customers` (history),
    `products`, `payments` and `shipments`.
    """
    orders = after["orders"].select("order_id", "customer_id", "product_id")
    by_order = _changed(before["orders"], after["orders"], ["order_id"], "order_id")
    cur_b = current_versions(before["customers"])
    cur_a = current_versions(after["customers"])
    by_customer = _changed(cur_b, cur_a, ["customer_id"], "customer_id")
    by_product = _changed(before["products"], after["products"], ["product_id"], "product_id")
    by_payment = _changed(before["payments"], after["payments"], ["payment_id"], "order_id")
    by_event = _changed(before["shipments"], after["shipments"], ["shipment_event_id"], "order_id")
    touched_orders = by_order.unionByName(by_payment).unionByName(by_event)
    hits = (
        orders.join(touched_orders, "order_id", "left_semi").select("order_id")
        .unionByName(orders.join(by_customer, "customer_id", "left_semi").select("order_id"))
        .unionByName(orders.join(by_product, "product_id", "left_semi").select("order_id"))
    )
    return hits.distinct()


def fact_sales_for(
    affected: DataFrame,
    orders: DataFrame,
    customer_dim: DataFrame,
    products: DataFrame,
    payments: DataFrame,
    shipments: DataFrame,
    run_ts: str,
) -> DataFrame:
    """Fact rows of the affected orders only.

    Payments and shipments are not narrowed first: they are reduced to one row per order before they
    move, so an order with very many of them sends a few rows, and the join drops the others.
    """
    chosen = orders.join(affected.select("order_id"), "order_id", "left_semi")
    return fact_sales(chosen, customer_dim, products, payments, shipments, run_ts)


def staged_rank(df: DataFrame) -> list[Column]:
    """Newest snapshot first: greatest of the four times (null as 1900-01-01), then the
    newer `_ingested_at`, then every other column descending, nulls last."""
    floor = F.lit(BEFORE_ALL).cast("timestamp_ntz")
    newest = F.greatest(
        *[F.coalesce(F.col(c), floor) for c in ("updated_at", "latest_payment_ts", "latest_shipment_ts", INGESTED_AT)]
    )
    rest = [c for c in df.columns if c not in ("order_id", INGESTED_AT)]
    return [newest.desc(), F.col(INGESTED_AT).desc_nulls_last()] + [F.col(c).desc_nulls_last() for c in rest]


def latest_staged(staging: DataFrame) -> DataFrame:
    """The newest staged snapshot of each order."""
    return latest_per_key(staging, ["order_id"], staged_rank(staging))


def order_lookup(fact: DataFrame, order_id: str) -> DataFrame:
    """One order's status, amount paid, last payment, shipment status and carrier."""
    return fact.where(F.col("order_id") == F.lit(order_id)).select(
        "order_id",
        "order_status",
        "total_paid",
        "latest_payment_ts",
        "shipment_status",
        "shipment_carrier",
    )
