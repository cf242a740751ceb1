"""Month by month reports: how carriers deliver, and how later closes restate a month's sales."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.entities import CUSTOMERS, INGESTED_AT, ORDERS, PAYMENTS, PRODUCTS, Entity
from ledgerflow.operators.dedup import latest_per_key, newest_first
from ledgerflow.operators.sales import gross_revenue
from ledgerflow.plans.landed import AS_OF, bronze
from ledgerflow.plans.orders import silver_shipments
from ledgerflow.plans.silver import valid_rows
from ledgerflow.sources.tables import fresh_workspace, replace_table

#: The closes of the year's months and of the late files that follow.
CLOSES = (*[f"2024-{month:02d}-01" for month in range(2, 13)], "2025-01-01", "2025-02-01")


def delivery_times(shipments: DataFrame) -> DataFrame:
    """Per carrier and month of pick-up: parcels, those not delivered, and the median and 90th percentile of seconds.

    A parcel is an order with a pick-up. Its delivery is the first one not before its earliest pick-up.
    """
    event = shipments.select("order_id", "event_ts", "shipment_event_id", "carrier", F.upper(F.replace(F.trim("status"), F.lit(" "), F.lit("_"))).alias("step"))
    picked = event.where("step = 'PICKED_UP'").groupBy("order_id").agg(F.min(F.struct("event_ts", "shipment_event_id", "carrier")).alias("pickup"))
    delivered = (
        event.where("step = 'DELIVERED'")
        .join(picked, "order_id")
        .where(F.col("event_ts") >= F.col("pickup.event_ts"))
        .groupBy("order_id")
        .agg(F.min("event_ts").alias("delivered_at"))
    )
    taken = (F.col("delivered_at") - F.col("pickup.event_ts")).cast("interval second").cast("decimal(18,6)")
    # Equal times are counted first, so the ranking below handles few rows however many parcels there are.
    times = picked.join(delivered, "order_id", "left").groupBy(
        F.nullif(F.trim("pickup.carrier"), F.lit("")).alias("carrier"),
        F.trunc("pickup.event_ts", "month").alias("pickup_month"),
        F.floor(taken).cast("bigint").alias("seconds"),
    ).agg(F.count("*").alias("parcels"))
    group = Window.partitionBy("carrier", "pickup_month")
    ranked = times.withColumn("up_to", F.sum("parcels").over(group.orderBy(F.asc_nulls_last("seconds")))).withColumn(
        "timed", F.sum(F.when(F.col("seconds").isNotNull(), F.col("parcels"))).over(group)
    )
    reached = lambda percent: F.min(F.when(100 * F.col("up_to") >= percent * F.col("timed"), F.col("seconds")))
    return ranked.groupBy("carrier", "pickup_month").agg(
        F.sum("parcels").alias("picked_up"),
        F.coalesce(F.sum(F.when(F.col("seconds").isNull(), F.col("parcels"))), F.lit(0)).cast("bigint").alias("undelivered"),
        reached(50).alias("median_seconds"),
        reached(90).alias("p90_seconds"),
    )


def carrier_delivery_times(spark: SparkSession, folder: str) -> DataFrame:
    """How long each carrier takes from pick-up to delivery, month by month, and what it has not delivered."""
    return delivery_times(silver_shipments(spark, folder))


def _closes(closes: Sequence[str], since: Column) -> Column:
    return F.filter(F.array(*[F.lit(c).cast("timestamp_ntz") for c in closes]), lambda c: c > since)


def newest_at_closes(rows: DataFrame, entity: Entity, closes: Sequence[str]) -> DataFrame:
    """For every close, the newest version of each key among the rows that had landed before it, with `closed_at`.

    Only the newest row of a key within a month can count at later closes, so no more than these are multiplied.
    """
    order = newest_first(rows.columns, entity.key, entity.version)
    dated = rows.withColumn("closes", _closes(closes, F.col(INGESTED_AT))).where(F.size("closes") > 0)
    monthly = latest_per_key(dated, [*entity.key, "closes"], order)
    return latest_per_key(monthly.withColumn("closed_at", F.explode("closes")).drop("closes"), [*entity.key, "closed_at"], order)


def sales_at_closes(bronze_rows: dict[str, DataFrame], closes: Sequence[str], as_of: str = AS_OF) -> DataFrame:
    """Per close, order month and currency: clean orders, their revenue, and what was paid for them.

    Each close sees what one run of the silver jobs makes of the rows landed before it.
    """
    valid = {e: valid_rows(bronze_rows[e.name], e, as_of if e is CUSTOMERS else None)[0] for e in (CUSTOMERS, PRODUCTS, ORDERS, PAYMENTS)}
    at_close = lambda entity: newest_at_closes(valid[entity], entity, closes)
    known = valid[CUSTOMERS].groupBy("customer_id").agg(F.min(INGESTED_AT).alias("known_since"))
    products = at_close(PRODUCTS).select("product_id", "closed_at", "price", F.upper(F.trim("currency")).alias("currency"))
    paid = at_close(PAYMENTS).groupBy("order_id", "closed_at").agg(F.sum("amount").alias("paid"))
    orders = at_close(ORDERS).select("order_id", "closed_at", "customer_id", "product_id", "quantity", F.trunc("order_date", "month").alias("order_month"))
    sold = (
        orders.join(known, "customer_id")
        .where(F.col("known_since") < F.col("closed_at"))
        .join(products, ["product_id", "closed_at"])
        .join(paid, ["order_id", "closed_at"], "left")
    )
    return sold.groupBy("closed_at", "order_month", "currency").agg(
        F.count("*").alias("orders"),
        F.sum(gross_revenue(F.col("price"), F.col("quantity"))).cast("decimal(34,2)").alias("revenue"),
        F.coalesce(F.sum("paid"), F.lit(0)).cast("decimal(32,2)").alias("paid"),
    )


def with_changes(totals: DataFrame, closes: Sequence[str]) -> DataFrame:
    """Totals of every close since a month's first, 0 where nothing is left, and what changed since the close before."""
    month = ["order_month", "currency"]
    first = totals.groupBy(*month).agg(F.min("closed_at").alias("first"))
    every = first.select(*month, F.explode(_closes(closes, F.col("first") - F.expr("interval 1 second"))).alias("closed_at"))
    kinds = {"orders": ("bigint", "bigint"), "revenue": ("decimal(34,2)", "decimal(35,2)"), "paid": ("decimal(32,2)", "decimal(33,2)")}
    filled = every.join(totals, ["closed_at", *month], "left").select(
        "closed_at", *month, *[F.coalesce(c, F.lit(0)).cast(kind).alias(c) for c, (kind, _) in kinds.items()]
    )
    before = Window.partitionBy(*month).orderBy("closed_at")
    change = lambda c: F.col(c) - F.coalesce(F.lag(c).over(before), F.lit(0))
    return filled.select("*", *[change(c).cast(kind).alias(f"{c}_change") for c, (_, kind) in kinds.items()])


def monthly_close_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's sales as they stood at every later close, to show how late rows and new prices restated them."""
    rows = {e.name: bronze(spark, folder, e) for e in (CUSTOMERS, PRODUCTS, ORDERS, PAYMENTS)}
    totals = replace_table(sales_at_closes(rows, CLOSES), f"{fresh_workspace(spark, 'closes')}/sales")
    return with_changes(totals, CLOSES)
