"""Reports for reviewing the data: what the fact lacks, where serving strayed, what moves shifted, what stalled."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.entities import BEFORE_ALL, ENTITIES, INGESTED_AT, LANDED_AT, ORDERS
from ledgerflow.operators.sales import gross_revenue
from ledgerflow.plans.control import process_control
from ledgerflow.plans.gold import fact_sales
from ledgerflow.plans.landed import bronze, landed, silver_once
from ledgerflow.plans.orders import silver_orders, silver_products
from ledgerflow.plans.history import customer_history_build
from ledgerflow.plans.serving import latest_staged_snapshot

NEVER_LANDED = "order never landed"
NEVER_VALID = "no valid order row"


def serving_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Per source, how far its newest landed file is ahead of its processing mark, to spot a stalled increment."""
    newest = reduce(
        DataFrame.unionByName,
        [
            landed(spark, folder, e.landed_table)
            .agg(F.max(LANDED_AT).cast("timestamp_ntz").alias("newest_landed_at"))
            .select(F.lit(name).alias("source_name"), "newest_landed_at")
            for name, e in ENTITIES.items()
        ],
    )
    marked = newest.join(process_control(spark, folder), "source_name", "left").withColumn(
        "last_watermark", F.coalesce("last_watermark", F.lit(BEFORE_ALL).cast("timestamp_ntz"))
    )
    # The difference of two times without zone knows no summer time.
    gap = (F.col("newest_landed_at") - F.col("last_watermark")).cast("interval second").cast("decimal(18,6)")
    return marked.select("source_name", "last_watermark", "status", "newest_landed_at", F.floor(gap).cast("bigint").alias("gap_seconds"))


def unserved_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders that some feed mentions but the fact lacks: why, and the payments and shipment events they hold up."""
    state = silver_once(spark, folder, tables=["fact_orders", "order_errors", "payment_errors", "shipment_errors"])
    known = bronze(spark, folder, ORDERS).select("order_id").where("order_id is not null").distinct()
    reasons = state["order_errors"].groupBy("order_id").agg(F.concat_ws("; ", F.sort_array(F.collect_set("error_reason"))).alias("why"))
    paid = state["payment_errors"].groupBy("order_id").agg(F.sum("amount").alias("paid"))
    shipped = state["shipment_errors"].groupBy("order_id").agg(F.count("*").alias("events"))
    lacking = (
        known.withColumn("landed", F.lit(True))
        .join(paid, "order_id", "full_outer")
        .join(shipped, "order_id", "full_outer")
        .join(state["fact_orders"].select("order_id"), "order_id", "left_anti")
        .join(reasons, "order_id", "left")
    )
    return lacking.select(
        "order_id",
        F.when(F.col("landed").isNull(), NEVER_LANDED).otherwise(F.coalesce("why", F.lit(NEVER_VALID))).alias("reason"),
        F.coalesce("paid", F.lit(0)).cast("decimal(22,2)").alias("total_paid"),
        F.coalesce("events", F.lit(0)).cast("bigint").alias("shipment_events"),
    )


def reconcile(fact: DataFrame, serving: DataFrame) -> DataFrame:
    """Orders that only one of two fact tables holds, or that differ in more than their run time.

    `revenue_gap` and `paid_gap` are what `fact` has beyond `serving`; an absent row or value counts as 0.
    """
    compared = [c for c in fact.columns if c not in ("order_id", INGESTED_AT)]
    side = lambda table, name: table.select("order_id", F.struct(*compared).alias(name))
    both = side(fact, "fact").join(side(serving, "serving"), "order_id", "full_outer")
    names = [F.when(~F.col(f"fact.{c}").eqNullSafe(F.col(f"serving.{c}")), F.lit(c)) for c in compared]
    differing = F.when(F.col("fact").isNotNull() & F.col("serving").isNotNull(), F.concat_ws(", ", *names))
    finding = F.when(F.col("serving").isNull(), "missing").when(F.col("fact").isNull(), "surplus").when(differing != "", "stale")

    def gap(column: str, type_: str) -> Column:
        return (F.coalesce(f"fact.{column}", F.lit(0)) - F.coalesce(f"serving.{column}", F.lit(0))).cast(type_)

    return both.select(
        "order_id",
        finding.alias("finding"),
        differing.alias("differing_columns"),
        gap("gross_revenue", "decimal(25,2)").alias("revenue_gap"),
        gap("total_paid", "decimal(23,2)").alias("paid_gap"),
    ).where("finding is not null")


def serving_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Serving, the newest exported snapshot of each order, held against a freshly built fact."""
    return reconcile(fact_sales(spark, folder), latest_staged_snapshot(spark, folder))


def restated_sales(orders: DataFrame, customer_dim: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly sales by where customers lived when they ordered, beside those by where they live now.

    Each order meets only the customer version of its date, or the first if all are later, and the open one.
    """
    tidy = lambda c: F.upper(F.trim(c)).alias(c)
    in_time = Window.partitionBy("customer_id").orderBy("effective_from")
    places = customer_dim.select(
        "customer_id",
        tidy("country"),
        tidy("state"),
        "is_current",
        F.lag("effective_from").over(in_time).isNull().alias("is_first"),
        "effective_from",
        "effective_to",
    )
    sold = orders.join(products.select("product_id", "price", tidy("currency")), "product_id").select(
        "customer_id",
        "currency",
        "order_date",
        F.trunc("order_date", "month").alias("order_month"),
        gross_revenue(F.col("price"), F.col("quantity")).alias("revenue"),
    )
    then = (F.col("is_first") | (F.col("effective_from") <= F.col("order_date"))) & (F.col("order_date") < F.col("effective_to"))
    placed = sold.join(places, "customer_id").withColumn("is_then", then).where("is_then or is_current")
    total = lambda chosen: F.sum(F.when(F.col(chosen), F.col("revenue")).otherwise(F.lit(0).cast("decimal(24,2)"))).cast("decimal(34,2)")
    return placed.groupBy("order_month", "country", "state", "currency").agg(
        F.count_if("is_then").alias("orders_then"),
        total("is_then").alias("revenue_then"),
        F.count_if("is_current").alias("orders_now"),
        total("is_current").alias("revenue_now"),
    )


def sales_region_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """What customer moves shifted in the monthly sales of regions."""
    return restated_sales(silver_orders(spark, folder), customer_history_build(spark, folder), silver_products(spark, folder))
