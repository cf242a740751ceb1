"""Monthly reports: made-up parcels, and closes held against a silver run for each."""

from __future__ import annotations

import os
from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerflow.plans.landed import all_bronze
from ledgerflow.plans.monthly import CLOSES, delivery_times, monthly_close_revisions
from ledgerflow.plans.silver import run_silver


def test_delivery_times(spark):
    rows = [("a", "0 10:00:00", "picked up ", "X "), ("a", "0 09:00:00", "DELIVERED", "X"), ("a", "0 10:00:09.9", "delivered", "Y")]
    rows += [("b", "1 00:00:00", "PICKED_UP", "X"), ("b", "1 00:00:20", "DELIVERED", None), ("b", "1 00:00:30", "DELIVERED", None)]
    rows += [("c", "1 00:00:00", "PICKED_UP", "X"), ("d", "2 00:00:00", "PICKED_UP", " "), ("e", "2 00:00:00", "DELIVERED", "X")]
    shipments = spark.createDataFrame([(f"s{i}", *r) for i, r in enumerate(rows)], "shipment_event_id string, order_id string, at string, status string, carrier string")
    shipments = shipments.withColumn("event_ts", F.concat(F.lit("2024-03-0"), (F.substring("at", 1, 1).cast("int") + 1).cast("string"), F.substring("at", 2, 20)).cast("timestamp_ntz"))
    march = date(2024, 3, 1)
    expected = {("X", march, 3, 1, 9, 20), (None, march, 1, 1, None, None)}
    assert {tuple(r) for r in delivery_times(shipments.union(shipments)).collect()} == expected


def test_closes_equal_a_silver_run_each(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    found = monthly_close_revisions(spark, folder).collect()
    for close in (CLOSES[1], CLOSES[-1]):
        state = run_silver(all_bronze(spark, folder, f"{close} 00:00:00"), None, "2025-01-01")
        paid = state["fact_payments"].groupBy("order_id").agg(F.sum("amount").alias("paid"))
        sold = state["fact_orders"].join(state["dim_products"].select("product_id", "price", "currency"), "product_id").join(paid, "order_id", "left")
        totals = sold.groupBy(F.trunc("order_date", "month"), F.upper(F.trim("currency"))).agg(
            F.count("*"), F.sum(F.col("price") * F.col("quantity")), F.coalesce(F.sum("paid"), F.lit(0))
        )
        at_close = {tuple(r)[1:6] for r in found if str(r.closed_at.date()) == close and r.orders}
        assert at_close == {tuple(r) for r in totals.collect()} and at_close
    changes, last = {}, {}
    for r in sorted(found, key=lambda r: r.closed_at):
        key = (r.order_month, r.currency)
        changes[key] = changes.get(key, Decimal(0)) + r.revenue_change
        last[key] = r.revenue
    assert changes == last
