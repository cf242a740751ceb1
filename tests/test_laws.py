"""Laws of the incremental jobs over the smallest landed tables."""

from __future__ import annotations

from pyspark.sql import functions as F
from ledgerflow.operators.sales import fact_sales
from ledgerflow.plans.history import build_history, valid_customers
from ledgerflow.plans.landed import FIRST_RUN_TS, RUN_TS, two_step
from ledgerflow.plans.silver import sales_inputs


def _fact(state, run_ts):
    s = sales_inputs(state)
    return fact_sales(s["orders"], s["customers"], s["products"], s["payments"], s["shipments"], run_ts)


def test_history_has_one_open_contiguous_version_per_customer(spark, sf0001):
    dim = build_history(valid_customers(spark, sf0001))
    assert dim.where("is_current").groupBy("customer_id").count().where("count <> 1").count() == 0
    from pyspark.sql import Window

    w = Window.partitionBy("customer_id").orderBy("effective_from")
    gaps = dim.withColumn("_next", F.lead("effective_from").over(w)).where(F.col("_next").isNotNull() & (F.col("_next") != F.col("effective_to")))
    assert gaps.count() == 0


def test_history_applied_by_landing_day_equals_the_build(spark, sf0001):
    from ledgerflow.plans.history import customer_history_apply, customer_history_build

    applied = customer_history_apply(spark, sf0001)
    built = customer_history_build(spark, sf0001)
    assert applied.exceptAll(built).count() == 0 and built.exceptAll(applied).count() == 0


def test_history_is_the_same_however_changes_are_split(spark, sf0001):
    from ledgerflow.entities import CUSTOMER_TRACKED, CUSTOMERS
    from ledgerflow.operators.history import scd2_apply

    rows = valid_customers(spark, sf0001).cache()
    cuts = ["2024-03-01", "2024-06-01", "2024-06-20", "2026-01-01"]
    earlier = rows.where(F.col("_ingested_at") < cuts[0])
    dim = build_history(earlier)
    for since, until in zip(cuts, cuts[1:]):
        part = rows.where((F.col("_ingested_at") >= since) & (F.col("_ingested_at") < until))
        dim = scd2_apply(dim, part, CUSTOMERS.key, CUSTOMERS.version, CUSTOMER_TRACKED, replay=earlier)
        earlier = earlier.unionByName(part)
    built = build_history(rows)
    assert dim.exceptAll(built).count() == 0 and built.exceptAll(dim).count() == 0


def test_quarantine_summary_counts_every_quarantined_row(spark, sf0001):
    from ledgerflow.plans.landed import silver_once
    from ledgerflow.plans.quality import QUARANTINES, quarantine_summary

    summary = {(r["entity"], r["reason"], r["error_type"]): r["rows"] for r in quarantine_summary(spark, sf0001).collect()}
    state = silver_once(spark, sf0001)
    for entity, table, reason in QUARANTINES:
        for row in state[table].groupBy(reason, "error_type").count().collect():
            assert summary[(entity, row[reason], row["error_type"])] == row["count"]
