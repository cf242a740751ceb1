"""Operator edge cases on small hand-built tables (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerflow.entities import CUSTOMER_TRACKED, CUSTOMERS, ORDERS
from ledgerflow.functions.parse import parse_as
from ledgerflow.operators.history import current_versions, scd2_apply, scd2_history
from ledgerflow.operators.merge import advance_watermarks, insert_new, upsert_all, upsert_if_newer
from ledgerflow.operators.quality import customer_rules, validate
from ledgerflow.operators.sales import latest_shipment
from ledgerflow.operators.aggregates import high_watermark, payment_summary


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def test_strict_parsing(spark):
    rows = [(" 3 ",), ("2.5",), ("1e3",), ("abc",), ("-1",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(parse_as(F.col("s"), "int")).collect()]
    assert got == [3, None, None, None, -1, None]
    amounts = [("1299.99",), ("1,299.00",), ("$12.00",), ("NaN",), ("12.5.0",), ("12.345",), (" 7 ",)]
    got = [r[0] for r in spark.createDataFrame(amounts, "s string").select(parse_as(F.col("s"), "decimal(12,2)")).collect()]
    assert got == [Decimal("1299.99"), None, None, None, None, None, Decimal("7.00")]
    times = [("2024-02-30 10:00:00",), ("30/05/2024 10:00",), ("N/A",), ("2024-03-01T10:00:00",), ("2024-03-01 10:00:00.123456",), ("2024-03-01",)]
    got = [r[0] for r in spark.createDataFrame(times, "s string").select(parse_as(F.col("s"), "timestamp_ntz")).collect()]
    assert got == [None, None, None, ts("2024-03-01 10:00:00"), ts("2024-03-01 10:00:00.123456"), None]
    dates = [("2024-1-1",), ("2024-02-29",), ("2024-02-30",)]
    got = [r[0] for r in spark.createDataFrame(dates, "s string").select(parse_as(F.col("s"), "date")).collect()]
    assert got == [None, dt.date(2024, 2, 29), None]


def test_customer_rules_report_every_failure_in_order(spark):
    schema = "customer_id bigint, customer_name string, email string, country string, signup_date date, updated_at timestamp_ntz"
    rows = [
        (1, "Sam", "sam@shop.example", "X", dt.date(2020, 1, 1), ts("2024-01-01 00:00:00")),
        (2, "A", "a@b", "X", dt.date(2020, 1, 1), ts("2024-01-01 00:00:00")),
        (3, "A", "a b@c.d", "X", dt.date(2020, 1, 1), ts("2024-01-01 00:00:00")),
        (4, "A", None, "X", dt.date(2020, 1, 1), ts("2024-01-01 00:00:00")),
        (5, None, "x@y.z", None, dt.date(2099, 1, 1), ts("2024-01-01 00:00:00")),
        (6, "A", "SAM@SHOP.EXAMPLE", "X", dt.date(2020, 1, 1), None),
    ]
    out = validate(spark.createDataFrame(rows, schema), customer_rules("2025-01-01")).orderBy("customer_id").collect()
    assert [r["dq_reason"] for r in out] == [
        "",
        "invalid email",
        "invalid email",
        "email is null",
        "customer_name is null; country is null; signup_date is future",
        "updated_at is null",
    ]
    assert [r["dq_pass"] for r in out] == [True, False, False, False, False, False]


HIST_SCHEMA = (
    "customer_id bigint, customer_name string, email string, phone string, city string, state string, "
    "country string, signup_date date, updated_at timestamp_ntz, _ingested_at timestamp_ntz"
)


def cust(cid, city, when, ingested="2024-01-01 00:00:00", name="N"):
    return (cid, name, "n@x.y", "1", city, "S", "C", dt.date(2020, 1, 1), ts(when), ts(ingested))


def build(df):
    return scd2_history(df, CUSTOMERS.key, CUSTOMERS.version, CUSTOMER_TRACKED)


def versions(df):
    return sorted((r["customer_id"], r["city"], str(r["effective_from"]), str(r["effective_to"]), r["is_current"]) for r in df.collect())


def test_history_drops_timestamp_only_updates_and_keeps_returns(spark):
    rows = [
        cust(1, "A", "2024-01-01 00:00:00"),
        cust(1, "A", "2024-01-05 00:00:00"),
        cust(1, "B", "2024-02-01 00:00:00"),
        cust(1, "A", "2024-03-01 00:00:00"),
        cust(2, "Z", "2024-01-01 00:00:00"),
    ]
    got = versions(build(spark.createDataFrame(rows, HIST_SCHEMA)))
    assert got == [
        (1, "A", "2024-01-01 00:00:00", "2024-02-01 00:00:00", False),
        (1, "A", "2024-03-01 00:00:00", "9999-12-31 00:00:00", True),
        (1, "B", "2024-02-01 00:00:00", "2024-03-01 00:00:00", False),
        (2, "Z", "2024-01-01 00:00:00", "9999-12-31 00:00:00", True),
    ]


def test_history_apply_equals_rebuild_with_late_rows_and_reapply(spark):
    early = [cust(1, "A", "2024-01-01 00:00:00"), cust(1, "A", "2024-02-10 00:00:00"), cust(2, "P", "2024-01-01 00:00:00")]
    later = [
        cust(1, "B", "2024-02-01 00:00:00", "2024-03-01 00:00:00"),  # late: older than a no-op row
        cust(2, "Q", "2024-03-01 00:00:00", "2024-03-01 00:00:00"),  # in order
        cust(3, "N", "2024-03-01 00:00:00", "2024-03-01 00:00:00"),  # new key
    ]
    e = spark.createDataFrame(early, HIST_SCHEMA)
    n = spark.createDataFrame(later, HIST_SCHEMA)
    applied = scd2_apply(build(e), n, CUSTOMERS.key, CUSTOMERS.version, CUSTOMER_TRACKED, replay=e)
    assert versions(applied) == versions(build(e.unionByName(n)))
    again = scd2_apply(applied, n, CUSTOMERS.key, CUSTOMERS.version, CUSTOMER_TRACKED, replay=e.unionByName(n))
    assert versions(again) == versions(applied)
    assert current_versions(applied).groupBy("customer_id").count().where("count > 1").count() == 0


ORDER_SCHEMA = ", ".join(f"{c} {t}" for c, t in ORDERS.columns) + ", _ingested_at timestamp_ntz, _source_file string"


def order(oid, status, when):
    return (oid, 1, "P1", 1, ts("2024-01-01 00:00:00"), ts(when), status, ts("2024-01-02 00:00:00"), "f.csv")


def test_upsert_if_newer_needs_a_strictly_newer_version(spark):
    target = spark.createDataFrame([order("O1", "PLACED", "2024-01-02 00:00:00"), order("O2", "PLACED", "2024-01-02 00:00:00")], ORDER_SCHEMA)
    source = spark.createDataFrame(
        [order("O1", "SHIPPED", "2024-01-02 00:00:00"), order("O2", "SHIPPED", "2024-01-03 00:00:00"), order("O3", "PLACED", "2024-01-01 00:00:00")],
        ORDER_SCHEMA,
    )
    got = {r["order_id"]: r["order_status"] for r in upsert_if_newer(target, source, ["order_id"], "updated_at").collect()}
    assert got == {"O1": "PLACED", "O2": "SHIPPED", "O3": "PLACED"}


def test_insert_new_is_idempotent_and_upsert_all_replaces(spark):
    schema = "order_id string, error_type string, error_reason string"
    target = spark.createDataFrame([("O1", "RI", "a")], schema)
    rows = spark.createDataFrame([("O1", "RI", "a"), ("O2", "RI", "b"), ("O2", "RI", "b")], schema)
    once = insert_new(target, rows, ["order_id", "error_type", "error_reason"])
    twice = insert_new(once, rows, ["order_id", "error_type", "error_reason"])
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.count() == 2
    served = upsert_all(spark.createDataFrame([("O1", "x", "old"), ("O3", "x", "keep")], schema), spark.createDataFrame([("O1", "x", "new")], schema), ["order_id"])
    assert sorted((r[0], r[2]) for r in served.collect()) == [("O1", "new"), ("O3", "keep")]


def test_advance_watermarks_only_moves_forward(spark):
    schema = "source_name string, watermark_column string, last_watermark timestamp_ntz, status string"
    control = spark.createDataFrame(
        [
            ("a", "c", ts("2024-05-01 00:00:00"), "FAILED"),
            ("b", "c", None, "SUCCESS"),
            ("c", "c", ts("2024-05-01 00:00:00"), "FAILED"),
        ],
        schema,
    )
    marks = spark.createDataFrame(
        [("a", "c", ts("2024-06-01 00:00:00")), ("b", "c", ts("2024-01-01 00:00:00")), ("c", "c", ts("2024-04-01 00:00:00")), ("d", "c", ts("2024-06-01 00:00:00"))],
        "source_name string, watermark_column string, last_watermark timestamp_ntz",
    )
    got = {r[0]: (str(r[2]), r[3]) for r in advance_watermarks(control, marks).collect()}
    assert got == {
        "a": ("2024-06-01 00:00:00", "SUCCESS"),
        "b": ("2024-01-01 00:00:00", "SUCCESS"),
        "c": ("2024-05-01 00:00:00", "FAILED"),
    }


def test_latest_shipment_breaks_ties_by_event_id_under_any_partitioning(spark):
    schema = "shipment_event_id string, order_id string, event_ts timestamp_ntz, status string, carrier string"
    rows = [("SE1", "O1", ts("2024-01-01 10:00:00"), "A", "c1"), ("SE2", "O1", ts("2024-01-01 10:00:00"), "B", None), ("SE0", "O1", ts("2024-01-01 09:00:00"), "C", "c")]
    for parts in (1, 3):
        df = spark.createDataFrame(rows, schema).repartition(parts)
        got = latest_shipment(df).collect()
        assert [(r["shipment_status"], r["shipment_carrier"]) for r in got] == [("B", None)]


def test_payment_summary_counts_every_status_and_empty_mark_is_null(spark):
    schema = "payment_id string, order_id string, amount decimal(12,2), payment_status string, payment_ts timestamp_ntz"
    rows = [("P1", "O1", Decimal("10.00"), "SUCCESS", ts("2024-01-01 00:00:00")), ("P2", "O1", Decimal("5.50"), "FAILED", ts("2024-01-02 00:00:00"))]
    df = spark.createDataFrame(rows, schema)
    got = payment_summary(df).collect()[0]
    assert got["total_paid"] == Decimal("15.50") and str(got["latest_payment_ts"]) == "2024-01-02 00:00:00"
    assert payment_summary(df, "SUCCESS").collect()[0]["total_paid"] == Decimal("10.00")
    assert high_watermark(df.limit(0), "payment_ts").collect()[0]["max_ts"] is None
