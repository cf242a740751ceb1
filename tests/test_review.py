"""Review reports on a few made-up orders."""

from __future__ import annotations

from decimal import Decimal

from ledgerflow.plans.review import reconcile, restated_sales

FACT = "order_id string, city string, gross_revenue decimal(24,2), total_paid decimal(22,2), _ingested_at string"


def test_reconcile_names_what_differs(spark):
    d = Decimal
    fact = spark.createDataFrame(
        [("same", None, d(1), d(1), "x"), ("new", "A", d(5), d(2), "x"), ("old", "A", d(7), d("0.50"), "x")], FACT
    )
    serving = spark.createDataFrame(
        [("same", None, d(1), d(1), "y"), ("gone", "A", d(3), None, "y"), ("old", "a", d(7), d(1), "y")], FACT
    )
    found = {r.order_id: tuple(r)[1:] for r in reconcile(fact, serving).collect()}
    assert found == {
        "new": ("missing", None, d(5), d(2)),
        "gone": ("surplus", None, d(-3), d(0)),
        "old": ("stale", "city, total_paid", d(0), d("-0.50")),
    }


def test_restated_sales_follow_a_move(spark):
    dim = spark.sql("""
        select 1L customer_id, 'X' country, ' n' state, false is_current,
               timestamp_ntz'2024-01-10' effective_from, timestamp_ntz'2024-03-01' effective_to
        union all select 1L, 'x ', 'S', true, timestamp_ntz'2024-03-01', timestamp_ntz'9999-12-31'""")
    products = spark.sql("select 'P' product_id, cast(2 as decimal(12,2)) price, 'usd' currency")
    orders = spark.sql("""
        select 'P' product_id, 1L customer_id, quantity, order_date from values
        (1, timestamp_ntz'2024-01-05'), (2, timestamp_ntz'2024-01-20'), (4, timestamp_ntz'2024-03-01') as o(quantity, order_date)""")
    got = {(str(r[0]), *r[1:]) for r in restated_sales(orders, dim, products).collect()}
    assert got == {
        ("2024-01-01", "X", "N", "USD", 2, Decimal(6), 0, Decimal(0)),
        ("2024-01-01", "X", "S", "USD", 0, Decimal(0), 2, Decimal(6)),
        ("2024-03-01", "X", "S", "USD", 1, Decimal(8), 1, Decimal(8)),
    }
