"""How often the silver jobs go over the landed rows."""

from __future__ import annotations

import pytest

from ledgerflow.entities import ENTITIES, PAYMENTS
from ledgerflow.operators.merge import only_newer
from ledgerflow.operators.sales import affected_orders
from ledgerflow.plans import control, orders, quality, review
from ledgerflow.plans.increment import newest_with_rivals
from ledgerflow.plans.landed import AS_OF, all_bronze, saving
from ledgerflow.plans.silver import SILVER_TABLES, run_silver, sales_inputs
from ledgerflow.sources.tables import TableStore


def land_empty_lines(spark, folder):
    """One landed row without values for each entity."""
    for e in ENTITIES.values():
        schema = ", ".join(f"{c} string" for c in [*e.column_names, "source_file"]) + ", landed_at timestamp_ntz"
        spark.createDataFrame([(None,) * (len(e.column_names) + 2)], schema).write.parquet(f"{folder}/{e.landed_table}.parquet")


def test_stored_tables_share_one_pass_over_the_landed_rows(spark, tmp_path):
    land_empty_lines(spark, tmp_path)
    store, readers = saving(TableStore(spark, f"{tmp_path}/state"), "r1", SILVER_TABLES), {}

    def save(name, df):
        readers[name] = " ".join(df.inputFiles())
        return store(name, df)

    run_silver(all_bronze(spark, str(tmp_path)), None, AS_OF, save)
    for name in ("orders", "payments", "shipments"):
        assert {t for t, files in readers.items() if f"landed_{name}" in files} == {f"newest_{name}", f"{name}_quarantine"}


@pytest.mark.parametrize("report", ["rows_since_watermark", "advance_watermarks"])
def test_mark_reports_store_only_what_they_read(spark, tmp_path, monkeypatch, report):
    land_empty_lines(spark, tmp_path)
    spark.createDataFrame([], control.CONTROL_SCHEMA).write.parquet(f"{tmp_path}/process_control.parquet")
    stored, write = [], TableStore.write
    monkeypatch.setattr(TableStore, "write", lambda self, name, run, df: stored.append(name) or write(self, name, run, df))
    assert getattr(control, report)(spark, str(tmp_path)).count() == 0
    assert "fact_orders" in stored
    assert not [name for name in stored if name.endswith("_quarantine")]


@pytest.mark.parametrize(
    "report, read, unread",
    [
        (review.unserved_orders, {"fact_orders", "payment_errors", "shipment_errors"}, {"orders_quarantine", "fact_payments", "dim_products"}),
        (quality.quarantine_summary, {"orders_quarantine", "payment_errors"}, {"fact_payments", "fact_shipment_events"}),
        (orders.healed_orphan_orders, {"fact_orders", "order_errors"}, {"orders_quarantine", "newest_payments", "fact_shipment_events"}),
    ],
)
def test_reports_store_only_what_they_read(spark, tmp_path, monkeypatch, report, read, unread):
    land_empty_lines(spark, tmp_path)
    stored, write = set(), TableStore.write
    monkeypatch.setattr(TableStore, "write", lambda self, name, run, df: stored.add(name) or write(self, name, run, df))
    report(spark, str(tmp_path)).collect()
    assert read <= stored and not unread & stored


def test_two_states_of_a_table_are_joined_once(spark, tmp_path):
    land_empty_lines(spark, tmp_path)
    state = sales_inputs(run_silver(all_bronze(spark, str(tmp_path)), None, AS_OF))
    plan = affected_orders(state, state)._jdf.queryExecution().analyzed().toString()
    assert plan.count("Join FullOuter") == len(state)


def bronze_rows(spark, name, *rows):
    """Bronze rows of an entity, given as text without lineage."""
    e = ENTITIES[name]
    text = spark.createDataFrame([(*row, "2024-01-01 00:00:00", "made-up.csv") for row in rows], ", ".join(f"{c} string" for c in e.bronze_columns))
    types = {**dict(e.columns), "_ingested_at": "timestamp_ntz", "_source_file": "string"}
    return text.selectExpr(*[f"cast({c} as {types[c]}) as {c}" for c in e.bronze_columns])


def test_a_later_run_needs_only_new_rows(spark):
    """An order that waited for its customer, and its payment, follow without being read again."""
    time = "2024-01-01 00:00:00"
    nothing = {name: bronze_rows(spark, name) for name in ENTITIES}
    customer = bronze_rows(spark, "customers", ("1", "Ann", "ann@example.org", "1", "Town", "State", "Land", "2024-01-01", time))
    first = nothing | {
        "products": bronze_rows(spark, "products", ("P1", "Pen", "Office", "2.00", "EUR", "2024-01-01", time)),
        "orders": bronze_rows(spark, "orders", ("O1", "1", "P1", "3", time, time, "NEW")),
        "payments": bronze_rows(spark, "payments", ("X1", "O1", "6.00", "CARD", time, "SUCCESS")),
    }
    s1 = run_silver(first, None, AS_OF)
    assert s1["fact_orders"].isEmpty() and s1["fact_payments"].isEmpty()
    s2 = run_silver(nothing | {"customers": customer}, s1, AS_OF)
    assert [r["order_id"] for r in s2["fact_orders"].collect()] == ["O1"]
    assert [r["payment_id"] for r in s2["fact_payments"].collect()] == ["X1"]


def test_new_rows_keep_the_stored_row_that_they_compete_with(spark):
    row = "'{0}' payment_id, 'O1' order_id, timestamp_ntz'{1}' payment_ts, timestamp_ntz'{2}' _ingested_at"
    table = lambda *rows: spark.sql(" union all ".join("select " + row.format(*r) for r in rows))
    stored = table(("older", "2024-02-02", "2024-02-02"), ("same", "2024-02-02", "2024-02-02"), ("newer", "2024-02-02", "2024-02-02"))
    new = table(("older", "2024-02-01", "2024-03-01"), ("same", "2024-02-02", "2024-03-01"), ("newer", "2024-02-03", "2024-03-01"), ("first", "2024-02-01", "2024-03-01"))
    ranked = newest_with_rivals(new, stored, PAYMENTS)
    assert {r["payment_id"]: r["replaced"] is not None for r in ranked.collect()} == {"same": True, "newer": True, "first": False}
    assert {r["payment_id"] for r in only_newer(ranked, "payment_ts").collect()} == {"newer", "first"}
