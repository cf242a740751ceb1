"""Silver jobs: validate, deduplicate, check parents, quarantine and merge.

Each job judges the newest of all bronze rows of its entity, so orphans
heal once their parent arrives and late rows are judged against everything seen. A later run takes the newest rows
of the run before from its state, and so needs only the bronze rows that are new since (of customers, all rows). The order
is validate, deduplicate, check parents: an invalid newest row lets an older valid one win,
and an orphaned newest row leaves the stored row as it was. Dimensions run before orders,
orders before payments and shipments.

A state is a dict of table name to DataFrame. `save(name, df)` stores a table and returns
it read back; passing an identity function keeps everything lazy, as tests do. An entity's newest rows and
its orphans are saved too, as parsing and deduplicating all rows again for each table costs more than the rest.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from ledgerflow.entities import (
    CUSTOMER_TRACKED,
    CUSTOMERS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    SHIPMENTS,
    Entity,
)
from ledgerflow.operators.dedup import latest_version
from ledgerflow.operators.history import current_versions, scd2_apply, scd2_history
from ledgerflow.operators.integrity import child_orphans, exclude_rejected, order_integrity_errors
from ledgerflow.operators.merge import insert_new, upsert_if_newer
from ledgerflow.operators.quality import rule_failures, split_valid, validate_entity

Save = Callable[[str, DataFrame], DataFrame]
State = dict[str, DataFrame]

SILVER_TABLES = (
    "stg_customers_valid",
    "customers_quarantine",
    "dim_customers",
    "dim_products",
    "products_quarantine",
    "fact_orders",
    "orders_quarantine",
    "order_errors",
    "fact_payments",
    "payments_quarantine",
    "payment_errors",
    "fact_shipment_events",
    "shipments_quarantine",
    "shipment_errors",
)

#: The tables that the sales fact is made from, and the one that a later run needs besides.
SALES_TABLES = ("dim_customers", "dim_products", "fact_orders", "fact_payments", "fact_shipment_events", "stg_customers_valid")

#: What several tables of an entity are made from, with these tables: its newest valid rows, and those without a parent.
SHARED_STEPS = {
    "newest_orders": ("order_errors", "fact_orders"),
    "orphan_orders": ("order_errors", "fact_orders"),
    "newest_payments": ("payment_errors", "fact_payments"),
    "orphan_payments": ("payment_errors", "fact_payments"),
    "newest_shipments": ("shipment_errors", "fact_shipment_events"),
    "orphan_shipments": ("shipment_errors", "fact_shipment_events"),
}

ERROR_MATCH = {
    "order_errors": ["order_id", "error_type", "error_reason"],
    "payment_errors": ["payment_id", "error_type", "error_reason"],
    "shipment_errors": ["shipment_event_id", "error_type", "error_reason"],
}


def keep(name: str, df: DataFrame) -> DataFrame:
    """A `save` that stores nothing."""
    return df


def _merge_insert(prev: DataFrame | None, rows: DataFrame, match: list[str]) -> DataFrame:
    if prev is None:
        return rows.dropDuplicates(match)
    return insert_new(prev, rows, match)


def _merge_newer(prev: DataFrame | None, rows: DataFrame, entity: Entity) -> DataFrame:
    if prev is None:
        return rows
    return upsert_if_newer(prev, rows, entity.key, entity.version)


def valid_rows(bronze: DataFrame, entity: Entity, as_of: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(passing bronze rows, validated rows with reasons) of an entity."""
    checked = validate_entity(bronze, entity, as_of)
    valid, _ = split_valid(checked)
    return valid, checked


def quarantine_rows(checked: DataFrame, entity: Entity) -> DataFrame:
    return rule_failures(checked, entity.bronze_columns)


def silver_customers(bronze: DataFrame, prev: State, as_of: str, save: Save = keep) -> State:
    """Valid staging rows, insert-only quarantine and the type 2 customer history."""
    valid, checked = valid_rows(bronze, CUSTOMERS, as_of)
    quarantine = save(
        "customers_quarantine",
        _merge_insert(prev.get("customers_quarantine"), quarantine_rows(checked, CUSTOMERS), ["dq_record_id"]),
    )
    prev_valid = prev.get("stg_customers_valid")
    prev_dim = prev.get("dim_customers")
    staged = save("stg_customers_valid", valid)
    if prev_dim is None or prev_valid is None:
        dim = scd2_history(staged, CUSTOMERS.key, CUSTOMERS.version, CUSTOMER_TRACKED)
    else:
        changes = staged.subtract(prev_valid)
        dim = scd2_apply(prev_dim, changes, CUSTOMERS.key, CUSTOMERS.version, CUSTOMER_TRACKED, replay=prev_valid)
    return {
        "stg_customers_valid": staged,
        "customers_quarantine": quarantine,
        "dim_customers": save("dim_customers", dim),
    }


def silver_products(bronze: DataFrame, prev: State, save: Save = keep) -> State:
    """Current product dimension (type 1) and its quarantine."""
    valid, checked = valid_rows(bronze, PRODUCTS)
    newest = latest_version(valid, PRODUCTS)
    return {
        "products_quarantine": save(
            "products_quarantine",
            _merge_insert(prev.get("products_quarantine"), quarantine_rows(checked, PRODUCTS), ["dq_record_id"]),
        ),
        "dim_products": save("dim_products", _merge_newer(prev.get("dim_products"), newest, PRODUCTS)),
    }


def newest_rows(valid: DataFrame, entity: Entity, prev: State) -> DataFrame:
    """The newest valid row of each key, among those of an earlier run too."""
    seen = prev.get(f"newest_{entity.name}")
    return latest_version(valid if seen is None else seen.unionByName(valid), entity)


def silver_orders(bronze: DataFrame, customer_dim: DataFrame, products: DataFrame, prev: State, save: Save = keep) -> State:
    """Clean orders merged if newer, with rule failures and orphan errors quarantined."""
    valid, checked = valid_rows(bronze, ORDERS)
    newest = save("newest_orders", newest_rows(valid, ORDERS, prev))
    errors = save("orphan_orders", order_integrity_errors(newest, current_versions(customer_dim), products))
    clean = exclude_rejected(newest, errors, ["order_id"])
    return {
        "newest_orders": newest,
        "orders_quarantine": save(
            "orders_quarantine",
            _merge_insert(prev.get("orders_quarantine"), quarantine_rows(checked, ORDERS), ["dq_record_id"]),
        ),
        "order_errors": save("order_errors", _merge_insert(prev.get("order_errors"), errors, ERROR_MATCH["order_errors"])),
        "fact_orders": save("fact_orders", _merge_newer(prev.get("fact_orders"), clean, ORDERS)),
    }


def _silver_child(bronze: DataFrame, entity: Entity, orders: DataFrame, prev: State, save: Save, names: tuple[str, str, str]) -> State:
    table, quarantine, errors_name = names
    valid, checked = valid_rows(bronze, entity)
    newest = save(f"newest_{entity.name}", newest_rows(valid, entity, prev))
    errors = save(f"orphan_{entity.name}", child_orphans(newest, orders))
    clean = exclude_rejected(newest, errors, list(entity.key))
    return {
        f"newest_{entity.name}": newest,
        quarantine: save(quarantine, _merge_insert(prev.get(quarantine), quarantine_rows(checked, entity), ["dq_record_id"])),
        errors_name: save(errors_name, _merge_insert(prev.get(errors_name), errors, ERROR_MATCH[errors_name])),
        table: save(table, _merge_newer(prev.get(table), clean, entity)),
    }


def silver_payments(bronze: DataFrame, orders: DataFrame, prev: State, save: Save = keep) -> State:
    """Payments of silver orders, merged if newer; orphans cascade from rejected orders."""
    return _silver_child(bronze, PAYMENTS, orders, prev, save, ("fact_payments", "payments_quarantine", "payment_errors"))


def silver_shipments(bronze: DataFrame, orders: DataFrame, prev: State, save: Save = keep) -> State:
    """Shipment events of silver orders, merged if newer."""
    return _silver_child(
        bronze, SHIPMENTS, orders, prev, save, ("fact_shipment_events", "shipments_quarantine", "shipment_errors")
    )


def run_silver(bronze: dict[str, DataFrame], prev: State | None, as_of: str, save: Save = keep) -> State:
    """All five silver jobs in dependency order; returns the next silver state."""
    prev = prev or {}
    state: State = {}
    state.update(silver_customers(bronze["customers"], prev, as_of, save))
    state.update(silver_products(bronze["products"], prev, save))
    state.update(silver_orders(bronze["orders"], state["dim_customers"], state["dim_products"], prev, save))
    state.update(silver_payments(bronze["payments"], state["fact_orders"], prev, save))
    state.update(silver_shipments(bronze["shipments"], state["fact_orders"], prev, save))
    return state


def sales_inputs(state: State) -> dict[str, DataFrame]:
    """The silver tables the sales fact reads, by role."""
    return {
        "orders": state["fact_orders"],
        "customers": state["dim_customers"],
        "products": state["dim_products"],
        "payments": state["fact_payments"],
        "shipments": state["fact_shipment_events"],
    }

