"""Silver tables brought up to date from newly landed rows alone.

A run validates only the rows that it brings, and compares them with the stored rows of the same keys. A row
whose parent is missing waits in a table of its own; when the parent arrives, the rows that wait for it
are judged again. The tables are the same as after a run of the silver jobs over all landed rows. This relies on
one thing: of two rows of a key with the same change time, the one of the later run has landed later.

Each job also keeps track of the rows that it changed, so that the orders they touch are found without comparing tables.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.entities import CUSTOMER_TRACKED, CUSTOMERS, INGESTED_AT, ORDERS, PAYMENTS, PRODUCTS, SHIPMENTS, Entity
from ledgerflow.functions.threads import at_once
from ledgerflow.operators.dedup import latest_version
from ledgerflow.operators.history import current_versions, scd2_history
from ledgerflow.operators.integrity import child_orphans, order_integrity_errors
from ledgerflow.operators.merge import newer_rows, only_newer, with_replaced
from ledgerflow.plans.silver import ERROR_MATCH, quarantine_rows, valid_rows
from ledgerflow.sources.tables import PartStore, TableStore, Version

#: Silver table, its table of errors and the one of waiting rows, for entities with parents.
CHILD_TABLES = {
    "orders": ("fact_orders", "order_errors", "waiting_orders"),
    "payments": ("fact_payments", "payment_errors", "waiting_payments"),
    "shipments": ("fact_shipment_events", "shipment_errors", "waiting_shipments"),
}


def newest_with_rivals(newest: DataFrame, stored: DataFrame, entity: Entity) -> DataFrame:
    """New rows that rank before the stored row of their key, with that row as `replaced`."""
    leading = [entity.version, INGESTED_AT]
    order = [*leading, *[c for c in newest.columns if c not in leading and c not in entity.key]]
    mine, other = F.struct(*order), F.struct(*[F.col(f"replaced.{c}").alias(c) for c in order])
    return with_replaced(stored, newest, entity.key).where(F.col("replaced").isNull() | (mine > other))


class SilverIncrement:
    """The silver jobs of one run, each from new bronze rows to the next versions of its tables."""

    def __init__(self, store: PartStore, changes: TableStore, run: str, versions: dict[str, Version], as_of: str):
        self.store, self.changes, self.run, self.versions, self.as_of = store, changes, run, versions, as_of

    def _changed(self, name: str, rows: DataFrame) -> DataFrame:
        return self.changes.write(name, self.run, rows)

    def _recorded(self, name: str, rows: DataFrame, match: list[str]) -> Version:
        """An insert-only table with the rows that it doesn't have yet."""
        before = self.store.read(self.versions.get(name), rows).select(*match)
        return self.store.append(name, self.versions.get(name), self.run, rows.dropDuplicates(match).join(before, match, "left_anti"))

    def _judged(self, new: DataFrame, entity: Entity) -> tuple[DataFrame, dict[str, Callable[[], Version]]]:
        """The new rows that pass all rules, and the job that adds the others to the quarantine."""
        valid, checked = valid_rows(new, entity, self.as_of if entity is CUSTOMERS else None)
        name = f"{entity.name}_quarantine"
        return valid, {name: lambda: self._recorded(name, quarantine_rows(checked, entity), ["dq_record_id"])}

    def _merged(self, table: str, rows: DataFrame, keys: Sequence[str]) -> Callable[[], Version]:
        return lambda: self.store.merge(table, self.versions.get(table), self.run, rows, keys)

    def _written(self, jobs: dict[str, Callable[[], Version]]) -> dict[str, Version]:
        """The next versions of several tables, written side by side."""
        return {name: job.result() for name, job in at_once(self.store.spark, jobs).items()}

    def customers(self, new: DataFrame) -> dict[str, Version]:
        """The history of every customer with new rows, derived from all valid rows of that customer, late ones too."""
        valid, jobs = self._judged(new, CUSTOMERS)
        key, log, dim = list(CUSTOMERS.key), "stg_customers_valid", "dim_customers"
        known = self.store.matching(self.versions.get(log), valid, key, valid)
        rows = self._changed("customer_rows", known.unionByName(valid))
        history = self._changed("customer_versions", scd2_history(rows, key, CUSTOMERS.version, CUSTOMER_TRACKED))
        before = current_versions(self.store.matching(self.versions.get(dim), valid, key, history))
        data = [c for c in history.columns if c not in key]
        old = before.select(*key, F.struct(*data).alias("replaced"))
        opened = current_versions(history).join(old, key, "left")
        self._changed("customers", opened.where(~F.struct(*data).eqNullSafe(F.col("replaced"))).select(*key, F.col("replaced").isNull().alias("is_new")))
        return self._written({**jobs, log: self._merged(log, rows, key), dim: self._merged(dim, history, key)})

    def products(self, new: DataFrame) -> dict[str, Version]:
        """The current product dimension."""
        valid, jobs = self._judged(new, PRODUCTS)
        stored = self.store.matching(self.versions.get("dim_products"), valid, PRODUCTS.key, valid)
        newer = self._changed("products", newer_rows(stored, latest_version(valid, PRODUCTS), PRODUCTS.key, PRODUCTS.version))
        return self._written({**jobs, "dim_products": self._merged("dim_products", newer.drop("replaced"), PRODUCTS.key)})

    def orders(self, new: DataFrame, customers: DataFrame, products: DataFrame) -> dict[str, Version]:
        """Orders with a current customer and a product; the others wait for what they lack."""
        arrived = [
            (["customer_id"], self.changes.read("customers", self.run).where("is_new")),
            (["product_id"], self.changes.read("products", self.run).where("replaced is null")),
        ]
        return self._children(new, ORDERS, arrived, lambda rows: order_integrity_errors(rows, current_versions(customers), products))

    def payments(self, new: DataFrame, orders: DataFrame) -> dict[str, Version]:
        """Payments of silver orders; the others wait for their order."""
        return self._children(new, PAYMENTS, self._new_orders(), lambda rows: child_orphans(rows, orders))

    def shipments(self, new: DataFrame, orders: DataFrame) -> dict[str, Version]:
        """Shipment events of silver orders; the others wait for their order."""
        return self._children(new, SHIPMENTS, self._new_orders(), lambda rows: child_orphans(rows, orders))

    def _new_orders(self) -> list[tuple[list[str], DataFrame]]:
        return [(["order_id"], rows_changed(self.store, self.changes, ORDERS, self.run).where("replaced is null"))]

    def _children(
        self, new: DataFrame, entity: Entity, arrived: list[tuple[list[str], DataFrame]], orphans: Callable[[DataFrame], DataFrame]
    ) -> dict[str, Version]:
        table, errors, waiting = CHILD_TABLES[entity.name]
        key = list(entity.key)
        valid, jobs = self._judged(new, entity)
        waits = self.store.read(self.versions.get(waiting), valid)
        healed = [waits.join(parents.select(*on), on, "left_semi").select(*valid.columns) for on, parents in arrived]
        rivals = waits.join(valid.select(*key), key, "left_semi").select(*valid.columns)
        fresh = reduce(DataFrame.unionByName, [*healed, rivals], valid)
        stored = self.store.touched(self.versions.get(table), fresh, key, valid)
        # The stored row that each new one competes with is kept beside it, so that the table is joined once.
        # Of that row, later steps need to know its version and its order.
        ranked = newest_with_rivals(latest_version(fresh, entity), stored, entity)
        before = F.struct(*[F.col(f"replaced.{c}").alias(c) for c in (entity.version, "order_id")])
        newest = self._changed(f"newest_{entity.name}", ranked.withColumn("replaced", F.when(F.col("replaced").isNotNull(), before)))
        judged = newest.drop("replaced")
        lacking = self._changed(f"orphan_{entity.name}", orphans(judged))
        held = judged.join(lacking.select(*key), key, "left_semi").select(*judged.columns)
        clean = newest.join(lacking.select(*key), key, "left_anti").select(*newest.columns)
        newer = only_newer(clean, entity.version)
        still = waits.join(judged.select(*key), key, "left_anti").select(*judged.columns)
        return self._written({
            **jobs,
            errors: lambda: self._recorded(errors, lacking, ERROR_MATCH[errors]),
            waiting: lambda: self.store.replace(waiting, self.run, still.unionByName(held)),
            table: self._merged(table, newer, key),
        })


def rows_changed(store: PartStore, changes: TableStore, entity: Entity, run: str) -> DataFrame:
    """The rows of an entity with parents that a run has put into its silver table, each with what it `replaced`."""
    return store.brought(CHILD_TABLES[entity.name][0], run, changes.read(f"newest_{entity.name}", run))


def orders_touched(store: PartStore, changes: TableStore, run: str, orders: DataFrame) -> DataFrame:
    """The orders whose fact row is affected by what a run changed.

    An order is touched by its own new version, by a new payment or shipment event (or one that moved away from it), by
    a change of its customer's open version, and by a new version of its product.
    """
    changed = {name: changes.read(name, run) for name in ("customers", "products")}
    changed |= {e.name: rows_changed(store, changes, e, run) for e in (ORDERS, PAYMENTS, SHIPMENTS)}
    own = [changed[name].select("order_id") for name in ("orders", "payments", "shipments")]
    left = [changed[name].select(F.col("replaced.order_id").alias("order_id")) for name in ("payments", "shipments")]
    ids = orders.select("order_id", "customer_id", "product_id")
    hits = [
        ids.join(reduce(DataFrame.unionByName, [*own, *left]), "order_id", "left_semi"),
        ids.join(changed["customers"], "customer_id", "left_semi"),
        ids.join(changed["products"], "product_id", "left_semi"),
    ]
    return reduce(DataFrame.unionByName, [h.select("order_id") for h in hits]).distinct()
