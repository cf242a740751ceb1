"""Customer history reports: build, current versions, change detection and apply."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.entities import CUSTOMER_TRACKED, CUSTOMERS
from ledgerflow.operators import history as hist
from ledgerflow.operators.dedup import latest_version
from ledgerflow.plans.landed import AS_OF, SPLIT, bronze
from ledgerflow.plans.silver import valid_rows
from ledgerflow.sources.tables import TableStore, fresh_workspace


def valid_customers(spark: SparkSession, folder: str, before: str | None = None, since: str | None = None) -> DataFrame:
    valid, _ = valid_rows(bronze(spark, folder, CUSTOMERS, before, since), CUSTOMERS, AS_OF)
    return valid


def build_history(rows: DataFrame) -> DataFrame:
    return hist.scd2_history(rows, CUSTOMERS.key, CUSTOMERS.version, CUSTOMER_TRACKED)


def customer_history_build(spark: SparkSession, folder: str) -> DataFrame:
    """Type 2 customer dimension over all valid customer rows."""
    return build_history(valid_customers(spark, folder))


def current_customer_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The open version of each customer."""
    return hist.current_versions(customer_history_build(spark, folder))


def _newest_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return latest_version(valid_customers(spark, folder, since=SPLIT), CUSTOMERS).select(*CUSTOMERS.column_names)


def customers_without_current(spark: SparkSession, folder: str) -> DataFrame:
    """Customers arriving on or after the cut-off with no open version before it."""
    dim = build_history(valid_customers(spark, folder, before=SPLIT))
    return hist.keys_without_current(_newest_arrivals(spark, folder), dim, CUSTOMERS.key)


def changed_customer_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Arriving customer rows whose tracked attributes differ from the open version."""
    dim = build_history(valid_customers(spark, folder, before=SPLIT))
    return hist.changed_rows(dim, _newest_arrivals(spark, folder), CUSTOMERS.key, CUSTOMER_TRACKED)


def customer_history_apply(spark: SparkSession, folder: str) -> DataFrame:
    """History built before the cut-off, extended by all that landed since.

    A customer's versions follow from the set of their valid rows, and late rows are re-derived from that
    set. Applying the landing days one by one or all at once thus gives the same history, and once is
    enough: the number of jobs doesn't grow with the days.
    """
    store = TableStore(spark, fresh_workspace(spark, "customer-apply"))
    earlier = store.write("valid", "before", valid_customers(spark, folder, before=SPLIT))
    changes = store.write("valid", "since", valid_customers(spark, folder, since=SPLIT))
    dim = store.write("dim", "before", build_history(earlier))
    return hist.scd2_apply(dim, changes, CUSTOMERS.key, CUSTOMERS.version, CUSTOMER_TRACKED, replay=earlier)
