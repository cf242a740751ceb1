"""One whole increment: extract, ingest, silver, affected fact rows, serving, then processing marks.

A ledger holds a record for each step that a run has finished, with the versions of the tables that the step
wrote. A retry of the run skips these steps and repeats the one that broke off, which replaces what it
had written; earlier runs' tables stay as they are. Each step costs what has changed: it reads the newly landed
rows and the parts of stored tables that hold their keys. Processing marks are the last thing written.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.entities import ENTITIES, ORDERS, Entity, fact_schema_ddl
from ledgerflow.functions.threads import at_once
from ledgerflow.operators import aggregates
from ledgerflow.operators.merge import advance_watermarks
from ledgerflow.operators.sales import fact_sales_for
from ledgerflow.plans.bronze import bronze_incremental, entity_landing
from ledgerflow.plans.control import watermark_sources
from ledgerflow.plans.increment import SilverIncrement, orders_touched
from ledgerflow.plans.landed import AS_OF
from ledgerflow.plans.serving import Served, serve_fact_sales, serving_tables
from ledgerflow.sources.extract import extract_active_sources
from ledgerflow.sources.tables import PartStore, RunLedger, TableStore, Version, export_once, try_read_table
from ledgerflow.streaming.files import batches_after

#: The steps of a run, in order.
STEPS = ("extract", "ingest", "customers", "products", "orders", "payments", "shipments", "fact", "export", "serve", "marks")


class StoppedAfter(RuntimeError):
    """Raised by a run that was asked to stop after a step."""


@dataclass
class Extraction:
    """The source tables to extract first: their metadata, and how to read each by name."""

    control: DataFrame
    source: Callable[[str], DataFrame]


@dataclass
class Workspace:
    """Where a deployment keeps its tables: landing files, bronze, silver and gold state, exports, serving."""

    spark: SparkSession
    landing_root: str
    root: str

    def __post_init__(self) -> None:
        self.state = PartStore(self.spark, f"{self.root}/state")
        self.changes = TableStore(self.spark, f"{self.root}/changes")
        self.serving = PartStore(self.spark, f"{self.root}/serving")
        self.ledger = RunLedger(self.spark, f"{self.root}/ledger")
        self.exports = f"{self.root}/exports/fact_sales"

    def bronze(self, entity: Entity) -> DataFrame | None:
        return try_read_table(self.spark, f"{self.root}/bronze/{entity.name}")

    def silver(self, name: str, versions: dict[str, Version], run: str) -> DataFrame:
        """A silver table, shaped like the rows that the run has judged for it."""
        judged = {"dim_customers": "customer_versions", "dim_products": "products", "fact_orders": "newest_orders", "fact_payments": "newest_payments", "fact_shipment_events": "newest_shipments"}
        return self.state.read(versions.get(name), self.changes.read(judged[name], run).drop("replaced"))


def ingest_new_files(ws: Workspace, seen: dict[str, int]) -> dict[str, int]:
    """Append each entity's unseen landed files to bronze; returns the newest batch of each."""

    def ingest(e: Entity) -> int:
        out = f"{ws.root}/bronze/{e.name}"
        bronze_incremental(ws.spark, e, entity_landing(ws.landing_root, e), out, f"{ws.root}/bronze/_checkpoints/{e.name}", ws.landing_root)
        return batches_after(ws.bronze(e), seen.get(e.name, -1))[1]

    ended = at_once(ws.spark, {e.name: partial(ingest, e) for e in ENTITIES.values()})
    return {name: job.result() for name, job in ended.items()}


def refresh(
    ws: Workspace,
    control: DataFrame,
    previous_run: str | None,
    run: str,
    run_ts: str,
    as_of: str = AS_OF,
    extraction: Extraction | None = None,
    stop_after: str | None = None,
) -> dict[str, DataFrame]:
    """Run one increment, or what a stopped run has left of it, and return its tables.

    `control` is the processing state to advance; later runs pass the previous run's `marks`. With an `extraction`, the
    run first lands what its sources have gained up to `run_ts`; else it begins with the files that have
    landed. The result has the `serving`, `staging`, `fact` and `marks` tables and the five silver tables.
    """
    spark = ws.spark
    past = {step: ws.ledger.find(previous_run, step) for step in STEPS} if previous_run else {}
    if previous_run and past["marks"] is None:
        raise ValueError(f"run {previous_run} has not finished")
    versions: dict[str, Version] = {}
    for step in ("customers", "products", "orders", "payments", "shipments", "fact"):
        versions |= past.get(step) or {}

    def once(step: str, work: Callable[[], dict]) -> dict:
        record = ws.ledger.once(run, step, work)
        if step == stop_after:
            raise StoppedAfter(f"run {run} stopped after {step}")
        return record

    def extract() -> dict:
        if extraction is not None:
            extract_active_sources(spark, extraction.control, extraction.source, run_ts, ws.landing_root, f"{ws.root}/extraction", run_ts)
        return {}

    once("extract", extract)
    seen = past.get("ingest") or {}
    newest = once("ingest", lambda: ingest_new_files(ws, seen))

    def new_rows(entity: Entity) -> DataFrame:
        stored = ws.bronze(entity)
        if stored is not None:
            stored = stored.where(stored.batch <= newest[entity.name])
        rows, _ = batches_after(stored, seen.get(entity.name, -1))
        types = {**dict(entity.columns), "_ingested_at": "timestamp_ntz", "_source_file": "string"}
        empty = spark.createDataFrame([], ", ".join(f"{c} {types[c]}" for c in entity.bronze_columns))
        return (empty if rows is None else rows).select(*entity.bronze_columns)

    silver = SilverIncrement(ws.state, ws.changes, run, dict(versions), as_of)
    table = lambda name: ws.silver(name, versions, run)
    jobs = {
        "customers": lambda new: silver.customers(new),
        "products": lambda new: silver.products(new),
        "orders": lambda new: silver.orders(new, table("dim_customers"), table("dim_products")),
        "payments": lambda new: silver.payments(new, table("fact_orders")),
        "shipments": lambda new: silver.shipments(new, table("fact_orders")),
    }

    def run_job(name: str) -> dict:
        return ws.ledger.once(run, name, lambda: jobs[name](new_rows(ENTITIES[name])))

    # Dimensions come before orders, and orders before what belongs to them.
    for together in (("customers", "products"), ("orders",), ("payments", "shipments")):
        ended = at_once(spark, {name: partial(run_job, name) for name in together})
        for name in together:
            versions |= ended[name].result()
            once(name, dict)

    def rebuild() -> dict:
        touched = ws.changes.write("touched_orders", run, orders_touched(ws.state, ws.changes, run, table("fact_orders")))
        sources = [table(t) for t in ("fact_orders", "dim_customers", "dim_products", "fact_payments", "fact_shipment_events")]
        rebuilt = ws.changes.write("fact_sales", run, fact_sales_for(touched, *sources, run_ts))
        return {"fact_sales": ws.state.merge("fact_sales", versions.get("fact_sales"), run, rebuilt, ORDERS.key)}

    def export() -> dict:
        export_once(ws.changes.read("fact_sales", run), ws.exports, run)
        return {}

    def serve() -> dict:
        before = Served(**past["serve"]) if previous_run else None
        served = before or Served({})
        if try_read_table(spark, ws.exports) is not None:
            served = serve_fact_sales(spark, ws.exports, ws.serving, before, run)
        return {"table": served.table, "batch": served.batch}

    def advance() -> dict:
        marks = aggregates.source_watermarks(watermark_sources({name: table(name) for name in silver_names}), control)
        ws.changes.write("process_control", run, advance_watermarks(control, marks))
        return {}

    silver_names = ("dim_customers", "dim_products", "fact_orders", "fact_payments", "fact_shipment_events")
    versions |= once("fact", rebuild)
    once("export", export)
    served = Served(**once("serve", serve))
    once("marks", advance)
    return {
        **serving_tables(ws.serving, served),
        "fact": ws.state.read(versions["fact_sales"], spark.createDataFrame([], fact_schema_ddl())),
        "marks": ws.changes.read("process_control", run),
        **{name: table(name) for name in silver_names},
    }
