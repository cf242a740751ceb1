"""Whole increments over small made-up source tables: stops, failures and late changes."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerflow.entities import ENTITIES
from ledgerflow.plans import refresh as jobs
from ledgerflow.plans.control import process_seeds
from ledgerflow.plans.refresh import STEPS, Extraction, StoppedAfter, Workspace, refresh
from ledgerflow.sources.tables import PartStore, RunLedger, export_once

RUNS = (("r1", "2024-02-01 00:00:00"), ("r2", "2024-03-01 00:00:00"))

# The rows of each source table, by their change times: those of January belong to the first run.
SOURCES = {
    "customers": [
        (1, "Ann", "ann@example.com", "1", "Pune", "MH", "IN", "2023-01-01", "2024-01-05"),
        (1, "Ann", "ann@example.com", "1", "Delhi", "DL", "IN", "2023-01-01", "2024-02-05"),
        (2, "Bo", "bo@example.com", "2", "Pune", "MH", "IN", "2023-01-01", "2024-02-06"),
        (3, "Cy", "no address", "3", "Pune", "MH", "IN", "2023-01-01", "2024-01-06"),
    ],
    "products": [
        ("P1", "Pen", "office", "2.50", "INR", "2023-01-01", "2024-01-01"),
        ("P2", "Ink", "office", "4.00", "INR", "2023-01-01", "2024-01-01"),
        ("P2", "Ink", "office", "5.00", "INR", "2023-01-01", "2024-02-10"),
    ],
    "orders": [
        ("O1", 1, "P1", 2, "2024-01-10", "2024-01-10", "PLACED"),
        ("O2", 2, "P1", 1, "2024-01-11", "2024-01-11", "PLACED"),
        ("O3", 1, "P2", 3, "2024-01-12", "2024-01-12", "PLACED"),
        ("O4", 1, "P1", 1, "2024-01-13", "2024-01-13", "PLACED"),
        ("O4", 9, "P1", 1, "2024-01-13", "2024-02-13", "SHIPPED"),
        ("O5", 2, "P2", 0, "2024-01-14", "2024-02-14", "PLACED"),
    ],
    "payments": [
        ("A1", "O1", "5.00", "CARD", "2024-01-15", "SUCCESS"),
        ("A2", "O2", "1.50", "CARD", "2024-01-15", "SUCCESS"),
        ("A3", "O3", "9.00", "CARD", "2024-02-15", "SUCCESS"),
    ],
    "shipments": [("S1", "O2", "2024-01-16", "PICKED_UP", "Post"), ("S2", "O1", "2024-02-16", "DELIVERED", None)],
}
EXPECTED = {
    ("O1", "Delhi", "5.00", "5.00", "DELIVERED", "2024-03-01"),
    ("O2", "Pune", "2.50", "1.50", "PICKED_UP", "2024-03-01"),
    ("O3", "Delhi", "15.00", "9.00", None, "2024-03-01"),
    ("O4", "Delhi", "2.50", "0.00", None, "2024-03-01"),
}


def source_table(spark, name: str):
    entity = ENTITIES[name]
    text = spark.createDataFrame([tuple(None if v is None else str(v) for v in row) for row in SOURCES[name]], entity.column_names)
    return text.select(*[F.col(c).cast(t).alias(c) for c, t in entity.columns])


@pytest.fixture(scope="module")
def extraction(spark):
    rows = [(name, e.version, None, f"landing/{name}/incremental/", True) for name, e in ENTITIES.items()]
    control = spark.createDataFrame(rows, "source_table string, watermark_column string, last_watermark timestamp_ntz, target_path string, is_active boolean")
    return Extraction(control, lambda name: source_table(spark, name))


def workspace(spark) -> Workspace:
    root = tempfile.mkdtemp(prefix="refresh-")
    return Workspace(spark, f"{root}/files", root)


def served(tables) -> set[tuple]:
    columns = ["order_id", "city", "gross_revenue", "total_paid", "shipment_status", F.to_date("_ingested_at")]
    rows = [tuple(None if v is None else str(v) for v in r) for r in tables["serving"].select(*columns).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def marks(tables) -> set[tuple]:
    return {(r.source_name, str(r.last_watermark)[:10]) for r in tables["marks"].collect()}


def test_increments_from_sources_survive_stops_and_failures(spark, extraction, monkeypatch):
    ws, control, previous = workspace(spark), process_seeds(spark), None
    for run, run_ts in RUNS:
        for step in STEPS if run == "r2" else ():
            with pytest.raises(StoppedAfter, match=step):
                refresh(ws, control, previous, run, run_ts, extraction=extraction, stop_after=step)
            if step == "shipments":
                # The fact table is written, but the step breaks off before its record.
                merge = PartStore.merge
                monkeypatch.setattr(PartStore, "merge", lambda *a: merge(*a) and 1 / 0)
                with pytest.raises(ZeroDivisionError):
                    refresh(ws, control, previous, run, run_ts, extraction=extraction)
                monkeypatch.undo()
        tables = refresh(ws, control, previous, run, run_ts, extraction=extraction)
        control, previous = tables["marks"], run
        if run == "r1":
            assert {r[0] for r in served(tables)} == {"O1", "O3", "O4"}
    assert served(tables) == EXPECTED
    assert marks(tables) == {("customers", "2024-02-06"), ("products", "2024-02-10"), ("orders", "2024-01-13"), ("payments", "2024-02-15"), ("shipments", "2024-02-16")}
    files = tables["fact"].inputFiles()
    again = refresh(ws, control, "r2", "r3", "2024-04-01 00:00:00", extraction=extraction)
    assert served(again) == EXPECTED and marks(again) == marks(tables) and again["fact"].inputFiles() == files


def test_a_later_run_needs_a_finished_one(spark):
    with pytest.raises(ValueError, match="r1 has not finished"):
        refresh(workspace(spark), process_seeds(spark), "r1", "r2", RUNS[1][1])
    assert jobs.STEPS[-1] == "marks"


def test_merges_rewrite_only_the_buckets_of_their_keys(spark):
    store = PartStore(spark, tempfile.mkdtemp(prefix="parts-"), buckets=8)
    first = spark.range(100).withColumn("v", F.lit("old"))
    one = store.merge("t", None, "r1", first, ["id"])
    changed = spark.createDataFrame([(5, "new"), (5, "newer"), (200, "new")], "id long, v string")
    two = store.merge("t", one, "r2", changed, ["id"])
    assert 1 <= sum(one.get(b) != two[b] for b in two) <= 2
    rows = sorted(map(tuple, store.read(two, first).collect()))
    assert rows == sorted([(i, "old") for i in range(100) if i != 5] + [(5, "new"), (5, "newer"), (200, "new")])
    assert store.merge("t", two, "r3", changed.limit(0), ["id"]) == two
    assert sorted(r.v for r in store.matching(two, changed, ["id"], first).collect()) == ["new", "new", "newer"]
    assert store.read(one, first).count() == 100


def test_a_merged_table_tells_its_new_rows(spark):
    store = PartStore(spark, tempfile.mkdtemp(prefix="parts-"), buckets=2)
    one = store.merge("t", None, "r1", spark.range(50).withColumn("v", F.lit(1)), ["id"])
    changed = spark.createDataFrame([(5, 2), (99, 2)], "id long, v int")
    store.merge("t", one, "r2", changed, ["id"])
    assert sorted(map(tuple, store.brought("t", "r2", changed).collect())) == [(5, 2), (99, 2)]
    assert store.brought("t", "r3", changed).isEmpty()


def test_the_best_of_stored_and_new_rows_stays(spark):
    store = PartStore(spark, tempfile.mkdtemp(prefix="parts-"), buckets=2)
    best = lambda rows: rows.groupBy("id").agg(F.max("v").alias("v"))
    rows = lambda *values: spark.createDataFrame(values, "id long, v int")
    one = store.choose("t", None, "r1", rows((1, 5), (1, 4), (2, 5), (3, 5)), ["id"], best)
    two = store.choose("t", one, "r2", rows((1, 3), (2, 7), (4, 1)), ["id"], best)
    assert sorted(map(tuple, store.read(two, rows((0, 0))).collect())) == [(1, 5), (2, 7), (3, 5), (4, 1)]


def test_a_step_is_done_once(spark):
    ledger, done = RunLedger(spark, tempfile.mkdtemp(prefix="ledger-")), []
    for _ in range(2):
        assert ledger.once("r1", "load", lambda: done.append(1) or {"rows": 3}) == {"rows": 3}
    assert done == [1] and ledger.find("r2", "load") is None


def test_an_export_that_broke_off_is_written_again(spark):
    import os

    root = tempfile.mkdtemp(prefix="exports-")
    rows = spark.range(8).repartition(4)
    export_once(rows, root, "r1")
    folder = f"{root}/export=r1"
    parts = [f for f in os.listdir(folder) if f.endswith(".parquet")]
    os.remove(f"{folder}/_SUCCESS")
    os.remove(f"{folder}/{parts[0]}")
    export_once(rows, root, "r1")
    assert spark.read.parquet(folder).count() == 8
