"""Landed CSV, file streams and staged exports on small made-up files."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import functions as F

from ledgerflow.entities import ORDERS, fact_schema_ddl
from ledgerflow.plans.bronze import bronze_incremental
from ledgerflow.sources.landing import landed_name, landing_time, read_landing, write_landing
from ledgerflow.sources.tables import TableStore, export_once
from ledgerflow.streaming.files import load_staged

COLUMNS = ORDERS.column_names


def _write(path: str, header: list[str], rows: list[list[str]]) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(",".join(header) + "\n")
        for r in rows:
            f.write(",".join(r) + "\n")


def test_write_then_read_round_trips_text_and_nulls(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    rows = [("O1", " 7 ", None, "abc", "2024-02-30", "x", "  PLACED"), ("O2", "8", "P,1", "1", None, None, "shé")]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in COLUMNS))
    path = write_landing(df, root, "orders", "2024-03-16 01:10:00")
    assert path.endswith("orders_20240316011000.csv")
    write_landing(df, root, "orders", "2024-03-16 01:10:00")
    back = read_landing(spark, path, COLUMNS)
    assert sorted(tuple(r[c] for c in COLUMNS) for r in back.collect()) == sorted(rows)


def test_a_folder_of_landed_extracts_is_read_whole(spark, tmp_path):
    rows = spark.range(6).select(*[F.concat(F.lit(c), "id").alias(c) for c in COLUMNS]).repartition(3)
    for day in ("2024-03-16", "2024-03-17"):
        write_landing(rows, f"{tmp_path}/initial", "orders", f"{day} 01:10:00")
    assert read_landing(spark, f"{tmp_path}/initial", COLUMNS, str(tmp_path)).groupBy("source_file").count().count() == 2


def test_read_binds_columns_by_each_files_header(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    _write(f"{root}/a/orders_20240101010000.csv", COLUMNS, [["O1", "1", "P1", "2", "t1", "t2", "S"]])
    reordered = list(reversed(COLUMNS))
    _write(f"{root}/a/orders_20240102010000.csv", reordered, [["S", "t2", "t1", "2", "P2", "1", "O2"]])
    back = read_landing(spark, f"{root}/a", COLUMNS, root)
    got = sorted((r["order_id"], r["product_id"], r["order_status"], r["source_file"]) for r in back.collect())
    assert got == [("O1", "P1", "S", "a/orders_20240101010000.csv"), ("O2", "P2", "S", "a/orders_20240102010000.csv")]


def test_a_file_is_read_whole_or_not_at_all(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    row = ["O1", "1", "P1", "2", "t1", "t2", "S"]
    _write(f"{root}/a/orders_20240101010000.csv", COLUMNS, [row, COLUMNS, row])
    assert read_landing(spark, f"{root}/a", COLUMNS).count() == 3
    _write(f"{root}/a/orders_20240102010000.csv", [c.upper() for c in COLUMNS], [row])
    with pytest.raises(ValueError, match="orders_20240102010000"):
        read_landing(spark, f"{root}/a", COLUMNS)


def test_line_breaks_survive_landing(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    df = spark.createDataFrame([("a\nb", 'say "x"\n')], "one string, two string")
    back = read_landing(spark, write_landing(df, root, "notes", "2024-01-01 00:00:00"), ["one", "two"])
    assert [tuple(r)[:2] for r in back.collect()] == [("a\nb", 'say "x"\n')]


def test_landed_names_under_a_storage_address(spark):
    path = F.lit("hdfs://store:8020/zone/landing/orders/orders_20240310023000.csv/part-0.csv")
    name, time = spark.range(1).select(landed_name(path, "hdfs://store:8020/zone"), landing_time(landed_name(path)).cast("string")).first()
    assert (name, time) == ("landing/orders/orders_20240310023000.csv", "2024-03-10 02:30:00")


def test_a_retried_export_adds_nothing(spark):
    root = tempfile.mkdtemp(prefix="exports-")
    rows = spark.range(5)
    export_once(rows, root, "r1")
    export_once(rows, root, "r1")
    export_once(rows, root, "r2")
    assert spark.read.parquet(f"{root}/*").count() == 10


def test_a_named_run_must_exist(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="tables-"))
    assert store.read("orders", None) is None
    with pytest.raises(AnalysisException):
        store.read("orders", "mistyped")


def test_stream_appends_each_file_once_and_rejects_a_bad_header(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    land = f"{root}/landing/orders/incremental"
    out, ckpt = f"{root}/bronze", f"{root}/ckpt"
    _write(f"{land}/orders_20240101010000.csv", COLUMNS, [["O1", "1", "P1", "2", "2024-01-01 00:00:00", "2024-01-01 00:00:00", "S"]] * 2)
    bronze_incremental(spark, ORDERS, land, out, ckpt, root)
    bronze_incremental(spark, ORDERS, land, out, ckpt, root)
    assert spark.read.parquet(out).count() == 2
    _write(f"{land}/orders_20240102010000.csv", COLUMNS, [["O2", "1", "P1", "abc", "2024-01-02 00:00:00", "2024-01-02 00:00:00", "S"]])
    bronze_incremental(spark, ORDERS, land, out, ckpt, root)
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 3
    new = [r for r in rows if r["order_id"] == "O2"][0]
    assert new["quantity"] is None and str(new["_ingested_at"]) == "2024-01-02 01:00:00"
    assert new["_source_file"] == "landing/orders/incremental/orders_20240102010000.csv"
    _write(f"{land}/orders_20240103010000.csv", list(reversed(COLUMNS)), [["S", "t", "t", "1", "P1", "1", "O3"]])
    with pytest.raises((StreamingQueryException, Exception)):
        bronze_incremental(spark, ORDERS, land, out, ckpt, root)


def test_staged_load_matches_names_regardless_of_case_and_loads_once(spark):
    root = tempfile.mkdtemp(prefix="staged-")
    cols = [c.split(" ") for c in fact_schema_ddl().split(", ")]
    upper = spark.sql("select " + ", ".join(f"cast(null as {t}) as {c.upper()}" for c, t in cols if c != "order_id") + ", 'O1' as ORDER_ID")
    upper.write.parquet(f"{root}/exports/run=20240101000000")
    with open(f"{root}/exports/notes.txt", "w") as f:
        f.write("not an export")
    load_staged(spark, f"{root}/exports", fact_schema_ddl(), f"{root}/stg", f"{root}/ckpt")
    load_staged(spark, f"{root}/exports", fact_schema_ddl(), f"{root}/stg", f"{root}/ckpt")
    staged = spark.read.parquet(f"{root}/stg").collect()
    assert [r["order_id"] for r in staged] == ["O1"]
