"""Scheduled extraction: every change lands once, whatever fails on the way."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerflow.sources.extract import ExtractionFailed, extract_active_sources, read_mark

CONTROL = "source_table string, watermark_column string, last_watermark timestamp_ntz, target_path string, is_active boolean"
TIMES = ["2024-01-01 00:00:00.000001", "2024-01-02 00:00:00.123456", "2024-01-03 00:00:00", None]


def test_runs_resume_from_the_stored_mark_and_make_a_failed_copy_good(spark):
    root = tempfile.mkdtemp(prefix="extract-")
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(TIMES)], "id long, at string").withColumn("at", F.col("at").cast("timestamp_ntz"))
    control = spark.createDataFrame([(n, "at", None, n, n != "idle") for n in ("a", "b", "idle")], CONTROL)
    down = set()

    def source(name):
        if name in down:
            raise ConnectionError(name)
        return rows

    def run(upper):
        try:
            report = extract_active_sources(spark, control, source, upper, f"{root}/land", f"{root}/state", upper)
        except ExtractionFailed as failed:
            assert set(failed.failures) == down
            report = failed.report
        return {r.source_table: r.rows_extracted for r in report.collect()}

    assert run("2024-01-01 12:00:00") == {"a": 1, "b": 1}
    down.add("b")
    assert run("2024-01-02 12:00:00") == {"a": 1, "b": 0}
    down.clear()
    assert run("2024-01-02 12:00:00") == {"a": 0, "b": 1}
    assert run("2024-01-04 00:00:00") == {"a": 1, "b": 1}
    for name in ("a", "b"):
        landed = spark.read.option("header", True).csv(f"{root}/land/{name}/*")
        assert sorted(r.id for r in landed.collect()) == ["0", "1", "2"]


def test_only_an_absent_mark_means_never_extracted(spark):
    assert read_mark(spark, tempfile.mkdtemp(prefix="extract-"), "orders") == (None, False)
    with pytest.raises(Exception, match="nowhere"):
        read_mark(spark, "nowhere://state", "orders")
