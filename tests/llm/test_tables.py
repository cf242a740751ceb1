"""Stored tables hand rows to Python in small batches and leave the session as it was."""

from __future__ import annotations

import pyarrow as pa

from ledgerflow.llm.tables import BATCH_BYTES, stored

SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def _sizes(batches):
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows], pa.int64())], ["rows"])


def test_batches_are_bounded(spark):
    before = spark.conf.get(SETTING)
    texts = spark.range(0, 3000, 1, 1).selectExpr("id", "repeat('a', 10000) as text")
    rows = [r.rows for r in stored(texts.mapInArrow(_sizes, "rows long"), "sizes").collect()]
    assert sum(rows) == 3000
    assert max(rows) * 10000 < 2 * BATCH_BYTES
    assert spark.conf.get(SETTING) == before
