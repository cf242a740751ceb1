"""Stored intermediate tables, joins of checked size and small expression helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.sources.tables import fresh_workspace

#: A join side is broadcast only when its measured size is below this; else both sides shuffle.
BROADCAST_BYTES = 24 * 1024 * 1024
#: Rows go to Python tasks in batches of about this many bytes; executors hold several at once outside their heap.
BATCH_BYTES = 4 * 1024 * 1024

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs started within hand rows to Python in batches of `BATCH_BYTES`; the session's own limit holds again after."""
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df` written once to the session's shared folder and read back.

    Later jobs restart from these files, so neither a lost executor nor a second use of the
    table repeats the work behind it.
    """
    spark = df.sparkSession
    path = f"{fresh_workspace(spark, name)}/{name}"
    with small_batches(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def join_checked(left: DataFrame, small: DataFrame, on, how: str, weight: Column | int = 48) -> DataFrame:
    """Join a stored table to `left`, broadcasting it only if its measured size allows.

    `weight` is the size of one row of `small` in bytes. Beyond `BROADCAST_BYTES` the join
    shuffles; the rows are the same either way.
    """
    weight = F.lit(weight) if isinstance(weight, int) else weight
    size = small.agg(F.sum(weight.cast("long"))).first()[0] or 0
    return left.join(F.broadcast(small) if size <= BROADCAST_BYTES else small, on, how)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with `value` computed once a row, however often the body uses it."""
    return F.transform(F.array(value), body).getItem(0)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    return F.translate(text, UPPER, LOWER)


def row_key(id_column: str = "doc_id") -> Column:
    """Names one document row: its id and its text. Rows equal in both share their result."""
    return F.struct(F.col(id_column).alias("id"), F.xxhash64("text").alias("text_hash"))


def nested(docs: DataFrame) -> Column:
    """All columns of `docs` as one struct, so that no name of theirs can clash with a new one."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns])


def unnested(docs: DataFrame, text: Column | None = None, leave_out: tuple[str, ...] = ()) -> list[Column]:
    """The columns that `nested` packed into `doc`, in their order, with `text` in its new state."""
    return [
        text.alias(c) if text is not None and c == "text" else F.col(f"doc.`{c}`").alias(c)
        for c in docs.columns
        if c not in leave_out
    ]
