"""Embedding vectors as whole numbers, and blocks of them that Spark deals out to tasks."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: One step of a component is 1/256.
STEPS = 256
#: Blocks of one side that a task compares with the same block of the other side.
TOGETHER = 64


def whole_vectors(embeddings: DataFrame, *needed: str) -> DataFrame:
    """`vec_id, values` and the `needed` columns: every component `x` as `floor(256 * x)`.

    Rows with a null id, a null needed column, a null vector, or a null or non-finite component are left
    out. Of several rows with one id, the least by its needed columns and vector stands for all.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    complete = embeddings.dropna(subset=["vec_id", "embedding", *needed]).where(finite)
    values = F.transform("embedding", lambda x: F.floor(x.cast("double") * STEPS)).alias("values")
    rows = complete.select(F.col("vec_id").cast("long").alias("vec_id"), F.struct(*needed, values).alias("row"))
    return rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")


def in_blocks(rows: DataFrame, size: int, name: str) -> DataFrame:
    """All rows as arrays of about `size` structs, in the column `name`."""
    blocks = max(1, math.ceil(rows.count() / size))
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    return rows.groupBy(block.alias("block")).agg(F.collect_list(F.struct(*rows.columns)).alias(name)).drop("block")


def every_pair(left: DataFrame, right: DataFrame) -> DataFrame:
    """Every block of `left` beside every block of `right`, both stored tables of few rows.

    Each task gets about one block of `right` with up to `TOGETHER` of `left`, so that no task grows with
    either table.
    """
    groups, places = math.ceil(left.count() / TOGETHER) or 1, right.count() or 1
    number = lambda n: F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(n))
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    spread = left.select("*", number(groups).alias("group")).select("*", each(places).alias("place"))
    held = right.select("*", number(places).alias("place")).select("*", each(groups).alias("group"))
    tasks = groups * places
    return spread.repartition(tasks, "place", "group").join(held.repartition(tasks, "place", "group"), ["place", "group"]).drop("place", "group")


def matrix(lists: pa.Array) -> np.ndarray:
    """Number lists as the rows of a matrix; a shorter list ends in zeros."""
    sizes = np.diff(lists.offsets.to_numpy())
    flat = lists.flatten().to_numpy()
    width = int(sizes.max(initial=0))
    if len(flat) == width * len(sizes):
        return flat.reshape(len(sizes), width)
    out = np.zeros((len(sizes), width), flat.dtype)
    out[np.arange(width) < sizes[:, None]] = flat
    return out


def first_places(scores: np.ndarray, count: int) -> np.ndarray:
    """The places of the `count` highest scores; of equal ones the first places count."""
    if len(scores) <= count:
        return np.arange(len(scores))
    least = np.partition(scores, len(scores) - count)[len(scores) - count]
    above = np.flatnonzero(scores > least)
    return np.append(above, np.flatnonzero(scores == least)[: count - len(above)])


def ranked(found: DataFrame, keys: list[str], candidate: str, score: str, count: int) -> DataFrame:
    """The `count` rows of each key with the highest `score`, ties to the smaller candidate, with their `rank` from 1."""
    order = Window.partitionBy(*keys).orderBy(F.col(score).desc(), F.col(candidate))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
