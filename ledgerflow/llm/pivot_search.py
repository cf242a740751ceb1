"""Exact search for the highest inner products through an index of distances to pivots.

One more coordinate makes all indexed vectors equally long, so that the highest inner product belongs to the
nearest vector. Each vector is keyed by its nearest pivot and its distance to it; in the order of that
key, the vectors around a pivot lie in rings. A query first looks into its own ring. The worst of its finds
gives a radius, and by the triangle inequality only rings within that radius of the query's distance
to their pivot can hold a better one. The search expands to these, nearest rings first, and stops where the
finds have shrunk the radius below the next ring.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.tables import stored
from ledgerflow.llm.text_hashes import frugal
from ledgerflow.llm.vectors import TOGETHER, first_places, matrix, ranked, whole_vectors

#: Pivots, and how many vectors they are chosen from. Any choice gives the same results.
PIVOTS, SAMPLE = 32, 2048
#: Vectors in a ring, and queries that are searched together.
RING_ROWS, BLOCK_QUERIES = 2048, 512
#: Allowance for rounding, as a part of the longest vector.
SLACK = 1e-6


def spread_out(vectors: np.ndarray, count: int) -> np.ndarray:
    """Up to `count` different vectors, each the farthest from those before it."""
    chosen, gap = [], np.full(len(vectors), np.inf)
    while len(chosen) < count and gap.max(initial=0) > 0:
        chosen.append(vectors[gap.argmax()])
        gap = np.minimum(gap, ((vectors - chosen[-1]) ** 2).sum(axis=1))
    return np.array(chosen).reshape(len(chosen), vectors.shape[1])


def _widened(values: np.ndarray, width: int, length: float | None = None) -> np.ndarray:
    """Vectors with one more coordinate: what they lack of `length`, or zero."""
    out = np.zeros((len(values), width + 1))
    out[:, : values.shape[1]] = values
    if length is not None:
        out[:, -1] = np.sqrt(np.maximum(0, length**2 - (out**2).sum(axis=1)))
    return out


def _distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (points**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1) - 2 * points @ pivots.T
    return np.sqrt(np.maximum(0, squares))


def exact_scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, in floating point where that holds every sum exactly."""
    width = min(queries.shape[1], vectors.shape[1])
    queries, vectors = queries[:, :width], vectors[:, :width]
    if int(np.abs(queries).max(initial=0)) * int(np.abs(vectors).max(initial=0)) * width < 1 << 53:
        return (queries.astype(float) @ vectors.astype(float).T).astype(np.int64)
    return queries @ vectors.T


def _best(ids: np.ndarray, scores: np.ndarray, own: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The best candidates of one query, which are in the order of their ids, and their scores."""
    others = np.flatnonzero(ids != own)
    best = others[first_places(scores[others], count)]
    return ids[best], scores[best]


def _keyed(pivots: np.ndarray, length: float):
    """Vectors to their nearest pivot and the distance to it."""

    @frugal
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = _distances(_widened(matrix(batch.column(1)), pivots.shape[1] - 1, length), pivots)
            near = away.argmin(axis=1)
            columns = [*batch.columns, pa.array(near), pa.array(away[np.arange(len(near)), near])]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "values", "asks", "pivot", "distance"])

    return run


def _packed(size: int, key: str | None = None):
    """Sorted rows to arrays of up to `size` neighbours, of the same `key` if one is named."""

    @frugal
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch[key].to_numpy() if key else np.zeros(batch.num_rows)
            edges = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)]).tolist()
            for first, last in zip(edges, [*edges[1:], len(keys)], strict=True):
                for start in range(first, last, size):
                    part = batch.slice(start, min(size, last - start))
                    rows = pa.concat_arrays([part.to_struct_array()])
                    yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows)], ["rows"])

    return run


def _opened(count: int):
    """Rings to the queries in them, each with what it finds in its own ring."""

    @frugal
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ring, block in zip(batch["ring"].to_pylist(), batch["rows"], strict=True):
                rows = block.values
                ids, values, asks = rows.field("vec_id").to_numpy(), matrix(rows.field("values")), rows.field("asks").to_numpy(zero_copy_only=False)
                order = np.argsort(ids)
                places = np.flatnonzero(asks)
                scores = exact_scores(values[places], values[order])
                found = [_best(ids[order], s, ids[i], count) for i, s in zip(places, scores, strict=True)]
                asking = rows.take(pa.array(places))
                columns = [asking.field(name) for name in ("vec_id", "values", "pivot", "distance")]
                columns += [pa.array([ring] * len(places), pa.int64())]
                columns += [pa.array([s.min() if len(s) == count else None for _, s in found], pa.int64())]
                columns += [pa.array([f[side] for f in found], pa.list_(pa.int64())) for side in (0, 1)]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "values", "pivot", "distance", "ring", "least", "ids", "scores"])

    return run


def _radius(values: np.ndarray, least: np.ndarray, length: float) -> np.ndarray:
    """How far from each query a vector can be that scores `least` or more."""
    squares = (values.astype(float) ** 2).sum(axis=1) + length**2 - 2 * least
    return np.sqrt(np.maximum(0, squares)) + SLACK * length


def _least(rows: pa.StructArray) -> np.ndarray:
    """The score that a new find must reach; none is too low where a query lacks finds."""
    return np.array(rows.field("least").cast(pa.float64()).fill_null(-np.inf))


def _reached(pivots: np.ndarray, length: float):
    """Query blocks to the distances from each pivot that any of their queries still has to look at."""

    @frugal
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, block in zip(batch["block"].to_pylist(), batch["rows"], strict=True):
                values = matrix(block.values.field("values"))
                away = _distances(_widened(values, pivots.shape[1] - 1), pivots)
                radius = _radius(values, _least(block.values), length)[:, None]
                columns = [np.full(len(pivots), name), np.arange(len(pivots)), (away - radius).min(axis=0), (away + radius).max(axis=0), away.mean(axis=0)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["block", "pivot", "low", "high", "middle"])

    return run


def _expanded(pivots: np.ndarray, length: float, count: int):
    """Query blocks beside rings, nearest first, to what the queries find in them."""

    @frugal
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            for i, name in enumerate(batch["block"].to_pylist()):
                if name != current:
                    current, rows = name, batch["queries"][i].values
                    asking, values, home = rows.field("vec_id").to_numpy(), matrix(rows.field("values")), rows.field("ring").to_numpy()
                    away, least = _distances(_widened(values, pivots.shape[1] - 1), pivots), _least(rows)
                    held = np.full((len(rows), count), -np.inf)
                ring = {k: batch[k][i].as_py() for k in ("ring", "pivot", "nearest", "farthest")}
                to_pivot, radius = away[:, ring["pivot"]], _radius(values, least, length)
                near = (to_pivot - radius <= ring["farthest"]) & (to_pivot + radius >= ring["nearest"])
                places = np.flatnonzero(near & (home != ring["ring"]))
                if not len(places):
                    continue
                rows = batch["rows"][i].values
                ids = rows.field("vec_id").to_numpy()
                order = np.argsort(ids)
                scores = exact_scores(values[places], matrix(rows.field("values"))[order])
                out = []
                for q, s in zip(places, scores, strict=True):
                    found, level = _best(ids[order], s, asking[q], count)
                    enough = level >= least[q]
                    out.append((np.full(enough.sum(), asking[q]), found[enough], level[enough]))
                    held[q] = np.sort(np.append(held[q], level))[-count:]
                    least[q] = max(least[q], held[q][0])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out, strict=True)], ["query_id", "vec_id", "score"])

    return run


def highest_products(embeddings: DataFrame, queries: Column, count: int = 5) -> DataFrame:
    """`query_id, rank, vec_id, score`: the `count` other rows with the highest inner product for each query.

    `embeddings` has `vec_id, embedding`; `queries` selects the rows that ask, and every row is searched. A score is
    the exact inner product of the vectors in steps of 1/256; ties go to the smaller `vec_id`.

    Rows with a null id, or with a vector that is null or has a null or non-finite component, take no part. Rows
    that share an id count as one. A shorter vector counts as ending in zeros. A query has fewer results if
    there are fewer other rows; an empty table gives an empty one.
    """
    vectors = stored(whole_vectors(embeddings).withColumn("asks", F.coalesce(queries, F.lit(False))), "whole_vectors")
    square = F.aggregate("values", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    longest, width = vectors.agg(F.max(square), F.max(F.size("values"))).first()
    length, width = math.sqrt(longest or 0), width or 0
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("values").collect()
    lists = pa.array([r[0] for r in sample], pa.list_(pa.int64()))
    pivots = spread_out(_widened(matrix(lists), width, length), PIVOTS)
    if not len(pivots):
        pivots = np.zeros((1, width + 1))

    def neighbours(rows: DataFrame, size: int) -> DataFrame:
        """Rows dealt out in the order of their key. The id splits what has the same distance."""
        key = ["pivot", "distance", "vec_id"]
        return rows.repartitionByRange(max(1, math.ceil(rows.count() / (8 * size))), *key).sortWithinPartitions(*key)

    keyed = stored(vectors.mapInArrow(_keyed(pivots, length), "vec_id long, values array<long>, asks boolean, pivot long, distance double"), "keyed_vectors")
    row = "struct<vec_id: long, values: array<long>, asks: boolean, pivot: long, distance: double>"
    packed = neighbours(keyed, RING_ROWS).mapInArrow(_packed(RING_ROWS, "pivot"), f"rows array<{row}>")
    away = lambda pick: pick(F.transform("rows", lambda r: r["distance"]))
    rings = stored(
        packed.select(
            F.monotonically_increasing_id().alias("ring"),
            F.col("rows")[0]["pivot"].alias("pivot"),
            away(F.array_min).alias("nearest"),
            away(F.array_max).alias("farthest"),
            "rows",
        ),
        "rings",
    )
    schema = "vec_id long, values array<long>, pivot long, distance double, ring long, least long, ids array<long>, scores array<long>"
    opened = stored(rings.select("ring", "rows").mapInArrow(_opened(count), schema), "opened_queries")
    first = opened.select(F.col("vec_id").alias("query_id"), F.inline(F.arrays_zip(F.col("ids").alias("vec_id"), F.col("scores").alias("score"))))

    asking = neighbours(opened.drop("ids", "scores"), BLOCK_QUERIES)
    row = "struct<vec_id: long, values: array<long>, pivot: long, distance: double, ring: long, least: long>"
    grouped = asking.mapInArrow(_packed(BLOCK_QUERIES), f"rows array<{row}>")
    blocks = stored(grouped.select(F.monotonically_increasing_id().alias("block"), "rows"), "query_blocks")
    reach = blocks.mapInArrow(_reached(pivots, length), "block long, pivot long, low double, high double, middle double")
    near = (F.col("farthest") >= F.col("low")) & (F.col("nearest") <= F.col("high"))
    slices = math.ceil(rings.count() / TOGETHER) or 1
    pairs = stored(
        reach.join(rings.drop("rows"), "pivot").where(near).select(
            "block",
            "ring",
            F.pmod(F.xxhash64("ring"), F.lit(slices)).alias("slice"),
            F.greatest(F.col("nearest") - F.col("middle"), F.col("middle") - F.col("farthest")).alias("gap"),
        ),
        "rings_to_search",
    )
    tasks = slices * (blocks.count() or 1)
    dealt = pairs.join(rings, "ring").join(blocks.withColumnRenamed("rows", "queries"), "block")
    ordered = dealt.repartition(tasks, "block", "slice").sortWithinPartitions("block", "gap")
    further = ordered.mapInArrow(_expanded(pivots, length, count), "query_id long, vec_id long, score long")
    return ranked(first.union(further), ["query_id"], "vec_id", "score", count).select("query_id", "rank", "vec_id", "score")
