"""Searches over embeddings against scores of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import hard_negatives, pivot_search, vectors
from ledgerflow.llm.hard_negatives import bit_planes, looked_up_scores, mine_hard_negatives, subset_sums
from ledgerflow.llm.pivot_search import highest_products

SCHEMA = "vec_id long, embedding array<float>, label int, rank int, score string"


def made_up_rows() -> list[tuple]:
    """Vectors in a few groups, many copies of one, and odd rows."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 13))
    rows = []
    for i in range(400):
        v = centres[i % 6] + rng.normal(size=13) * 0.4
        if i % 3 == 0:
            v = centres[0]
        rows.append((i, [float(np.float32(x)) for x in v], i % 5 if i % 11 else None, 1, "s"))
    odd = [None, [1.0, None], [math.nan] * 13, [math.inf] * 13, [], [0.5] * 4, [-30.0] * 13, [0.0] * 13]
    rows += [(400 + i, v, 1, 1, "s") for i, v in enumerate(odd)]
    return [*rows, (None, [1.0] * 13, 1, 1, "s"), rows[10], (7, [9.0] * 13, 3, 1, "s")]


def usable(rows: list[tuple], labelled: bool) -> dict[int, tuple]:
    """The rows that take part, as whole numbers; of rows with one id the least."""
    out: dict[int, tuple] = {}
    for i, v, label, *_ in rows:
        if i is None or v is None or (labelled and label is None) or any(x is None or not math.isfinite(x) for x in v):
            continue
        row = (label if labelled else 0, [math.floor(256 * x) for x in v])
        out[i] = min(out.get(i, row), row)
    return out


def product(a: list[int], b: list[int]) -> int:
    return sum(x * y for x, y in zip(a, b, strict=False))


@pytest.fixture(scope="module")
def embeddings(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA).repartition(3)


@pytest.fixture(params=["large blocks", "small blocks"])
def blocks(request, monkeypatch):
    if request.param == "small blocks":
        monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 7)
        monkeypatch.setattr(hard_negatives, "BLOCK_CANDIDATES", 60)
        monkeypatch.setattr(pivot_search, "RING_ROWS", 20)
        monkeypatch.setattr(pivot_search, "BLOCK_QUERIES", 9)
        monkeypatch.setattr(pivot_search, "PIVOTS", 5)
        monkeypatch.setattr(vectors, "TOGETHER", 2)


def test_looked_up_scores_are_exact():
    rng = np.random.default_rng(1)
    for low, high, width in ((-1, 1, 3), (-300, 300, 64), (0, 1, 8), (-(1 << 27), 1 << 27, 17)):
        a, c = rng.integers(low, high, (5, width)), rng.integers(low, high, (1100, width))
        assert (looked_up_scores(subset_sums(a), bit_planes(c)) == a @ c.T).all()


def test_hard_negatives(embeddings, blocks):
    rows = usable(made_up_rows(), True)
    expected = []
    for a in (i for i in rows if i % 20 == 0 or i == 407):
        label, vector = rows[a]
        scores = sorted((-product(vector, v), i) for i, (_, v) in rows.items() if i != a)
        same = [(i, -s) for s, i in scores if rows[i][0] == label][:5]
        for p, level in same:
            band = [(i, -s) for s, i in scores if rows[i][0] != label and 30 * level <= -100 * s <= 90 * level]
            expected += [(a, p, rank, i, level, s) for rank, (i, s) in enumerate(band[:10], 1)]
    found = mine_hard_negatives(embeddings, (F.col("vec_id") % 20 == 0) | (F.col("vec_id") == 407))
    assert sorted(map(tuple, found.collect())) == sorted(expected) and expected
    assert mine_hard_negatives(embeddings.limit(0), F.lit(True)).count() == 0


def test_highest_products(embeddings, blocks):
    rows = usable(made_up_rows(), False)
    expected = []
    for q in (i for i in rows if i % 10 == 0 or i > 400):
        best = sorted((-product(rows[q][1], v), i) for i, (_, v) in rows.items() if i != q)[:5]
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    found = highest_products(embeddings, (F.col("vec_id") % 10 == 0) | (F.col("vec_id") > 400))
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert highest_products(embeddings.limit(0), F.lit(True)).count() == 0
    few = embeddings.where("vec_id in (1, 2, 4)")
    assert highest_products(few, F.lit(True)).count() == 6
