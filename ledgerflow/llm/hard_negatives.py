"""Finds hard negatives for contrastive training: rows of another label that score close to a positive.

Scores are exact inner products of whole numbers, computed by table lookups. The numbers of a candidate
are cut into bit planes, and the bits of eight neighbouring dimensions make one byte. For each anchor and
each eight dimensions a table holds the sum of every subset of the anchor's eight numbers, so that a byte
looks up what its bits add to the score. Planes are summed from the highest bit down, doubling in between.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.tables import stored
from ledgerflow.llm.text_hashes import frugal
from ledgerflow.llm.vectors import every_pair, first_places, in_blocks, matrix, ranked, whole_vectors

#: Anchors whose tables are in memory at once, and candidates that are looked up in them.
BLOCK_ANCHORS, BLOCK_CANDIDATES = 256, 4096
#: Candidates scored in one step, which keeps the sums within the processor's cache.
STEP_CANDIDATES = 512


def bit_planes(values: np.ndarray) -> np.ndarray:
    """`planes, groups, rows`: the bits of each eight dimensions as one byte, lowest plane first.

    Numbers are in two's complement, so the last plane has a negative weight.
    """
    planes = int(max(values.max(initial=0), ~values.min(initial=0))).bit_length() + 1
    padded = np.pad(values, ((0, 0), (0, -values.shape[1] % 8)))
    return np.stack([np.packbits((padded >> b & 1).astype(np.uint8), axis=1, bitorder="little").T for b in range(planes)])


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """`groups, 256, anchors`: for each eight dimensions the sum of every subset of an anchor's numbers."""
    padded = np.pad(anchors, ((0, 0), (0, -anchors.shape[1] % 8)))
    eights = padded.T.reshape(-1, 8, len(anchors))
    sums = np.zeros((len(eights), 256, len(anchors)), np.int64)
    for bit in range(8):
        sums[:, 1 << bit : 2 << bit] = sums[:, : 1 << bit] + eights[:, bit : bit + 1]
    return sums


def looked_up_scores(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """`anchors, candidates`: all inner products."""
    groups = min(len(sums), planes.shape[1])
    if int(np.abs(sums).max(initial=0)) * max(1, groups) << len(planes) < 1 << 31:
        sums = sums.astype(np.int32)
    out = np.zeros((planes.shape[2], sums.shape[2]), sums.dtype)
    for first in range(0, len(out), STEP_CANDIDATES):
        total = out[first : first + STEP_CANDIDATES]
        for plane in range(len(planes) - 1, -1, -1):
            total *= 2
            for group in range(groups):
                total += sums[group][planes[plane, group, first : first + STEP_CANDIDATES]]
            if plane == len(planes) - 1:
                np.negative(total, out=total)
    return out.T


@frugal
def _planed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of candidates to their ids in order, their labels and their bit planes."""
    for batch in batches:
        for block in batch.column(0):
            rows = block.values
            ids, labels = rows.field("vec_id").to_numpy(), rows.field("label").to_numpy()
            order = np.argsort(ids)
            planes = bit_planes(matrix(rows.field("values"))[order])
            columns = [pa.array([x]) for x in (ids[order], labels[order], planes.shape[0], planes.shape[1], planes.tobytes())]
            yield pa.RecordBatch.from_arrays(columns, ["ids", "labels", "planes", "groups", "bits"])


def _scored(select):
    """Pairs of an anchor block and a candidate block to what `select` picks from the scores of each anchor."""

    @frugal
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = (batch.column(name) for name in ("anchors", "ids", "labels", "planes", "groups", "bits"))
            for anchors, ids, labels, planes, groups, bits in zip(*blocks, strict=True):
                rows, ids, labels = anchors.values, ids.values.to_numpy(), labels.values.to_numpy()
                codes = np.frombuffer(bits.as_py(), np.uint8).reshape(planes.as_py(), groups.as_py(), len(ids))
                scores = looked_up_scores(subset_sums(matrix(rows.field("values"))), codes)
                found = [x for i in range(len(rows)) for x in select(rows, i, ids, labels, np.ascontiguousarray(scores[i]))]
                if found:
                    anchor, positive, level, places, row = zip(*found, strict=True)
                    sizes = [len(p) for p in places]
                    columns = [np.repeat(x, sizes).astype(np.int64) for x in (anchor, positive, level)]
                    columns += [np.concatenate([ids[p] for p in places])]
                    columns += [np.concatenate([scores[i][p] for i, p in zip(row, places, strict=True)]).astype(np.int64)]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], _FOUND)

    return run


_FOUND = ["anchor_id", "positive_id", "positive_score", "candidate_id", "score"]
_FOUND_SCHEMA = ", ".join(f"{name} long" for name in _FOUND)


def _best_of_label(count: int):
    """The best other candidates with the anchor's label."""

    def select(rows, i, ids, labels, scores):
        anchor = rows.field("vec_id")[i].as_py()
        same = np.flatnonzero((labels == rows.field("label")[i].as_py()) & (ids != anchor))
        yield anchor, 0, 0, same[first_places(scores[same], count)], i

    return select


def _best_in_band(count: int, low: int, high: int):
    """For each positive of the anchor the best candidates of other labels within the band below it."""

    def select(rows, i, ids, labels, scores):
        anchor = rows.field("vec_id")[i].as_py()
        other = np.flatnonzero(labels != rows.field("label")[i].as_py())
        hundredfold = 100 * scores[other].astype(np.int64)
        for positive in rows.field("positives")[i].as_py():
            level = positive["score"]
            band = other[(low * level <= hundredfold) & (hundredfold <= high * level)]
            yield anchor, positive["candidate_id"], level, band[first_places(scores[band], count)], i

    return select


def mine_hard_negatives(
    embeddings: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90
) -> DataFrame:
    """`anchor_id, positive_id, rank, negative_id, positive_score, negative_score` for the rows that `anchors` selects.

    `embeddings` has `vec_id, embedding, label`. An anchor's positives are the `positives` other rows of its
    label with the highest scores. The negatives of each positive are the `negatives` rows of other labels with the highest
    scores of at least `low` and at most `high` percent of the positive's. Ties go to the smaller
    `vec_id`. All rows are candidates; a score is the inner product of the vectors in steps of 1/256.

    Rows with a null id or label, or with a vector that is null or has a null or non-finite component, take
    no part. Rows that share an id count as one. A shorter vector counts as ending in zeros. An anchor without positives, and a
    positive without negatives, give no row; an empty table gives an empty one.
    """
    vectors = stored(whole_vectors(embeddings, "label"), "whole_vectors")
    schema = "ids array<long>, labels array<long>, planes long, groups long, bits binary"
    labelled = vectors.withColumn("label", F.col("label").cast("long"))
    candidates = stored(in_blocks(labelled, BLOCK_CANDIDATES, "rows").mapInArrow(_planed, schema), "bit_planes")
    chosen = labelled.where(anchors)

    def scored(rows: DataFrame, select) -> DataFrame:
        blocks = stored(in_blocks(rows, BLOCK_ANCHORS, "anchors"), "anchor_blocks")
        return every_pair(blocks, candidates).mapInArrow(_scored(select), _FOUND_SCHEMA)

    best = ranked(scored(chosen, _best_of_label(positives)), ["anchor_id"], "candidate_id", "score", positives)
    lists = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("candidate_id", "score")).alias("positives"))
    found = scored(chosen.join(lists, "vec_id"), _best_in_band(negatives, low, high))
    return ranked(found, ["anchor_id", "positive_id"], "candidate_id", "score", negatives).select(
        "anchor_id", "positive_id", "rank", F.col("candidate_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
