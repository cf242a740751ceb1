"""Finds passages in which the same words come round again and again, and keeps one round of each.

A run is a stretch of words that repeats with some period. Inside a run, whatever is picked by the words alone is
picked again one period later: at each scale the least hash of a window of word groups, if a group is at
least as long as the period. Equal minima that follow each other at a distance of the scale thus name every
run, and each is extended from there word by word. Periods too short for this are found by comparing the text
with itself at each distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ledgerflow.llm.tables import nested, unnested
from ledgerflow.llm.text_hashes import ByteHasher, frugal, mixed, slices, text_bytes, word_bounds

#: A run has at least this many words and this many rounds.
RUN_WORDS, RUN_ROUNDS = 6, 4
#: Periods up to this one are compared directly. The scales double from here.
SHORT_PERIOD = 8

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _stretches(same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First place and end of each stretch of true values."""
    edges = np.diff(np.concatenate(([0], same.view(np.int8), [0])))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The places that hold the least value of any `width` neighbours, the first one of equal values."""
    if len(values) < width:
        return np.zeros(0, np.int64)
    place, least = np.arange(len(values)), values
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        left, right = least[:-step], least[step:]
        later = right < left
        place, least = np.where(later, place[step:], place[:-step]), np.where(later, right, left)
        reach += step
    return np.unique(place)


def _extended(words: np.ndarray, place: int, period: int) -> tuple[int, int]:
    """The maximal stretch around `place` in which each word equals the one a period later, as first word and end."""

    def matching(ahead: np.ndarray, behind: np.ndarray) -> int:
        done, step = 0, 64
        while done < len(ahead):
            differs = ahead[done : done + step] != behind[done : done + step]
            if differs.any():
                return done + int(differs.argmax())
            done, step = done + step, 2 * step
        return len(ahead)

    forth = matching(words[place + period :], words[place : len(words) - period])
    back = matching(words[:place][::-1], words[period : place + period][::-1])
    return place - back, place + forth + period


def word_runs(words: np.ndarray, longest: int | None = None) -> np.ndarray:
    """`first word, end, period` of every run in a sequence of word numbers, in that order.

    A run has the smallest period that fits it, and no neighbouring word continues it. `longest` is a length that
    no run exceeds.
    """
    longest = len(words) if longest is None else longest
    found = [np.zeros((0, 3), np.int64)]
    for period in range(1, min(SHORT_PERIOD, longest // RUN_ROUNDS) + 1):
        starts, ends = _stretches(words[period:] == words[:-period])
        found.append(np.column_stack([starts, ends + period, np.full(len(starts), period)]))
    groups, size = words, 1
    while RUN_ROUNDS * (size + 1) <= longest:
        # Each pass doubles the groups of words, whose hashes come from those of their halves.
        groups, size = mixed(groups[:-size] * _STEP + groups[size:]), 2 * size
        if size <= SHORT_PERIOD:
            continue
        picked = _window_minima(groups, size // 2)
        order = picked[np.lexsort((picked, groups[picked]))]
        period = np.diff(order)
        equal = (groups[order[1:]] == groups[order[:-1]]) & (period > size // 2) & (period <= size)
        reached: dict[int, int] = {}
        for place, length in sorted(zip(order[:-1][equal].tolist(), period[equal].tolist(), strict=True)):
            if place >= reached.get(length, 0):
                first, end = _extended(words, place, length)
                reached[length] = end - length
                found.append(np.array([[first, end, length]]))
    runs = np.concatenate(found)
    lengths = runs[:, 1] - runs[:, 0]
    runs = runs[lengths >= np.maximum(RUN_WORDS, RUN_ROUNDS * runs[:, 2])]
    # A multiple of the smallest period fits the same stretch; the smallest comes first.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.append(True, (np.diff(runs[:, :2], axis=0) != 0).any(axis=1))[: len(runs)]
    runs = runs[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _numbered_words(hashes: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of several texts in one sequence, parted by words that occur nowhere else, and where each text begins."""
    texts = len(before) - 1
    starts = before[:-1] + np.arange(texts)
    words = np.zeros(len(hashes) + texts, np.uint64)
    own = np.ones(len(words), bool)
    own[starts[1:] - 1] = False
    own[-1:] = False
    words[own] = hashes
    words[~own] = mixed(np.arange(1, texts + 1, dtype=np.uint64) * _STEP) ^ np.uint64(0xA5A5A5A5A5A5A5A5)
    return words, starts


@frugal
def _collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents to their runs and to what is left with one round of each."""
    hasher = ByteHasher()
    for batch in batches:
        docs = batch.column(0)
        data, bounds = text_bytes(docs.field("text"))
        for first, last in slices(bounds):
            part, inner = data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
            hasher.load(part)
            begins, ends, before = word_bounds(part, inner)
            words, starts = _numbered_words(hasher.ranges(begins, ends), before)
            counts = np.diff(before)
            runs = word_runs(words, int(counts.max()))
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, runs[:, 0] + runs[:, 2], 1)
            np.add.at(change, runs[:, 1], -1)
            stays = np.cumsum(change)[:-1] == 0
            texts = []
            for place, count, word in zip(starts.tolist(), counts.tolist(), before.tolist(), strict=False):
                kept = np.flatnonzero(stays[place : place + count]) + word
                texts.append(_joined(part, begins[kept], ends[kept]))
            holder = np.searchsorted(starts, runs[:, 0], "right") - 1
            fields = [runs[:, 0] - starts[holder], runs[:, 1] - runs[:, 0], runs[:, 2]]
            each = pa.StructArray.from_arrays([pa.array(f) for f in fields], ["start", "length", "period"])
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(holder, np.arange(last - first + 1)), pa.int32()), each)
            columns = [docs.slice(first, last - first), pa.array(counts), lists, pa.array(texts, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc", "n_words", "runs", "collapsed"])


def _joined(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> bytes:
    """The given words with one blank between them."""
    if not len(begins):
        return b""
    sizes = ends - begins + 1
    stops = np.cumsum(sizes)
    at = np.arange(stops[-1]) + np.repeat(begins - stops + sizes, sizes)
    out = data[np.minimum(at, len(data) - 1)]
    out[stops - 1] = 32
    return out[:-1].tobytes()


def collapse_periodic_runs(docs: DataFrame) -> DataFrame:
    """Add `n_words, runs, collapsed` to documents: their periodic runs, and the text with one round of each.

    Words are what ASCII white space separates. A run is a stretch of at least 6 words that goes round at
    least 4 times, the last round possibly cut short, with the smallest period that fits; no neighbouring word
    continues it. `runs` lists `start` (counted in words from 0), `length` and `period` by start, then period.
    `collapsed` has the words that lie in no run after its first round, with one blank between them.

    A null text counts as empty and has no words and no runs. Repeated rows are treated each for itself; columns
    named like the new ones are replaced; an empty table gives an empty one.
    """
    rows = docs.select(nested(docs).alias("doc"))
    schema = T.StructType(list(rows.schema)).add("n_words", T.LongType())
    run = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])
    found = rows.mapInArrow(_collapsed, schema.add("runs", T.ArrayType(run)).add("collapsed", T.StringType()))
    new = ("n_words", "runs", "collapsed")
    return found.select(*unnested(docs, leave_out=new), *new)
