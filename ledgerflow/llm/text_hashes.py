"""Hashes of every part of a batch of texts, computed with numpy inside Spark tasks.

A `ByteHasher` hashes any byte range of a buffer in constant time from running sums, so words and
windows of a whole batch take a few vector operations.
"""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa

#: Texts are handled in slices of about this many bytes, which bounds the working memory of a task.
SLICE_BYTES = 1 << 18

_ODD = np.uint64(0x9E3779B97F4A7C15)
#: Bytes that separate words: ASCII white space, or every ASCII character but letters and digits.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A 64-bit value for each byte; the second table reads A-Z as a-z.
BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * _ODD)
CASELESS_VALUES = BYTE_VALUES.copy()
CASELESS_VALUES[65:91] = BYTE_VALUES[97:123]


class ByteHasher:
    """Range hashes of byte buffers: equal ranges have equal hashes wherever they stand."""

    #: Powers of the base and of its inverse, long enough for a slice. A hasher has longer ones while it lasts.
    powers = inverse = np.ones(1, np.uint64)

    def __init__(self, values: np.ndarray = BYTE_VALUES):
        self.values = values

    def load(self, data: np.ndarray) -> None:
        if len(data) >= len(self.powers):
            n = max(len(data), 2 * SLICE_BYTES) + 1
            back = np.uint64(pow(int(_ODD), -1, 1 << 64))
            ones = np.ones(n, np.uint64)
            ones[1:] = _ODD
            keeper = self if len(data) > 2 * SLICE_BYTES else ByteHasher
            keeper.powers = np.cumprod(ones)
            ones[1:] = back
            keeper.inverse = np.cumprod(ones)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.values[data] * self.powers[: len(data)], out=self.sums[1:])

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.inverse[starts])

    def windows(self, size: int) -> np.ndarray:
        """The hash of the window at every place where one fits."""
        n = max(0, len(self.sums) - size)
        return mixed((self.sums[size:] - self.sums[:n]) * self.inverse[:n])


Batches = Iterator[pa.RecordBatch]


def frugal(run: Callable[[Batches], Batches]) -> Callable[[Batches], Batches]:
    """A task function that hands freed memory back to the system before it starts and when it ends.

    Python workers live on between tasks, and without this so does what their allocators have gathered. The
    function of the task before, with all that it refers to, is only freed by the garbage collector.
    """

    def hand_back() -> None:
        gc.collect()
        pa.default_memory_pool().release_unused()
        if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
            trim(0)

    @wraps(run)
    def wrapped(batches: Batches) -> Batches:
        hand_back()
        try:
            yield from run(batches)
        finally:
            hand_back()

    return wrapped


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column end to end, and where each text begins; null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[bounds[0] : bounds[-1]] if len(bounds) else whole[:0], bounds - bounds[0]


def slices(bounds: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about `limit` bytes together; a longer text stands alone."""
    first = 0
    while first < len(bounds) - 1:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1)
        yield first, last
        first = last


def pieces(batch: pa.RecordBatch, texts: int, limit: int = 4 * SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """A batch in parts whose texts have about `limit` bytes together, so that results leave the task as they are made."""
    _, bounds = text_bytes(batch.column(texts))
    for first, last in slices(bounds, limit):
        yield batch.slice(first, last - first)


def word_bounds(
    data: np.ndarray, bounds: np.ndarray, breaks: np.ndarray = WHITE_SPACE
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and for each text (and one beyond) the number of words before it.

    Words are what the bytes marked in `breaks` and the ends of texts separate.
    """
    solid = np.zeros(len(data) + 2, bool)
    solid[1:-1] = ~breaks[data]
    first, last = solid[1:-1] & ~solid[:-2], solid[1:-1] & ~solid[2:]
    cuts = bounds[(bounds > 0) & (bounds < len(data))]
    first[cuts] = solid[cuts + 1]
    last[cuts - 1] = solid[cuts]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def shingle_sets(column: pa.Array, words: int, hasher: ByteHasher) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of `words` words, A-Z read as a-z.

    A text with fewer words has one run, the whole sequence; one without words has none.
    """
    data, bounds = text_bytes(column)
    for first, last in slices(bounds):
        part = data[bounds[first] : bounds[last]]
        inner = bounds[first : last + 1] - bounds[first]
        hasher.load(part)
        starts, ends, before = word_bounds(part, inner)
        each = hasher.ranges(starts, ends)
        runs = each.copy()
        for i in range(1, min(words, len(runs))):
            runs[:-i] = mixed(runs[:-i] * _ODD + each[i:])
        for a, b in zip(before[:-1].tolist(), before[1:].tolist(), strict=True):
            if b - a >= words:
                yield np.unique(runs[a : b - words + 1])
            elif b > a:
                whole = each[a : a + 1]
                for i in range(a + 1, b):
                    whole = mixed(whole * _ODD + each[i : i + 1])
                yield mixed(whole + np.uint64(b - a))
            else:
                yield each[:0]
