"""Removes passages that an earlier document already holds, down to the single byte.

Every place of a text where `width` bytes follow begins a window. Windows are sorted only as deep as they
are long, most significant digit first, and those that stay together to the last digit are equal. The
first digit deals the windows out over the cluster: it is the least hash of any short gram within the
window, which neighbouring windows mostly share, so a whole run of them travels as one piece of text.
Windows around a gram that very many texts hold are dealt out by fingerprints of their own instead.
Most windows then prove to be alone by a fingerprint of the whole. The later digits are fingerprints of
successive parts of the window; after each of them, windows that only one document holds drop out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.tables import bind, join_checked, nested, stored, unnested
from ledgerflow.llm.text_hashes import SLICE_BYTES, ByteHasher, frugal, mixed, text_bytes

#: Bytes of a gram of the first digit. Longer ones are less often common to many texts.
GRAM = 12
#: Texts whose equal runs are merged before they are sent, in bytes.
BLOCK_BYTES = 8 << 20
#: Windows that one group sorts, on average. The number of groups follows from the corpus.
GROUP_WINDOWS = 1 << 19
#: Windows with the same first digit from which on they no longer go to one group.
DIGIT_WINDOWS = GROUP_WINDOWS // 2


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every `width` neighbours."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[: len(values) - (width - reach)], values[width - reach :]) if width > reach else values


def _runs(data: np.ndarray, bounds: np.ndarray, width: int, hasher: ByteHasher) -> Iterator[tuple[np.ndarray, ...]]:
    """First byte, end, first digit and fingerprint of each run of windows with the same first digit.

    The hasher stays loaded with the slice that begins at the last value, the slice's first byte.
    """
    for base in range(0, len(data), SLICE_BYTES):
        part = data[base : base + SLICE_BYTES + width - 1]
        if len(part) < width:
            return
        hasher.load(part)
        digit = _least(hasher.windows(GRAM), width - GRAM + 1)
        inside = np.ones(len(digit) + 2, bool)
        inside[[0, -1]] = False
        first, last = np.searchsorted(bounds, [base + 1, base + len(part)])
        for end in (bounds[first:last] - base).tolist():
            inside[max(0, end - width + 1) + 1 : end + 1] = False
        inside[-1] = False
        same = digit[1:] == digit[:-1]
        begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
        begins[1:] |= inside[2:-1] & ~same
        ends[:-1] |= inside[1:-2] & ~same
        starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + width
        yield starts + base, stops + base, digit[starts], hasher.ranges(starts, stops), base


def _digit_counts(width: int, share: float):
    """How many windows of a batch have each first digit, if these are at least `share` of its bytes."""

    @frugal
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = ByteHasher()
        for batch in batches:
            data, bounds = text_bytes(batch.column(0))
            found = [(digits, stops - starts - width + 1) for starts, stops, digits, *_ in _runs(data, bounds, width, hasher)]
            if found:
                digits, counts = (np.concatenate(x) for x in zip(*found, strict=True))
                names, which = np.unique(digits, return_inverse=True)
                n = np.bincount(which, counts, len(names)).astype(np.int64)
                often = n >= share * len(data)
                yield pa.RecordBatch.from_arrays([pa.array(names[often].view(np.int64)), pa.array(n[often])], ["digit", "n"])

    return run


def _common_digits(texts: DataFrame, width: int, size: int) -> np.ndarray:
    """The first digits of at least `DIGIT_WINDOWS` windows, sorted; some may have only half as many.

    A batch leaves out digits that are rare in it. All batches together leave out less than half of
    `DIGIT_WINDOWS` for any digit, so none of the common ones is missed.
    """
    half = DIGIT_WINDOWS / 2
    counts = texts.select("text").mapInArrow(_digit_counts(width, half / max(1, size)), "digit long, n long")
    common = counts.groupBy("digit").agg(F.sum("n").alias("n")).where(F.col("n") >= half).select("digit")
    return np.sort(np.array([r.digit for r in common.collect()], np.int64).view(np.uint64))


def _places(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Every place of runs that begin at `starts`."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def _repeats(docs: np.ndarray, high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Which windows a lesser document holds too, by two fingerprints."""
    order = np.lexsort((low, high))
    heads = np.flatnonzero(np.append(True, (np.diff(high[order]) != 0) | (np.diff(low[order]) != 0))[: len(order)])
    repeats = np.zeros(len(docs), bool)
    if len(order):
        least = np.minimum.reduceat(docs[order], heads)
        repeats[order] = docs[order] > np.repeat(least, np.diff(np.append(heads, len(order))))
    return repeats


def _pack(*columns: np.ndarray, text: bytes) -> bytes:
    """Number columns and a text as one compressed value; equal bytes of the numbers lie together."""
    parts = [np.diff(c, prepend=0).astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes() for c in columns]
    return zstandard.compress(np.int64(len(columns[0])).tobytes() + b"".join(parts) + text, 3)


def _unpack(value: bytes, columns: int) -> tuple[list[np.ndarray], np.ndarray]:
    raw = np.frombuffer(zstandard.decompress(value), np.uint8)
    n = int(raw[:8].view(np.int64)[0])
    sizes = [raw[8 + 8 * n * i : 8 + 8 * n * (i + 1)].reshape(8, n).T.copy().view(np.int64)[:, 0] for i in range(columns)]
    return [np.cumsum(c) for c in sizes], raw[8 + 8 * n * columns :]


def _gather(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The given ranges of `data` end to end."""
    shift = np.repeat(starts - np.concatenate(([0], np.cumsum(sizes)[:-1])), sizes)
    return data[shift + np.arange(len(shift))]


def _by_group(group: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(group, kind="stable")
    names, firsts = np.unique(group[order], return_index=True)
    return zip(names.tolist(), np.split(order, firsts[1:]), strict=True) if len(names) else iter(())


def _sent_runs(width: int, groups: int, common: np.ndarray):
    """Texts to runs of windows, packed by the group that their first digit names.

    Windows with a `common` first digit go one by one, as two fingerprints, to the group that these name.

    Of equal runs in different documents of a block only those of the least document are sent with their
    text. The others are repeats already, and only their places go along, with a negative size.
    """

    def block(data: np.ndarray, bounds: np.ndarray, ids: np.ndarray, hasher: ByteHasher) -> Iterator[pa.RecordBatch]:
        found, single = [], [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for starts, stops, digits, prints, base in _runs(data, bounds, width, hasher):
            alone = np.isin(digits, common)
            if alone.any():
                place = _places(starts[alone] - base, (stops - starts)[alone] - width + 1)
                halves = hasher.ranges(place, place + width // 2), hasher.ranges(place + width // 2, place + width)
                single.append((place + base, *(x.view(np.int64) for x in halves)))
            found.append([x[~alone] for x in (starts, stops, digits, prints)])
        if not found:
            return
        starts, stops, digits, prints = (np.concatenate(x) for x in zip(*found, strict=True))
        holder = np.searchsorted(bounds, starts, "right") - 1
        docs, at = ids[holder], starts - bounds[holder]
        order = np.argsort(prints)
        fresh = np.ones(len(order), bool)
        fresh[1:] = (prints[order][1:] != prints[order][:-1]) | (digits[order][1:] != digits[order][:-1])
        heads = np.flatnonzero(fresh)
        least = np.empty(len(order), np.int64)
        if len(order):
            least[order] = np.repeat(np.minimum.reduceat(docs[order], heads), np.diff(np.append(heads, len(order))))
        sizes = np.where(docs > least, starts - stops, stops - starts)
        group = (mixed(digits) % np.uint64(groups)).astype(np.int64)

        place, high, low = (np.concatenate(x) for x in zip(*single, strict=True))
        holder = np.searchsorted(bounds, place, "right") - 1
        owner, within = ids[holder], place - bounds[holder]
        known = _repeats(owner, high, low)
        ends = np.flatnonzero(np.append(np.diff(place[known]) != 1, True)[: known.sum()])
        heads = np.append(0, ends[:-1] + 1)[: len(ends)]
        docs, at = np.append(docs, owner[known][heads]), np.append(at, within[known][heads])
        sizes = np.append(sizes, within[known][heads] - within[known][ends] - width)
        group = np.append(group, (mixed(owner[known][heads].astype(np.uint64)) % np.uint64(groups)).astype(np.int64))
        names, packed, kinds = [], [], []
        for name, rows in _by_group(group):
            sent = rows[sizes[rows] > 0]
            text = _gather(data, starts[sent], sizes[sent]).tobytes()
            names.append(name)
            packed.append(_pack(docs[rows], at[rows], sizes[rows], text=text))
            kinds.append(False)
        owner, within, high, low = (x[~known] for x in (owner, within, high, low))
        for name, rows in _by_group((mixed((high ^ low).view(np.uint64)) % np.uint64(groups)).astype(np.int64)):
            names.append(name)
            packed.append(_pack(owner[rows], within[rows], high[rows], low[rows], text=b""))
            kinds.append(True)
        columns = [pa.array(names, pa.int64()), pa.array(packed, pa.binary()), pa.array(kinds, pa.bool_())]
        yield pa.RecordBatch.from_arrays(columns, ["part", "runs", "single"])

    @frugal
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = ByteHasher()
        held: list[pa.RecordBatch] = []
        size = 0

        def flush() -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(held).combine_chunks()
            data, bounds = text_bytes(pa.concat_arrays([b.column(1).cast(pa.large_string()) for b in held]))
            yield from block(data, bounds, table.column(0).to_numpy(), hasher)

        for batch in batches:
            step = max(1, batch.num_rows * BLOCK_BYTES // max(1, batch.nbytes))
            for first in range(0, batch.num_rows, step):
                held.append(batch.slice(first, step))
                size += held[-1].nbytes
                if size >= BLOCK_BYTES:
                    yield from flush()
                    held, size = [], 0
        if held:
            yield from flush()

    return run


def _sorted_out(live: np.ndarray, keys: np.ndarray, docs: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, ...]:
    """One pass: split every group of windows by the next digit and drop those within one document.

    Returns the windows that are left, their new groups, and the least document of each one's group.
    """
    joint = keys ^ mixed(group.astype(np.uint64))
    order = np.argsort(joint)
    new = np.ones(len(order), bool)
    new[1:] = (joint[order][1:] != joint[order][:-1]) | (group[order][1:] != group[order][:-1])
    heads = np.flatnonzero(new)
    sizes = np.diff(np.append(heads, len(order)))
    held = docs[live[order]]
    least, most = np.minimum.reduceat(held, heads), np.maximum.reduceat(held, heads)
    stays = np.repeat(least < most, sizes)
    return live[order][stays], np.repeat(np.arange(len(heads)), sizes)[stays], np.repeat(least, sizes)[stays]


def _shared(keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """The windows that may have an equal one in another document, by the leading bits of a fingerprint.

    The other bits give way to the window's number, so that plain numbers are sorted.
    """
    bits = np.uint64(len(keys).bit_length())
    packed = np.sort((keys >> bits << bits) | np.arange(len(keys), dtype=np.uint64))
    order = (packed & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    packed >>= bits
    heads = np.flatnonzero(np.append(True, packed[1:] != packed[:-1]))
    held = docs[order]
    shared = np.minimum.reduceat(held, heads) < np.maximum.reduceat(held, heads)
    return np.sort(order[np.repeat(shared, np.diff(np.append(heads, len(order))))])


def _repeated(width: int):
    """The windows of one group to the byte ranges that an earlier document holds too."""
    digits = [(0, width // 2), (width // 2, width)]

    def run(table: pa.Table) -> pa.Table:
        none = np.zeros(0, np.int64)
        columns, texts, single = [[none] * 3], [], [[none] * 4]
        for value, alone in zip(table.column("runs"), table.column("single").to_pylist(), strict=True):
            numbers, text = _unpack(value.as_py(), 4 if alone else 3)
            (single if alone else columns).append(numbers)
            texts.append(text)
        docs, at, high, low = (np.concatenate(x) for x in zip(*single, strict=True))
        known = _repeats(docs, high, low)
        out = [(docs[known], at[known], at[known] + width)]
        docs, at, sizes = (np.concatenate(x) for x in zip(*columns, strict=True))
        known = sizes < 0
        out.append((docs[known], at[known], at[known] - sizes[known]))
        docs, at, sizes = docs[~known], at[~known], sizes[~known]
        if len(docs):
            counts = sizes - width + 1
            shift = np.cumsum(sizes) - sizes
            run_of = np.repeat(np.arange(len(docs)), counts)
            within = np.arange(len(run_of)) - np.repeat(np.cumsum(counts) - counts, counts)
            place, owner = shift[run_of] + within, docs[run_of]
            hasher = ByteHasher()
            hasher.load(np.concatenate(texts))
            live = _shared(hasher.ranges(place, place + width), owner)
            group, least = np.zeros(len(live), np.int64), owner[live]
            for begin, end in digits:
                if len(live):
                    keys = hasher.ranges(place[live] + begin, place[live] + end)
                    live, group, least = _sorted_out(live, keys, owner, group)
            hits = np.sort(live[owner[live] > least])
            if len(hits):
                new = np.ones(len(hits), bool)
                new[1:] = (np.diff(hits) > 1) | (np.diff(run_of[hits]) > 0)
                heads = np.flatnonzero(new)
                lasts = hits[np.append(heads[1:], len(hits)) - 1]
                start = at[run_of[hits[heads]]] + within[hits[heads]]
                out.append((owner[hits[heads]], start, start + lasts - hits[heads] + width))
        return pa.table([np.concatenate(x) for x in zip(*out, strict=True)], ["doc_id", "first", "stop"])

    return run


@frugal
def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Overlapping and touching ranges of a document to the maximal ones."""
    for batch in batches:
        spans = []
        for ranges in batch.column(1):
            first, stop = (ranges.values.field(i).to_numpy() for i in (0, 1))
            order = np.argsort(first, kind="stable")
            first, reach = first[order], np.maximum.accumulate(stop[order])
            new = np.append(True, first[1:] > reach[:-1])
            last = np.append(np.flatnonzero(new)[1:], len(first)) - 1
            spans.append(np.column_stack([first[new], reach[last]]).ravel())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.list_(pa.int64()))], ["doc_id", "spans"])


def _outside(text: Column, spans: Column) -> Column:
    """The bytes of a text that lie in none of its spans. Written as hex digits, any number of pieces joins at once."""

    def piece(data: Column, i: Column) -> Column:
        start = F.coalesce(F.get(spans, 2 * i - 1), F.lit(0))
        stop = F.coalesce(F.get(spans, 2 * i), F.octet_length(data))
        return F.hex(F.substring(data, (start + 1).cast("int"), (stop - start).cast("int")))

    whole = text.cast("binary")
    gaps = F.sequence(F.lit(0), (F.size(spans) / 2).cast("int"))
    rest = bind(whole, lambda data: F.unhex(F.array_join(F.transform(gaps, lambda i: piece(data, i)), "")))
    return F.when(spans.isNull(), whole).otherwise(rest)


def _dealt_windows(numbered: DataFrame, width: int) -> DataFrame:
    """`part, runs, single`: all windows, packed by the group that finds the equal ones among them."""
    size = numbered.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(1, math.ceil(size / GROUP_WINDOWS))
    common = _common_digits(numbered, width, size)
    return numbered.mapInArrow(_sent_runs(width, groups, common), "part long, runs binary, single boolean")


def repeated_spans(docs: DataFrame, width: int = 50) -> DataFrame:
    """`doc_id, spans`: for each document with repeats, the maximal byte ranges to remove.

    `spans` lists first byte and end of each range in turn. A range is covered by strings of `width`
    bytes that each also begin in a document with a smaller `doc_id`.
    """
    numbered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null and text > ''")
    ranges = _dealt_windows(numbered, width).groupBy("part").applyInArrow(_repeated(width), "doc_id long, first long, stop long")
    by_doc = ranges.groupBy("doc_id").agg(F.collect_list(F.struct("first", "stop")).alias("ranges"))
    return stored(by_doc.mapInArrow(_merged, "doc_id long, spans array<long>"), "repeated_spans")


def drop_repeated_windows(docs: DataFrame, width: int = 50) -> DataFrame:
    """Remove every byte covered by a `width`-byte string that a smaller `doc_id` holds too.

    Returns the columns of `docs` with `n_bytes`, `spans` (first byte and end of each maximal removed
    range, in turn; null without any) and `kept_bytes`, the remaining bytes, which need not be valid
    text where a cut falls inside a character. All strings are judged on the input.

    A null text counts as empty, a null `doc_id` is compared with nothing, and matches never cross
    documents. Rows that repeat a `doc_id` are one document: a byte goes where any of them has a repeat.
    An empty table gives an empty one.
    """
    found = repeated_spans(docs, width).withColumnRenamed("doc_id", "repeats_in")
    rows = docs.select(nested(docs).alias("doc"))
    joined = join_checked(rows, found, F.col("doc.doc_id") == F.col("repeats_in"), "left", 48 + 8 * F.size("spans"))
    text = F.coalesce("doc.text", F.lit(""))
    return joined.select(
        *unnested(docs, leave_out=("n_bytes", "spans", "kept_bytes")),
        F.octet_length(text).cast("long").alias("n_bytes"),
        "spans",
        _outside(text, F.col("spans")).alias("kept_bytes"),
    )
