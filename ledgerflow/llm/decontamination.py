"""Finds documents that hold test items, also when these were edited or paraphrased.

Three words that an item and a document have in the same order and nearly as close together are a seed. The
corpus is counted for the seeds of all items, and the rarer ones join documents to items. Seeds of one item that
stand near each other make a passage, which is aligned with the item word by word, and the best local
alignment decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.tables import join_checked, nested, stored, unnested
from ledgerflow.llm.text_hashes import CASELESS_VALUES, PUNCTUATION, Batches, ByteHasher, frugal, mixed, slices, text_bytes, word_bounds

#: The places of a seed's words. As one place may be left out on either side, words that were changed, added or
#: taken away hide no seed from its neighbours: all of an item must be broken up to hide it.
SEED_SHAPES = ((0, 1, 2), (0, 1, 3), (0, 2, 3))
#: The part of an item's seeds, the most common ones, that join nothing.
COMMON_PART = 0.1
#: Scores of the alignment: an equal word counts 1.
MISMATCH = GAP = 0.5
#: Bits of the sieve that keeps seeds of no item out of the join. They take 4 MB, however many items there are.
SIEVE_BITS = 1 << 25
_STEP = np.uint64(0x9E3779B97F4A7C15)
_TEXT = "id long, text_hash long"


def _hashed_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For some texts at a time: the first one's row, the hashes of all words, and the words before each text."""
    hasher = ByteHasher(CASELESS_VALUES)
    data, bounds = text_bytes(texts)
    for low, high in slices(bounds):
        part = data[bounds[low] : bounds[high]]
        hasher.load(part)
        starts, ends, before = word_bounds(part, bounds[low : high + 1] - bounds[low], PUNCTUATION)
        yield low, hasher.ranges(starts, ends), before


def _seeds(words: np.ndarray, shape: tuple[int, ...]) -> np.ndarray:
    """The hash of the words at the places of `shape`, from every word on."""
    n = max(0, len(words) - shape[-1])
    seeds = words[:n]
    for i in shape[1:]:
        seeds = mixed(seeds * _STEP + words[i : i + n])
    return seeds


def _seed_rows(sieve: bytes | None):
    """Texts to their seeds; with a sieve only to those that it lets through."""

    @frugal
    def run(batches: Batches) -> Batches:
        held = None if sieve is None else np.frombuffer(sieve, np.uint8)
        for batch in batches:
            for low, words, before in _hashed_slices(batch.column(2)):
                for shape in SEED_SHAPES:
                    seeds = _seeds(words, shape)
                    places = np.arange(len(seeds))
                    if held is not None:
                        bit = seeds & np.uint64(SIEVE_BITS - 1)
                        places = np.flatnonzero(held[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1)
                    row = np.searchsorted(before, places, "right") - 1
                    inside = places + shape[-1] < before[np.minimum(row + 1, len(before) - 1)]
                    row, places = row[inside], places[inside]
                    of = pa.array(row + low)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(of), batch.column(1).take(of), pa.array(seeds[places].view(np.int64)), pa.array(places - before[row])],
                        ["id", "text_hash", "seed", "place"],
                    )

    return run


@frugal
def _cut_words(batches: Batches) -> Batches:
    """Texts with a list of passages to one row for each passage, with the hashes of its words."""
    for batch in batches:
        passages = batch.column(3)
        for low, words, before in _hashed_slices(batch.column(2)):
            for i in range(len(before) - 1):
                own = words[before[i] : before[i + 1]].view(np.int64)
                wanted = passages[low + i].as_py()
                begins = [max(0, p["first"]) for p in wanted]
                parts = [own[b : p["end"]] for b, p in zip(begins, wanted, strict=True)]
                ends = np.cumsum([0, *map(len, parts)])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([batch.column(0)[low + i].as_py()] * len(parts), pa.int64()),
                        pa.array([batch.column(1)[low + i].as_py()] * len(parts), pa.int64()),
                        pa.array([p["item"] for p in wanted], pa.int64()),
                        pa.array(begins, pa.int64()),
                        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([own[:0], *parts]))),
                    ],
                    ["id", "text_hash", "item", "first", "words"],
                )


def may_hold(item: np.ndarray, passage: np.ndarray, least: float) -> bool:
    """Whether an alignment can reach `least`: each word that the item lacks costs as much as a gap at least."""
    gains = np.cumsum(np.append(0.0, np.where(np.isin(passage, item), 1.0, -min(GAP, MISMATCH))))
    return bool((gains - np.minimum.accumulate(gains)).max() >= least)


def local_alignment(left: np.ndarray, right: np.ndarray) -> tuple[float, int, int]:
    """The best local alignment of two word sequences: its score, and where in `right` it begins and ends.

    Linear gaps let a whole row be computed at once: the best way along the row is a running maximum.
    """

    def best(a: np.ndarray, b: np.ndarray) -> tuple[float, int]:
        slope = GAP * np.arange(len(b) + 1)
        row, top, end = np.zeros(len(b) + 1), 0.0, 0
        for word in a:
            new = np.maximum(row - GAP, 0)
            np.maximum(new[1:], row[:-1] + np.where(b == word, 1.0, -MISMATCH), out=new[1:])
            row = np.maximum.accumulate(new + slope) - slope
            at = int(row.argmax())
            if row[at] > top:
                top, end = float(row[at]), at
        return top, end

    score, end = best(left, right)
    return score, end - best(left[::-1], right[:end][::-1])[1], end


def _aligned(min_score: float):
    """Pairs of a passage and an item to those whose alignment reaches `min_score`."""

    @frugal
    def run(batches: Batches) -> Batches:
        for batch in batches:
            rows = []
            ids, items, firsts = (batch.column(i).to_pylist() for i in range(3))
            for i, (doc, item, first) in enumerate(zip(ids, items, firsts, strict=True)):
                passage, target = (batch.column(c)[i].values.to_numpy() for c in (3, 4))
                least = min_score * len(target)
                if may_hold(target, passage, least):
                    score, begin, end = local_alignment(target, passage)
                    if score >= least:
                        rows.append((doc, item, score / len(target), first + begin, first + end))
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            kinds = (pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                ["doc_id", "item_id", "score", "first_word", "end_word"],
            )

    return run


def _sieve(seeds: DataFrame) -> bytes:
    """A bit for the last digits of every seed."""
    bit = F.col("seed").bitwiseAND(F.lit(SIEVE_BITS - 1)) + 1
    parts = seeds.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    sieve = np.zeros(SIEVE_BITS // 8, np.uint8)
    for part, bits in parts.collect():
        sieve[(part - 1) * len(bits) : part * len(bits)] = np.frombuffer(bits, np.uint8)
    return sieve.tobytes()


def _rarer_seeds(item_seeds: DataFrame, found: DataFrame) -> DataFrame:
    """The seeds of each item that the corpus holds, but for the most common part of all its seeds."""
    counts = found.groupBy("seed").agg(F.count("*").alias("times"))
    item = Window.partitionBy("item")
    ranked = item_seeds.join(counts, "seed", "left").select(
        "*",
        F.row_number().over(item.orderBy(F.desc_nulls_last("times"), "seed", "place")).alias("turn"),
        F.count("*").over(item).alias("seeds"),
    )
    return ranked.where(F.col("times").isNotNull() & (F.col("turn") >= F.floor(F.col("seeds") * COMMON_PART))).drop("times", "turn", "seeds")


def _passages(hits: DataFrame, min_score: float) -> DataFrame:
    """The passages of each text that may hold an item, as a list.

    A passage reaches as far as an alignment through one of its seeds can and still have `min_score`. Where
    those of several seeds overlap, they are one.
    """
    slack = F.ceil(F.col("size") * (1 - min_score) / GAP) + 1
    keys = ["id", "text_hash", "item", "size"]
    inside = Window.partitionBy(*keys).orderBy("start")
    apart = F.col("start") - F.lag("start").over(inside) > F.col("size") + 2 * slack
    starts = hits.select(*keys, "start").distinct().withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int"))
    merged = starts.withColumn("run", F.sum("apart").over(inside)).groupBy(*keys, "run").agg(
        (F.min("start") - slack).alias("first"), (F.max("start") + F.col("size") + slack).alias("end")
    )
    return merged.groupBy("id", "text_hash").agg(F.collect_list(F.struct("item", "first", "end")).alias("passages"))


def _named(rows: DataFrame, id_column: str) -> DataFrame:
    """Texts with their id and hash; rows without an id or a text are left out."""
    named = rows.select(F.col(id_column).cast("long").alias("id"), F.xxhash64("text").alias("text_hash"), "text")
    return named.where("id is not null and text > ''")


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, min_score: float = 0.5) -> DataFrame:
    """`doc_id, item_id, score, first_word, end_word` for every document that holds a test item.

    `score` is the best local alignment of the item's words with a passage of the document, as a part of
    the item's length: 1 for a whole copy, less for each changed, added or missing word. The passage is
    given in words of the document, which are runs of letters and digits without regard to case.

    A seed is three of the item's words in order and within four places. A copy is found if it has more than
    `COMMON_PART` of the item's seeds: those that join nothing are fewer, so one of the others is among them. Items of
    fewer than three words, null texts and null ids match nothing.
    Repeated rows give one row, and an empty table on either side gives an empty one.
    """
    texts, whole = _named(docs, "doc_id"), F.array(F.struct(F.xxhash64("id", "text").alias("item"), F.lit(0).alias("first"), F.lit(1 << 40).alias("end")))
    tests = _named(benchmark, "item_id").distinct()
    cut = f"{_TEXT}, item long, first long, words array<long>"
    items = stored(tests.withColumn("passages", whole).mapInArrow(_cut_words, cut), "test_items").select(
        "item", F.col("id").alias("item_id"), "text_hash", F.col("words").alias("item_words")
    )
    seeds = f"{_TEXT}, seed long, place long"
    spots = tests.mapInArrow(_seed_rows(None), seeds).withColumnRenamed("id", "item_id").join(items, ["item_id", "text_hash"])
    item_seeds = stored(spots.select("item", "seed", "place", F.size("item_words").alias("size")), "item_seeds")
    found = stored(texts.mapInArrow(_seed_rows(_sieve(item_seeds)), seeds), "document_seeds")

    rare = stored(_rarer_seeds(item_seeds, found).withColumnRenamed("place", "item_place"), "rare_seeds")
    hits = join_checked(found, rare, "seed", "inner", 32).withColumn("start", F.col("place") - F.col("item_place"))
    passages = stored(_passages(hits, min_score), "passages")
    held = join_checked(texts, passages, ["id", "text_hash"], "inner", 48 + 24 * F.size("passages"))
    words = stored(held.select("id", "text_hash", "text", "passages").mapInArrow(_cut_words, cut), "passage_words")
    pairs = join_checked(words, items, "item", "inner", 40 + 8 * F.size("item_words")).select("id", "item_id", "first", "words", "item_words")
    schema = "doc_id long, item_id long, score double, first_word long, end_word long"
    best = F.max_by(F.struct("score", "first_word", "end_word"), F.struct("score", -F.col("first_word")))
    aligned = pairs.mapInArrow(_aligned(min_score), schema)
    return aligned.groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", "best.*")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, min_score: float = 0.5) -> DataFrame:
    """The documents that hold no test item, with all their columns."""
    found = stored(contaminated_documents(docs, benchmark, min_score).select(F.col("doc_id").alias("holds_item")).distinct(), "contaminated")
    rows = docs.select(nested(docs).alias("doc"))
    return join_checked(rows, found, F.col("doc.doc_id") == F.col("holds_item"), "left_anti", 24).select(*unnested(docs))
