"""Packs documents into training sequences of equal length with a steady mixture of sources.

Each source is a queue. In every window each queue is credited with its share of the window's tokens and
sends documents as long as its credit lasts; what it can't spend on the next document is carried into
the next window. A document is thus sent in the window in which its queue's credit first reaches the
document's end, so the window follows from the tokens queued up to there, and every part of the corpus
computes its own windows. The windows end to end are then cut into sequences.
"""

from __future__ import annotations

import math
import os
import string
import struct
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.tables import join_checked, stored
from ledgerflow.llm.text_hashes import frugal, slices, text_bytes

SEQUENCE_TOKENS = 4096
#: Tokens over which the mixture is held: 64 sequences.
WINDOW_TOKENS = 64 * SEQUENCE_TOKENS
END_OF_TEXT = 2
#: Texts are encoded in slices of about this many bytes; a word that recurs within one is looked up once.
ENCODED_BYTES = 1 << 20
#: Distinct words whose ids a task remembers. They are forgotten when it ends, as the next texts bring mostly new ones.
CACHED_WORDS = 500_000


class WordEncoder:
    """Token ids of texts, as unsigned little-endian 32-bit numbers.

    The tokenizer splits at blanks and between letters and the signs after them, and reads capitals as small
    letters, so the ids of a text are those of its parts, and most parts have been met before.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        # The model reads a letter beyond ASCII as the signs that stand for its bytes.
        accented = [chr(c) for c in range(0x80, 0x100) if chr(c).isalpha()]
        self.byte_signs = str.maketrans({c: self.tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in accented})

    def encode(self, texts: list[str]) -> list[bytes]:
        parts = [text.replace("\n", " ").split(" ") for text in texts]
        words = set().union(*parts)
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        known, others = self.known, []
        for word in words.difference(known):
            letters = word.rstrip(string.punctuation)
            if not letters.isalpha() or not (letters.isascii() or max(letters) < "\u0100"):
                others.append(word)
                continue
            stem = letters.lower()
            code = known.get(stem) or self._letters(stem)
            if len(letters) < len(word):
                signs = word[len(letters) :]
                code += known.get(signs) or self._signs(signs)
            known[word] = code
        for word, code in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False), strict=True):
            known[word] = _packed(code.ids)
        return [b"".join(map(known.__getitem__, p)) for p in parts]

    def _letters(self, stem: str) -> bytes:
        """Small Latin letters are one word to the tokenizer and need none of its preparation."""
        spelt = stem if stem.isascii() else stem.translate(self.byte_signs)
        code = self.known[stem] = _packed([t.id for t in self.tokenizer.model.tokenize(spelt)])
        return code

    def _signs(self, signs: str) -> bytes:
        code = self.known[signs] = _packed(self.tokenizer.encode(signs, add_special_tokens=False).ids)
        return code


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


_encoders: dict[str, WordEncoder] = {}


def _encoded(path: str, end_id: int):
    """Texts to token ids, with `end_id` after each text."""

    @frugal
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoders.get(path) or _encoders.setdefault(path, WordEncoder(path))
        end = end_id.to_bytes(4, "little")
        try:
            for batch in batches:
                _, bounds = text_bytes(batch.column(2))
                for first, last in slices(bounds, ENCODED_BYTES):
                    rows = batch.slice(first, last - first)
                    ids = [code + end for code in encoder.encode(rows.column(2).fill_null("").to_pylist())]
                    yield pa.RecordBatch.from_arrays(
                        [rows.column(0), rows.column(1), pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary())],
                        ["doc_id", "source", "tokens", "token_ids"],
                    )
        finally:
            encoder.known.clear()

    return run


def _with_starts(rows: DataFrame, group: str, block: Column, order: list[str], name: str) -> DataFrame:
    """Add the `tokens` of all rows before each one in its group.

    The sum runs within blocks, and a short second sum over the blocks' totals joins them, so no task
    holds a whole group.
    """
    inner = Window.partitionBy(group, "block").orderBy(*order)
    summed = rows.withColumn("block", block).withColumn("inner", F.sum("tokens").over(inner) - F.col("tokens"))
    totals = summed.groupBy(group, "block").agg(F.sum("tokens").alias("total"))
    over = Window.partitionBy(group).orderBy("block")
    before = totals.select(group, "block", (F.sum("total").over(over) - F.col("total")).alias("before"))
    started = summed.join(before, [group, "block"]).withColumn(name, F.col("before") + F.col("inner"))
    return started.drop("block", "inner", "before")


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    shares: dict[str, float] | None = None,
    sequence_tokens: int = SEQUENCE_TOKENS,
    window_tokens: int = WINDOW_TOKENS,
    end_id: int = END_OF_TEXT,
) -> DataFrame:
    """Pack all documents into sequences; one row for each piece of a document in a sequence.

    `doc_id, source`; `start, length`: the piece's place among its document's ids; `doc_tokens`: how many
    ids the document has; `sequence_id, offset`: where the piece stands; `token_ids`: its ids as unsigned
    little-endian 32-bit numbers. Every sequence but the last is full.

    `shares` gives sources their parts of each window; by default, and for sources it leaves out, a source
    has its part of the corpus. A source that runs out leaves its room to the others.

    A null text is an empty one and has `end_id` alone. A null source is a queue of its own. Repeated rows
    are packed each for itself; an empty table gives an empty one.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), "text")
    schema = "doc_id long, source string, tokens long, token_ids binary"
    encoded = stored(
        texts.mapInArrow(_encoded(tokenizer_path, end_id), schema).withColumn("row", F.monotonically_increasing_id()),
        "encoded_documents",
    )
    rows = encoded.select("row", F.xxhash64("doc_id").alias("turn"), F.struct("source").alias("queue"), "tokens")
    count, total = rows.agg(F.count("*"), F.coalesce(F.sum("tokens"), F.lit(0))).first()
    blocks = math.ceil(math.sqrt(count)) or 1

    own = F.col("queued") / F.lit(max(1, total))
    given = F.lit(None).cast("double")
    if shares:
        whole = sum(shares.values())
        given = F.element_at(F.create_map(*[F.lit(x) for k, v in shares.items() for x in (k, v / whole)]), F.col("queue.source"))
    queues = rows.groupBy("queue").agg(F.sum("tokens").alias("queued")).select(
        "queue", (F.coalesce(given, own) * window_tokens).alias("credit")
    )
    # Queues are in an order that mixes a source's documents, the same in every run.
    queued = _with_starts(rows, "queue", F.floor(F.col("turn") / (2.0**64 / blocks)), ["turn", "row"], "ahead")
    sent = queued.join(queues, "queue").select(
        "row",
        "queue",
        "ahead",
        "tokens",
        F.lit(0).alias("stream"),
        F.ceil((F.col("ahead") + F.col("tokens")) / F.col("credit") - 1e-9).alias("window"),
    )
    together = math.ceil(math.sqrt(total / window_tokens)) or 1
    placed = _with_starts(
        stored(sent, "document_windows"), "stream", F.floor(F.col("window") / together), ["window", "queue", "ahead"], "place"
    )
    places = stored(placed.select("row", "place"), "document_places")

    begin, size = F.col("place"), F.col("tokens")
    first, last = F.floor(begin / sequence_tokens), F.floor((begin + size - 1) / sequence_tokens)

    def piece(sequence: Column) -> Column:
        start = F.greatest(F.lit(0), sequence * sequence_tokens - begin)
        length = F.least(size, (sequence + 1) * sequence_tokens - begin) - start
        return F.struct(
            start.alias("start"),
            length.alias("length"),
            sequence.alias("sequence_id"),
            (begin + start - sequence * sequence_tokens).alias("offset"),
            F.substring("token_ids", (4 * start + 1).cast("int"), (4 * length).cast("int")).alias("token_ids"),
        )

    pieces = join_checked(encoded, places, "row", "inner", 32).select(
        "doc_id", "source", F.col("tokens").alias("doc_tokens"), F.inline(F.transform(F.sequence(first, last), piece))
    )
    return pieces.select("doc_id", "source", "start", "length", "doc_tokens", "sequence_id", "offset", "token_ids")
