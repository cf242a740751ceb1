"""Judges web addresses by host and path rules, looked up in a cascade of Bloom filters.

A cascade answers membership exactly for a known universe of keys. Its first filter holds the
listed keys, the second the unlisted keys of the universe that the first one lets through, the
third the listed keys that the second one lets through, and so on until nothing is left over. A key's
answer is the parity of the first filter that rejects it. The filters together stay a small
multiple of the list, however large the corpus is, so a lookup needs no join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.tables import ascii_lower, stored

#: Bits of a filter word, and hash functions of every filter.
WORD_BITS, HASHES = 64, 4
#: Bits a key in every filter after the first: one key in about forty passes wrongly.
LATER_BITS = 8
MAX_LEVELS = 60

UrlRule = tuple[str, str, str]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of an address; both empty without `://` or for null."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", 1)
    path = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", 2)
    return ascii_lower(rest), path


def _places(key: Column, level: int, words: int) -> list[Column]:
    """The bits that stand for `key` in the filter of one level."""
    bits = F.lit(words * WORD_BITS)
    return [F.pmod(F.xxhash64(F.lit(HASHES * level + i), key), bits) for i in range(HASHES)]


def _filter(keys: DataFrame, level: int, words: int) -> Column:
    """A Bloom filter over `keys` as an array of longs, a scalar subquery of the later plan."""
    bits = keys.select(F.explode(F.array(*_places(F.col("key"), level, words))).alias("place"))
    mask = F.expr(f"shiftleft(1L, cast(place % {WORD_BITS} as int))")
    filled = bits.groupBy((F.col("place") / WORD_BITS).cast("long").alias("word")).agg(F.bit_or(mask).alias("bits"))
    every_word = keys.sparkSession.range(words).withColumnRenamed("id", "word").join(filled, "word", "left")
    whole = stored(
        every_word.agg(
            F.transform(
                F.array_sort(F.collect_list(F.struct("word", F.coalesce("bits", F.lit(0).cast("long")).alias("bits")))),
                lambda w: w.getField("bits"),
            ).alias("filter")
        ),
        "url_filter",
    )
    return whole.scalar()


def _passes(key: Column, level: int, words: int, bloom: Column) -> Column:
    test = F.lit(True)
    for place in _places(key, level, words):
        word = F.get(bloom, (place / WORD_BITS).cast("int"))
        test = test & (F.getbit(word, (place % WORD_BITS).cast("int")) == 1)
    return test


class Cascade:
    """Exact membership of keys of a known universe in a list."""

    def __init__(self, levels: list[tuple[int, Column]]):
        self.sizes = [words for words, _ in levels]
        self.filters = F.array(*[bloom for _, bloom in levels])

    def holds(self, key: Column, filters: Column) -> Column:
        """Whether `key`, which must belong to the universe, is listed.

        `filters` is `self.filters`, put into a column of the same table first.
        """
        answer = F.lit(len(self.sizes) % 2 == 1)
        for level in reversed(range(len(self.sizes))):
            passed = _passes(key, level, self.sizes[level], F.get(filters, F.lit(level)))
            answer = F.when(passed, answer).otherwise(F.lit(level % 2 == 1))
        return answer


def build_cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """Build the cascade of the distinct `key`s of `listed` over those of `universe`.

    `universe` may repeat keys; it is reduced to the few that pass the first filter before anything
    is shuffled. The first filter gets more bits the larger the universe is against the list, so
    that about as many unlisted keys pass as are listed.
    """
    inside = stored(listed.select("key").where("key is not null").distinct(), "listed_keys")
    n_listed = max(1, inside.count())
    ratio = max(2.0, universe.count() / n_listed)
    levels: list[tuple[int, Column]] = []
    outside: DataFrame | None = None
    size, bits = n_listed, max(LATER_BITS, math.ceil(HASHES / -math.log(1 - ratio ** (-1 / HASHES))))
    while len(levels) < MAX_LEVELS:
        level, words = len(levels), max(1, math.ceil(size * bits / WORD_BITS))
        bloom = _filter(inside, level, words)
        levels.append((words, bloom))
        others = universe.select("key") if outside is None else outside
        wrong = others.where(_passes(F.col("key"), level, words, bloom))
        if outside is None:
            wrong = wrong.distinct().join(inside, "key", "left_anti")
        wrong = stored(wrong, "passed_wrongly")
        size, bits = wrong.count(), LATER_BITS
        if size == 0:
            return Cascade(levels)
        inside, outside = wrong, inside
    raise ValueError("the keys of the universe cannot be told apart by their hashes")


def _candidates(host: Column, path: Column, path_lengths: Sequence[int]) -> Column:
    """Every rule that could fit: the host or a parent domain, with a start of the path."""
    labels = F.split(host, r"\.")
    parents = F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."),
    )
    starts = F.filter(
        F.array(*[F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in path_lengths]), F.isnotnull
    )
    return F.flatten(F.transform(parents, lambda h: F.transform(starts, lambda p: F.concat(h, p))))


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], default: str = "allow") -> DataFrame:
    """Verdict of the longest rule that fits each address, as `page_id, host, path, rule, verdict`.

    `rules` are triples of verdict (`allow` or `block`), host and path start. A rule fits its host
    and all subdomains when the path starts with the rule's. Of fitting rules the longest wins, and of
    equally long ones the one with the longer host. An address that no rule fits gets `default`.

    Two cascades decide: one tells which candidate keys of the corpus are rules, the other which
    rules block. Null and malformed addresses have an empty host and path and get `default`;
    repeated rows are judged alike, and an empty table gives an empty result.
    """
    spark: SparkSession = pages.sparkSession
    host, path = url_parts(F.col("url"))
    lengths = sorted({len(p) for _, _, p in rules})
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    keyed = parts.withColumn("keys", _candidates(F.col("host"), F.col("path"), lengths))
    table = spark.createDataFrame([(h + p, v == "block") for v, h, p in rules], "key string, blocks boolean")
    listed = build_cascade(table, keyed.select(F.explode("keys").alias("key")))
    blocking = build_cascade(table.where("blocks"), table)
    looked_up = keyed.select("*", listed.filters.alias("is_rule"), blocking.filters.alias("is_block"))
    fitting = looked_up.select(
        "page_id",
        "host",
        "path",
        "is_block",
        F.filter("keys", lambda k: listed.holds(k, F.col("is_rule"))).alias("fitting"),
    )
    # Candidates come with the longest host first, so the first of the longest is the winner.
    longest = F.array_max(F.transform("fitting", F.length))
    ruled = fitting.withColumn("rule", F.get(F.filter("fitting", lambda k: F.length(k) == longest), F.lit(0)))
    blocks = blocking.holds(F.col("rule"), F.col("is_block"))
    verdict = F.when(F.col("rule").isNull(), default).when(blocks, "block").otherwise("allow")
    return ruled.select("page_id", "host", "path", "rule", verdict.alias("verdict"))
