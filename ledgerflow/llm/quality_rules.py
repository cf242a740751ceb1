"""Quality rules on documents, run as a cascade that stops at the first rule a document fails.

Rules differ in cost and in how much they reject. Both are measured on a sample of the corpus, and the
rules then run in the order of rejection per cost, so that most rejected documents never reach the
expensive ones. The order changes the cost alone: a document is kept when it fails no rule at all.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.tables import bind, nested, stored, unnested

SPACE = r"[\x20\x09-\x0D]+"
WINDOW_WORDS = 8
#: Documents on which the rules' cost and selectivity are measured.
SAMPLE_DOCS = 2000


@dataclass(frozen=True)
class QualityRule:
    """`fails` is true for a document to reject; it may use `text` and the measures."""

    name: str
    fails: Column


def word_list(text: Column) -> Column:
    """The parts of a text between white space."""
    return F.filter(F.split(text, SPACE), lambda w: w != "")


def repeated_words(words: Column, window: int = WINDOW_WORDS) -> Column:
    """How many words stand in a run of `window` words that the text holds twice or more."""
    none = F.lit(0).cast("long")

    def covered(hashes: Column) -> Column:
        # Sorted by hash, equal runs are neighbours; sorted by place, each covers what the next one doesn't.
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))
        twice = bind(
            placed,
            lambda p: F.filter(
                p,
                lambda x, i: (x["hash"] == F.get(p, i - 1)["hash"]) & (i > 0) | F.coalesce(x["hash"] == F.get(p, i + 1)["hash"], F.lit(False)),
            ),
        )
        places = F.sort_array(F.transform(twice, lambda x: x["place"]))
        return bind(
            places,
            lambda p: F.aggregate(
                F.transform(p, lambda x, i: F.least(F.lit(window), F.coalesce(F.get(p, i + 1) - x, F.lit(window)))),
                none,
                lambda total, x: total + x,
            ),
        )

    runs = F.transform(
        F.sequence(F.lit(1), F.size(words) - (window - 1)), lambda i: F.xxhash64(F.slice(words, i, window))
    )
    counted = bind(runs, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), none).otherwise(covered(h)))
    return F.when(F.size(words) <= window, none).otherwise(counted)


def measured(docs: DataFrame) -> DataFrame:
    """`doc` (all columns of a document), its `text` and its measures.

    `n_words`, `word_chars` (characters in words), `n_symbols` (markup and currency signs), `n_dup_lines`
    (lines with a word that equal an earlier line) and `n_repeat_words`. All are 0 for a null text.
    """
    text = F.coalesce("text", F.lit(""))
    split = docs.select(
        nested(docs).alias("doc"),
        text.alias("text"),
        word_list(text).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    return split.select(
        "doc",
        "text",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
    )


def base_failed() -> Column:
    """Too short to teach anything, or mostly repeating itself."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def default_rules() -> list[QualityRule]:
    """Rules that leave ordinary prose, lists and tables alone."""
    letters = F.regexp_count("text", F.lit(r"\p{L}"))
    capitals = F.regexp_count("text", F.lit(r"\p{Lu}"))
    return [
        QualityRule("word_length", ~F.col("word_chars").between(2 * F.col("n_words"), 20 * F.col("n_words"))),
        QualityRule("symbols", 10 * F.col("n_symbols") > 5 * F.col("n_words") + 10),
        QualityRule("repeated_lines", 2 * F.col("n_dup_lines") > F.regexp_count("text", F.lit("\n")) + 1),
        QualityRule("few_letters", 2 * letters < F.col("word_chars")),
        QualityRule("shouting", 2 * capitals > letters),
    ]


def cascade_order(measures: DataFrame, rules: list[QualityRule], sample_docs: int = SAMPLE_DOCS) -> list[QualityRule]:
    """The rules by how many sample documents each rejects in a second, best first.

    The sample is the first `sample_docs` rows Spark finds; only the order depends on it.
    """
    sample = stored(measures.drop("doc").limit(sample_docs), "rule_sample")
    worth = {}
    for rule in rules:
        begin = time.perf_counter()
        rejected = sample.agg(F.count_if(rule.fails)).first()[0]
        worth[rule.name] = rejected / (time.perf_counter() - begin)
    return sorted(rules, key=lambda r: -worth[r.name])


def apply_quality_rules(docs: DataFrame, rules: list[QualityRule] | None = None) -> DataFrame:
    """The columns of `docs`, their measures, `base_failed` and `kept`.

    A null or empty text has no words, so it fails the base rule. Repeated rows are judged alike and an
    empty table gives an empty one.
    """
    measures = measured(docs)
    passes = F.when(base_failed(), False)
    for rule in cascade_order(measures, default_rules() if rules is None else rules):
        passes = passes.when(rule.fails, False)
    own = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return measures.select(
        *unnested(docs, leave_out=(*own, "base_failed", "kept")),
        *own,
        base_failed().alias("base_failed"),
        passes.otherwise(True).alias("kept"),
    )
