"""Identifies the language of texts by weighing four pieces of evidence with Bayes' rule.

The text itself is scored by the trigrams of its bytes. The declared language (a markup attribute or a
catalogue entry) counts as much as such declarations agree with texts in this corpus. What is usual on the
host is the prior: the languages seen there, smoothed by those of its address suffix, which are
smoothed by those of the whole corpus. So a short text is read by its surroundings, and a long one by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.tables import join_checked, nested, row_key, stored, unnested
from ledgerflow.llm.text_hashes import frugal, slices, text_bytes
from ledgerflow.llm.url_filter import url_parts

#: Different labelled texts that the trigram model learns from, for each language, and languages it can tell apart.
SAMPLE_DOCS, MAX_LANGUAGES = 500, 200
#: Trigrams fall into this many classes.
CLASSES = 1 << 16
#: Neighbouring trigrams say nearly the same, so each counts for a part.
TRIGRAM_WEIGHT = 1 / 3
#: How many texts the wider prior counts for in the narrower one.
SMOOTHING = 5.0

_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32
_LETTER = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])


def _trigrams(data: np.ndarray) -> np.ndarray:
    low = _LOWER[data]
    joined = (low[:-2] << np.uint32(16)) | (low[1:-1] << np.uint32(8)) | low[2:]
    return (joined * np.uint32(0x9E3779B1)) >> np.uint32(16)


def _by_text(column: pa.Array) -> Iterator[np.ndarray]:
    """The bytes of each text, and the classes of its trigrams."""
    data, bounds = text_bytes(column)
    for first, last in slices(bounds):
        part = data[bounds[first] : bounds[last]]
        classes = _trigrams(part)
        for a, b in zip(bounds[first:last] - bounds[first], bounds[first + 1 : last + 1] - bounds[first], strict=True):
            yield part[a:b], classes[a : max(a, b - 2)]


@frugal
def _class_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: dict[str, np.ndarray] = {}
        for language, (_, classes) in zip(batch.column(0).to_pylist(), _by_text(batch.column(1)), strict=True):
            counts.setdefault(language, np.zeros(CLASSES, np.int64))
            counts[language] += np.bincount(classes, minlength=CLASSES)
        for language, seen in counts.items():
            used = np.flatnonzero(seen)
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(used), pa.string()), pa.array(used, pa.int64()), pa.array(seen[used], pa.int64())],
                ["language", "trigram", "n"],
            )


class TrigramModel:
    """Log likelihood of every trigram class in every language."""

    def __init__(self, counts: dict[str, np.ndarray]):
        self.languages = sorted(counts)
        smooth = [np.log((counts[x] + 0.5) / (counts[x].sum() + 0.5 * CLASSES)) for x in self.languages]
        self.weights = (np.column_stack(smooth) * TRIGRAM_WEIGHT).astype(np.float32) if smooth else np.zeros((CLASSES, 0))


def train_trigram_model(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS) -> TrigramModel:
    """Learn from `language, text` rows: `sample_docs` texts, or all, of each of the `MAX_LANGUAGES` commonest.

    Copies of a text count once, so that a text with many copies does not stand for its language.
    """
    rows = labelled.where("language is not null and text > ''").select("language", F.xxhash64("text").alias("turn"))
    common = rows.groupBy("language").count().orderBy(F.desc("count"), "language").limit(MAX_LANGUAGES)
    drawn = Window.partitionBy("language").orderBy("turn")
    chosen = stored(
        rows.distinct()
        .join(common, "language", "left_semi")
        .withColumn("place", F.row_number().over(drawn))
        .where(F.col("place") <= sample_docs)
        .select("language", "turn"),
        "language_sample",
    )
    texts = labelled.withColumn("turn", F.xxhash64("text"))
    copies = join_checked(texts, chosen, ["language", "turn"], "left_semi")
    sample = copies.groupBy("language", "turn").agg(F.first("text").alias("text")).select("language", "text")
    counted = sample.mapInArrow(_class_counts, "language string, trigram long, n long").groupBy("language", "trigram").agg(F.sum("n").alias("n"))
    counts: dict[str, np.ndarray] = {}
    for row in counted.toLocalIterator():
        counts.setdefault(row.language, np.zeros(CLASSES, np.int64))[row.trigram] = row.n
    return TrigramModel(counts)


def _scored(model: TrigramModel):
    @frugal
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, letters = [], []
            for text, classes in _by_text(batch.column(1)):
                parts = range(0, max(1, len(classes)), CLASSES)
                scores.append(sum(model.weights[classes[i : i + CLASSES]].sum(axis=0, dtype=np.float64) for i in parts))
                letters.append(int(np.count_nonzero(_LETTER[text])))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores, pa.list_(pa.float64())), pa.array(letters, pa.int64()), *batch.columns[2:]],
                ["id", "scores", "letters", *batch.schema.names[2:]],
            )

    return run


def _log_shares(counts: Column, prior: Column) -> Column:
    """Counts of each language smoothed by a wider prior, as shares."""
    total = F.aggregate(counts, F.lit(0.0), lambda s, x: s + x)
    return F.zip_with(counts, prior, lambda c, p: (c + SMOOTHING * p) / (total + SMOOTHING))


def identify_languages(texts: DataFrame, model: TrigramModel, min_probability: float = 0.5) -> DataFrame:
    """`id, language, probability, accepted` for rows of `id, text, declared, host, suffix`.

    `accepted` tells whether the text has a letter and its language is at least `min_probability` sure.
    Any evidence may be null and then counts as a value of its own. A null text has no letters, so its language
    is the likeliest by the other evidence and it is not accepted. A model without languages gives a null
    language and accepts every row. Repeated rows stay; an empty table gives an empty one.
    """
    names = model.languages
    typed = texts.select("id", "text", *[F.col(c).cast("string").alias(c) for c in ("declared", "host", "suffix")])
    if not names:
        return typed.select("id", F.lit(None).cast("string").alias("language"), F.lit(0.0).alias("probability"), F.lit(True).alias("accepted"))
    kind = typed.schema["id"].dataType.simpleString()
    evidence = typed.mapInArrow(
        _scored(model), f"id {kind}, scores array<double>, letters long, declared string, host string, suffix string"
    )
    rows = stored(
        evidence.select(
            "id", "scores", "letters", F.struct("declared").alias("declared"), F.struct("suffix").alias("suffix"),
            F.struct("suffix", "host").alias("host"), F.array_position("scores", F.array_max("scores")).alias("likeliest"),
        ),
        "text_evidence",
    )
    seen = rows.where("letters > 0")
    counts = F.array(*[F.count_if(F.col("likeliest") == i + 1).cast("double") for i in range(len(names))])
    even = F.array(*[F.lit(1.0 / len(names))] * len(names))

    overall = [float(x) for x in seen.agg(counts.alias("n")).first().n]
    base = F.array(*[F.lit((x + 1) / (sum(overall) + len(names))) for x in overall])
    by_suffix = seen.groupBy("suffix").agg(counts.alias("n")).select("suffix", _log_shares(F.col("n"), base).alias("usual"))
    by_host = seen.groupBy("host").agg(counts.alias("n")).withColumn("suffix", F.struct("host.suffix"))
    hosts = stored(
        by_host.join(by_suffix, "suffix").select("host", _log_shares(F.col("n"), F.col("usual")).alias("prior")), "host_priors"
    )
    # P(declared | language), up to a factor that is the same for all languages.
    held = F.array(*[F.lit(x + SMOOTHING) for x in overall])
    declared = stored(
        seen.groupBy("declared")
        .agg(counts.alias("n"))
        .select("declared", F.zip_with("n", held, lambda n, all_texts: (n + 0.1) / all_texts).alias("agrees")),
        "declared_languages",
    )
    weight = 64 + 8 * len(names)
    known = join_checked(join_checked(rows, hosts, "host", "left", weight), declared, "declared", "left", weight)
    joint = F.zip_with(
        "scores",
        F.zip_with(F.coalesce("prior", base), F.coalesce("agrees", even), lambda p, d: F.log(p) + F.log(d)),
        lambda s, e: s + e,
    )
    weighed = known.select("id", "letters", joint.alias("joint"))
    top = F.array_max("joint")
    rest = F.aggregate(F.transform("joint", lambda x: F.exp(x - top)), F.lit(0.0), lambda s, x: s + x)
    return weighed.select(
        "id",
        F.get(F.array(*[F.lit(x) for x in names]), (F.array_position("joint", top) - 1).cast("int")).alias("language"),
        (1 / rest).alias("probability"),
        ((F.col("letters") > 0) & (1 / rest >= min_probability)).alias("accepted"),
    )


def document_languages(docs: DataFrame, min_probability: float = 0.5, key: Column | None = None) -> DataFrame:
    """Languages of documents (`id` is `key` or the `doc_id`): `lang` is the declared one and `source` the host."""
    text = docs.select(F.col("lang").alias("language"), "text")
    evidence = docs.select(
        (F.col("doc_id") if key is None else key).alias("id"), "text", F.col("lang").alias("declared"), F.col("source").alias("host"), F.lit(None).alias("suffix")
    )
    return identify_languages(evidence, train_trigram_model(text), min_probability)


def page_languages(pages: DataFrame, model: TrigramModel, min_probability: float = 0.5) -> DataFrame:
    """Languages of web pages (`id` is the `page_id`), read from their visible text, `lang` attribute and address."""
    html = F.coalesce("html", F.lit(""))
    visible = F.regexp_replace(F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>", " "), r"(?s)<[^>]*>|&#?\w+;", " ")
    declared = F.lower(F.regexp_extract(html, r"""(?i)<html\b[^>]*\blang\s*=\s*["']?([a-z]+)""", 1))
    host, _ = url_parts(F.col("url"))
    evidence = pages.select(
        F.col("page_id").alias("id"), visible.alias("text"), F.nullif(declared, F.lit("")).alias("declared"), host.alias("host")
    )
    return identify_languages(
        evidence.withColumn("suffix", F.substring_index("host", ".", -1)), model, min_probability
    )


def drop_unidentified(docs: DataFrame, min_probability: float = 0.5) -> DataFrame:
    """The documents whose language was accepted, with all their columns."""
    found = document_languages(docs, min_probability, row_key())
    rejected = stored(found.where("not accepted").select(F.col("id").alias("rejected")).distinct(), "unidentified")
    rows = docs.select(nested(docs).alias("doc"), row_key().alias("row"))
    return join_checked(rows, rejected, F.col("row").eqNullSafe(F.col("rejected")), "left_anti", 32).select(*unnested(docs))
