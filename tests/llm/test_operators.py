"""Every operator against a brute-force version over the made-up documents."""

from __future__ import annotations

import hashlib
import os
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import near_dedup, window_dedup
from ledgerflow.llm.corpus import URL_RULES, tokenizer_path
from ledgerflow.llm.decontamination import contaminated_documents
from ledgerflow.llm.language_id import  page_languages, train_trigram_model
from ledgerflow.llm.near_dedup import near_duplicates
from ledgerflow.llm.packing import pack_documents
from ledgerflow.llm.url_filter import judge_urls

WHITE = " \t\n\x0b\x0c\r"


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def by_id(df, *columns) -> dict:
    return {r[0]: tuple(r)[1:] for r in df.select("doc_id", *columns).collect()}


def test_windows_around_a_common_phrase_are_spread_over_groups(spark, monkeypatch):
    monkeypatch.setattr(window_dedup, "GROUP_WINDOWS", 10_000)
    monkeypatch.setattr(window_dedup, "DIGIT_WINDOWS", 2_500)
    varied = lambda i: hashlib.sha256(str(i).encode()).hexdigest()
    rows = [(i, f"{varied(i)} written by our own staff in the main office {varied(-i - 1)}") for i in range(3000)]
    dealt = window_dedup._dealt_windows(spark.createDataFrame(rows, "doc_id long, text string"), 50)
    sizes = [r.n for r in dealt.groupBy("part").agg(F.sum(F.length("runs")).alias("n")).collect()]
    assert len(sizes) > 40 and max(sizes) < 2 * sum(sizes) / len(sizes)


def test_lower_similarities_are_found_too(spark):
    """Pairs that share just over half of their words, which agree in few places of a signature."""
    rows = []
    for i in range(200):
        common = [f"c{i}x{k}" for k in range(52)]
        rows += [(2 * i + side, " ".join(common + [f"o{i}x{side}x{k}" for k in range(25)])) for side in (0, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert by_id(near_duplicates(docs, words=1, percent=50), "component_id") == {i: (i - i % 2,) for i in range(400)}
    assert near_dedup.matches_needed(80) == 22 and near_dedup.matches_needed(100) == near_dedup.COORDINATES


def test_edited_copies_of_one_origin_form_one_group(spark):
    """Copies that differ from each other more than from their origin still meet."""
    origin = [f"word{i}" for i in range(200)]
    rows = []
    for i in range(60):
        copy = list(origin)
        for k in range(9):
            copy[(i * 17 + k * 22) % 200] = f"edit{i}x{k}"
        rows.append((100 + i, " ".join(copy)))
    rows.append((500, " ".join(origin)))
    found = by_id(near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 2), "component_id")
    assert set(found.values()) == {(100,)}


def test_blocks_of_a_large_group_are_compared_one_at_a_time(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_DOCS", 100)
    monkeypatch.setattr(near_dedup, "_compared", lambda *_: lambda rows: pa.table({"a": [rows.num_rows], "b": [0]}))
    members = spark.range(2000).selectExpr("0L as main", "id as doc_id", "if(id < 1000, id, 0L) as component", "id between 1 and 999 as outside")
    values = spark.range(2000).selectExpr("id as doc_id", "array(id) as value")
    tasks = [r.a for r in near_dedup._between_components(members, values, None, False).collect()]
    assert len(tasks) == 200 and max(tasks) < 300


def test_url_rules(spark):
    urls = [None, "", "no scheme", "http://A.Example.ORG/es/1?x", "https://example.org/en/1", "https://example.org/en/2",
            "ftp://shop.com/fr/#a", "http://shop.com/de/", "http://shop.com", "http://com/de/x", "x://org?/", "http://notorg/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, URL_RULES).collect()}
    for i, url in enumerate(urls):
        m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (lower(m[1]), m[2]) if m else ("", "")
        fits = [(len(h + p), h + p, v) for v, h, p in URL_RULES if f".{host}".endswith(f".{h}") and path.startswith(p)]
        assert found[i] == (host, path, *max(fits, default=(0, None, "allow"))[1:])


def test_url_lists_are_exact(spark):
    """Every listed host and no other is blocked, though single filters err."""
    pages = spark.range(3000).select(F.col("id").alias("page_id"), F.concat(F.lit("http://h"), "id", F.lit(".net/")).alias("url"))
    found = judge_urls(pages, [("block", f"h{i}.net", "/") for i in range(0, 3000, 7)])
    assert {r.page_id for r in found.where("verdict = 'block'").collect()} == set(range(0, 3000, 7))


def test_packing_holds_the_mixture(spark):
    rows = [(i, "a " * 50, "rare" if i % 5 == 0 else "common") for i in range(2000)]
    pieces = pack_documents(
        spark.createDataFrame(rows, "doc_id long, text string, source string"), tokenizer_path(), sequence_tokens=512, window_tokens=8192
    )
    shares = pieces.groupBy(F.floor(F.col("sequence_id") / 16).alias("window")).agg(
        F.sum(F.when(F.col("source") == "rare", F.col("length")).otherwise(0)).alias("rare"), F.sum("length").alias("whole")
    )
    assert all(abs(r.rare - r.whole / 5) <= 2 * 51 for r in shares.collect())


@pytest.mark.parametrize("every", [3, 4, 5, 6])
def test_evenly_edited_benchmark_copies_are_found(spark, every):
    """One word in every few is changed, added or missing, and no run of six words is left."""
    item = [f"q{i}" for i in range(30)]
    changed = [w if i % every else f"other{i}" for i, w in enumerate(item)]
    longer = [x for i, w in enumerate(item) for x in ([w] if i % every else ["more", w])]
    shorter = [w for i, w in enumerate(item) if i % every]
    rows = [(i, " ".join(["before"] * 50 + words + ["after"] * 50)) for i, words in enumerate((changed, longer, shorter, item[:9]))]
    items = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = contaminated_documents(spark.createDataFrame(rows, "doc_id long, text string"), items)
    assert {r.doc_id for r in found.collect()} == {0, 1, 2}


def test_items_of_common_words_are_found_in_every_copy(spark):
    """An item that most documents hold, and one that shares its beginning with all of them."""
    opening = "which of the following is the best answer to the question"
    rows = [(i, f"{opening} a{i} b{i} c{i} d{i} e{i} f{i} g{i} h{i} i{i} j{i} k{i} l{i} m{i}") for i in range(300)]
    items = spark.createDataFrame([(1, rows[7][1]), (2, f"{opening} again")], "item_id long, text string")
    found = contaminated_documents(spark.createDataFrame(rows, "doc_id long, text string"), items)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(7, 1), *((i, 2) for i in range(300))}


def test_languages_are_told_on_held_out_documents(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")
    docs = spark.read.parquet(path).withColumn("held_out", F.col("doc_id") % 2 == 0)
    model = train_trigram_model(docs.where("not held_out").select(F.col("lang").alias("language"), "text"))
    address = F.concat(F.lit("http://"), "source", F.lit(".example/"))
    pages = docs.where("held_out").select(F.col("doc_id").alias("page_id"), F.concat(F.lit("<p>"), "text").alias("html"), address.alias("url"))
    found = page_languages(pages, model).join(docs, F.col("id") == F.col("doc_id"))
    right = found.agg(F.avg((F.col("language") == F.col("lang")).cast("int"))).first()[0]
    assert right > 0.97


def test_copies_of_a_text_count_once_in_the_language_sample(spark):
    texts = [(language, f"{language} text number {i}") for language in ("aa", "bb") for i in range(12)]
    once = spark.createDataFrame(texts, "language string, text string")
    often = spark.createDataFrame([row for i, row in enumerate(texts) for _ in range(1 + 9 * (i % 2))], once.schema)
    assert np.array_equal(train_trigram_model(often, 8).weights, train_trigram_model(once, 8).weights)
