"""Reports over a folder of corpus tables: `documents`, `pages`, `benchmark` and `embeddings`.

Each takes the session and the folder, runs one operator over the whole table with the settings used in
production, and reduces texts to counts and digests, which are cheap to compare between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.decontamination import contaminated_documents
from ledgerflow.llm.language_id import document_languages, page_languages, train_trigram_model
from ledgerflow.llm.license_scan import scan_licenses
from ledgerflow.llm.line_dedup import drop_shared_lines
from ledgerflow.llm.near_dedup import near_duplicates
from ledgerflow.llm.packing import pack_documents
from ledgerflow.llm.pivot_search import highest_products
from ledgerflow.llm.quality_rules import apply_quality_rules
from ledgerflow.llm.secret_scan import listed_spans, scan_secrets_once, with_kinds
from ledgerflow.llm.url_filter import judge_urls
from ledgerflow.llm.window_dedup import drop_repeated_windows
from ledgerflow.sources.tables import fresh_workspace

#: Which hosts and paths may be crawled: verdict, host, start of the path.
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path(folder: str | None = None) -> str:
    """The word tokenizer's file, in `folder` or the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    pieces = pack_documents(table(spark, folder, "documents"), tokenizer_path())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses because other documents share them, and a digest of the rest."""
    kept = drop_shared_lines(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, by the rules on hosts and paths."""
    return judge_urls(table(spark, folder, "pages"), URL_RULES)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, whole or edited, and where."""
    return contaminated_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def languages_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, how sure it is, and whether the document is kept."""
    found = document_languages(table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), "language", "probability", F.col("accepted").alias("kept"))


def languages_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Each web page's language by its text, markup and address; the model learns from the documents."""
    model = train_trigram_model(table(spark, folder, "documents").select(F.col("lang").alias("language"), "text"))
    found = page_languages(table(spark, folder, "pages"), model)
    return found.select(F.col("id").alias("page_id"), "language", "probability", F.col("accepted").alias("kept"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many bytes each document loses because an earlier one has them, and a digest of the rest."""
    cut = drop_repeated_windows(table(spark, folder, "documents"))
    pairs = F.coalesce(F.col("spans"), F.array().cast("array<long>"))
    return cut.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept_bytes")).alias("n_removed"),
        (F.size(pairs) / 2).cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document names."""
    found = scan_licenses(table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to, by pairs of words."""
    return near_duplicates(table(spark, folder, "documents"), words=2, percent=80)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of each document, and whether it passes all rules."""
    judged = apply_quality_rules(table(spark, folder, "documents"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def leaked_secrets(spark: SparkSession, folder: str, ledger: str | None = None) -> DataFrame:
    """The credentials in each document, by kind and place.

    `ledger` is the folder that keeps what has been scanned, so that a later run scans new texts only. Without
    one, a run begins a ledger of its own and scans every distinct text.
    """
    found = scan_secrets_once(table(spark, folder, "documents"), ledger or f"{fresh_workspace(spark, 'secrets')}/ledger")
    of = lambda *kinds: with_kinds(F.col("findings"), *kinds)
    return found.select(
        "doc_id",
        *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(listed_spans(of("assign", "access", "hex")), 256).alias("base_sha256"),
        listed_spans(F.col("findings")).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five most similar vectors for every fiftieth one, by exact inner products."""
    return highest_products(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, count=5)
