"""Scans texts for credentials, once for every distinct text and version of the rules.

Texts are addressed by their content. A ledger holds the findings of each content and rule version;
a run scans only the contents its ledger lacks and then joins the findings to every document that
has the content, so copies and unchanged versions cost nothing.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.tables import join_checked, nested, stored, unnested
from ledgerflow.sources.tables import try_read_table


@dataclass(frozen=True)
class SecretRule:
    """One kind of credential: `pattern` finds it.

    A match counts when its `group` has at least `min_chars` characters. `hint` is a cheap pattern that
    every text with a match fits.
    """

    kind: str
    pattern: str
    hint: str
    group: int = 0
    min_chars: int = 1


ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

#: In the order in which findings with the same start are listed.
RULES = (
    SecretRule("assign", ASSIGNED, r"(?i)(?:passw|secret|token|api_?key)", 2, 6),
    SecretRule("access", "AKIA[A-Z0-9]+", "AKIA[A-Z0-9]{16}", 0, 20),
    SecretRule("hex", "[0-9a-f]{24,}", "[0-9a-f]{24}", 0, 24),
    SecretRule("private_key", "-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----", "PRIVATE KEY-----"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}", r"eyJ[A-Za-z0-9_-]{10}"),
    SecretRule("url_login", r"[a-z][a-z0-9+]{1,15}://[^\s/:@]{1,80}:[^\s/:@]{3,80}@", "://[^\\s/@]{1,160}@"),
)
#: Follows from the rules, so that contents are scanned anew whenever one changes.
RULES_VERSION = zlib.crc32(repr(RULES).encode()) >> 1

SPAN = "array<struct<start:long,rank:int,kind:string,end:long>>"
LEDGER = f"content string, findings {SPAN}, version int"


def _spans(text: Column, rank: int, rule: SecretRule) -> Column:
    """The matches of one rule, leftmost first and without overlap, with their code point positions.

    The pieces between the matches and the matches themselves, laid end to end, are the text, so their
    lengths add up to every position.
    """
    pattern = F.lit(rule.pattern)
    # Two lists in step: the text before each match, and the match. The last piece follows the last match.
    lengths = F.zip_with(
        F.split(text, rule.pattern, -1),
        F.arrays_zip(
            F.regexp_extract_all(text, pattern, F.lit(0)).alias("whole"),
            F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("part"),
        ),
        lambda gap, match: F.struct(
            F.length(gap).cast("long").alias("gap"),
            F.length(match.getField("whole")).cast("long").alias("size"),
            F.length(match.getField("part")).alias("counted"),
        ),
    )
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(SPAN).alias("spans"))

    def step(state: Column, x: Column) -> Column:
        begin = state.getField("at") + x.getField("gap")
        end = begin + F.coalesce(x.getField("size"), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        found = F.when(x.getField("counted") >= rule.min_chars, F.array(span)).otherwise(F.array().cast(SPAN))
        return F.struct(end.alias("at"), F.concat(state.getField("spans"), found.cast(SPAN)).alias("spans"))

    found = F.aggregate(lengths, start, step, lambda state: state.getField("spans"))
    return F.when(text.rlike(rule.hint), found).otherwise(F.array().cast(SPAN))


def find_secrets(text: Column, rules: tuple[SecretRule, ...] = RULES) -> Column:
    """All findings of a text by start, then in the order of the rules."""
    return F.array_sort(F.concat(*[_spans(text, i, r) for i, r in enumerate(rules)]))


def _scanned(docs: DataFrame, ledger: DataFrame | None, version: int) -> DataFrame:
    """`content, version, findings` of each distinct text that the ledger lacks under `version`.

    Each is read from one of its documents, so no text is shuffled unless the list of new contents
    outgrows a broadcast.
    """
    text = F.coalesce("text", F.lit(""))
    held = docs.select("doc_id", text.alias("text"), F.sha2(text, 256).alias("content"))
    first = held.groupBy("content").agg(F.min("doc_id").alias("doc_id"))
    if ledger is not None:
        first = first.join(ledger.where(F.col("version") == version), "content", "left_anti")
    new = stored(first, "new_contents")
    chosen = join_checked(
        held,
        new.select(F.col("content").alias("new_content"), F.col("doc_id").alias("new_doc")),
        F.col("doc_id").eqNullSafe(F.col("new_doc")) & (F.col("content") == F.col("new_content")),
        "left_semi",
        96,
    )
    scanned = chosen.select("content", F.lit(version).alias("version"), find_secrets(F.col("text")).alias("findings"))
    # Rows that repeat a document in whole give the same findings more than once.
    return stored(scanned, "scanned_contents").dropDuplicates(["content"])


def scan_new_contents(docs: DataFrame, ledger: DataFrame | None = None, version: int = RULES_VERSION) -> DataFrame:
    """The ledger after a run: `content, version, findings`, one row per distinct text and version.

    Only texts whose content the given ledger lacks under `version` are scanned.
    """
    found = _scanned(docs, ledger, version)
    return found if ledger is None else stored(ledger.unionByName(found), "secret_ledger")


def _with_findings(docs: DataFrame, known: DataFrame) -> DataFrame:
    hits = stored(known.where(F.size("findings") > 0).select("content", "findings"), "secret_findings")
    rows = docs.select(nested(docs).alias("doc"), F.sha2(F.coalesce("text", F.lit("")), 256).alias("content"))
    joined = join_checked(rows, hits, "content", "left", 112 + 64 * F.size("findings"))
    findings = F.coalesce("findings", F.array().cast(SPAN))
    return joined.select(*unnested(docs, leave_out=("findings",)), findings.alias("findings"))


def scan_secrets(docs: DataFrame, ledger: DataFrame | None = None, version: int = RULES_VERSION) -> DataFrame:
    """The columns of `docs` and `findings`, an array of `start, rank, kind, end` in code points.

    A null text counts as empty and has no findings. Rows with the same text share one scan,
    repeated rows stay, and an empty table gives an empty one.
    """
    return _with_findings(docs, scan_new_contents(docs, ledger, version).where(F.col("version") == version))


def scan_secrets_once(docs: DataFrame, location: str, version: int = RULES_VERSION) -> DataFrame:
    """`scan_secrets` with a ledger that stays at `location`: texts that an earlier run has scanned are not scanned again.

    A run only adds files to the ledger. Each row holds by itself, so a run that breaks off leaves the ledger
    right, and what two runs add at the same time counts once.
    """
    _scanned(docs, try_read_table(docs.sparkSession, location), version).write.mode("append").partitionBy("version").parquet(location)
    ledger = docs.sparkSession.read.schema(LEDGER).parquet(location)
    return _with_findings(docs, ledger.where(F.col("version") == version).dropDuplicates(["content"]))


def listed_spans(findings: Column) -> Column:
    """Findings as text: `kind:start:end`, comma-joined."""
    return F.array_join(
        F.transform(findings, lambda f: F.concat_ws(":", f.getField("kind"), f.getField("start"), f.getField("end"))), ","
    )


def with_kinds(findings: Column, *kinds: str) -> Column:
    """Only the findings of some kinds."""
    return F.filter(findings, lambda f: f.getField("kind").isin(*kinds))
