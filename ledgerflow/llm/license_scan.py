"""Finds licence notices in texts with an ordered table of signatures.

A keyword decides cheaply which signatures a text is worth trying for. Where detections overlap, one
that lies within another is suppressed: the longer notice says more. Of two detections of the same
words the signature that stands first in the table wins.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.tables import ascii_lower, bind, nested, unnested

BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Phrases that always count, wherever they stand, and their labels.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Licence families: label, names as words in lower case, and versions in use.
FAMILIES = (
    ("agpl", ("gnu affero general public licen[sc]e", "affero gpl", "agpl"), ("1.0", "3.0")),
    ("lgpl", ("gnu (?:lesser|library) general public licen[sc]e", "lesser gpl", "lgpl"), ("2.0", "2.1", "3.0")),
    ("gfdl", ("gnu free documentation licen[sc]e", "gfdl"), ("1.1", "1.2", "1.3")),
    ("gpl", ("gnu general public licen[sc]e", "gnu gpl", "gpl"), ("1.0", "2.0", "3.0")),
    ("apache", ("apache (?:software )?licen[sc]e", "apache"), ("1.0", "1.1", "2.0")),
    ("mpl", ("mozilla public licen[sc]e", "mpl"), ("1.0", "1.1", "2.0")),
    ("epl", ("eclipse public licen[sc]e", "epl"), ("1.0", "2.0")),
    ("eupl", ("european union public licen[sc]e", "eupl"), ("1.0", "1.1", "1.2")),
    ("cddl", ("common development and distribution licen[sc]e", "cddl"), ("1.0", "1.1")),
    ("cpl", ("common public licen[sc]e",), ("1.0",)),
    ("osl", ("open software licen[sc]e",), ("1.0", "2.0", "3.0")),
    ("afl", ("academic free licen[sc]e",), ("1.1", "2.0", "3.0")),
    ("artistic", ("artistic licen[sc]e",), ("1.0", "2.0")),
    ("bsl", ("boost software licen[sc]e",), ("1.0",)),
    ("ms-pl", ("microsoft public licen[sc]e",), ()),
    ("ms-rl", ("microsoft reciprocal licen[sc]e",), ()),
    ("psf", ("python software foundation licen[sc]e", "psf licen[sc]e"), ("2.0",)),
    ("ofl", ("sil open font licen[sc]e", "open font licen[sc]e"), ("1.0", "1.1")),
    ("odbl", ("open database licen[sc]e", "odbl"), ("1.0",)),
    ("zlib", ("zlib licen[sc]e",), ()),
    ("isc", ("isc licen[sc]e",), ()),
    ("mit", ("mit licen[sc]e", "expat licen[sc]e", "x11 licen[sc]e"), ()),
    ("bsd-2-clause", ("(?:2|two) clause bsd licen[sc]e", "simplified bsd licen[sc]e"), ()),
    ("bsd-3-clause", ("(?:3|three) clause bsd licen[sc]e", "(?:new|revised|modified) bsd licen[sc]e"), ()),
    ("bsd", ("bsd licen[sc]e", "bsd style licen[sc]e"), ()),
    ("unlicense", ("the unlicen[sc]e",), ()),
    ("wtfpl", ("wtfpl",), ()),
    ("cc0", ("cc0", "cc zero", "creative commons zero"), ("1.0",)),
    ("cc-by-nc-nd", ("cc by nc nd", "creative commons attribution non ?commercial no ?deriv[a-z]+"), ("2.0", "3.0", "4.0")),
    ("cc-by-nc-sa", ("cc by nc sa", "creative commons attribution non ?commercial share ?alike"), ("2.0", "3.0", "4.0")),
    ("cc-by-nc", ("cc by nc", "creative commons attribution non ?commercial"), ("2.0", "3.0", "4.0")),
    ("cc-by-nd", ("cc by nd", "creative commons attribution no ?deriv[a-z]+"), ("2.0", "3.0", "4.0")),
    ("cc-by-sa", ("cc by sa", "creative commons attribution share ?alike"), ("2.0", "3.0", "4.0")),
    ("cc-by", ("cc by", "creative commons attribution"), ("2.0", "3.0", "4.0")),
)

#: Notices that name no licence.
GENERAL = (
    ("proprietary", "all rights reserved", "reserved", 0.5),
    ("proprietary", "(?:confidential and proprietary|proprietary and confidential)", "proprietary", 0.6),
    ("public-domain", "(?:released|placed|dedicated) (?:in|into|to) the public domain", "public domain", 0.8),
    ("permissive", "permission is hereby granted free of charge", "hereby granted", 0.8),
    ("permissive", "redistribution and use in source and binary forms", "redistribution", 0.8),
)

#: What every text with a detection has in lower case, besides `cc` and `by` as neighbours.
KEYWORDS = ("licen", "gpl", "gfdl", "mpl", "epl", "eupl", "cddl", "odbl", "wtfpl", "apache", "cc0", "cc zero") + (
    "creative", "reserved", "proprietary", "domain", "granted", "redistribution",
)


@dataclass(frozen=True)
class Signature:
    """A pattern over words joined by one space, tried where `keyword` occurs."""

    label: str
    pattern: str
    keyword: str
    weight: float
    base: bool = False


def _keyword(name: str) -> str:
    """The first plain word of a pattern outside its groups; every match has it."""
    return next(w for w in re.sub(r"\(\?:[^)]*\)", " ", name).split() if w.isalnum())


def signatures() -> list[Signature]:
    """All signatures in order: the base phrases, then for each family its versions before its names."""
    table = [Signature(label, phrase, phrase.split()[0], 0.7, True) for phrase, label in BASE_PHRASES.items()]
    for label, names, versions in FAMILIES:
        for name in names:
            for version in versions:
                major, minor = version.split(".")
                number = f"{major} {minor}" if minor != "0" else f"{major}(?: 0)?"
                table.append(Signature(f"{label}-{version}", f"{name}(?: version| v)? v?{number}", _keyword(name), 0.9))
            table.append(Signature(label, f"(?:licen[sc]ed|released|distributed) under (?:the |a )?{name}", "under", 0.9))
            if "licen" in name or len(name.split()) > 1:
                table.append(Signature(label, name, _keyword(name), 0.7))
    return table + [Signature(*row) for row in GENERAL]


DETECTION = "struct<start:long,before_end:long,rank:int,label:string,weight:double,base:boolean>"


def _places(words: Column, rule: Column) -> Column:
    """Where one signature matches, in words. `words` are joined by one space, with one at both ends."""
    pattern = F.concat(F.lit("(?<= )(?:"), rule["pattern"], F.lit(")(?= )"))
    spaces = lambda part: (F.length(part) - F.length(F.replace(part, F.lit(" "), F.lit("")))).cast("long")
    steps = F.zip_with(
        F.split(words, pattern, -1),
        F.regexp_extract_all(words, pattern, F.lit(0)),
        lambda gap, match: F.struct(spaces(gap).alias("gap"), spaces(match).alias("size")),
    )
    nothing = F.array().cast(f"array<{DETECTION}>")

    def step(state: Column, x: Column) -> Column:
        begin = state["passed"] + x["gap"]
        found = F.struct(
            (begin - 1).alias("start"),
            (-begin - x["size"]).alias("before_end"),
            rule["rank"].alias("rank"),
            rule["label"].alias("label"),
            rule["weight"].alias("weight"),
            rule["base"].alias("base"),
        )
        return F.struct(
            (begin + F.coalesce(x["size"], F.lit(0))).alias("passed"),
            F.when(x["size"].isNull(), state["found"]).otherwise(F.concat(state["found"], F.array(found))).alias("found"),
        )

    start = F.struct(F.lit(0).cast("long").alias("passed"), nothing.alias("found"))
    return F.aggregate(steps, start, step, lambda state: state["found"])


def detections(text: Column, table: list[Signature] | None = None) -> Column:
    """Every match of every signature in a text, the leftmost and then the longest first."""
    rules = F.array(
        *[
            F.struct(
                F.lit(i).alias("rank"),
                F.lit(s.label).alias("label"),
                F.lit(s.pattern).alias("pattern"),
                F.lit(s.keyword).alias("keyword"),
                F.lit(s.weight).alias("weight"),
                F.lit(s.base).alias("base"),
            )
            for i, s in enumerate(table or signatures())
        ]
    )
    words = F.concat(F.lit(" "), F.btrim(F.regexp_replace(ascii_lower(text), BREAK, " ")), F.lit(" "))
    found = bind(
        words,
        lambda w: F.array_sort(
            F.flatten(
                F.transform(F.filter(rules, lambda r: F.contains(w, r["keyword"])), lambda r: _places(w, r))
            )
        ),
    )
    lower = F.lower(text)
    worth_it = F.contains(lower, F.lit("cc")) & lower.rlike(r"cc[\x00-\x2F\x3A-\x60\x7B-\x7F]+(?:by|zero)")
    for keyword in KEYWORDS:
        worth_it = F.contains(lower, F.lit(keyword)) | worth_it
    return F.when(worth_it, found).otherwise(F.array().cast(f"array<{DETECTION}>"))


def _resolved(found: Column) -> Column:
    """Labels and greatest weight of the detections that lie within no other one."""
    start = F.struct(
        F.lit(-1).cast("long").alias("reach"),
        F.array().cast("array<string>").alias("labels"),
        F.lit(0.0).alias("score"),
    )

    def step(state: Column, x: Column) -> Column:
        outside = -x["before_end"] > state["reach"]
        return F.struct(
            F.greatest(state["reach"], -x["before_end"]).alias("reach"),
            F.when(outside, F.array_union(state["labels"], F.array(x["label"]))).otherwise(state["labels"]).alias("labels"),
            F.when(outside, F.greatest(state["score"], x["weight"])).otherwise(state["score"]).alias("score"),
        )

    return F.aggregate(found, start, step)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """The columns of `docs` with the licence notices found in `text`.

    Adds `n_words`; `n_base`, `first_word` and `last_word`, the number of base phrases and the least and
    greatest word at which one starts (null without any); `base_labels` and `labels`, sorted and
    comma-joined; and `score`, how sure the best detection is (0 without any).

    A null text counts as empty. Repeated rows are scanned alike; an empty table gives an empty one.
    """
    own = ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
    text = F.coalesce("text", F.lit(""))
    found = docs.select(
        nested(docs).alias("doc"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words"),
        detections(text).alias("found"),
    )
    base = found.select("*", F.filter("found", lambda d: d["base"]).alias("base"), _resolved(F.col("found")).alias("all"))
    starts = F.transform("base", lambda d: d["start"])
    base_labels = F.array_distinct(F.transform("base", lambda d: d["label"]))
    return base.select(
        *unnested(docs, leave_out=own),
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        F.array_join(F.sort_array(base_labels), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.array_union(base_labels, F.col("all.labels"))), ",").alias("labels"),
        F.col("all.score").alias("score"),
    )
