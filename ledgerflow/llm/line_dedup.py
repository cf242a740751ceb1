"""Removal of lines that many documents share, such as navigation, footers and notices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.tables import ascii_lower, bind, join_checked, nested, row_key, stored, unnested

WHITE_SPACE = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """What two lines are compared by: no white space at the ends, A-Z in lower case."""
    return ascii_lower(F.btrim(line, F.lit(WHITE_SPACE)))


def drop_shared_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Drop every line whose key is long enough and occurs in at least `min_docs` documents.

    The largest `doc_id` that holds such a line keeps it. Returns the columns of `docs` with the
    remaining lines as `text`, and `n_lines` (before) and `n_dropped`.

    Only hashes of lines are shuffled, never texts: lines are exploded with their position,
    hashed (128 bits), counted by distinct document, and the positions to drop go back to their
    document, where the text is put together again.

    A null or empty text is one empty line and becomes an empty text. Rows that repeat a `doc_id`
    count as one document, and a row with a null id counts as no document, so it loses its
    shared lines. An empty table gives an empty table.
    """
    lines = docs.select(
        row_key().alias("row"), F.posexplode(F.split(F.coalesce("text", F.lit("")), "\n")).alias("position", "line")
    )
    keyed = lines.select("row", "position", line_key(F.col("line")).alias("key")).where(F.length("key") >= min_chars)
    hashed = stored(
        keyed.select("row", "position", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")),
        "line_hashes",
    )
    shared = (
        hashed.groupBy("h1", "h2")
        .agg(F.count_distinct("row.id").alias("documents"), F.max("row.id").alias("keeper"))
        .where(F.col("documents") >= min_docs)
        .drop("documents")
    )
    dropped = stored(
        hashed.join(shared, ["h1", "h2"])
        .where(~F.col("row.id").eqNullSafe(F.col("keeper")))
        .groupBy("row")
        .agg(F.collect_set("position").alias("positions")),
        "dropped_lines",
    )
    rows = docs.select(nested(docs).alias("doc"), row_key().alias("row"))
    marked = join_checked(rows, dropped, "row", "left", 64 + 8 * F.size("positions"))
    text = F.coalesce("doc.text", F.lit(""))
    remaining = bind(
        F.split(text, "\n"),
        lambda all_lines: F.array_join(
            F.transform(
                F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), F.col("positions")),
                lambda i: F.get(all_lines, i),
            ),
            "\n",
        ),
    )
    kept = F.when(F.col("positions").isNull(), text).otherwise(remaining)
    return marked.select(
        *unnested(docs, kept, ("n_lines", "n_dropped")),
        F.size(F.split(text, "\n")).cast("long").alias("n_lines"),
        F.coalesce(F.size("positions"), F.lit(0)).cast("long").alias("n_dropped"),
    )
