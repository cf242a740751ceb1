"""Groups documents whose texts are nearly the same, and keeps one of each group.

Texts are compared by their sets of word shingles. Every set gets a signature of minimum hashes; each
coordinate of it, with its value, is a token, and two similar sets share most tokens. A prefix of
a document's rarest tokens is enough to meet every document that could pass, so only those are posted
to an inverted index. Documents that meet are compared by their whole signatures, and those that pass
by their whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerflow.llm.components import connected_components
from ledgerflow.llm.tables import join_checked, nested, stored, unnested
from ledgerflow.llm.text_hashes import CASELESS_VALUES, ByteHasher, frugal, mixed, pieces, shingle_sets

#: Length of a signature.
COORDINATES = 48
#: How often two sets that just reach the similarity may be missed.
MISSED = 1e-7
#: Documents of a group that one block compares with as many others.
BLOCK_DOCS = 1000

_SEEDS = mixed(np.arange(1, COORDINATES + 1, dtype=np.uint64))[:, None]
_STEP = np.uint64(0xD6E8FEB86659FD93)


def matches_needed(percent: int) -> int:
    """How many coordinates must agree before two sets are compared.

    Each agrees with the chance of the sets' similarity, so fewer than these do so in `MISSED` of all cases.
    """
    chance, fewer = percent / 100, 0.0
    for n in range(COORDINATES + 1):
        fewer += comb(COORDINATES, n) * chance**n * (1 - chance) ** (COORDINATES - n)
        if fewer > MISSED:
            return max(1, n)
    return COORDINATES


def signature(hashes: np.ndarray) -> np.ndarray:
    """For each coordinate the least value that its own hash function gives to the set."""
    return (((hashes[None, :] ^ _SEEDS) * _STEP) >> np.uint64(32)).min(axis=1).astype(np.int64)


def _sketched(words: int):
    @frugal
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = ByteHasher(CASELESS_VALUES)
        for batch in (piece for whole in batches for piece in pieces(whole, 1)):
            sizes, digests, signatures = [], [], []
            for hashes in shingle_sets(batch.column(1), words, hasher):
                sizes.append(len(hashes))
                digests.append(mixed(hashes).sum(dtype=np.uint64).tobytes() + np.bitwise_xor.reduce(hashes).tobytes())
                signatures.append(signature(hashes) if len(hashes) else [])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array(digests, pa.binary()),
                    pa.array(signatures, pa.list_(pa.int64())),
                ],
                ["doc_id", "size", "digest", "signature"],
            )

    return run


def _whole_sets(words: int):
    @frugal
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = ByteHasher(CASELESS_VALUES)
        for batch in (piece for whole in batches for piece in pieces(whole, 1)):
            sets = [hashes.view(np.int64) for hashes in shingle_sets(batch.column(1), words, hasher)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], ["doc_id", "hashes"])

    return run


def _similar(percent: int):
    @frugal
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column(2), batch.column(3), strict=True):
                a, b = left.values.to_numpy(), right.values.to_numpy()
                both = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return run


def _postings(sketches: DataFrame, percent: int) -> DataFrame:
    """`place, doc_id, size, popularity`: the places of the inverted index at which each document is posted.

    `popularity` counts how many documents share its tokens. Of a group of edited copies the common origin
    has the most, as it differs least from all others.

    A place is a token with a range of set sizes. Sets that pass have sizes so close that their ranges
    are the same or neighbours, so each document is posted under its own range and the next.
    """
    tokens = sketches.select("doc_id", "size", F.posexplode("signature").alias("coordinate", "value")).select(
        "doc_id", "size", F.expr("shiftleft(cast(coordinate as bigint), 32) | value").alias("token")
    )
    shared = tokens.groupBy("token").agg(F.count("*").alias("held_by")).where("held_by > 1")
    known = tokens.join(shared, "token")
    # Of any two signatures that agree in enough places, the rarest so many tokens of each have one in common.
    prefix = COORDINATES - matches_needed(percent) + 1
    # Tokens that one document alone has are the rarest: they fill the first places of its prefix.
    own = Window.partitionBy("doc_id")
    ranked = known.select(
        "*",
        F.count("*").over(own).alias("n_shared"),
        F.sum("held_by").over(own).alias("popularity"),
        F.row_number().over(own.orderBy("held_by", "token")).alias("rank"),
    ).where(F.col("rank") + COORDINATES - F.col("n_shared") <= prefix)
    size_range = F.floor(F.log("size") / -float(np.log(percent / 100)) + 1e-9).cast("int")
    return ranked.select(
        F.explode(F.array(size_range, size_range + 1)).alias("range"), "token", "doc_id", "size", "popularity"
    ).select(F.struct("token", "range").alias("place"), "doc_id", "size", "popularity")


def _sets(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """`doc_id, hashes`: the whole shingle sets of some documents."""
    texts = join_checked(docs.select("doc_id", "text"), stored(wanted.distinct(), "wanted_docs"), "doc_id", "left_semi", 24)
    hashed = texts.mapInArrow(_whole_sets(words), "doc_id long, hashes array<long>")
    return stored(hashed.dropDuplicates(["doc_id"]), "shingle_sets")


def _confirmed(pairs: DataFrame, sketches: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs `a, b` whose signatures agree often enough and whose whole sets pass."""
    named = lambda table, value, name, to: table.select(F.col("doc_id").alias(name), F.col(value).alias(to))
    equal = F.zip_with("left", "right", lambda x, y: x == y)
    likely = stored(
        pairs.join(named(sketches, "signature", "a", "left"), "a")
        .join(named(sketches, "signature", "b", "right"), "b")
        .where(F.size(F.filter(equal, lambda e: e)) >= matches_needed(percent))
        .select("a", "b"),
        "likely_pairs",
    )
    sets = _sets(docs, likely.select(F.col("a").alias("doc_id")).union(likely.select("b")), words)
    both = likely.join(named(sets, "hashes", "a", "left"), "a").join(named(sets, "hashes", "b", "right"), "b")
    return stored(both.select("a", "b", "left", "right").mapInArrow(_similar(percent), "a long, b long"), "links")


def _agreeing(percent: int):
    needed = matches_needed(percent)

    def compare(one: np.ndarray, flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Which of the signatures laid end to end agree with one often enough."""
        return (flat.reshape(-1, COORDINATES) == one).sum(axis=1) >= needed

    return compare


def _overlapping(percent: int):
    def compare(one: np.ndarray, flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Which of the sets laid end to end are similar enough to one."""
        one = np.sort(one)
        at = np.minimum(np.searchsorted(one, flat), len(one) - 1)
        both = np.add.reduceat((one[at] == flat).astype(np.int64), starts)
        return 100 * both >= percent * (len(one) + sizes - both)

    return compare


def _compared(compare, whole_sets: bool):
    """Compare each outside document of a block with all others of the block in different components.

    On signatures, this names every document that met another one, as `a` and `b` alike. On whole sets, it
    gives links: one for each component that a document is linked to is enough, so a block gives no more
    rows than it has pairs of outside documents and components.
    """

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("block")
        block, doc, component, outside = (table.column(c).to_numpy() for c in ("block", "doc_id", "component", "outside"))
        values = table.column("value").combine_chunks()
        bounds, flat = values.offsets.to_numpy(), values.values.to_numpy()
        links_a, links_b, met = [doc[:0]], [doc[:0]], np.zeros(len(doc), bool)
        edges = np.append(np.flatnonzero(np.append(True, block[1:] != block[:-1])), len(block))
        for first, last in zip(edges[:-1], edges[1:], strict=True):
            starts = bounds[first:last] - bounds[first]
            sizes, part = np.diff(bounds[first : last + 1]), flat[bounds[first] : bounds[last]]
            for i in np.flatnonzero(outside[first:last]) + first:
                passed = compare(flat[bounds[i] : bounds[i + 1]], part, starts, sizes)
                linked = np.flatnonzero(passed & (component[first:last] != component[i])) + first
                if whole_sets:
                    _, one_each = np.unique(component[linked], return_index=True)
                    links_b.append(doc[linked[one_each]])
                    links_a.append(np.full(len(one_each), doc[i]))
                elif len(linked):
                    met[linked] = met[i] = True
        found = doc[met]
        a, b = (np.concatenate(links_a), np.concatenate(links_b)) if whole_sets else (found, found)
        return pa.table([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return run


def _between_components(members: DataFrame, values: DataFrame, compare, whole_sets: bool) -> DataFrame:
    """What `_compared` finds between different components of a group, as `a, b`.

    `members` has `main, doc_id, component, outside`. A large group is dealt out in blocks of outside documents
    by blocks of all documents, so that no task holds a whole group.
    """
    sizes = members.groupBy("main").agg(
        F.ceil(F.count_if("outside") / BLOCK_DOCS).cast("int").alias("rows"), F.ceil(F.count("*") / BLOCK_DOCS).cast("int").alias("columns")
    )
    placed = members.join(sizes, "main").join(values, "doc_id")
    turn = F.xxhash64("doc_id")
    every_row = F.explode(F.sequence(F.lit(0), F.col("rows") - 1)).alias("row")
    all_docs = placed.select("*", every_row).withColumn("column", F.pmod(turn, "columns")).withColumn("outside", F.lit(False))
    every_column = F.explode(F.sequence(F.lit(0), F.col("columns") - 1)).alias("column")
    outside = placed.where("outside").withColumn("row", F.pmod(turn, "rows")).select("*", every_column)
    # Groups of a single block are small, so several go to a task together; a block of a larger one goes alone.
    tasks = max(1, members.count() // BLOCK_DOCS)
    block = F.xxhash64("main", F.col("row").cast("long"), F.col("column").cast("long"))
    alone = F.col("columns") > 1
    kept = (
        F.struct(alone.alias("alone"), F.when(alone, block).otherwise(F.pmod(block, F.lit(tasks))).alias("number")).alias("task"),
        block.alias("block"), "doc_id", "component", "outside", "value",
    )
    dealt = all_docs.select(*kept).union(outside.select(*kept))
    return dealt.groupBy("task").applyInArrow(_compared(compare, whole_sets), "a long, b long")


def _typical(posted: DataFrame) -> DataFrame:
    """`place, centre, posted`: the most typical of the given documents at each place, and how many there are."""
    typical = F.max_by(F.struct("doc_id", "size"), F.struct("popularity", -F.col("doc_id"))).alias("centre")
    return posted.groupBy("place").agg(typical, F.count("*").alias("posted"))


def _pairs_with(centre: DataFrame, postings: DataFrame, percent: int) -> DataFrame:
    """The pairs `a, b` of each place's centre with the documents there that are about as large."""
    close = lambda x, y: 100 * F.least(x, y) >= percent * F.greatest(x, y)
    return stored(
        postings.join(centre, "place")
        .where((F.col("centre.doc_id") != F.col("doc_id")) & close(F.col("centre.size"), F.col("size")))
        .select(F.least("centre.doc_id", "doc_id").alias("a"), F.greatest("centre.doc_id", "doc_id").alias("b"))
        .distinct(),
        "centre_pairs",
    )


def _split_places(postings: DataFrame, names: DataFrame) -> DataFrame:
    """The postings at places that hold several components, with their `component` and the largest one, `main`."""
    named = stored(
        postings.join(names, F.col("doc_id") == F.col("node"), "left").select(
            "place", "doc_id", "size", "popularity", F.coalesce("component", "doc_id").alias("component")
        ),
        "named_postings",
    )
    sizes = named.groupBy("place", "component").agg(F.count("*").alias("members"))
    main = sizes.groupBy("place").agg(
        F.max_by("component", F.struct("members", "component")).alias("main"), F.count("*").alias("components")
    )
    return stored(named.join(main.where("components > 1").drop("components"), "place"), "split_places")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """`doc_id, n_shingles, component_id, kept` for every document.

    Two documents are linked when their sets of `words`-word shingles have a similarity (common
    shingles over all shingles) of at least `percent`; `component_id` is the least `doc_id` that links
    lead to, and that document is kept. Links are confirmed on the whole sets.

    Documents with equal sets form a class, and one stands for it. Within a place of the index every
    document is first compared with the most typical one there, which joins most of a group without
    comparing its members with each other. Where many are left outside the largest component of a place, the
    most typical of those is next, as long as this halves their number. Then the documents still outside
    are compared with all that are there.

    A null text, or one without words, has no shingles and is linked with nothing. Rows that repeat a
    `doc_id` with the same text give one row; a null `doc_id` is left out. An empty table gives an
    empty one.
    """
    numbered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    schema = "doc_id long, size long, digest binary, signature array<long>"
    every = stored(numbered.mapInArrow(_sketched(words), schema), "sketches")
    filled = every.where("size > 0")
    classes = filled.groupBy("digest", "size").agg(F.min_by(F.struct("doc_id", "signature"), "doc_id").alias("first"))
    sketches = stored(classes.select("first.doc_id", "size", "first.signature"), "classes")
    postings = stored(_postings(sketches, percent), "postings")

    links = _confirmed(_pairs_with(_typical(postings), postings, percent), sketches, numbered, words, percent)
    names = connected_components(links)
    split, before = _split_places(postings, names), None
    while True:
        crowded = stored(_typical(split.where("component != main")).where(F.col("posted") > BLOCK_DOCS), "crowded_places")
        left = crowded.agg(F.sum("posted")).first()[0] or 0
        if not left or (before and 2 * left > before):
            break
        before = left
        links = links.union(_confirmed(_pairs_with(crowded, split, percent), sketches, numbered, words, percent))
        names = connected_components(links)
        split = _split_places(postings, names)
    members = stored(
        split.groupBy("main", "doc_id").agg(F.first("component").alias("component")).withColumn("outside", F.expr("component != main")),
        "split_groups",
    )
    signed = sketches.select("doc_id", F.col("signature").alias("value"))
    met = _between_components(members, signed, _agreeing(percent), False).select(F.col("a").alias("doc_id"))
    sets = _sets(numbered, met, words).withColumnRenamed("hashes", "value")
    more = stored(_between_components(members, sets, _overlapping(percent), True), "more_links")
    joined = links.union(more)
    groups = names if more.isEmpty() else connected_components(joined)

    member_of = sketches.select("doc_id").join(groups, F.col("doc_id") == F.col("node"), "left")
    class_names = classes.select("digest", "size", F.col("first.doc_id").alias("stands")).join(
        member_of.select(F.col("doc_id").alias("stands"), F.coalesce("component", "doc_id").alias("component")), "stands"
    )
    found = every.join(class_names.drop("stands"), ["digest", "size"], "left").dropDuplicates(["doc_id"])
    component = F.coalesce("component", "doc_id")
    return found.select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        component.alias("component_id"),
        (component == F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents that `near_duplicates` keeps, with all their columns; null ids stay."""
    found = near_duplicates(docs, words, percent)
    extra = stored(found.where(~F.col("kept")).select(F.col("doc_id").alias("dropped")), "near_copies")
    rows = docs.select(nested(docs).alias("doc"))
    return join_checked(rows, extra, F.col("doc.doc_id") == F.col("dropped"), "left_anti", 24).select(*unnested(docs))
