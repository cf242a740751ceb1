"""Type 2 history: versions with a validity interval and a current flag.

A change log becomes versions with `lag`/`lead` over each key's rows sorted by change time.
Each key's versions are co-located in one window partition; the rows of a key are its
distinct change times, which the first top-1 step reduces map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.entities import INGESTED_AT, OPEN_END
from ledgerflow.operators.dedup import latest_per_key

EFFECTIVE_FROM = "effective_from"
EFFECTIVE_TO = "effective_to"
IS_CURRENT = "is_current"


def _all_equal(pairs: Sequence[tuple[Column, Column]]) -> Column:
    return reduce(lambda a, b: a & b, [x.eqNullSafe(y) for x, y in pairs])


def scd2_history(
    rows: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    tracked: Sequence[str],
) -> DataFrame:
    """Versions from change rows.

    One row is kept per key and change time (newest `_ingested_at`, then the other columns
    descending, nulls last). A row whose tracked attributes all equal the previous kept row's,
    two nulls counting as equal, is a no-op and is dropped. Each remaining row opens a
    version that ends where the next begins, or at 9999-12-31; the last one is current.
    """
    keys = list(keys)
    data_cols = keys + [c for c in tracked if c not in keys]
    tie = [c for c in rows.columns if c not in keys and c != ts_col and c != INGESTED_AT]
    order = ([F.col(INGESTED_AT).desc_nulls_last()] if INGESTED_AT in rows.columns else []) + [
        F.col(c).desc_nulls_last() for c in tie
    ]
    one_per_instant = latest_per_key(rows, [*keys, ts_col], order).select(*data_cols, ts_col)

    by_time = Window.partitionBy(*keys).orderBy(F.col(ts_col).asc())
    with_prev = one_per_instant.select(
        "*",
        F.row_number().over(by_time).alias("_pos"),
        *[F.lag(c).over(by_time).alias(f"_prev_{c}") for c in tracked],
    )
    unchanged = _all_equal([(F.col(c), F.col(f"_prev_{c}")) for c in tracked])
    kept = with_prev.where((F.col("_pos") == 1) | ~unchanged).select(*data_cols, ts_col)

    nxt = F.lead(ts_col).over(by_time)
    return kept.select(
        *data_cols,
        F.col(ts_col).alias(EFFECTIVE_FROM),
        F.coalesce(nxt, F.lit(OPEN_END).cast("timestamp_ntz")).alias(EFFECTIVE_TO),
        nxt.isNull().alias(IS_CURRENT),
    )


def current_versions(dim: DataFrame) -> DataFrame:
    """The open version of each key."""
    return dim.where(F.col(IS_CURRENT))


def keys_without_current(source: DataFrame, dim: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Source rows whose key has no open version in the dimension (new keys)."""
    return source.join(current_versions(dim).select(*keys), list(keys), "left_anti")


def changed_rows(
    current: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
) -> DataFrame:
    """Source rows whose tracked attributes differ, null-safely, from the open version."""
    cur = current_versions(current).select(*keys, *[F.col(c).alias(f"_cur_{c}") for c in tracked])
    joined = source.join(cur, list(keys), "inner")
    same = _all_equal([(F.col(c), F.col(f"_cur_{c}")) for c in tracked])
    return joined.where(~same).select(*source.columns)


def _versions_as_rows(dim: DataFrame, data_cols: Sequence[str], ts_col: str) -> DataFrame:
    return dim.select(*data_cols, F.col(EFFECTIVE_FROM).alias(ts_col), F.lit(None).cast("timestamp_ntz").alias(INGESTED_AT))


def scd2_apply(
    dim: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    tracked: Sequence[str],
    replay: DataFrame | None = None,
) -> DataFrame:
    """Extend a history with a batch of change rows.

    Keys whose changes are all newer than every earlier row of that key take the ordinary
    path: the open version is closed at the first real change and new versions open; new
    keys are inserted. Keys with a change at or before their latest earlier row (late or
    repeated rows) are re-derived from all their rows, taken from `replay` (every earlier
    valid row); without `replay` the existing versions stand in for them. Untouched keys,
    and the closed versions of ordinary keys, are carried over unchanged.
    """
    keys = list(keys)
    data_cols = keys + [c for c in tracked if c not in keys]
    batch = changes.select(*data_cols, ts_col, *([INGESTED_AT] if INGESTED_AT in changes.columns else []))
    if INGESTED_AT not in batch.columns:
        batch = batch.withColumn(INGESTED_AT, F.lit(None).cast("timestamp_ntz"))

    if replay is not None:
        earlier = replay.select(*data_cols, ts_col, INGESTED_AT)
    else:
        earlier = _versions_as_rows(dim, data_cols, ts_col)
    marks = earlier.groupBy(*keys).agg(F.max(ts_col).alias("_mark"))
    first_change = batch.groupBy(*keys).agg(F.min(ts_col).alias("_first"))
    touched = first_change.join(marks, keys, "left")
    late = touched.where(F.col("_mark").isNotNull() & (F.col("_first") <= F.col("_mark"))).select(*keys)
    ordinary = touched.where(F.col("_mark").isNull() | (F.col("_first") > F.col("_mark"))).select(*keys)

    untouched = dim.join(touched.select(*keys), keys, "left_anti")

    ordinary_dim = dim.join(ordinary, keys, "left_semi")
    closed = ordinary_dim.where(~F.col(IS_CURRENT))
    reopened = scd2_history(
        _versions_as_rows(current_versions(ordinary_dim), data_cols, ts_col).unionByName(
            batch.join(ordinary, keys, "left_semi")
        ),
        keys,
        ts_col,
        tracked,
    )

    late_rows = earlier.join(late, keys, "left_semi").unionByName(batch.join(late, keys, "left_semi"))
    rederived = scd2_history(late_rows, keys, ts_col, tracked)

    cols = dim.columns
    return (
        untouched.select(*cols)
        .unionByName(closed.select(*cols))
        .unionByName(reopened.select(*cols))
        .unionByName(rederived.select(*cols))
    )
