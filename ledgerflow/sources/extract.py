"""High-water-mark extraction from source tables into the landing zone.

Each source table is extracted either whole or as the rows whose change time lies in
`(last mark, upper]`. The upper bound is fixed once per run, so rows written during the
copy wait for the next run; the next mark is the greatest extracted change time, stored
only after the copy succeeded. The metadata table lists which sources are active.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.threads import at_once
from ledgerflow.operators.dedup import latest_per_key
from ledgerflow.sources.landing import CSV_OPTIONS, text_schema, write_landing
from ledgerflow.sources.tables import is_absent

# Marks are stored as text: as times, JSON would keep only their milliseconds.
MARK_SCHEMA = "watermark string, run string"


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    lower: int,
    upper: int,
    partitions: int,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Partitioned read of a live relational table, split on a numeric id column."""
    return spark.read.jdbc(
        url,
        table,
        column=column,
        lowerBound=lower,
        upperBound=upper,
        numPartitions=partitions,
        properties=dict(properties or {}),
    )


def source_as_of(changes: DataFrame, keys: Sequence[str], ts_col: str, instant: str, tie: Sequence[str]) -> DataFrame:
    """A source table as it stood at `instant`, rebuilt from its change capture.

    Per key, the row with the greatest change time not after the instant; then `tie`
    columns descending, then every other column descending, nulls last. Rows without a
    change time are ignored.
    """
    at = F.lit(instant).cast("timestamp_ntz")
    rows = changes.where(F.col(ts_col).isNotNull() & (F.col(ts_col) <= at))
    rest = [c for c in changes.columns if c not in keys and c != ts_col and c not in tie]
    order = [F.col(ts_col).desc()] + [F.col(c).desc_nulls_last() for c in [*tie, *rest]]
    return latest_per_key(rows, keys, order)


def extract_full(source: DataFrame) -> DataFrame:
    """A whole-table snapshot; with a JDBC reader the scan is split by `read_jdbc`."""
    return source


def extract_incremental(df: DataFrame, ts_col: str, last: object | None, upper: object) -> DataFrame:
    """Rows with `last < ts <= upper`; a null mark has no lower bound, a null ts never qualifies.

    Both bounds are literals, so the filter is pushed into the source scan.
    """
    c = F.col(ts_col)
    cond = c.isNotNull() & (c <= F.lit(upper).cast("timestamp_ntz"))
    if last is not None:
        cond = cond & (c > F.lit(last).cast("timestamp_ntz"))
    return df.where(cond)


def mark_location(state_root: str, table: str) -> str:
    return f"{state_root.rstrip('/')}/{table}.json"


def read_mark(spark: SparkSession, state_root: str, table: str, run: str | None = None) -> tuple[object | None, bool]:
    """The stored mark of a table, None if it was never extracted, and whether `run` stored one."""
    try:
        stored = spark.read.schema(MARK_SCHEMA).json(mark_location(state_root, table))
    except AnalysisException as problem:
        if not is_absent(problem):
            raise
        return None, False
    mark, copied = stored.agg(F.max(F.col("watermark").cast("timestamp_ntz")), F.count_if(F.col("run") == F.lit(run)) > 0).first()
    return mark, copied


def write_mark(spark: SparkSession, state_root: str, table: str, mark: object | None, run: str) -> None:
    """Add a run's mark as JSON. Earlier marks stay, so a failure while writing loses none; the greatest counts."""
    row = spark.createDataFrame([(None if mark is None else str(mark), run)], MARK_SCHEMA)
    row.coalesce(1).write.mode("append").json(mark_location(state_root, table))


def landed_extent(spark: SparkSession, path: str, columns: list[str], ts_col: str) -> tuple[int, object | None]:
    """How many rows a landed extract holds, and its greatest change time."""
    rows = spark.read.options(**CSV_OPTIONS).schema(text_schema(columns)).csv(path)
    count, mark = rows.agg(F.count(F.lit(1)), F.max(F.col(ts_col).try_cast("timestamp_ntz"))).first()
    return count, mark


class ExtractionFailed(RuntimeError):
    """Some sources could not be copied. `report` has the whole run, with no rows for those."""

    def __init__(self, failures: dict[str, Exception], report: DataFrame):
        super().__init__("; ".join(f"{name}: {problem}" for name, problem in failures.items()))
        self.failures = failures
        self.report = report


def extract_active_sources(
    spark: SparkSession,
    control: DataFrame,
    sources: Callable[[str], DataFrame],
    upper: str | dt.datetime,
    landing_root: str,
    state_root: str,
    run_ts: str | dt.datetime,
) -> DataFrame:
    """Extract each active source's new rows, land them as CSV and advance its mark.

    `control` is the extraction metadata (`source_table`, `watermark_column`,
    `last_watermark`, `target_path`, `is_active`); `sources(name)` gives a source table. A source
    resumes from its stored mark, or from `last_watermark` before its first copy. Count and mark are
    taken from the landed rows, so what a live source gains during the copy waits for the next run.

    The sources are copied at the same time. Returns one row per active source: `source_table`, `target_path`,
    `previous_watermark`, `rows_extracted` and `new_watermark` (unchanged when nothing was extracted). A source that fails
    keeps its mark and does not hold up the others; ExtractionFailed is raised when all have ended. A retry with
    the same `run_ts` copies only the sources that failed, and leaves the landed files of the others.
    """
    active = {row["source_table"]: row for row in control.where(F.col("is_active")).collect()}

    marks = {name: read_mark(spark, state_root, name, str(run_ts)) for name in active}
    before = {name: active[name]["last_watermark"] if stored is None else stored for name, (stored, _) in marks.items()}

    def extract(name: str) -> tuple[int, object | None]:
        """How many rows of a source the run lands, and its new mark."""
        column, target = active[name]["watermark_column"], active[name]["target_path"]
        rows = extract_incremental(sources(name), column, before[name], upper)
        path = write_landing(rows, f"{landing_root.rstrip('/')}/{target}", name, run_ts)
        count, greatest = landed_extent(spark, path, rows.columns, column)
        new_mark = greatest if count else before[name]
        write_mark(spark, state_root, name, new_mark, str(run_ts))
        return count, new_mark

    ended = at_once(spark, {name: partial(extract, name) for name, (_, copied) in marks.items() if not copied})
    failures = {name: job.exception() for name, job in ended.items() if job.exception() is not None}
    results = []
    for name, row in active.items():
        last = before[name]
        count, new_mark = (0, last) if name in failures or name not in ended else ended[name].result()
        results.append((name, row["target_path"], *[None if m is None else str(m) for m in (last, new_mark)], count))
    out = spark.createDataFrame(results, "source_table string, target_path string, last string, new string, rows_extracted bigint")
    report = out.select(
        "source_table",
        "target_path",
        F.col("last").cast("timestamp_ntz").alias("previous_watermark"),
        "rows_extracted",
        F.col("new").cast("timestamp_ntz").alias("new_watermark"),
    )
    if failures:
        raise ExtractionFailed(failures, report)
    return report
