"""Stored tables: plain Parquet, one directory per table version.

A merged table is never overwritten in place (Spark refuses to overwrite what it reads, and
a failed overwrite would lose the table). Each run writes `<root>/<table>/run=<id>` and the
caller names the run to read. Writing and reading back also cuts the lineage of long job
chains, so a lost executor recomputes from stored files, not from the first scan.
"""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.merge import upsert_all

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Only when the session names none (a local session) is a private folder created and set.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = tempfile.mkdtemp(prefix="ledgerflow-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_workspace(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared root for one job run's tables."""
    return f"{shared_root(spark)}/ledgerflow/{label}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, location: str) -> DataFrame:
    """Scan a stored Parquet table."""
    return spark.read.parquet(location)


def is_absent(problem: AnalysisException) -> bool:
    """Whether a read failed because nothing is stored there, not for another reason."""
    return problem.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def try_read_table(spark: SparkSession, location: str) -> DataFrame | None:
    """Scan a stored table, or None when it does not exist yet."""
    try:
        return spark.read.parquet(location)
    except AnalysisException as problem:
        if not is_absent(problem):
            raise
        return None


def replace_table(df: DataFrame, location: str) -> DataFrame:
    """Overwrite a table's rows and schema, then return the stored table."""
    df.write.mode("overwrite").parquet(location)
    return df.sparkSession.read.parquet(location)


def export_append(df: DataFrame, location: str) -> None:
    """Append rows to a Parquet exchange folder; earlier files stay."""
    df.write.mode("append").parquet(location)


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Whether a write to `folder` came to its end; one that broke off can leave readable files without its mark."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
    return marker.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(marker)


def export_once(df: DataFrame, location: str, run: str) -> None:
    """Export a run's rows to its own folder of the exchange; a retry finishes it or finds it done."""
    folder = f"{location}/export={run}"
    if not is_committed(df.sparkSession, folder) and not df.isEmpty():
        df.write.mode("overwrite").parquet(folder)


class TableStore:
    """Versioned tables under one root: `<root>/<name>/run=<run>`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def location(self, name: str, run: str) -> str:
        return f"{self.root}/{name}/run={run}"

    def read(self, name: str, run: str | None) -> DataFrame | None:
        """The table of a run. Only None means that there was no run; a named one must exist."""
        return None if run is None else read_table(self.spark, self.location(name, run))

    def write(self, name: str, run: str, df: DataFrame) -> DataFrame:
        return replace_table(df, self.location(name, run))

    def saver(self, run: str):
        """A `save(name, df)` callable writing into `run` and returning the stored table."""
        return lambda name, df: self.write(name, run, df)


#: The folders that hold a table's rows as of one run, by part.
Version = dict[str, str]


class PartStore:
    """Tables in parts, of which a run writes only those that it changes.

    The rows of a keyed table are dealt out to buckets by their key. A merge rewrites the buckets of the keys
    it brings; all others stay in the files of earlier runs. The folder of each part is named by its run,
    so that a failed run leaves earlier versions as they are. Whoever runs a merge keeps the version that it returns.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 16):
        self.spark, self.root, self.buckets = spark, root.rstrip("/"), buckets

    def bucket(self, keys: Sequence[str]) -> Column:
        return F.pmod(F.xxhash64(*keys), F.lit(self.buckets)).cast("int")

    def read(self, version: Version | None, like: DataFrame) -> DataFrame:
        """A whole table; without any part it is empty and shaped like `like`."""
        if not version:
            return self.spark.createDataFrame([], like.schema)
        return self.spark.read.schema(like.schema).parquet(*sorted(set(version.values())))

    def _touched(self, rows: DataFrame, keys: Sequence[str]) -> list[str]:
        return [str(r[0]) for r in rows.select(self.bucket(keys)).distinct().collect()]

    def touched(self, version: Version | None, rows: DataFrame, keys: Sequence[str], like: DataFrame) -> DataFrame:
        """The rows in the buckets that can hold the keys of `rows`; no others are read."""
        return self.read({b: version[b] for b in self._touched(rows, keys) if b in version} if version else None, like)

    def matching(self, version: Version | None, rows: DataFrame, keys: Sequence[str], like: DataFrame) -> DataFrame:
        """The table's rows with the keys of `rows`."""
        return self.touched(version, rows, keys, like).join(rows.select(*keys).distinct(), list(keys), "left_semi").select(*like.columns)

    def merge(self, name: str, version: Version | None, run: str, rows: DataFrame, keys: Sequence[str]) -> Version:
        """Replace all rows of the keys in `rows` by those in `rows`, which are read three times."""
        version, touched = version or {}, self._touched(rows, keys)
        if not touched:
            return version
        old = self.read({b: version[b] for b in touched if b in version}, rows).withColumn("is_stored", F.lit(True))
        return self._rewrite(name, version, run, upsert_all(old, rows.withColumn("is_stored", F.lit(False)), keys), keys, touched)

    def choose(self, name: str, version: Version | None, run: str, rows: DataFrame, keys: Sequence[str], best: Callable[[DataFrame], DataFrame]) -> Version:
        """Put `rows` beside the stored rows of their buckets, and keep those that `best` takes of each key."""
        version, touched = version or {}, self._touched(rows, keys)
        if not touched:
            return version
        old = self.read({b: version[b] for b in touched if b in version}, rows)
        return self._rewrite(name, version, run, best(old.unionByName(rows)), keys, touched)

    def _rewrite(self, name: str, version: Version, run: str, rows: DataFrame, keys: Sequence[str], touched: list[str]) -> Version:
        location = f"{self.root}/{name}/run={run}"
        rows.withColumn("bucket", self.bucket(keys)).hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(location)
        return {**version, **{b: f"{location}/bucket={b}" for b in touched}}

    def brought(self, name: str, run: str, like: DataFrame) -> DataFrame:
        """The rows that a run's merge has put into a table; none if it had nothing to merge."""
        try:
            stored = self.spark.read.parquet(f"{self.root}/{name}/run={run}")
        except AnalysisException as problem:
            if not is_absent(problem):
                raise
            return self.spark.createDataFrame([], like.schema)
        return stored.where(~F.col("is_stored")).select(*like.columns)

    def append(self, name: str, version: Version | None, run: str, rows: DataFrame) -> Version:
        """Add rows as a part of their own."""
        location = f"{self.root}/{name}/run={run}"
        stored = replace_table(rows, location)
        return version or {} if stored.isEmpty() else {**(version or {}), run: location}

    def replace(self, name: str, run: str, rows: DataFrame) -> Version:
        """A new table instead of the old one."""
        return self.append(name, None, run, rows)


class RunLedger:
    """One record for each step that a run has finished, with what later steps and runs need of it."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def find(self, run: str, step: str) -> dict | None:
        """A step's record, or None if the run hasn't finished the step."""
        try:
            lines = self.spark.read.text(f"{self.root}/run={run}/step={step}").collect()
        except AnalysisException as problem:
            if not is_absent(problem):
                raise
            return None
        return json.loads(lines[0][0]) if lines else None

    def once(self, run: str, step: str, work: Callable[[], dict]) -> dict:
        """Do a step and record it, unless the run has done so before."""
        record = self.find(run, step)
        if record is None:
            record = work()
            line = self.spark.createDataFrame([(json.dumps(record),)], "record string")
            line.coalesce(1).write.mode("overwrite").text(f"{self.root}/run={run}/step={step}")
        return record
