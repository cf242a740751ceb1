"""Landed CSV: writing extracts as headered text and reading them back as text.

Dialect shared by the writer, the batch reader and the stream reader: a header line, `"`
as quote and escape character, white space kept as landed and an empty field for null.
A quoted field may hold line breaks, so a file is read by one task; Spark lands large extracts as
many part files. A landed file is named `<table>_<yyyyMMddHHmmss>.csv` after the run that landed it;
when Spark writes it, that name is a folder of part files.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerflow.functions.text import as_text, stamped_time

CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
}


def text_schema(columns: list[str]) -> StructType:
    return StructType([StructField(c, StringType(), True) for c in columns])


def stamped_name(table: str, run_ts: str | dt.datetime) -> str:
    """`<table>_<yyyyMMddHHmmss>.csv` for a run time."""
    when = run_ts if isinstance(run_ts, dt.datetime) else dt.datetime.fromisoformat(str(run_ts))
    return f"{table}_{when.strftime('%Y%m%d%H%M%S')}.csv"


def write_landing(df: DataFrame, folder: str, table: str, run_ts: str | dt.datetime) -> str:
    """Land rows as headered CSV under `<folder>/<table>_<stamp>.csv`; returns that path.

    Every column is written as text (timestamps with six fraction digits). Rerunning with the
    same `run_ts` replaces the folder rather than adding to it.
    """
    path = f"{folder.rstrip('/')}/{stamped_name(table, run_ts)}"
    text = df.select(*[as_text(df, c).alias(c) for c in df.columns])
    text.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return path


def landed_name(path: Column, root: str | None = None) -> Column:
    """A landed file's name from its full path: relative to `root`, and a Spark-written folder
    of part files named by the folder."""
    name = F.regexp_replace(path, r"/part-[^/]*$", "")
    if root is None:
        return name
    marker = "/" + re.sub(r"^[a-z][a-z0-9+.-]*:/+", "", root).strip("/") + "/"
    return F.when(F.instr(name, marker) > 0, F.substring_index(name, marker, -1)).otherwise(name)


def landing_time(name: Column) -> Column:
    """The landing time stamped in a landed file's name, or null."""
    stamp = F.regexp_extract(name, r"_([0-9]{14})\.csv$", 1)
    return stamped_time(stamp)


def read_landing(spark: SparkSession, path: str | list[str], columns: list[str], root: str | None = None) -> DataFrame:
    """Read landed CSV with every column as text, binding columns by each file's header.

    Files at any depth below `path` are read, so a folder may hold extracts that were landed as part files.

    A first pass finds the header of each file, and files with the same order of columns are then read
    together, so a reordered file reads correctly. A file without a header of exactly the declared
    columns raises ValueError: its rows could not be told apart from others. Adds `source_file`, the
    file's landed name.
    """
    places = [f"_c{i}" for i in range(len(columns))]
    anywhere = spark.read.options(**{**CSV_OPTIONS, "header": "false"}).option("recursiveFileLookup", "true")
    raw = anywhere.schema(text_schema(places)).csv(path)
    line = F.array(*places)
    is_header = F.array_sort(line) == F.array(*[F.lit(c) for c in sorted(columns)])
    headers = (
        raw.select(F.col("_metadata.file_path").alias("path"), F.when(is_header, line).alias("header"))
        .groupBy("path")
        .agg(F.first("header", ignorenulls=True).alias("header"))
        .collect()
    )
    files: dict[tuple[str, ...], list[str]] = defaultdict(list)
    for file in headers:
        if file.header is None:
            raise ValueError(f"{file.path} has no header with the columns {', '.join(columns)}")
        files[tuple(file.header)].append(file.path)
    reader = spark.read.options(**CSV_OPTIONS).option("enforceSchema", "false").option("recursiveFileLookup", "true")
    parts = [
        reader.schema(text_schema(list(order))).csv(path if len(files) == 1 else paths)
        for order, paths in (files or {tuple(columns): []}).items()
    ]
    named = [p.select(*columns, landed_name(F.col("_metadata.file_path"), root).alias("source_file")) for p in parts]
    return reduce(DataFrame.unionByName, named)
