"""Checkpointed file ingestion with Structured Streaming.

Each entity's landing folder is a file stream read under a fixed all-text schema. A run
with the `availableNow` trigger appends every file not seen before, records progress in
the checkpoint (the file source's log of seen files and the sink's commit log) and stops;
a rerun appends nothing, and a run stopped midway resumes where it left off. A lost
executor only retries the micro-batch, whose files are committed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.entities import Entity
from ledgerflow.operators.casting import cast_to_schema, with_lineage
from ledgerflow.sources.landing import CSV_OPTIONS, landed_name, landing_time, text_schema

# Files older than this, relative to the newest seen, would be skipped. Restored files can carry
# any modification time since 1970, so the window is wider than that.
MAX_FILE_AGE = "36500d"


def stream_landing(spark: SparkSession, path: str, columns: list[str], root: str | None = None) -> DataFrame:
    """A stream of landed CSV rows as text, plus `source_file` and its landing time.

    The header of every file must match the schema by name (`enforceSchema=false`), so a
    reordered or renamed header fails the stream instead of shifting values.
    """
    stream = (
        spark.readStream.options(**CSV_OPTIONS)
        .option("enforceSchema", "false")
        .option("maxFileAge", MAX_FILE_AGE)
        .option("recursiveFileLookup", "true")
        .schema(text_schema(columns))
        .csv(path)
    )
    name = landed_name(F.col("_metadata.file_path"), root)
    stamped = landing_time(name)
    return stream.select(
        *columns,
        name.alias("source_file"),
        F.coalesce(stamped, F.col("_metadata.file_modification_time").cast("timestamp_ntz")).alias("landed_at"),
    )


def bronze_stream(spark: SparkSession, path: str, entity: Entity, root: str | None = None) -> DataFrame:
    """Typed, lineage-stamped bronze rows of an entity's landing stream."""
    rows = stream_landing(spark, path, entity.column_names, root)
    typed = cast_to_schema(rows, entity)
    return with_lineage(typed, F.col("landed_at"), F.col("source_file")).select(*entity.bronze_columns)


BATCH = "batch"


def ingest_available(stream: DataFrame, out: str, checkpoint: str, query_name: str | None = None) -> None:
    """Append everything available to a Parquet table, record progress, then stop.

    Each micro-batch is a partition of the table, named in its column `batch`. One that is repeated after a
    failure replaces its own partition, and whoever reads the table can ask for the batches after the last one seen.
    """

    def store(rows: DataFrame, batch: int) -> None:
        rows.write.mode("overwrite").parquet(f"{out}/{BATCH}={batch}")

    writer = stream.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if query_name:
        writer = writer.queryName(query_name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def batches_after(table: DataFrame | None, last: int) -> tuple[DataFrame | None, int]:
    """The rows of later batches than `last`, and the number of the newest batch; only their files are read."""
    newest = None if table is None else table.agg(F.max(BATCH)).first()[0]
    if newest is None or newest <= last:
        return None, last
    return table.where((F.col(BATCH) > last) & (F.col(BATCH) <= newest)).drop(BATCH), newest


def load_staged(spark: SparkSession, path: str, schema: str, out: str, checkpoint: str) -> None:
    """Append new Parquet export files to staging, once each, then stop.

    Only names ending in `.parquet` are read, from any depth below `path`; columns are
    matched to `schema` by name regardless of case.
    """
    stream = (
        spark.readStream.schema(schema)
        .option("pathGlobFilter", "*.parquet")
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", MAX_FILE_AGE)
        .parquet(path)
    )
    ingest_available(stream, out, checkpoint)
