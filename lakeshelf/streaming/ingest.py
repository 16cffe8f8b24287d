"""Checkpointed file ingestion.

A file stream source lists the folder each micro-batch and reads only files it has not seen;
the checkpoint remembers them, so a restart never loads a file twice.  File streams need their
schema up front: ``remembered_schema`` infers it with a batch read on the first start, stores it
next to the checkpoint and reuses it on every restart, so later files cannot change it.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lakeshelf.sources.files import csv_read_options
from lakeshelf.storage import fs

SCHEMA_FILE = "_schema.json"
TASK_BYTES = 48 * 1024 * 1024  # of Parquet that a task sorts for a join; about a gigabyte in memory


def remembered_schema(spark: SparkSession, source: str, fmt: str, schema_dir: str,
                      infer=None, **options) -> T.StructType:
    """The stream's schema: read from ``schema_dir`` if stored, else inferred from the files
    present now (or by ``infer()``) and stored.  An empty source with no stored schema is an
    error."""
    path = f"{schema_dir}/{SCHEMA_FILE}"
    if fs.exists(spark, path):
        return T.StructType.fromJson(json.loads(fs.read_text(spark, path)))
    if not [s for s in fs.list_dir(spark, source) if not s.name.startswith(("_", "."))]:
        raise FileNotFoundError(f"no files in {source} to infer a schema from, and none stored")
    schema = infer() if infer else spark.read.format(fmt).options(**options).load(source).schema
    try:
        fs.write_text(spark, path, schema.json())
    except Exception:
        # Another starter stored it first; use that one.
        return T.StructType.fromJson(json.loads(fs.read_text(spark, path)))
    return schema


def header_schema(spark: SparkSession, source: str, sep: str = ";") -> T.StructType:
    """All-string schema from the header line of the first data file (by name) in a folder."""
    files = sorted(s.path for s in fs.list_dir(spark, source)
                   if not s.is_dir and not s.name.startswith(("_", ".")))
    if not files:
        raise FileNotFoundError(f"no files in {source}")
    return spark.read.options(**csv_read_options(sep, True)).csv(files[0]).schema


def file_stream(spark: SparkSession, source: str, fmt: str, schema: T.StructType | str,
                max_files_per_trigger: int | None = None, **options) -> DataFrame:
    """A streaming DataFrame over the files arriving in ``source``."""
    reader = spark.readStream.format(fmt).schema(schema).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(source)


def joined_stream(spark: SparkSession, path: str, schema: T.StructType | str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored Parquet table as a stream to be joined.  The join sorts each micro-batch in one partition per
    core, so a backlog is split by its bytes (or by the number of files, if given), whatever its size."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        return reader.option("maxFilesPerTrigger", max_files_per_trigger).parquet(path)
    return reader.option("maxBytesPerTrigger", TASK_BYTES * spark.sparkContext.defaultParallelism).parquet(path)


def with_arrival(df: DataFrame) -> DataFrame:
    """Bronze lineage columns: processing time and the full path of the source file."""
    return df.withColumns({
        "arrival_time": F.current_timestamp(),
        "source_file": F.col("_metadata.file_path"),
    })


def run_available(query: StreamingQuery, timeout_s: float | None = None) -> StreamingQuery:
    """Wait for an ``availableNow`` query to drain its backlog and stop; raise on failure.  Only a
    ``timeout_s`` that the caller sets stops a query that still works."""
    finished = query.awaitTermination(timeout_s)
    if timeout_s is not None and not finished:
        query.stop()
        raise TimeoutError(f"stream {query.name or query.id} did not finish in {timeout_s}s")
    if query.exception() is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {query.exception()}")
    return query


def append_files(df: DataFrame, table_path: str, checkpoint: str, name: str | None = None,
                 interval: str | None = None) -> StreamingQuery:
    """Start an append-only Parquet file sink.  Its own commit log makes every micro-batch land
    exactly once, and batch readers of ``table_path`` see only committed files.  Runs the
    backlog and stops unless an ``interval`` trigger is given."""
    w = (df.writeStream.format("parquet").outputMode("append")
         .option("path", table_path).option("checkpointLocation", checkpoint))
    if name:
        w = w.queryName(name)
    w = w.trigger(processingTime=interval) if interval else w.trigger(availableNow=True)
    return w.start()
