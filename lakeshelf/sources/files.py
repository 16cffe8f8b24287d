"""Readers for files queried in place, and a distributed file listing.

Every reader returns a lazy DataFrame; Spark splits the files over tasks, so none of these
functions touches file contents on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Column order and types of the book catalogue export.
BOOKS_SCHEMA = "book_id STRING, title STRING, author STRING, category STRING, price DOUBLE"

# NULL is written as an empty field and an empty string as a quoted "".  Reading with a
# ``nullValue`` that never occurs in data makes only unquoted empty fields NULL, so both come
# back exactly.
NULL_MARKER = "\u0000"


def csv_read_options(sep: str = ",", header: bool = False) -> dict:
    """Reader options matching the delimited sink: doubled quotes, exact NULL and empty."""
    return {"sep": sep, "header": header, "escape": '"', "nullValue": NULL_MARKER}


def read_csv(spark: SparkSession, path: str, schema: str | T.StructType | None = None,
             sep: str = ",", header: bool = False, **options) -> DataFrame:
    """Delimited text with an optional declared schema.  Quotes inside quoted values are doubled
    (``""``), as the writers here produce them, and NULL and empty strings stay distinct.
    Malformed rows are kept with NULL in the fields that do not fit (Spark's PERMISSIVE mode)."""
    opts = dict(csv_read_options(sep, header), mode="PERMISSIVE")
    opts.update(options)
    reader = spark.read.options(**opts)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_csv_raw(spark: SparkSession, path: str) -> DataFrame:
    """CSV with every reader default (comma separator, no header): a ``;`` file lands as one
    ``_c0`` column per line, header line included."""
    return spark.read.csv(path)


def read_json(spark: SparkSession, path: str, schema: str | T.StructType | None = None,
              multiline: bool = False) -> DataFrame:
    """JSON lines (one object per line), or with ``multiline`` one JSON document per file (an
    array gives one row per element).  Without a schema one pass infers it."""
    reader = spark.read.option("multiLine", multiline)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line in column ``value``, line breaks removed."""
    return spark.read.text(path)


def read_binary(spark: SparkSession, path: str, glob: str | None = None,
                recursive: bool = False) -> DataFrame:
    """One row per file: ``path, modificationTime, length, content``.  Folders are not rows.
    ``content`` is only read when selected."""
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.load(path)


def with_source_file(df: DataFrame, name: str = "source_file") -> DataFrame:
    """Tag each row with the full path of the file it was read from."""
    return df.withColumn(name, F.col("_metadata.file_path"))


def list_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Every data file below the given folders, at any depth: ``path, name, size``.

    The listing is Spark's own file index (parallel for many folders); file contents are never
    read because only metadata columns are selected.  Hidden and bookkeeping files (names
    starting with ``_`` or ``.``) are not data files and are left out, as Spark's readers do.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths)))
    return files.select(
        F.col("path"),
        F.regexp_extract(F.col("path"), r"([^/]+)$", 1).alias("name"),
        F.col("length").cast("bigint").alias("size"),
    )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A named Parquet table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
