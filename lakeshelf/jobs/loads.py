"""Jobs that load delivered files into tables and apply update deliveries to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeshelf.operators.changes import insert_absent_into_table, latest_per_key, merge_into_table
from lakeshelf.sources.files import BOOKS_SCHEMA, read_json
from lakeshelf.sources.sinks import write_delimited
from lakeshelf.storage import catalog
from lakeshelf.storage.snapshots import SnapshotTable


def load_csv_table(spark: SparkSession, name: str, folder: str, schema: str = BOOKS_SCHEMA,
                   sep: str = ";") -> DataFrame:
    """A catalog table over a folder of delimited files with a header line each."""
    # The marker is passed as a SQL escape so the OPTIONS text stays printable.
    return catalog.create_file_table(spark, name, schema, "csv", folder, sep=sep, header="true",
                                     escape='"', nullValue="\\u0000")


def load_json_table(spark: SparkSession, name: str, folder: str) -> DataFrame:
    """``CREATE TABLE name AS SELECT * FROM json.`folder```: the schema is inferred."""
    return catalog.create_table_as(spark, name, read_json(spark, folder))


def load_orders_deliveries(spark: SparkSession, root: str, first: str, second: str) -> SnapshotTable:
    """The orders table: created from the first Parquet delivery, overwritten once more with it
    (schema kept), then the second delivery appended with its duplicates - three versions."""
    table = SnapshotTable(spark, root)
    table.create_as(spark.read.parquet(first), replace=table.exists())
    table.overwrite(spark.read.parquet(first), operation="WRITE")
    table.append(spark.read.parquet(second), operation="WRITE")
    return table


def merge_customer_updates(table: SnapshotTable, updates: DataFrame) -> SnapshotTable:
    """Apply a customer update export: the newest update per customer fills a missing email
    (and its time) on known customers and new customers are inserted.  Idempotent."""
    source = latest_per_key(updates.select(*table.schema.fieldNames()), ["customer_id"],
                            ["updated", "email", "profile"])
    merge_into_table(table, source, ["customer_id"],
                     update_when="t.email IS NULL AND s.email IS NOT NULL",
                     update_set={"email": "s.email", "updated": "s.updated"})
    return table


def insert_new_titles(table: SnapshotTable, updates: DataFrame, category: str,
                      other: bool = False) -> SnapshotTable:
    """Insert catalogue updates of one category (with ``other``: of all others) whose (book_id, title) pair is not in the
    catalogue yet."""
    cond = f"category {'<>' if other else '='} '{category.replace(chr(39), chr(39) * 2)}'"
    insert_absent_into_table(table, updates.select(*table.schema.fieldNames()),
                             ["book_id", "title"], insert_when=cond)
    return table


def append_csv_and_refresh(spark: SparkSession, table: str, folder: str, rows: DataFrame) -> tuple[int, int, int]:
    """Append rows as new delimited files to the folder behind a CSV table.  Returns the row
    counts before the append, after it without a refresh (cached listing) and after a refresh."""
    before = spark.table(table).count()
    write_delimited(rows, folder, sep=";", header=True, mode="append")
    stale = spark.table(table).count()
    catalog.refresh(spark, table)
    after = spark.table(table).count()
    return before, stale, after
