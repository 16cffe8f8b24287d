"""The book catalogue as a stream: running counts, and change files applied as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeshelf.operators.changes import latest_per_key, merge_into_table
from lakeshelf.session import unique_name
from lakeshelf.storage.snapshots import SnapshotTable

ENTRY = ["title", "author", "category", "price"]


def author_counts(spark: SparkSession, books: DataFrame) -> DataFrame:
    """Books per author (rows with a non-NULL book_id; NULL author is one group), written as SQL
    over a temporary view of the input.  A view over a stream is itself a stream, so the result
    stays incremental; on a batch input it is a plain aggregate."""
    view = unique_name("books_stream")
    books.createOrReplaceTempView(view)
    return spark.sql(f"""
        SELECT author, count(book_id) AS total_books
        FROM {view}
        GROUP BY author
    """)


def create_catalogue(table: SnapshotTable, books: DataFrame) -> None:
    """The starting catalogue, one entry per book id."""
    table.create_as(latest_per_key(books.select("book_id", *ENTRY), ["book_id"], ENTRY))


def apply_changes(changes: DataFrame, table: SnapshotTable, checkpoint: str) -> StreamingQuery:
    """Merge arriving change files into the catalogue: a change replaces the whole entry of its book
    id or adds one.  Files count by name, the last one wins, and within a file the greatest entry.  A
    batch that is replayed after a failure writes the same entries again."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        newest = latest_per_key(batch, ["book_id"], ["file", *ENTRY]).drop("file")
        merge_into_table(table, newest, ["book_id"], update_set={c: f"s.{c}" for c in ENTRY})

    named = changes.select("book_id", *ENTRY, F.col("_metadata.file_name").alias("file"))
    return (named.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())
