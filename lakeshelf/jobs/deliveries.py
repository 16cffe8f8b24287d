"""Jobs that merge later deliveries into named tables, and a sales report over these tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.jobs.loads import insert_new_titles
from lakeshelf.operators.changes import latest_per_key
from lakeshelf.session import fresh_database, new_dir
from lakeshelf.sources.files import read_table
from lakeshelf.storage import catalog
from lakeshelf.storage.snapshots import SnapshotTable


def merged_deliveries(first: DataFrame, second: DataFrame) -> DataFrame:
    """One row per order of either delivery.  A row that only the second delivery holds, a new or
    corrected order, wins over rows of the first; among several the greatest quantity wins, then the
    greatest total, time, customer and lines.  Repeated rows collapse before orders are compared."""
    both = first.withColumn("_sent_later", F.lit(1)).unionByName(second.withColumn("_sent_later", F.lit(2)))
    rows = both.groupBy(*first.columns).agg(F.min("_sent_later").alias("_sent_later"))
    order = ["_sent_later", "quantity", "total", "order_timestamp", "customer_id", "books"]
    return latest_per_key(rows, ["order_id"], order).select(*first.columns)


def merged_orders_table(spark: SparkSession, folder: str, name: str) -> SnapshotTable:
    """The orders table ``name``: the first delivery, then a version with the second merged in."""
    orders = read_table(spark, folder, "book_orders")
    first, second = (orders.where(F.col("batch_name") == batch).drop("batch_name") for batch in ("orders", "orders-new"))
    table = SnapshotTable(spark, new_dir(spark, "orders"), name=name)
    table.create_as(first)
    table.rewrite(merged_deliveries(table.read(), second), "MERGE")
    return table


def orders_delivery_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Every order once, in its corrected form where one was sent."""
    return merged_orders_table(spark, folder, f"{fresh_database(spark, 'deliveries')}.orders").read()


def catalogue_feed_merge(spark: SparkSession, folder: str, category: str = "Computer Science") -> DataFrame:
    """The table ``books`` after two merges of new titles: those of one category, then all others."""
    name = f"{fresh_database(spark, 'catalogue')}.books"
    table = SnapshotTable(spark, new_dir(spark, "books"), name=name)
    table.create_as(read_table(spark, folder, "books"))
    updates = read_table(spark, folder, "book_updates")
    insert_new_titles(table, updates, category)
    insert_new_titles(table, updates, category, other=True)
    return spark.table(name)


def create_book_sales(spark: SparkSession, name: str, orders: str, catalogue: str) -> DataFrame:
    """The stored view ``name``: orders, copies and revenue of every book of a catalogue table, 0 where
    it was never ordered.  It follows later changes of both tables.  Lines are summed per order first,
    which spreads a bestseller's lines over its orders."""
    return catalog.create_view(spark, name, f"""
        WITH per_order AS (
          SELECT line.book_id, order_id, sum(line.quantity) AS copies, sum(line.subtotal) AS revenue
          FROM (SELECT order_id, explode(books) AS line FROM {orders})
          GROUP BY line.book_id, order_id),
        sales AS (
          SELECT book_id, count(order_id) AS order_count, sum(copies) AS copies, sum(revenue) AS revenue
          FROM per_order GROUP BY book_id)
        SELECT b.book_id, b.title, b.author, b.category, b.price, coalesce(s.order_count, 0) AS order_count,
               coalesce(s.copies, 0) AS copies, coalesce(s.revenue, 0D) AS revenue
        FROM {catalogue} b LEFT JOIN sales s ON b.book_id = s.book_id""")


# Reference SQL (DuckDB) over the source tables.
ORDERS_ONCE_SQL = """
WITH rows AS (
  SELECT order_id, order_timestamp, customer_id, quantity, total, books, min(batch_name) AS first_batch
  FROM book_orders GROUP BY ALL)
SELECT order_id, order_timestamp, customer_id, quantity, total, books FROM rows
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY first_batch DESC, quantity DESC NULLS LAST,
  total DESC NULLS LAST, order_timestamp DESC NULLS LAST, customer_id DESC NULLS LAST, books DESC NULLS LAST) = 1
"""

BOOKS_WITH_ALL_NEW_TITLES_SQL = """
WITH fresh AS (
  SELECT u.book_id, u.title, u.author, u.category, u.price FROM book_updates u
  WHERE NOT EXISTS (SELECT 1 FROM books b WHERE b.book_id = u.book_id AND b.title = u.title)),
special AS (SELECT * FROM fresh WHERE category = 'Computer Science')
SELECT book_id, title, author, category, price FROM books
UNION ALL SELECT * FROM special
UNION ALL SELECT f.* FROM fresh f WHERE f.category <> 'Computer Science'
  AND NOT EXISTS (SELECT 1 FROM special s WHERE s.book_id = f.book_id AND s.title = f.title)
"""

NEWEST_BOOKS_SQL = """
WITH entries AS (
  SELECT book_id, title, author, category, price, 0 AS file_no FROM books
  UNION ALL SELECT book_id, title, author, category, price, file_no FROM book_updates)
SELECT book_id, title, author, category, price FROM entries
QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY file_no DESC, title DESC NULLS LAST,
  author DESC NULLS LAST, category DESC NULLS LAST, price DESC NULLS LAST) = 1
"""

BOOK_SALES_SQL = f"""
WITH merged AS ({ORDERS_ONCE_SQL}), catalogue AS ({NEWEST_BOOKS_SQL}),
lines AS (SELECT order_id, UNNEST(books) AS line FROM merged),
sales AS (
  SELECT line.book_id AS book_id, count(DISTINCT order_id) AS order_count, sum(line.quantity) AS copies,
         sum(line.subtotal) AS revenue
  FROM lines GROUP BY ALL)
SELECT c.*, coalesce(order_count, 0) AS order_count, CAST(coalesce(copies, 0) AS BIGINT) AS copies,
       coalesce(revenue, 0) AS revenue
FROM catalogue c LEFT JOIN sales s ON c.book_id = s.book_id
"""
