"""The order flow after each delivery: raw orders, customers, cleaned orders with the customer's name
and country, and the books that each customer of a country ordered per day.

``OrderFlow.refresh`` runs the four steps one after another.  Raw and cleaned orders are checkpointed
streams into Parquet, so each run reads only what arrived since the last one.  Customers and the daily
books are computed anew; every run writes them to a new folder, and readers take the newest one that
Spark finished (it holds ``_SUCCESS``), so they never see half a result.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.operators.quality import expect_or_drop
from lakeshelf.plans.orders import cleaned_orders, country_daily_books, customer_lookup
from lakeshelf.session import setting, stream_partitions
from lakeshelf.sources.files import read_json
from lakeshelf.storage import catalog, fs
from lakeshelf.streaming.hops import CUSTOMERS_SCHEMA
from lakeshelf.streaming.ingest import append_files, file_stream, joined_stream, run_available
from lakeshelf.streaming.lookups import input_signature, join_for, stored_lookup

# Declared columns of the raw order files; other file columns are not read.
RAW_ORDERS_SCHEMA = "order_id STRING, order_timestamp LONG, customer_id STRING, quantity LONG"
CLEANED_ORDERS_SCHEMA = ("order_id STRING, quantity LONG, customer_id STRING, f_name STRING, l_name STRING, "
                         "order_timestamp TIMESTAMP, country STRING")
DAILY_BOOKS_SCHEMA = "customer_id STRING, f_name STRING, l_name STRING, order_date TIMESTAMP, books_count LONG, country STRING"
COUNTRY_LOOKUP_SCHEMA = "customer_id STRING, f_name STRING, l_name STRING, country STRING"
# Rule for cleaned orders: rows without an order id are dropped and counted.
ORDER_RULES = {"valid_order_number": "order_id IS NOT NULL"}
# Exact values of the countries with daily books, and the short names of their views.
COUNTRIES = {"China": "cn", "France": "fr"}
PROGRESS_KEPT = "spark.sql.streaming.numRecentProgressUpdates"


class OrderFlow:
    def __init__(self, spark: SparkSession, root: str, orders_source: str, customers_source: str,
                 partitions: int | None = None, broadcast_limit: int | None = None):
        """``partitions``: shuffle partitions of the streams (default: one per core of the cluster)."""
        self.spark, self.root = spark, root.rstrip("/")
        self.orders_source, self.customers_source = orders_source, customers_source
        self.partitions, self.broadcast_limit = partitions, broadcast_limit
        self.exports: list | None = None  # the export files that the customers were last read from

    def refresh(self) -> dict[str, int]:
        """Run every step; returns how many new orders each rule dropped."""
        self.load_orders()
        self.load_customers()
        dropped = self.clean_orders()
        self.sum_daily_books()
        return dropped

    # ------------------------------------------------------------------ steps
    def load_orders(self) -> None:
        """Add the orders of newly arrived files, as delivered."""
        self._append(file_stream(self.spark, self.orders_source, "parquet", RAW_ORDERS_SCHEMA), "orders_raw")

    def load_customers(self) -> None:
        """Read the customer export again if its files changed."""
        exports = input_signature(self.spark, self.customers_source)
        if exports != self.exports:
            self._write_anew(read_json(self.spark, self.customers_source, schema=CUSTOMERS_SCHEMA), "customers")
            self.exports = exports

    def clean_orders(self) -> dict[str, int]:
        """Add the new raw orders that pass the rules, with the customer's name and country."""
        # Profiles are parsed once for each reading of the export, not in every micro-batch.
        lookup, fits = stored_lookup(
            self.spark, self.root, "customer_country_lookup", lambda: customer_lookup(self.customers(), with_country=True),
            self._newest("customers"), "customer_id", COUNTRY_LOOKUP_SCHEMA, buckets=self.partitions, broadcast_limit=self.broadcast_limit)
        raw = joined_stream(self.spark, f"{self.root}/orders_raw", RAW_ORDERS_SCHEMA)
        kept, rules = expect_or_drop(cleaned_orders(raw, lookup, join=join_for(fits)), ORDER_RULES, "order_rules")
        query = self._append(kept, "orders_cleaned")
        seen = [p.observedMetrics[rules] for p in query.recentProgress if rules in (p.observedMetrics or {})]
        return {rule: sum(int(counts[rule] or 0) for counts in seen) for rule in ORDER_RULES}

    def sum_daily_books(self) -> None:
        """Compute the daily books of all countries in one pass, in a folder per country."""
        self._write_anew(country_daily_books(self.orders_cleaned(), list(COUNTRIES)), "daily_books", "country")

    # ------------------------------------------------------------------ results
    def orders_raw(self) -> DataFrame:
        return self.spark.read.schema(RAW_ORDERS_SCHEMA).parquet(f"{self.root}/orders_raw")

    def customers(self) -> DataFrame:
        return self.spark.read.schema(CUSTOMERS_SCHEMA).parquet(self._newest("customers"))

    def orders_cleaned(self) -> DataFrame:
        return self.spark.read.schema(CLEANED_ORDERS_SCHEMA).parquet(f"{self.root}/orders_cleaned")

    def daily_books(self, country: str) -> DataFrame:
        """Copies that each customer from the country ordered, by day; only that country's files are read."""
        books = self.spark.read.schema(DAILY_BOOKS_SCHEMA).parquet(self._newest("daily_books"))
        return books.where(F.col("country") == country).drop("country")

    def create_views(self, database: str) -> None:
        """Stored views with comments, so that SQL reads the tables as they are now: call it again after
        a refresh to show the newest customers and daily books."""
        books = f"parquet.`{self._newest('daily_books')}`"
        views = {
            "orders_raw": ("Orders of the arriving files, as delivered", f"SELECT * FROM parquet.`{self.root}/orders_raw`"),
            "customers": ("Customers of the latest export", f"SELECT * FROM parquet.`{self._newest('customers')}`"),
            "orders_cleaned": ("Orders that carry an id, with the name and country of the customer",
                               f"SELECT * FROM parquet.`{self.root}/orders_cleaned`"),
        } | {f"{short}_daily_customer_books": (
                f"Copies that customers from {country} ordered, by day",
                f"SELECT customer_id, f_name, l_name, order_date, books_count FROM {books} WHERE country = '{country}'")
             for country, short in COUNTRIES.items()}
        for name, (comment, query) in views.items():
            catalog.create_view(self.spark, f"{database}.{name}", query, comment)

    # ------------------------------------------------------------------ writing
    def _append(self, rows: DataFrame, table: str):
        # Dropped rows are added up over all micro-batches, so the progress of all must be kept.
        with stream_partitions(self.spark, self.partitions), setting(self.spark, PROGRESS_KEPT, str(2**31 - 1)):
            query = append_files(rows, f"{self.root}/{table}", f"{self.root}/checkpoints/{table}")
        return run_available(query)

    def _write_anew(self, rows: DataFrame, table: str, *partition_by: str) -> None:
        """Write the rows to a new folder.  Of the folders that this run made, the one before stays for
        those who still read it; older ones go."""
        path = fs.claim(self.spark, f"{self.root}/{table}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")
        rows.write.partitionBy(*partition_by).parquet(path)
        for old in self._finished(table)[:-2]:
            fs.delete(self.spark, old)

    def _finished(self, table: str) -> list[str]:
        folders = sorted(s.path for s in fs.list_dir(self.spark, f"{self.root}/{table}") if s.is_dir)
        return [path for path in folders if fs.exists(self.spark, f"{path}/_SUCCESS")]

    def _newest(self, table: str) -> str:
        finished = self._finished(table)
        if not finished:
            raise FileNotFoundError(f"{table} has not been computed in {self.root}")
        return finished[-1]
