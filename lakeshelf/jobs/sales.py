"""Reports over the merged orders: books bought together, monthly sales, and daily sales kept up to date
while order files arrive."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeshelf.functions.profile import json_field
from lakeshelf.jobs.deliveries import NEWEST_BOOKS_SQL, ORDERS_ONCE_SQL, merged_deliveries
from lakeshelf.operators.changes import latest_per_key, merge_upsert
from lakeshelf.operators.joins import lookup_join
from lakeshelf.plans.orders import utc_day_start
from lakeshelf.session import setting
from lakeshelf.sources.files import read_table
from lakeshelf.storage.layout import expire
from lakeshelf.storage.snapshots import SEVEN_DAYS_HOURS, SnapshotTable
from lakeshelf.storage.writes import stored
from lakeshelf.streaming.catalogue import ENTRY


def orders_once(spark: SparkSession, folder: str) -> DataFrame:
    orders = read_table(spark, folder, "book_orders")
    first, second = (orders.where(F.col("batch_name") == batch).drop("batch_name") for batch in ("orders", "orders-new"))
    return merged_deliveries(first, second)


# ------------------------------------------------------------------ books bought together
PAIRS_IN_TASK = 2_000_000


def pairs_of(items: Column) -> Column:
    """All pairs of a sorted array of different items, as structs of the lesser and the greater."""
    return F.flatten(F.transform(items, lambda a, i: F.transform(
        F.slice(items, i + 2, F.size(items)), lambda b: F.struct(a.alias("book_a"), b.alias("book_b")))))


def bought_together(orders: DataFrame) -> DataFrame:
    """Every pair of books that an order holds: orders with both and with each, and the lift, which is how
    many times more orders hold both than would if books were bought independently.

    Pairs and books are counted on the map side first, so a bestseller costs no more than other books; its
    count is joined to the pairs that were found, not to orders.  Baskets are small on disk for the pairs that
    they hold, so they are dealt out by the number of pairs, which bounds what a task counts."""
    ids = F.sort_array(F.array_distinct(F.filter(F.transform("books", lambda b: b.book_id), lambda b: b.isNotNull())))
    baskets = stored(orders.select(ids.alias("ids")).where("size(ids) > 0"), "baskets")
    n, held = baskets.agg(F.count("*"), F.coalesce(F.sum(F.expr("size(ids) * (size(ids) - 1L) div 2")), F.lit(0))).first()
    books = stored(baskets.select(F.explode("ids").alias("book")).groupBy("book").agg(F.count("*").alias("orders")), "books")
    spark = orders.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(held / PAIRS_IN_TASK))
    with setting(spark, "spark.sql.shuffle.partitions", str(parts)):
        pairs = stored(baskets.where("size(ids) > 1").repartition(parts).select(F.inline(pairs_of(F.col("ids")))).groupBy("book_a", "book_b").agg(
            F.count("*").alias("orders_both")), "pairs")
    for side in ("a", "b"):
        pairs = lookup_join(pairs, books.toDF(f"book_{side}", f"orders_{side}"), [f"book_{side}"])
    return pairs.select("book_a", "book_b", "orders_both", "orders_a", "orders_b",
                        (F.col("orders_both").cast("double") * n / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"))


def books_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return bought_together(orders_once(spark, folder))


# ------------------------------------------------------------------ monthly report
def monthly_sales(orders: DataFrame, customers: DataFrame, books: DataFrame) -> DataFrame:
    """Orders, copies and revenue per month, country and category, with subtotals on three further levels.

    An order has one month and one country but may have several categories.  So copies and revenue of a
    country are summed from its categories, while its orders are counted for themselves; everything above is
    a sum of countries.  No order is counted distinct over the whole input."""
    country = customers.select("customer_id", json_field("profile", "address.country").alias("country"))
    month = F.date_trunc("month", F.timestamp_seconds("order_timestamp")).alias("order_month")
    lines = (lookup_join(orders.where("size(books) > 0").select("order_id", "customer_id", month, "books"), country, ["customer_id"], how="left")
             .select("order_id", "order_month", "country", F.explode("books").alias("line"))
             .select("order_id", "order_month", "country", "line.*"))
    zero = lambda total, kind: F.coalesce(total, F.lit(0)).cast(kind)
    # Lines of a book within an order are summed before the catalogue is joined.
    sold = lines.groupBy("order_id", "order_month", "country", "book_id").agg(F.sum("quantity").alias("copies"), F.sum("subtotal").alias("revenue"))
    placed = stored(lookup_join(sold, books.select("book_id", "category"), ["book_id"], how="left")
                    .groupBy("order_id", "order_month", "country", "category")
                    .agg(F.sum("copies").alias("copies"), F.sum("revenue").alias("revenue")), "sales")
    sums = [zero(F.sum("copies"), "long").alias("copies"), zero(F.sum("revenue"), "double").alias("revenue")]
    category = stored(placed.groupBy("order_month", "country", "category").agg(F.count("order_id").alias("orders"), *sums), "categories")
    counted = (placed.select("order_id", "order_month", "country").distinct().groupBy("order_month", "country")
               .agg(F.count("order_id").alias("orders")).select("order_month", "country", "orders", F.lit(0).alias("copies"), F.lit(0.0).alias("revenue")))
    summed = category.select("order_month", "country", F.lit(0).alias("orders"), "copies", "revenue")
    total = F.sum("orders").cast("long").alias("orders")
    by_country = stored(counted.union(summed).groupBy("order_month", "country").agg(total, *sums), "countries")
    by_month = by_country.groupBy("order_month").agg(total, *sums)
    overall = by_country.agg(zero(F.sum("orders"), "long").alias("orders"), *sums, F.count("*").alias("n")).where("n > 0").drop("n")
    columns = ["order_month", "country", "category", "orders", "copies", "revenue"]
    parts = [part.select(F.lit(level).alias("level"), *(F.col(c) if c in part.columns else F.lit(None).cast(category.schema[c].dataType).alias(c) for c in columns))
             for level, part in (("category", category), ("country", by_country), ("month", by_month), ("total", overall))]
    return parts[0].union(parts[1]).union(parts[2]).union(parts[3])


def monthly_sales_report(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly report over the merged orders, the customers with their newest emails and new customers,
    and the catalogue with all its changes."""
    customers, updates = (read_table(spark, folder, t) for t in ("customers", "customer_updates"))
    updates = latest_per_key(updates.select(*customers.columns), ["customer_id"], ["updated", "email", "profile"])
    books = (read_table(spark, folder, "books").select("book_id", *ENTRY, F.lit(0).alias("file_no"))
             .unionByName(read_table(spark, folder, "book_updates").select("book_id", *ENTRY, "file_no")))
    return monthly_sales(orders_once(spark, folder), merge_upsert(customers, updates, ["customer_id"]),
                         latest_per_key(books, ["book_id"], ["file_no", *ENTRY]))


# ------------------------------------------------------------------ daily sales, streamed
EXACT = 1e6  # subtotals up to this leave no visible rest when they are taken away from a sum


def sales_by_day(orders: DataFrame) -> DataFrame:
    """Orders, copies and revenue of every day and book, from rows with different order ids."""
    lines = orders.select(utc_day_start(F.timestamp_seconds("order_timestamp")).alias("order_date"), "order_id", F.explode("books").alias("line"))
    per_order = lines.where("line.book_id IS NOT NULL").groupBy("order_date", "order_id", "line.book_id").agg(
        F.sum("line.quantity").alias("copies"), F.sum("line.subtotal").alias("revenue"))
    return per_order.groupBy("order_date", "book_id").agg(
        F.count("*").alias("orders"), F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("copies"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"))


def with_changes(days: DataFrame, arrived: DataFrame, lost: DataFrame) -> DataFrame:
    """Daily sales after the ``arrived`` orders are added and the forms that ``lost`` to another are taken away."""
    minus = sales_by_day(lost).select("order_date", "book_id", *((-F.col(c)).alias(c) for c in ("orders", "copies", "revenue")))
    return (days.unionByName(sales_by_day(arrived)).unionByName(minus).groupBy("order_date", "book_id")
            .agg(*(F.sum(c).alias(c) for c in ("orders", "copies", "revenue"))).where("orders > 0"))


def keep_daily_sales(orders: DataFrame, table: SnapshotTable, checkpoint: str) -> StreamingQuery:
    """Bring the table of daily sales up to date with the order files that arrived.

    ``orders`` is a file stream.  An order sent again takes the place of the earlier one, on whatever day that
    was.  Files count by name, and within a file the greatest quantity wins, then the greatest time, customer
    and lines.  Rows without an order id are dropped; their number is the metric ``dropped`` of the query's
    progress.

    The orders received are stored below the table, a folder for each micro-batch.  A batch looks up only those
    that it sends again, and changes the sums by these and by its own orders."""
    form = F.struct(F.col("_metadata.file_name").alias("file"), "quantity", "order_timestamp", "customer_id", "books")
    rows = (orders.select("order_id", form.alias("form"))
            .observe("dropped", F.count_if(F.col("order_id").isNull()).alias("rows")).where("order_id IS NOT NULL"))
    received = SnapshotTable(table.spark, f"{table.root}/orders")
    last = lambda forms: forms.groupBy("order_id").agg(F.max("form").alias("form"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        txn = f"{checkpoint}#{batch_id}"
        if not received.exists():
            received.create(batch.schema)
        *earlier, newest = received.append(last(batch), txn=txn).dirs
        arrived, before = received.read_dirs([newest]), received.read_dirs(earlier)
        again = stored(before.select("order_id").join(arrived.select("order_id"), "order_id").distinct(), "again")
        pairs = last(before.join(again, "order_id")).withColumnRenamed("form", "other").join(arrived, "order_id")
        lost = stored(pairs.select("order_id", F.least("form", "other").alias("form")), "lost").select("order_id", "form.*")
        # What is infinite or huge cannot be taken away from a sum again.
        if lost.where(F.exists("books", lambda b: F.abs(b.subtotal) > EXACT)).isEmpty():
            if not table.exists():
                table.create(sales_by_day(lost).schema)
            days = with_changes(table.read(), arrived.select("order_id", "form.*"), lost)
        else:
            days = sales_by_day(last(before.union(arrived)).select("order_id", "form.*"))
        table.overwrite(days, operation="STREAMING UPDATE", parameters={"batchId": batch_id}, txn=txn)
        expire(table, SEVEN_DAYS_HOURS)

    return (rows.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


# Reference SQL (DuckDB) over the source tables.
PAIRS_OF_BOOKS_SQL = f"""
WITH merged AS ({ORDERS_ONCE_SQL}),
held AS (SELECT DISTINCT order_id, line.book_id AS book FROM (SELECT order_id, UNNEST(books) AS line FROM merged) WHERE line.book_id IS NOT NULL),
single AS (SELECT book, count(*) AS n FROM held GROUP BY book),
pairs AS (
  SELECT a.book AS book_a, b.book AS book_b, count(*) AS orders_both
  FROM held a JOIN held b ON a.order_id IS NOT DISTINCT FROM b.order_id AND a.book < b.book GROUP BY ALL)
SELECT book_a, book_b, orders_both, a.n AS orders_a, b.n AS orders_b,
       CAST(orders_both AS DOUBLE) * (SELECT count(*) FROM (SELECT DISTINCT order_id FROM held)) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN single a ON a.book = book_a JOIN single b ON b.book = book_b
"""

MONTHLY_SALES_SQL = f"""
WITH merged AS ({ORDERS_ONCE_SQL}), catalogue AS ({NEWEST_BOOKS_SQL}),
newest AS (SELECT * FROM customer_updates QUALIFY row_number() OVER (
  PARTITION BY customer_id ORDER BY updated DESC, email DESC NULLS LAST, profile DESC NULLS LAST) = 1),
people AS (
  SELECT customer_id, profile FROM customers
  UNION ALL SELECT customer_id, profile FROM newest ANTI JOIN customers USING (customer_id)),
lines AS (
  SELECT order_id, date_trunc('month', make_timestamp(order_timestamp * 1000000)) AS order_month, customer_id, UNNEST(books) AS line FROM merged),
placed AS (
  SELECT order_id, order_month, line.quantity AS copies, line.subtotal AS revenue, category,
         CASE WHEN json_valid(profile) THEN json_extract_string(profile, '$.address.country') END AS country
  FROM lines LEFT JOIN people ON lines.customer_id = people.customer_id LEFT JOIN catalogue ON line.book_id = catalogue.book_id)
SELECT CASE grouping(order_month, country, category) WHEN 0 THEN 'category' WHEN 1 THEN 'country' WHEN 3 THEN 'month' ELSE 'total' END AS level,
       order_month, country, category, count(DISTINCT order_id) AS orders,
       CAST(coalesce(sum(copies), 0) AS BIGINT) AS copies, coalesce(sum(revenue), 0) AS revenue
FROM placed GROUP BY ROLLUP (order_month, country, category)
"""

DAILY_SALES_SQL = """
WITH last AS (
  SELECT * FROM order_feed WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY file_no DESC, quantity DESC NULLS LAST,
    order_timestamp DESC NULLS LAST, customer_id DESC NULLS LAST, books DESC NULLS LAST) = 1),
lines AS (SELECT order_id, order_timestamp AS t, UNNEST(books) AS line FROM last)
SELECT make_timestamp((t - t % 86400) * 1000000) AS order_date, line.book_id AS book_id, count(DISTINCT order_id) AS orders,
       CAST(coalesce(sum(line.quantity), 0) AS BIGINT) AS copies, coalesce(sum(line.subtotal), 0) AS revenue
FROM lines WHERE line.book_id IS NOT NULL GROUP BY ALL
"""
