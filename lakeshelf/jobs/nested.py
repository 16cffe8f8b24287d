"""Jobs that reshape nested order and customer data: JSON profile fields, exploded lines,
catalogue enrichment, pivots, collected sets, set operations and array functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.functions.arrays import discounted_subtotals, int_total, lines_with_copies
from lakeshelf.functions.profile import inferred_schema, json_field, json_fields, parse_json
from lakeshelf.operators import reshape
from lakeshelf.session import fresh_database, use_utc
from lakeshelf.sources.files import read_table
from lakeshelf.storage import catalog

# The twelve bestseller ids the listed pivot reports, in column order.
LISTED_BOOKS = [
    "B0000000001", "B0000000002", "B0000000003", "B0000000004", "B0000000005", "B0000000006",
    "B0000000007", "B0000000008", "B0000000009", "B0000000010", "B0000000011", "B0000000012",
]


def _deliveries(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    orders = read_table(spark, folder, "book_orders")
    first = orders.where(F.col("batch_name") == "orders").drop("batch_name")
    second = orders.where(F.col("batch_name") == "orders-new").drop("batch_name")
    return first, second


def customer_profile_fields(spark: SparkSession, folder: str) -> DataFrame:
    """First name and country of each customer, straight from the profile JSON text."""
    return read_table(spark, folder, "customers").select(
        "customer_id",
        json_field("profile", "first_name").alias("first_name"),
        json_field("profile", "address.country").alias("country"),
    )


def customer_profile_struct(spark: SparkSession, folder: str) -> DataFrame:
    """The profile parsed into a struct, its fields and its address fields spread into columns."""
    parsed = read_table(spark, folder, "customers").select(
        "customer_id", parse_json("profile").alias("p"))
    return parsed.select("customer_id", "p.*", "p.address.*")


def customer_profile_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Every field that occurs in the profiles with its types and the number of profiles that have it.
    The view ``parsed_customers`` holds each customer's profile parsed with the inferred schema."""
    customers = read_table(spark, folder, "customers")
    schema = inferred_schema(customers, "profile")
    customers.select("customer_id", parse_json("profile", schema).alias("profile")).createOrReplaceTempView("parsed_customers")
    return json_fields(customers, "profile").withColumnRenamed("texts", "profiles")


def order_lines_explode(spark: SparkSession, folder: str) -> DataFrame:
    """One row per order line: order_id, customer_id and the line as ``book``."""
    return reshape.order_lines(read_table(spark, folder, "book_orders"), keep=["order_id", "customer_id"])


def customer_book_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: distinct and all order ids, concatenated distinct book-id arrays and their
    distinct book ids."""
    return reshape.customer_book_sets(read_table(spark, folder, "book_orders"))


def orders_enriched_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every order line joined to its catalogue entry."""
    orders = read_table(spark, folder, "book_orders").drop("batch_name")
    return reshape.enriched_lines(orders, read_table(spark, folder, "books"))


def customer_book_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer and catalogue book, the copies ordered."""
    return reshape.customer_book_totals(read_table(spark, folder, "book_orders"), read_table(spark, folder, "books"))


def transactions_listed_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer, copies ordered of each bestseller, one column per book; stored as the
    table ``transactions``."""
    pivot = reshape.pivot_book_quantities(customer_book_totals(spark, folder), LISTED_BOOKS)
    name = f"{fresh_database(spark, 'book_sales')}.transactions"
    return catalog.create_table_as(spark, name, pivot)


def transactions_discovered_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer, copies ordered of every book id found in the enriched orders: one column per id, or
    a map from id to copies where there are more ids than a table can have columns."""
    return reshape.pivot_book_quantities(customer_book_totals(spark, folder))


def orders_union_new(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct orders in either delivery."""
    first, second = _deliveries(spark, folder)
    return reshape.union_distinct(first, second)


def orders_intersect_new(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct orders in both deliveries."""
    first, second = _deliveries(spark, folder)
    return reshape.intersect_distinct(first, second)


def orders_minus_new(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct orders of the first delivery missing from the second."""
    first, second = _deliveries(spark, folder)
    return reshape.minus_distinct(first, second)


def multi_copy_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders with at least one line of two or more copies, with those lines."""
    orders = read_table(spark, folder, "book_orders")
    return (orders.select("order_id", "books", lines_with_copies("books").alias("multiple_copies"))
            .where(F.size("multiple_copies") > 0))


def discounted_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each line's subtotal after a 20% discount, truncated to a whole number, and their sum."""
    orders = read_table(spark, folder, "book_orders")
    after = discounted_subtotals("books")
    return orders.select("order_id", "books", after.alias("subtotal_after_discount"),
                         int_total(after).alias("sliced"))


def order_quantity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose stated quantity differs from the copies in their lines (the sum of non-NULL
    line quantities; 0 for NULL or empty lines), such as re-sent orders with a corrected
    quantity: order_id, customer_id, batch_name, quantity, lines_quantity."""
    orders = read_table(spark, folder, "book_orders")
    in_lines = F.coalesce(
        F.aggregate("books", F.lit(0).cast("bigint"),
                    lambda acc, b: acc + F.coalesce(b["quantity"], F.lit(0).cast("bigint"))),
        F.lit(0).cast("bigint"))
    return (orders.select("order_id", "customer_id", "batch_name", "quantity",
                          in_lines.alias("lines_quantity"))
            .where(F.col("quantity") != F.col("lines_quantity")))


def orders_sample_limit(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """Any ``n`` order rows."""
    return reshape.take_rows(read_table(spark, folder, "book_orders"), n)


def customer_update_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and exact distinct customers of the customer update export."""
    return read_table(spark, folder, "customer_updates").agg(
        F.count("*").cast("bigint").alias("n_rows"),
        F.count_distinct("customer_id").cast("bigint").alias("n_customers"),
    )


def daily_customer_books_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Daily books per customer over every order file at once (batch form of the streamed
    gold table)."""
    from lakeshelf.plans.orders import daily_books_backfill

    use_utc(spark)
    return daily_books_backfill(read_table(spark, folder, "order_feed"),
                                read_table(spark, folder, "customers"))


# ---------------------------------------------------------------------- reference SQL (DuckDB)
# What the jobs above return, stated in DuckDB SQL over the same tables; the tests compare the
# Spark jobs with these.  Text that is not valid JSON gives NULL fields, hence the json_valid
# guards.

PROFILE_NAME_COUNTRY_SQL = """
SELECT customer_id,
       CASE WHEN json_valid(profile) THEN json_extract_string(profile, '$.first_name') END AS first_name,
       CASE WHEN json_valid(profile) THEN json_extract_string(profile, '$.address.country') END AS country
FROM customers
"""

UPDATE_ROW_AND_CUSTOMER_COUNTS_SQL = """
SELECT count(*) AS n_rows, count(DISTINCT customer_id) AS n_customers FROM customer_updates
"""

DAILY_BOOKS_PER_CUSTOMER_SQL = """
WITH names AS (
  SELECT customer_id,
         CASE WHEN json_valid(profile) THEN json_extract_string(profile, '$.first_name') END AS f_name,
         CASE WHEN json_valid(profile) THEN json_extract_string(profile, '$.last_name') END AS l_name
  FROM customers)
SELECT o.customer_id, n.f_name, n.l_name,
       make_timestamp((o.order_timestamp - o.order_timestamp % 86400) * 1000000) AS order_date,
       CAST(sum(o.quantity) AS BIGINT) AS books_counts
FROM order_feed o JOIN names n ON o.customer_id = n.customer_id
WHERE o.quantity > 0
GROUP BY ALL
"""

BESTSELLER_QUANTITIES_PER_CUSTOMER_SQL = """
WITH lines AS (SELECT customer_id, UNNEST(books) AS book FROM book_orders),
enriched AS (
  SELECT l.customer_id, l.book.book_id AS book_id, l.book.quantity AS quantity
  FROM lines l JOIN books b ON l.book.book_id = b.book_id)
SELECT customer_id, """ + ",\n       ".join(
    f"CAST(sum(quantity) FILTER (WHERE book_id = '{b}') AS BIGINT) AS \"{b}\"" for b in LISTED_BOOKS
) + """
FROM enriched GROUP BY customer_id
"""

BOOK_QUANTITIES_PER_CUSTOMER_SQL = """
WITH lines AS (SELECT customer_id, UNNEST(books) AS book FROM book_orders)
SELECT l.customer_id, b.book_id, CAST(sum(l.book.quantity) AS BIGINT) AS quantity
FROM lines l JOIN books b ON l.book.book_id = b.book_id
GROUP BY ALL
"""

# The jobs with nested (array and struct) results, stated the same way.

ORDER_LINES_SQL = "SELECT order_id, customer_id, UNNEST(books) AS book FROM book_orders"

ENRICHED_ORDER_LINES_SQL = """
WITH lines AS (
  SELECT order_id, order_timestamp, customer_id, quantity, total, books, UNNEST(books) AS book
  FROM book_orders)
SELECT l.*, b.book_id, b.title, b.author, b.category, b.price
FROM lines l JOIN books b ON l.book.book_id = b.book_id
"""

_DELIVERY = ("SELECT order_id, order_timestamp, customer_id, quantity, total, books "
             "FROM book_orders WHERE batch_name = '{}'")
ORDERS_IN_EITHER_DELIVERY_SQL = _DELIVERY.format("orders") + " UNION " + _DELIVERY.format("orders-new")
ORDERS_IN_BOTH_DELIVERIES_SQL = _DELIVERY.format("orders") + " INTERSECT " + _DELIVERY.format("orders-new")
ORDERS_ONLY_IN_FIRST_DELIVERY_SQL = _DELIVERY.format("orders") + " EXCEPT " + _DELIVERY.format("orders-new")

MULTI_COPY_LINES_SQL = """
SELECT order_id, books, list_filter(books, lambda b: b.quantity >= 2) AS multiple_copies
FROM book_orders
WHERE len(list_filter(books, lambda b: b.quantity >= 2)) > 0
"""

DISCOUNTED_LINES_SQL = """
WITH d AS (
  SELECT order_id, books,
         list_transform(books, lambda b: CAST(trunc(b.subtotal * 0.8) AS INTEGER)) AS after
  FROM book_orders)
SELECT order_id, books, after AS subtotal_after_discount,
       CASE WHEN after IS NULL THEN NULL
            WHEN len(list_filter(after, lambda x: x IS NULL)) > 0 THEN NULL
            ELSE CAST(coalesce(list_sum(after), 0) AS INTEGER) END AS sliced
FROM d
"""

CUSTOMER_BOOK_SETS_SQL = """
WITH per AS (
  SELECT customer_id, order_id, list_transform(books, lambda b: b.book_id) AS ids FROM book_orders),
arrays AS (
  SELECT customer_id, list_distinct(coalesce(list(ids) FILTER (WHERE ids IS NOT NULL), [])) AS id_arrays,
         list(order_id) AS all_orders
  FROM per GROUP BY customer_id)
SELECT customer_id,
       list_sort(list_distinct(all_orders)) AS orders_set,
       list_sort(flatten(id_arrays), 'ASC', 'NULLS LAST') AS books_set,
       list_sort(list_distinct(flatten(id_arrays)), 'ASC', 'NULLS LAST')
         || CASE WHEN len(flatten(id_arrays)) > list_count(flatten(id_arrays)) THEN [NULL] ELSE [] END AS unique_books_set,
       list_sort(list_filter(all_orders, lambda x: x IS NOT NULL)) AS orders_list
FROM arrays
"""

QUANTITY_MISMATCH_SQL = """
SELECT order_id, customer_id, batch_name, quantity, lines_quantity FROM (
  SELECT order_id, customer_id, batch_name, quantity,
         CAST(coalesce(list_sum(list_transform(books, lambda b: coalesce(b.quantity, 0))), 0) AS BIGINT)
           AS lines_quantity
  FROM book_orders)
WHERE quantity <> lines_quantity
"""

PARSED_PROFILE_SQL = """
WITH parsed AS (
  SELECT customer_id,
         CASE WHEN json_valid(profile) THEN json_transform(profile,
           '{"first_name":"VARCHAR","last_name":"VARCHAR","gender":"VARCHAR",
             "address":{"street":"VARCHAR","city":"VARCHAR","country":"VARCHAR"}}') END AS p
  FROM customers)
SELECT customer_id, p.first_name AS first_name, p.last_name AS last_name, p.gender AS gender,
       p.address AS address, p.address.street AS street, p.address.city AS city,
       p.address.country AS country
FROM parsed
"""
