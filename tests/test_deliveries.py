"""Merged deliveries, the sales view and the profile's inferred structure."""

import os

import pytest
from lakeshelf.jobs import deliveries, nested
from lakeshelf.session import fresh_database, new_dir
from lakeshelf.storage.snapshots import SnapshotTable
from tests.compare import assert_same, duck

CASES = [
    (deliveries.orders_delivery_merge, deliveries.ORDERS_ONCE_SQL),
    (deliveries.catalogue_feed_merge, deliveries.BOOKS_WITH_ALL_NEW_TITLES_SQL),
    (nested.customer_book_totals, nested.BOOK_QUANTITIES_PER_CUSTOMER_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(job(spark, folder), duck(folder), sql)


def test_corrected_orders_win(spark):
    columns = "order_id string, order_timestamp long, customer_id string, quantity long, total double, books array<struct<book_id: string, quantity: long, subtotal: double>>"
    first = spark.createDataFrame([("same", 1, "c", 5, 1.0, None), ("fixed", 1, "c", 9, 1.0, []), ("old", 1, "c", 1, 1.0, None)], columns)
    second = spark.createDataFrame([("same", 1, "c", 5, 1.0, None), ("fixed", 1, "c", 2, 1.0, []), ("fixed", 1, "c", 3, None, []),
                                    ("fixed", 1, "c", 9, 1.0, []), ("new", 1, "c", 4, 1.0, None)], columns)
    merged = deliveries.merged_deliveries(first, second)
    assert {r.order_id: r.quantity for r in merged.collect()} == {"same": 5, "fixed": 3, "old": 1, "new": 4}


def test_sales_view_follows_its_tables(spark):
    database = fresh_database(spark, "sales test")
    books = SnapshotTable(spark, new_dir(spark, "books"), name=f"{database}.books")
    books.create("book_id string, title string, author string, category string, price double")
    orders = SnapshotTable(spark, new_dir(spark, "orders"), name=f"{database}.orders")
    orders.create("order_id string, books array<struct<book_id: string, quantity: long, subtotal: double>>")
    deliveries.create_book_sales(spark, f"{database}.sales", f"{database}.orders", f"{database}.books")

    def sales():
        return {r.book_id: (r.order_count, r.copies, r.revenue) for r in spark.table(f"{database}.sales").collect()}

    assert sales() == {}
    books.insert_values([("b1", "t", None, None, 1.0), ("b2", "t", None, None, 1.0)])
    assert sales() == {"b1": (0, 0, 0.0), "b2": (0, 0, 0.0)}
    lines = spark.createDataFrame([("o1", [("b1", 2, 3.0), ("b1", 1, None), ("b9", 1, 1.0)]), ("o2", None)], orders.schema)
    orders.append(lines)
    assert sales() == {"b1": (1, 3, 3.0), "b2": (0, 0, 0.0)}
