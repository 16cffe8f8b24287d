"""Streams: each file is loaded once across restarts, and any split of the input into arrivals
gives the batch answer."""

from collections import Counter

import pytest
from lakeshelf.session import new_dir
from lakeshelf.sources.sinks import write_json_lines
from lakeshelf.storage import fs
from lakeshelf.streaming.ingest import remembered_schema
from lakeshelf.streaming.order_flow import OrderFlow

ORDERS = ("order_id STRING, order_timestamp BIGINT, customer_id STRING, quantity BIGINT, "
          "books ARRAY<STRUCT<book_id: STRING, quantity: BIGINT, subtotal: DOUBLE>>")
DAY = 86400
T0 = 1_704_067_200  # 2024-01-01 00:00:00 UTC

# Made-up customers: one with a truncated profile and one without a last name.
CUSTOMERS = [
    ("c1", "a@x.com", '{"first_name":"Ann","last_name":"Lee","address":{"country":"China"}}', "2023"),
    ("c2", None, '{"first_name":"Bo","address":{"country":"France"}}', "2023"),
    ("c3", "c@x.org", '{"first_name":"Cy","last_na', "2023"),
]
# Made-up orders over three days: a repeated row, a late row, quantity 0, an unknown customer,
# a NULL order id and a row one second before midnight.
ORDER_ROWS = [
    ("o1", T0 + 10, "c1", 2, [("b1", 2, 4.0)]),
    ("o1", T0 + 10, "c1", 2, [("b1", 2, 4.0)]),
    ("o2", T0 + DAY - 1, "c1", 1, [("b2", 1, 3.0)]),
    ("o3", T0 + DAY, "c2", 5, [("b1", 5, 10.0)]),
    ("o4", T0 + 2 * DAY, "c3", 1, [("b1", 1, 2.0)]),
    ("o5", T0 + 2 * DAY, "c1", 0, None),
    ("o6", T0 + 2 * DAY, "zz", 3, [("b1", 3, 6.0)]),
    (None, T0 + 5, "c2", 4, [("b3", 4, 8.0)]),
    ("o7", T0 + 30, "c1", 1, [("b1", 1, 2.0)]),
]


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def _setup(spark, batches):
    root = new_dir(spark, "hops")
    write_json_lines(spark.createDataFrame(CUSTOMERS, "customer_id STRING, email STRING, profile STRING, updated STRING"),
                     f"{root}/customers", mode="overwrite")
    landing = []
    for i, batch in enumerate(batches):
        path = f"{root}/landing/{i:02d}"
        spark.createDataFrame(batch, ORDERS).coalesce(1).write.parquet(path)
        landing.append(path)
    return root, landing


def _arrive(spark, path, source):
    for st in fs.list_dir(spark, path):
        if st.name.endswith(".parquet"):
            fs.rename(spark, st.path, f"{source}/{path.rsplit('/', 1)[1]}-{st.name}")


def test_order_flow_counts_dropped_rows_and_describes_its_tables(spark):
    from lakeshelf.session import fresh_database

    root, landing = _setup(spark, [ORDER_ROWS[:5], ORDER_ROWS[5:]])
    # Joined through the bucketed lookup rather than a broadcast.
    flow = OrderFlow(spark, f"{root}/flow", f"{root}/orders", f"{root}/customers", partitions=4, broadcast_limit=0)
    with pytest.raises(FileNotFoundError):
        flow.customers()
    dropped = []
    for path in landing:
        _arrive(spark, path, f"{root}/orders")
        dropped.append(flow.refresh()["valid_order_number"])
    assert dropped == [0, 1] and flow.refresh() == {"valid_order_number": 0}
    assert flow.orders_raw().count() == len(ORDER_ROWS)
    cleaned = flow.orders_cleaned()
    assert cleaned.count() == len(ORDER_ROWS) - 1
    assert cleaned.where("customer_id = 'zz' AND f_name IS NULL AND country IS NULL").count() == 1
    assert {(r["customer_id"], r["books_count"]) for r in flow.daily_books("China").collect()} == {("c1", 6), ("c1", 0)}
    database = fresh_database(spark, "flow")
    flow.create_views(database)
    assert bag(spark.table(f"{database}.fr_daily_customer_books")) == bag(flow.daily_books("France")) and flow.daily_books("France").count() == 1
    assert spark.catalog.getTable(f"{database}.orders_raw").description == "Orders of the arriving files, as delivered"


def test_order_flow_continues_after_a_restart(spark):
    root, landing = _setup(spark, [ORDER_ROWS[:5], ORDER_ROWS[5:]])
    for path in landing:
        _arrive(spark, path, f"{root}/orders")
        flow = OrderFlow(spark, f"{root}/flow", f"{root}/orders", f"{root}/customers")
        flow.refresh()
    assert flow.orders_raw().count() == len(ORDER_ROWS) and flow.customers().count() == len(CUSTOMERS)
    # A folder that no job finished is not read.
    fs.mkdirs(spark, f"{root}/flow/customers/99999999999999999999-unfinished")
    assert flow.customers().count() == len(CUSTOMERS)


def test_only_folders_of_this_run_are_deleted(spark):
    from lakeshelf.session import new_dir

    found, own = new_dir(spark, "found"), new_dir(spark, "own")
    spark.range(1).write.parquet(found)
    spark.range(1).write.parquet(fs.claim(spark, own))
    assert not fs.delete(spark, found) and fs.exists(spark, found)
    assert fs.delete(spark, own) and not fs.exists(spark, own)
    with pytest.raises(FileExistsError):
        fs.claim(spark, found)


def test_views_visibility(spark):
    from lakeshelf.storage import catalog
    from lakeshelf.session import unique_name

    spark.range(3).createOrReplaceTempView("numbers_src")
    temp = unique_name("tv")
    catalog.create_temp_view(spark, temp, "SELECT * FROM numbers_src")
    glob = unique_name("gv")
    catalog.create_global_view(spark, glob, "SELECT * FROM numbers_src WHERE id > 0")
    other = spark.newSession()
    assert not other.catalog.tableExists(temp)
    assert spark.table(f"global_temp.{glob}").count() == 2


def test_empty_source_without_stored_schema_is_an_error(spark):
    root = new_dir(spark, "empty")
    fs.mkdirs(spark, f"{root}/incoming")
    with pytest.raises(FileNotFoundError):
        remembered_schema(spark, f"{root}/incoming", "parquet", f"{root}/schema")
