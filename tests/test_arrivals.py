"""Files that bring new columns, people with unreadable values, customer versions and sales, on small
made-up rows."""

import os

import pytest
from pyspark.sql import types as T

from lakeshelf.jobs import customers, people, sales
from lakeshelf.session import new_dir
from lakeshelf.storage import fs
from lakeshelf.storage.snapshots import SchemaMismatch, SnapshotTable
from lakeshelf.streaming.evolving import EvolvingTable, extended
from lakeshelf.streaming.ingest import file_stream, run_available
from tests.compare import assert_same, duck

ORDER = "order_id string, order_timestamp long, customer_id string, quantity long, books array<struct<book_id: string, quantity: long, subtotal: double>>"
CASES = [
    (sales.books_bought_together, sales.PAIRS_OF_BOOKS_SQL),
    (sales.monthly_sales_report, sales.MONTHLY_SALES_SQL),
    (customers.customer_history, customers.CUSTOMER_VERSIONS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(job(spark, folder), duck(folder), sql)


def arrive(spark, rows, schema: str, source: str, name: str) -> None:
    """One file of these rows in the watched folder."""
    folder = new_dir(spark, "file")
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(folder)
    part = next(s.path for s in fs.list_dir(spark, folder) if s.name.startswith("part-"))
    fs.rename(spark, part, f"{source}/{name}.parquet")


def test_columns_of_later_files_are_kept(spark):
    source, root = new_dir(spark, "source"), new_dir(spark, "table")
    load = lambda: run_available(EvolvingTable(spark, root, source).start())
    arrive(spark, [(1, ("a",)), (1, ("a",))], "id long, s struct<x: string>", source, "1")
    load()
    load()  # nothing new
    table = EvolvingTable(spark, root, source)
    assert table.read().columns == ["id", "s"] and table.read().count() == 2
    arrive(spark, [(("b", 5), "n", 2)], "s struct<x: string, y: int>, note string, id long", source, "0")
    arrive(spark, [(3, ("c",))], "id long, s struct<x: string>", source, "2")
    load()
    assert table.read().columns == ["id", "s", "note"]
    found = sorted((r.id, r.s.x, r.s.y, r.note) for r in table.read().collect())
    assert found == [(1, "a", None, None), (1, "a", None, None), (2, "b", 5, "n"), (3, "c", None, None)]
    arrive(spark, [("x",)], "id string", source, "3")
    with pytest.raises(Exception, match="id is bigint in the table but string"):
        load()
    assert table.read().count() == 4


def test_schemas_are_extended_inside_arrays(spark):
    schema = lambda ddl: T.StructType.fromDDL(ddl)
    known, found = schema("a array<struct<x: int>>, b int"), schema("c int, a array<struct<y: int, x: int>>")
    assert extended(known, found).simpleString() == "struct<a:array<struct<x:int,y:int>>,b:int,c:int>"
    with pytest.raises(SchemaMismatch, match="a.x is int"):
        extended(known, schema("a array<struct<x: string>>"))


def test_people_are_typed_and_unreadable_rows_set_aside(spark):
    # Made-up persons; most times are deliberately broken.
    cases = {"2024-02-29 23:59:59": True, "02/29/2024 07:05": True, "2023-02-29 00:00:00": False, "2024-01-01 24:00:00": False, "2024-01-01 00:00:60": False,
             "2024-1-01 00:00:00": False, "2024-01-01 00:00:00\n": False, " 01/01/2024 00:00": False, "13/01/2024 00:00": False, "": None, None: None}
    numbers = {"1500": 1500, "007": 7, "1234567890": None, "n/a": None, "-1": None, "٣": None, "": None, "999999999": 999999999, "1.0": None, " 1": None, None: None}
    rows = [(str(i), "", t, n) for i, (t, n) in enumerate(zip(cases, numbers, strict=True))]
    feed = spark.createDataFrame(rows + rows[:3], "id string, name string, date_time string, randomdata string")
    typed, quarantine = new_dir(spark, "people"), new_dir(spark, "quarantine")
    found = sorted(people.load_people(feed, typed, quarantine).collect(), key=lambda r: int(r.id))
    assert len(found) == len(rows) and all(r.name is None for r in found)
    for r, (t, good), (n, value) in zip(found, cases.items(), numbers.items(), strict=True):
        assert (r.date_time is not None) == bool(good) and r.randomdata == value
        assert r.unreadable == ["date_time"] * (good is False) + ["randomdata"] * (bool(n) and value is None)
    assert found[0].date_time.strftime("%d %H:%M:%S") == "29 23:59:59" and found[1].date_time.strftime("%d %H:%M") == "29 07:05"
    kept = {r.id: (r.date_time, r.randomdata) for r in spark.read.parquet(quarantine).collect()}
    assert kept == {r[0]: r[2:] for r, out in zip(rows, found, strict=True) if out.unreadable}


def test_customer_versions_leave_no_gaps(spark):
    rows = [("a", "1", "x", "p"), ("a", "2", "x", "p"), ("a", "3", "y", "p"), ("a", "3", None, "z"), ("a", "4", "x", "p"), ("a", "4", "x", "p"), ("b", "9", None, None)]
    found = customers.versions(spark.createDataFrame(rows, "customer_id string, updated string, email string, profile string")).orderBy("customer_id", "valid_from")
    assert [tuple(r) for r in found.collect()] == [
        ("a", "x", "p", "1", "3", False), ("a", "y", "p", "3", "4", False), ("a", "x", "p", "4", None, True), ("b", None, None, "9", None, True)]


def test_daily_sales_follow_orders_sent_again(spark):
    source, root, day = new_dir(spark, "source"), new_dir(spark, "sales"), 86400
    table = SnapshotTable(spark, f"{root}/table")

    def load():
        query = sales.keep_daily_sales(file_stream(spark, source, "parquet", ORDER), table, f"{root}/checkpoint")
        run_available(query)
        dropped = sum(p.observedMetrics["dropped"]["rows"] for p in query.recentProgress if "dropped" in p.observedMetrics)
        return dropped, {(r.order_date.timestamp() // day, r.book_id): (r.orders, r.copies, r.revenue) for r in table.read().collect()}

    arrive(spark, [("o1", 5, "c", 3, [("b1", 2, 4.0), ("b1", 1, None), ("b2", None, None)]), ("o2", 9, "c", 1, [("b1", 1, 2.0)]), (None, 1, "c", 1, [("b1", 1, 1.0)])], ORDER, source, "01")
    assert load() == (1, {(0, "b1"): (2, 4, 6.0), (0, "b2"): (1, 0, 0.0)})
    arrive(spark, [("o1", day + 5, "c", 1, [("b3", 1, 1.0)]), ("o1", day + 5, "c", 2, [("b3", 2, 2.0)]), ("o3", 7, "c", 0, None)], ORDER, source, "02")
    assert load() == (0, {(0, "b1"): (1, 1, 2.0), (1, "b3"): (1, 2, 2.0)})


def test_daily_sales_take_only_what_changed_from_earlier_orders(spark):
    source, root = new_dir(spark, "source"), new_dir(spark, "sales")
    table = SnapshotTable(spark, f"{root}/table")

    def load(file, *orders):
        arrive(spark, [(order, 5, "c", copies, [("b1", copies, price)]) for order, copies, price in orders], ORDER, source, file)
        query = sales.keep_daily_sales(file_stream(spark, source, "parquet", ORDER), table, f"{root}/checkpoint")
        run_available(query)
        assert not query.lastProgress["stateOperators"]  # no order is kept in memory between files
        return [tuple(r)[2:] for r in table.read().collect()]

    assert load("05", ("o1", 1, float("inf")), ("o2", 1, 2.0)) == [(2, 2, float("inf"))]
    assert load("04", ("o2", 9, 9.0), ("o3", 1, 1.0)) == [(3, 3, float("inf"))]  # an earlier file does not replace a later one
    assert load("06", ("o1", 2, 4.0)) == [(3, 4, 7.0)]
    assert load("07", ("o1", 0, None), ("o2", 0, None), ("o3", 3, 1.5)) == [(3, 3, 1.5)]


def test_pairs_of_books_are_counted_in_bounded_tasks(spark, monkeypatch):
    monkeypatch.setattr(sales, "PAIRS_IN_TASK", 1)
    orders = spark.createDataFrame([(["a", "b", "c"],), (["b", "a", "a"],), ([],), (["c"],)], "ids array<string>")
    found = sales.bought_together(orders.selectExpr("transform(ids, i -> named_struct('book_id', i)) AS books")).collect()
    assert {(r.book_a, r.book_b): (r.orders_both, r.orders_a, r.orders_b, r.lift) for r in found} == {
        ("a", "b"): (2, 2, 2, 1.5), ("a", "c"): (1, 2, 2, 0.75), ("b", "c"): (1, 2, 2, 0.75)}
