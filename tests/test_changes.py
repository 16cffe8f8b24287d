"""Merges and reshaping operators against brute-force Python versions on small made-up rows."""

from collections import Counter

from pyspark.sql import functions as F

from lakeshelf.functions.arrays import discounted_subtotals, int_total, lines_with_copies
from lakeshelf.operators import reshape
from lakeshelf.operators.changes import (
    insert_absent_into_table, latest_per_key, merge_insert_absent, merge_into_table, merge_upsert, within_keys,
)
from lakeshelf.operators.joins import lookup_join
from lakeshelf.session import new_dir, setting
from lakeshelf.storage.snapshots import SnapshotTable

CUST = "customer_id STRING, email STRING, profile STRING, updated STRING"
ORDERS = ("order_id STRING, customer_id STRING, "
          "books ARRAY<STRUCT<book_id: STRING, quantity: BIGINT, subtotal: DOUBLE>>")


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_upsert_merge_fills_missing_emails_and_inserts(spark):
    target = spark.createDataFrame([("c1", None, "p1", "t1"), ("c2", "a@x.com", "p2", "t2"),
                                    ("c3", None, "p3", "t3"), (None, None, "p4", "t4")], CUST)
    updates = spark.createDataFrame([
        ("c1", "old@x.org", "q1", "2023-01-01"), ("c1", "new@x.org", "q1", "2023-06-01"),
        ("c1", "new@x.org", "q1", "2023-06-01"), ("c2", "b@x.com", "q2", "2023-06-01"),
        ("c3", None, "q3", "2023-06-01"), ("c4", None, "q4", "2023-06-01"),
        (None, "n@x.com", "q5", "2023-06-01")], CUST)
    source = latest_per_key(updates, ["customer_id"], ["updated", "email", "profile"])
    merged = merge_upsert(target, source, ["customer_id"],
                          update_when="t.email IS NULL AND s.email IS NOT NULL",
                          update_set={"email": "s.email", "updated": "s.updated"})
    want = Counter([("c1", "new@x.org", "p1", "2023-06-01"), ("c2", "a@x.com", "p2", "t2"),
                    ("c3", None, "p3", "t3"), (None, None, "p4", "t4"),
                    ("c4", None, "q4", "2023-06-01"), (None, "n@x.com", "q5", "2023-06-01")])
    assert bag(merged) == want
    small = merge_upsert(target, source, ["customer_id"], update_when="t.email IS NULL AND s.email IS NOT NULL",
                         update_set={"email": "s.email", "updated": "s.updated"}, small_source=True)
    assert bag(small) == want
    again = merge_upsert(merged, source.where("customer_id IS NOT NULL"), ["customer_id"],
                         update_when="t.email IS NULL AND s.email IS NOT NULL",
                         update_set={"email": "s.email", "updated": "s.updated"})
    assert bag(again) == want


def test_insert_absent_merge(spark):
    schema = "book_id STRING, title STRING, category STRING"
    target = spark.createDataFrame([("b1", "T1", "CS"), ("b2", None, "CS")], schema)
    source = spark.createDataFrame([("b1", "T1", "CS"), ("b1", "T1 2nd", "CS"), ("b1", "T1 2nd", "CS"),
                                    ("b2", None, "CS"), ("b3", "T3", "cs"), ("b4", "T4", None)], schema)
    out = merge_insert_absent(target, source, ["book_id", "title"], insert_when="category = 'CS'")
    assert bag(out) == Counter([("b1", "T1", "CS"), ("b2", None, "CS"), ("b1", "T1 2nd", "CS"),
                                ("b1", "T1 2nd", "CS"), ("b2", None, "CS")])


def _orders(spark):
    # Made-up orders: repeats, a NULL and an empty array, a repeated element, NULL fields.
    data = [
        ("o1", "c1", [("b1", 2, 10.0), ("b2", 1, 5.5)]),
        ("o1", "c1", [("b1", 2, 10.0), ("b2", 1, 5.5)]),
        ("o2", "c1", [("b1", 1, 9.99), ("b1", 1, 9.99)]),
        ("o3", "c2", None),
        ("o4", "c2", []),
        ("o5", "c3", [("b9", 3, -2.5), (None, None, None)]),
    ]
    return spark.createDataFrame(data, ORDERS), data


def test_set_operations_match_python(spark):
    a, data = _orders(spark)
    b = spark.createDataFrame([data[0], data[3], ("o9", "c9", [("b1", 1, 1.0)])], ORDERS)

    def keyed(rows):
        return {(o, c, None if x is None else tuple(tuple(e) for e in x)) for o, c, x in rows}

    def as_set(df):
        return {(r[0], r[1], None if r[2] is None else tuple(tuple(e) for e in r[2])) for r in df.collect()}

    pa, pb = keyed(data), keyed([data[0], data[3], ("o9", "c9", [("b1", 1, 1.0)])])
    assert as_set(reshape.union_distinct(a, b)) == pa | pb
    assert as_set(reshape.intersect_distinct(a, b)) == pa & pb
    assert as_set(reshape.minus_distinct(a, b)) == pa - pb
    assert reshape.union_distinct(a, b).count() == len(pa | pb)


def test_customer_book_sets_match_python(spark):
    df, data = _orders(spark)
    got = {r["customer_id"]: r for r in reshape.customer_book_sets(df).collect()}
    for cust in {"c1", "c2", "c3"}:
        mine = [row for row in data if row[1] == cust]
        arrays = {tuple(e[0] for e in row[2]) for row in mine if row[2] is not None}
        books = [x for arr in arrays for x in arr]
        r = got[cust]
        assert r["orders_set"] == sorted({row[0] for row in mine})
        assert r["orders_list"] == sorted(row[0] for row in mine)
        assert r["books_set"] == sorted(books, key=lambda x: (x is None, x))
        assert r["unique_books_set"] == sorted(set(books), key=lambda x: (x is None, x))


def test_array_functions_match_python(spark):
    df, data = _orders(spark)
    out = df.select("order_id", lines_with_copies("books").alias("m"),
                    discounted_subtotals("books").alias("d"),
                    int_total(discounted_subtotals("books")).alias("s")).collect()
    for r, (_, _, books) in zip(out, data):
        if books is None:
            assert r["m"] is None and r["d"] is None and r["s"] is None
            continue
        assert [tuple(x) for x in r["m"]] == [b for b in books if b[1] is not None and b[1] >= 2]
        assert r["d"] == [None if b[2] is None else int(b[2] * 0.8) for b in books]
        ints = [None if b[2] is None else int(b[2] * 0.8) for b in books]
        assert r["s"] == (None if None in ints else sum(ints))


def test_pivot_matches_python(spark):
    df, data = _orders(spark)
    books = spark.createDataFrame([("b1", "t"), ("b2", "t"), ("b9", "t")], "book_id STRING, title STRING")
    enriched = reshape.enriched_lines(df, books)
    assert enriched.count() == 7
    totals = reshape.customer_book_totals(df, books)
    pivot = reshape.pivot_book_quantities(totals, ["b1", "b2", "b7"])
    assert pivot.columns == ["customer_id", "b1", "b2", "b7"]
    got = {r[0]: tuple(r[1:]) for r in pivot.collect()}
    assert got == {"c1": (6, 2, None), "c3": (None, None, None)}
    discovered = reshape.pivot_book_quantities(totals)
    assert discovered.columns == ["customer_id", "b1", "b2", "b9"]


def test_more_books_than_columns_come_as_a_map(spark):
    totals = spark.createDataFrame([("c1", "b1", 2), ("c1", "b2", 1), ("c1", "b2", 3), ("c2", "b3", None)], "customer_id string, book_id string, quantity long")
    found = reshape.pivot_book_quantities(totals, max_columns=2)
    assert {r.customer_id: r.quantities for r in found.collect()} == {"c1": {"b1": 2, "b2": 4}, "c2": {"b3": None}}


def test_lookup_join_broadcast_and_salted_agree(spark):
    facts = spark.range(0, 3000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.format_string("k%d", F.col("id") % 50)).alias("k"),
        F.col("id"))
    lookup = spark.createDataFrame([("hot", "H")] + [(f"k{i}", f"v{i}") for i in range(0, 50, 2)],
                                   "k STRING, v STRING")
    for how in ("inner", "left"):
        a = lookup_join(facts, lookup, ["k"], how=how, broadcast_limit=10 ** 9)
        b = lookup_join(facts, lookup, ["k"], how=how, broadcast_limit=0, salt=8)
        plain = facts.join(lookup, "k", how)
        assert bag(a) == bag(plain) == bag(b.select(*plain.columns))


def _scans(df) -> str:
    """The filters that reach the Parquet scans of a query."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return " ".join(line for line in plan.splitlines() if "PushedFilters" in line)


def test_merge_looks_only_where_its_keys_can_be_and_computes_its_source_once(spark):
    table = SnapshotTable(spark, new_dir(spark, "merge"))
    for low in (0, 1000, 2000):  # one data folder each
        rows = spark.range(low, low + 1000).selectExpr("id AS k", "cast(NULL AS string) AS v") if low == 1000 else spark.range(low, low + 1000).selectExpr("id AS k", "'old' AS v")
        table.create_as(rows) if low == 0 else table.append(rows)
    before, computed = table.current().dirs, spark.sparkContext.accumulator(0)

    @F.udf("string")
    def traced(k):
        computed.add(1)
        return f"new{k}"

    source = spark.createDataFrame([(5,), (1500,), (1501,), (5000,)], "k long").withColumn("v", traced("k"))
    merge_into_table(table, source, ["k"], update_when="t.v IS NULL", update_set={"v": "s.v"})
    assert computed.value == 4
    found = {r.k: r.v for r in table.read().where("v LIKE 'new%'").collect()}
    assert found == {1500: "new1500", 1501: "new1501", 5000: "new5000"} and table.read().count() == 3001
    assert [d for d in before if d in table.current().dirs] == [before[0], before[2]]  # without a change, kept as they are

    insert_absent_into_table(table, source, ["k"], insert_when="k <> 5000")
    assert computed.value <= 8 and table.read().count() == 3001
    inside = within_keys(source, ["k"], table.schema)
    assert "GreaterThanOrEqual(k,5), LessThanOrEqual(k,5000)" in _scans(table.read().where(inside))
    assert table.read().where(within_keys(source.limit(0), ["k"], table.schema)).count() == 0


def test_merge_of_a_large_source_gives_the_same_rows(spark):
    rows = spark.range(60).selectExpr("id AS k", "if(id % 2 = 0, NULL, 'old') AS v")
    source = spark.range(30, 90, 3).selectExpr("id AS k", "'new' AS v").union(spark.createDataFrame([(None, "none")], "k long, v string"))
    found = []
    for limit in ("10m", "-1"):
        table = SnapshotTable(spark, new_dir(spark, "merge"))
        table.create_as(rows)
        with setting(spark, "spark.sql.autoBroadcastJoinThreshold", limit):
            merge_into_table(table, source, ["k"], update_when="t.v IS NULL", update_set={"v": "s.v"})
            insert_absent_into_table(table, source, ["k"], insert_when="v = 'none'")
        found.append(bag(table.read()))
    assert found[0] == found[1] and sum(found[0].values()) == 60 + 10 + 2
