"""Readers and sinks: exact round trips with odd values, and file listings."""

import json
from collections import Counter

from lakeshelf.session import new_dir
from lakeshelf.sources import files
from lakeshelf.sources.files import BOOKS_SCHEMA
from lakeshelf.sources.sinks import write_delimited, write_json_lines
from lakeshelf.storage import fs

# Made-up catalogue rows with spaces at both ends, a ';', quotes, accents, NULLs and an empty
# string.
BOOKS = [
    ("B1", "  Padded title ", "Ann", "Fiction", 1.5),
    ("B2", "Semi;colon", None, "Poetry", None),
    ("B3", 'Say "hi"', "Zoë Émile", None, -2.0),
    ("B4", "", "Ann", "Computer Science ", 0.0),
    ("B4", "", "Ann", "Computer Science ", 0.0),
]


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_delimited_round_trip_is_exact(spark):
    out = new_dir(spark, "csv")
    write_delimited(spark.createDataFrame(BOOKS, BOOKS_SCHEMA).repartition(2), out, mode="overwrite")
    back = files.read_csv(spark, out, schema=BOOKS_SCHEMA, sep=";", header=True)
    assert bag(back) == Counter(BOOKS)


def test_raw_csv_keeps_header_lines(spark):
    out = new_dir(spark, "raw")
    plain = [b for b in BOOKS if ";" not in b[1] and '"' not in b[1] and b[1]]
    write_delimited(spark.createDataFrame(plain, BOOKS_SCHEMA).coalesce(1), out, mode="overwrite")
    lines = [r[0] for r in files.read_csv_raw(spark, out).collect()]
    assert lines.count("book_id;title;author;category;price") == 1
    assert "B1;  Padded title ;Ann;Fiction;1.5" in lines
    assert len(lines) == len(plain) + 1


def test_permissive_read_keeps_every_row(spark):
    out = new_dir(spark, "perm")
    rows = [("B1", "Title", "Ann", "Fiction", 12.75), ("B2", "T", None, None, None)]
    write_delimited(spark.createDataFrame(rows, BOOKS_SCHEMA), out, mode="overwrite")
    got = {r["book_id"]: r for r in files.read_csv(spark, out, schema=BOOKS_SCHEMA, sep=".", header=True).collect()}
    assert got["B1;Title;Ann;Fiction;12"]["title"] == "75"
    assert got["B2;T;;;"]["title"] is None


def test_permissive_read_nulls_only_the_bad_field(spark):
    out = new_dir(spark, "perm2")
    # A made-up line whose fifth piece is not a number.
    fs.write_text(spark, f"{out}/a.csv", "h\nB1;A.b.c.d.e.f\n")
    r = files.read_csv(spark, out, schema=BOOKS_SCHEMA, sep=".", header=True).collect()[0]
    assert tuple(r) == ("B1;A", "b", "c", "d", None)


def test_json_lines_and_multiline(spark):
    rows = [("c1", None, '{"first_name":"A"}', "2024"), ("c2", "x@y.z", "{bad", "2024")]
    schema = "customer_id STRING, email STRING, profile STRING, updated STRING"
    out = new_dir(spark, "jsonl")
    write_json_lines(spark.createDataFrame(rows, schema), out, mode="overwrite")
    assert bag(files.read_json(spark, out).select("customer_id", "email", "profile", "updated")) == Counter(rows)
    texts = [json.loads(r["value"]) for r in files.read_text(spark, out).collect()]
    assert sorted(t["customer_id"] for t in texts) == ["c1", "c2"]
    arr = new_dir(spark, "jsonarr")
    fs.write_text(spark, f"{arr}/a.json", json.dumps(
        [dict(zip(["customer_id", "email", "profile", "updated"], r)) for r in rows], indent=2))
    assert bag(files.read_json(spark, arr, multiline=True)
               .select("customer_id", "email", "profile", "updated")) == Counter(rows)


def test_list_files_and_binary(spark):
    out = new_dir(spark, "inv")
    df = spark.range(100).selectExpr("id", "id % 3 AS part")
    df.write.partitionBy("part").parquet(out)
    listed = files.list_files(spark, out).collect()
    assert len(listed) == files.read_binary(spark, out, recursive=True).count()
    assert all(r["name"].endswith(".parquet") for r in listed)
    assert sum(r["size"] for r in listed) == sum(
        r["length"] for r in files.read_binary(spark, out, glob="*.parquet", recursive=True).collect())
    tagged = files.with_source_file(spark.read.parquet(out)).select("source_file").distinct().count()
    assert tagged == len(listed)
