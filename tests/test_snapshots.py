"""Versioned tables: one version per write, time travel, restore, rules, refusals, expiry and
clones."""

import pytest
from pyspark.sql import functions as F

from lakeshelf.operators.changes import delete_from_table, update_table
from lakeshelf.operators.quality import add_check_constraints, add_not_null
from lakeshelf.session import new_dir
from lakeshelf.storage import fs, layout
from lakeshelf.storage.snapshots import (
    ConstraintViolation, ReadOnlyTable, SchemaMismatch, SnapshotTable, TableError,
    VersionExpired, VersionNotFound,
)

SCHEMA = "id BIGINT, name STRING, salary DOUBLE"
# Made-up staff rows, including a NULL name, a NULL salary, a lower-case 'a' name and a
# trailing space.
ROWS = [(1, "Adam", 10.0), (2, "bob", 20.0), (3, None, 30.0), (4, "Anna", None), (5, "adam", 5.0),
        (6, "Alto ", 7.0)]


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture
def table(spark):
    t = SnapshotTable(spark, new_dir(spark, "t"))
    t.create(SCHEMA)
    t.append(spark.createDataFrame(ROWS, SCHEMA))
    return t


def test_one_version_per_write_and_time_travel(spark, table):
    update_table(table, {"salary": "salary + 10"}, "name LIKE 'A%'")
    delete_from_table(table)
    ops = [v.operation for v in table.versions()]
    assert ops == ["CREATE", "WRITE", "UPDATE", "DELETE"]
    assert table.version(1).parameters["numOutputRows"] == len(ROWS)
    assert table.version(3).parameters["numOutputRows"] == 0
    hist = {r["version"]: r for r in table.history().collect()}
    assert hist[0]["num_output_rows"] is None and hist[1]["num_output_rows"] == len(ROWS)
    assert hist[2]["operation"] == "UPDATE"
    assert rows(table.read(1)) == sorted(ROWS)
    assert rows(table.read(2)) == sorted([(1, "Adam", 20.0), (2, "bob", 20.0), (3, None, 30.0),
                                          (4, "Anna", None), (5, "adam", 5.0), (6, "Alto ", 17.0)])
    assert table.read().count() == 0
    assert table.read().schema.simpleString() == "struct<id:bigint,name:string,salary:double>"
    with pytest.raises(VersionNotFound):
        table.read(9)


def test_null_predicate_leaves_rows_alone(spark, table):
    delete_from_table(table, "name LIKE 'A%'")
    assert rows(table.read()) == sorted([(2, "bob", 20.0), (3, None, 30.0), (5, "adam", 5.0)])


def test_restore_is_a_new_version_without_copying(spark, table):
    update_table(table, {"salary": "salary * 2"}, "name LIKE '%o%'")
    delete_from_table(table)
    v = table.restore(2)
    assert v.version == 4 and v.operation == "RESTORE"
    assert v.dirs == table.version(2).dirs
    assert rows(table.read()) == rows(table.read(2))


def test_schema_mismatch_refused_without_a_version(spark, table):
    before = table.current().version
    with pytest.raises(SchemaMismatch):
        table.overwrite(table.read().withColumn("extra", F.lit(1)))
    assert table.current().version == before
    assert rows(table.read()) == sorted(ROWS)


def test_insert_values_casts_by_position(spark, table):
    table.insert_values([(7, "Zed", 3), (8, None, None)])
    got = dict((r[0], r) for r in table.read().collect())
    assert got[7]["salary"] == 3.0 and got[8]["name"] is None


def test_check_rules_are_tested_then_enforced(spark, table):
    report = {r["rule"]: (r["violations"], r["accepted"])
              for r in add_check_constraints(table, {"positive": "salary > 0",
                                                     "named": "name IS NOT NULL"}).collect()}
    # NULL salary fails "salary > 0"; NULL name fails "named".
    assert report == {"positive": (1, False), "named": (1, False)}
    assert table.current().constraints == {}
    delete_from_table(table, "name IS NULL OR salary IS NULL")
    report = {r["rule"]: r["accepted"] for r in add_check_constraints(
        table, {"positive": "salary > 0"}).collect()}
    assert report == {"positive": True}
    version = table.current().version
    with pytest.raises(ConstraintViolation):
        table.append(spark.createDataFrame([(9, "Neg", -1.0)], SCHEMA))
    assert table.current().version == version
    table.append(spark.createDataFrame([(9, "Pos", 1.0)], SCHEMA))


def test_not_null_rule(spark, table):
    with pytest.raises(ValueError):
        add_not_null(table, "no_such_column")
    r = add_not_null(table, "name").collect()[0]
    assert (r["column_name"], r["nulls"], r["accepted"]) == ("name", 1, False)
    delete_from_table(table, "name IS NULL")
    assert add_not_null(table, "name").collect()[0]["accepted"]
    with pytest.raises(ConstraintViolation):
        table.append(spark.createDataFrame([(10, None, 1.0)], SCHEMA))


def test_expire_needs_override_and_keeps_current(spark, table):
    update_table(table, {"salary": "salary + 1"}, "id = 1")
    delete_from_table(table, "id = 2")
    with pytest.raises(TableError):
        layout.expire(table, retention_hours=0)
    assert layout.expire(table) == []
    current = rows(table.read())
    deleted = layout.expire(table, retention_hours=0, allow_short_retention=True)
    assert len(deleted) == 2
    assert rows(table.read()) == current
    assert len(table.versions()) == 4
    with pytest.raises(VersionExpired):
        table.read(2).collect()


def test_clones(spark, table):
    deep = layout.deep_clone(table, new_dir(spark, "deep"))
    shallow = layout.shallow_clone(table, new_dir(spark, "shallow"))
    assert shallow.current().dirs == table.current().dirs
    with pytest.raises(ReadOnlyTable):
        shallow.append(spark.createDataFrame([(11, "X", 1.0)], SCHEMA))
    delete_from_table(table)
    assert rows(shallow.read()) == sorted(ROWS)
    layout.expire(table, retention_hours=0, allow_short_retention=True)
    assert rows(deep.read()) == sorted(ROWS)
    with pytest.raises(VersionExpired):
        shallow.read()


def test_compaction_and_clustering_keep_rows(spark):
    t = SnapshotTable(spark, new_dir(spark, "layout"))
    data = spark.range(0, 2000).select(
        F.col("id"), F.format_string("C%05d", (F.col("id") * 7919) % 500).alias("key"))
    t.create_as(data.repartition(16))
    before = layout.files_of(t).count()
    layout.compact(t)
    assert layout.files_of(t).count() < before
    assert rows(t.read()) == rows(data)
    layout.cluster(t, ["key"], min_files=4)
    assert rows(t.read()) == rows(data)
    ranges = (t.read().withColumn("f", F.input_file_name()).groupBy("f")
              .agg(F.min("key").alias("lo"), F.max("key").alias("hi")).orderBy("lo").collect())
    assert len(ranges) == 4
    for a, b in zip(ranges, ranges[1:]):
        assert a["hi"] <= b["lo"]
    layout.cluster(t, ["key", "id"], min_files=4)
    assert rows(t.read()) == rows(data)
    d = layout.detail(t, "x").collect()[0]
    assert d["num_files"] == 4
    assert d["size_in_bytes"] == sum(fs.total_bytes(spark, p) for p in t.current().dirs)


def test_partitioned_table_keeps_column_order_and_null_partition(spark):
    t = SnapshotTable(spark, new_dir(spark, "parts"))
    df = spark.createDataFrame([(1, "Mara", 3.0), (2, None, 4.0)], "id BIGINT, name STRING, age DOUBLE")
    t.create_as(df, partition_by=["name"])
    assert t.read().columns == ["id", "name", "age"]
    assert rows(t.read()) == [(1, "Mara", 3.0), (2, None, 4.0)]
    assert layout.detail(t, "p").collect()[0]["partition_columns"] == ["name"]


def test_changes_rewrite_only_folders_with_matching_rows(spark):
    t = SnapshotTable(spark, new_dir(spark, "cow"))
    t.create(SCHEMA)
    t.append(spark.createDataFrame([(1, "Adam", 1.0), (2, "bob", 2.0)], SCHEMA))
    t.append(spark.createDataFrame([(3, "carl", 3.0)], SCHEMA))
    first, second = t.current().dirs
    update_table(t, {"salary": "salary * 10"}, "name LIKE 'A%'")
    dirs = t.current().dirs
    assert second in dirs and first not in dirs and len(dirs) == 2
    assert rows(t.read()) == [(1, "Adam", 10.0), (2, "bob", 2.0), (3, "carl", 3.0)]
    delete_from_table(t, "id = 3")
    assert second not in t.current().dirs
    assert rows(t.read()) == [(1, "Adam", 10.0), (2, "bob", 2.0)]
    update_table(t, {"salary": "0"}, "name = 'nobody'")
    assert rows(t.read()) == [(1, "Adam", 10.0), (2, "bob", 2.0)]


def test_merges_touch_only_folders_with_matching_keys(spark):
    from lakeshelf.operators.changes import insert_absent_into_table, merge_into_table

    schema = "id BIGINT, name STRING, salary DOUBLE"
    t = SnapshotTable(spark, new_dir(spark, "merge"))
    t.create(schema)
    t.append(spark.createDataFrame([(1, None, 1.0), (2, "b", 2.0)], schema))
    t.append(spark.createDataFrame([(3, None, 3.0)], schema))
    first, second = t.current().dirs
    src = spark.createDataFrame([(1, "a", 9.0), (4, "d", 4.0), (None, "n", 0.0)], schema)
    merge_into_table(t, src, ["id"], update_when="t.name IS NULL", update_set={"name": "s.name"})
    assert second in t.current().dirs and first not in t.current().dirs
    from collections import Counter

    assert Counter(tuple(r) for r in t.read().collect()) == Counter(
        [(1, "a", 1.0), (2, "b", 2.0), (3, None, 3.0), (4, "d", 4.0), (None, "n", 0.0)])
    before = set(t.current().dirs)
    insert_absent_into_table(t, spark.createDataFrame([(2, "b", 5.0), (5, "e", 5.0)], schema), ["id", "name"])
    assert before < set(t.current().dirs)
    assert t.read().count() == 6


def test_compaction_of_a_partitioned_table(spark):
    t = SnapshotTable(spark, new_dir(spark, "pcompact"))
    data = spark.range(0, 600).selectExpr("id", "CAST(id % 3 AS STRING) AS grp")
    t.create_as(data.where("id < 150"), partition_by=["grp"])
    for lo in (150, 300, 450):
        t.append(data.where(f"id >= {lo} AND id < {lo + 150}"))
    before = layout.files_of(t).count()
    assert before >= 12
    layout.compact(t)
    assert layout.files_of(t).count() < before
    assert rows(t.read()) == rows(data)


def test_merge_refuses_a_source_with_repeated_keys(spark):
    from lakeshelf.operators.changes import merge_into_table

    schema = "id BIGINT, name STRING, salary DOUBLE"
    t = SnapshotTable(spark, new_dir(spark, "dupmerge"))
    t.create_as(spark.createDataFrame([(1, None, 1.0)], schema))
    src = spark.createDataFrame([(1, "a", 1.0), (1, "b", 2.0)], schema)
    with pytest.raises(ValueError):
        merge_into_table(t, src, ["id"], update_when="t.name IS NULL", update_set={"name": "s.name"})
    assert t.current().version == 0


def test_clustering_splits_a_key_made_of_exact_copies(spark):
    t = SnapshotTable(spark, new_dir(spark, "copies"))
    distinct = spark.range(0, 600).select(F.format_string("k%04d", "id").alias("key"),
                                          F.col("id").cast("double").alias("v"))
    copies = spark.range(0, 300).select(F.lit("k0300").alias("key"), F.lit(1.0).alias("v"))
    data = distinct.unionByName(copies)
    t.create_as(data)
    layout.cluster(t, ["key"], min_files=6)
    assert t.read().count() == 900
    files_with_hot_key = (t.read().where("key = 'k0300'").select(F.input_file_name())
                          .distinct().count())
    assert files_with_hot_key >= 2


def test_two_writers_cannot_both_commit_one_version(spark):
    from lakeshelf.storage.snapshots import CommitConflict

    root = new_dir(spark, "race")
    first = SnapshotTable(spark, root)
    first.create(SCHEMA)
    second = SnapshotTable(spark, root)
    base = second.current()
    first.append(spark.createDataFrame([(1, "a", 1.0)], SCHEMA))
    with pytest.raises(CommitConflict):
        second._commit(base, "WRITE", base.dirs)
    assert [v.operation for v in SnapshotTable(spark, root).versions()] == ["CREATE", "WRITE"]
