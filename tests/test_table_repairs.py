"""Versioned tables under odd paths, after replaced versions, replays, restores and clones."""

import tempfile
import time

import pytest
from pyspark.sql import functions as F
from lakeshelf.operators.changes import delete_from_table, merge_into_table, update_table
from lakeshelf.operators.quality import add_check_constraints
from lakeshelf.storage import layout
from lakeshelf.storage.snapshots import ReadOnlyTable, SnapshotTable


@pytest.fixture
def table(spark):
    made = SnapshotTable(spark, tempfile.mkdtemp(prefix="run-") + "/my table 100% new/staff")
    made.create("id BIGINT, name STRING")
    made.append(spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id long, name string"))
    return made


def rows(table):
    return sorted(map(tuple, table.read().collect()))


def test_changes_find_their_rows_under_any_path(spark, table):
    update_table(table, {"name": "'x'"}, "id = 1")
    delete_from_table(table, "id = 2")
    merge_into_table(table, spark.createDataFrame([(3, "new"), (4, "d")], "id long, name string"), ["id"], update_set={"name": "s.name"})
    assert rows(table) == [(1, "x"), (3, "new"), (4, "d")]


def test_expiry_counts_from_the_replacement(spark, table):
    day = 24 * 3600 * 1000
    before = table.current().version
    table.overwrite(table.read().limit(1))
    assert layout.expire(table, now_ms=int(time.time() * 1000) + 6 * day) == []
    assert table.read(before).count() == 3
    assert len(layout.expire(table, now_ms=int(time.time() * 1000) + 8 * day)) == 1


def test_a_replayed_batch_is_applied_once_also_after_other_changes(spark, table):
    batch = spark.createDataFrame([(9, "z")], "id long, name string")
    table.append(batch, txn="stream#4")
    layout.compact(table)
    table.append(batch.limit(0), txn="other#1")
    table.append(batch, txn="stream#4")
    assert rows(table)[-1] == (9, "z") and len(rows(table)) == 4


def test_restore_brings_back_the_rules_of_its_version(spark, table):
    version = table.current().version
    delete_from_table(table, "id = 3")
    add_check_constraints(table, {"small": "id < 3"})
    table.restore(version)
    delete_from_table(table, "id = 1")
    assert rows(table) == [(2, "b"), (3, "c")]


def test_a_shallow_clone_refuses_every_change(spark, table):
    clone = layout.shallow_clone(table, table.root + "-clone")
    for change in (lambda: clone.create_as(table.read(), replace=True), lambda: clone.create("id INT", replace=True),
                   lambda: clone.set_rules(not_null=["id"]), lambda: clone.restore(0)):
        with pytest.raises(ReadOnlyTable):
            change()
    assert len(rows(clone)) == 3


def test_literal_values_keep_their_types(table):
    table.insert_values([(12.0, "x"), (None, None)])
    assert (12, "x") in map(tuple, table.read().collect()) and table.read().count() == 5


def test_partitioned_tables_keep_the_layout_of_compaction_and_clustering(spark):
    made = SnapshotTable(spark, tempfile.mkdtemp(prefix="run-") + "/t")
    data = spark.range(4000).select((F.col("id") % 2).alias("part"), F.format_string("C%012d", F.col("id") * 37 % 4000).alias("a"),
                                    F.format_string("B%012d", F.col("id") * 91 % 4000).alias("b"), F.expr("date '2024-01-01' + int(id % 300)").alias("day"))
    made.create_as(data, partition_by=["part"])
    files = lambda: made.read().select(F.col("_metadata.file_path")).distinct().count()
    before = files()
    layout.compact(made)
    assert files() <= min(before, 2)
    layout.cluster(made, ["a", "b", "day"], min_files=16)
    spans = (made.read().withColumn("file", F.col("_metadata.file_path")).groupBy("file")
             .agg(*[((F.max(F.substring(c, 2, 12).cast("int")) - F.min(F.substring(c, 2, 12).cast("int"))) / 4000).alias(c) for c in "ab"]).collect())
    assert made.read().count() == 4000 and sum(s.a < 0.6 for s in spans) > len(spans) / 2 and sum(s.b < 0.6 for s in spans) > len(spans) / 2
