"""Plan shape: pruning and pushdown reach the scan, partial aggregation happens before joins, and
the lookup join broadcasts only below its measured limit."""

import contextlib
import io
import re

from pyspark.sql import functions as F

from lakeshelf.jobs import nested
from lakeshelf.operators.joins import lookup_join
from lakeshelf.storage.writes import for_partitioned_write


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_backfill_prunes_pushes_and_pre_aggregates(spark, small):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(nested.daily_customer_books_backfill(spark, small))
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "ReadSchema: struct<order_timestamp:bigint,customer_id:string,quantity:bigint>" in text
    assert "GreaterThan(quantity,0)" in text
    assert "ReadSchema: struct<customer_id:string,profile:string>" in text
    # per-day sums shuffle once, the join shuffles both (small) sides, the final sum none.
    tree = text.split("\n\n")[0]
    assert tree.count("Exchange (") - tree.count("BroadcastExchange (") == 3
    first_join = text.index("SortMergeJoin")
    assert "HashAggregate" in text[:first_join]


def test_nested_fields_are_pruned(spark, small):
    text = plan(nested.customer_book_sets(spark, small))
    assert "books:array<struct<book_id:string>>" in text


def test_book_arrays_are_distinct_before_they_are_gathered(spark, small):
    assert re.search(r"Keys \[2\]: \[customer_id#\d+, ids#\d+\]", plan(nested.customer_book_sets(spark, small)))


def test_lookup_join_strategy_follows_measured_size(spark):
    facts = spark.range(1000).select((F.col("id") % 10).cast("string").alias("k"), "id")
    lookup = spark.range(10).select(F.col("id").cast("string").alias("k"), F.lit("v").alias("v"))
    small_plan = plan(lookup_join(facts, lookup, ["k"], broadcast_limit=10 ** 6))
    assert "BroadcastHashJoin" in small_plan and "_salt" not in small_plan
    big_plan = plan(lookup_join(facts, lookup, ["k"], broadcast_limit=0, salt=4))
    assert "_salt" in big_plan and "Generate" in big_plan


def test_copies_of_a_large_lookup_are_not_broadcast(spark):
    facts, lookup = spark.range(1000).selectExpr("id % 10 AS k", "id"), spark.range(10).selectExpr("id AS k", "'v' AS v")
    for how in ("inner", "left"):
        text = plan(lookup_join(facts, lookup, ["k"], how=how, broadcast_limit=0))
        assert "SortMergeJoin" in text and "Broadcast" not in text


def test_nested_values_count_by_their_size(spark):
    from lakeshelf.operators.joins import measured_bytes

    assert measured_bytes(spark.range(1).select(F.sequence(F.lit(1), F.lit(5000)).alias("numbers"))) > 5000


def test_scale_settings_are_valid_session_settings(spark):
    from lakeshelf.session import scale_settings

    settings = scale_settings(1000)
    assert settings["spark.sql.shuffle.partitions"] == "3000"
    for key, value in settings.items():
        if key != "spark.sql.streaming.stateStore.providerClass":
            spark.conf.set(key, value)
    for key in settings:
        if key != "spark.sql.session.timeZone":
            spark.conf.unset(key)


def test_partition_folders_of_few_bytes_are_made_by_several_tasks(spark):
    rows = for_partitioned_write(spark.range(100), ["id"])
    assert rows.select(F.spark_partition_id()).distinct().count() > 1


def test_stream_partitions_restores_the_session_setting(spark):
    from lakeshelf.session import stream_partitions

    before = spark.conf.get("spark.sql.shuffle.partitions")
    with stream_partitions(spark, 3):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    with stream_partitions(spark, None):
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(spark.sparkContext.defaultParallelism)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
