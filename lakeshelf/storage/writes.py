"""Intermediate tables, and shaping data before a partitioned write."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshelf.session import new_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """The rows as a Parquet table in a new folder of the shared scratch location: computed once,
    and still there when an executor is lost."""
    path = new_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def for_partitioned_write(df: DataFrame, partition_by: list[str], spread: int = 4) -> DataFrame:
    """Hash-partition rows by the partition columns (plus a seeded random value bounded to
    ``spread`` values, which also splits exact copies) before ``write.partitionBy``.  Tasks then write disjoint partition folders in
    parallel, each folder gets at most ``spread`` files, and a partition value holding a large
    share of the rows is still split over ``spread`` tasks.

    The time goes into making folders and files, not into bytes.  So the number of tasks is given, or
    adaptive execution would merge small rows into one task that makes all folders."""
    if not partition_by:
        return df
    salt = F.floor(F.rand(seed=11) * spread)
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(tasks, *[F.col(f"`{c}`") for c in partition_by], salt)
