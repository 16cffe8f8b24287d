"""Session settings and the shared scratch location every job writes under.

Jobs never pick a machine-local folder on their own: they write below the folder the cluster
names in ``spark.checkpoint.dir``.  Only a local-mode session without that setting gets a fresh
temporary folder, so that tests and single-machine runs work out of the box.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone: day boundaries of the order jobs are UTC days."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for job output, read from ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        configured = sc.getConf().get("spark.checkpoint.dir")
        if configured:
            sc.setCheckpointDir(configured)
            root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path below the scratch root (created lazily by the writers)."""
    safe = re.sub(r"[^A-Za-z0-9_-]", "_", label)
    return f"{scratch_root(spark)}/{safe}-{uuid.uuid4().hex[:12]}"


def unique_name(label: str) -> str:
    """A catalog-safe unique name, so repeated runs in one application never collide."""
    safe = re.sub(r"[^A-Za-z0-9_]", "_", label)
    return f"{safe}_{uuid.uuid4().hex[:10]}"


def work_database(spark: SparkSession) -> str:
    """A database whose managed tables live under the scratch root instead of the cwd."""
    name = "lakeshelf_" + re.sub(r"[^A-Za-z0-9_]", "_", spark.sparkContext.applicationId)
    if not spark.catalog.databaseExists(name):
        location = f"{scratch_root(spark)}/warehouse-{uuid.uuid4().hex[:8]}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")
    return name


@contextmanager
def setting(spark: SparkSession, key: str, value: str):
    """A session setting for the time of a block."""
    old = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


@contextmanager
def stream_partitions(spark: SparkSession, n: int | None):
    """Start a streaming query with ``n`` shuffle partitions (its state partitions, fixed by
    the checkpoint at the first start).  Streams do not get adaptive partition coalescing, so a
    count sized for the cluster (one per core by default) matters more than in batch jobs.  The
    query runs on a copy of the session taken at start, so the caller's setting is restored
    right after."""
    if n is None:
        n = spark.sparkContext.defaultParallelism
    key = "spark.sql.shuffle.partitions"
    old = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        yield
    finally:
        spark.conf.set(key, old)


def fresh_database(spark: SparkSession, label: str) -> str:
    """A new database under the scratch root, so a job's tables can bear plain names."""
    name = unique_name(label)
    spark.sql(f"CREATE DATABASE {name} LOCATION '{new_dir(spark, label)}'")
    return name


def scale_settings(total_cores: int) -> dict[str, str]:
    """Session settings for running these jobs on a large cluster (pass them to the builder).

    * adaptive execution coalesces small shuffle partitions, splits skewed join partitions
      (a wholesale account or the bestsellers) and turns small joins into broadcasts at run time;
    * shuffle partitions start at three per core (adaptive execution merges the small ones) and
      also size the state of new streams;
    * 128 MB file splits and advisory partition sizes keep every task's memory bounded;
    * RocksDB keeps large streaming state (customer-days of the gold table) off the JVM heap;
    * skewed joins are split even where an aggregation above needs another shuffle for it;
    * stages whose rows depend on the order of shuffled input are run again in full when an
      executor is lost, so random splits of hot keys neither lose nor double rows;
    * UTC session time for day boundaries.
    """
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.sql.shuffle.orderIndependentChecksum.enabled": "true",
        "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
        "spark.sql.files.maxPartitionBytes": "128m",
        "spark.sql.shuffle.partitions": str(max(200, 3 * total_cores)),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.session.timeZone": "UTC",
    }
