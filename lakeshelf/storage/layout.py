"""Layout jobs for snapshot tables: compaction, clustering, detail, expiry and clones.

All of them are distributed reads and writes; the driver only lists folders and sums sizes
from file-system metadata.
"""

from __future__ import annotations

import math
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.sources.files import list_files
from lakeshelf.storage import fs
from lakeshelf.storage.snapshots import (
    DATA, SEVEN_DAYS_HOURS, SnapshotTable, TableError, Version,
)

DEFAULT_TARGET_BYTES = 128 * 1024 * 1024


def _data_bytes(spark: SparkSession, v: Version) -> int:
    return sum(fs.total_bytes(spark, d) for d in v.dirs)


def files_of(table: SnapshotTable, version: int | None = None) -> DataFrame:
    """Data files of a version (hidden and bookkeeping files excluded): ``path, name, size``."""
    v = table.current() if version is None else table.version(version)
    if not v.dirs:
        return table.spark.createDataFrame([], "path string, name string, size bigint")
    return list_files(table.spark, *v.dirs)


def detail(table: SnapshotTable, name: str) -> DataFrame:
    """``DESCRIBE DETAIL``: one row with the current version's file count, bytes and partition
    columns.  The count and sum are one aggregate over a distributed listing."""
    v = table.current()
    parts = F.array(*[F.lit(c) for c in v.partition_columns]).cast("array<string>")
    return (files_of(table)
            .agg(F.count("*").cast("bigint").alias("num_files"),
                 F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("size_in_bytes"))
            .select(F.lit(name).alias("table_name"), "num_files", "size_in_bytes",
                    parts.alias("partition_columns")))


def compact(table: SnapshotTable, target_bytes: int = DEFAULT_TARGET_BYTES) -> Version:
    """``OPTIMIZE``: rewrite the current rows as files of about ``target_bytes``.

    The file count comes from the bytes on disk.  For an unpartitioned table ``coalesce``
    merges input splits without a shuffle, so each output task reads about one target's worth
    of data; a partitioned table is range-partitioned on its partition columns first.
    """
    v = table.current()
    n = max(1, math.ceil(_data_bytes(table.spark, v) / target_bytes))
    rows = table.read()
    if v.partition_columns:
        # Give each task a contiguous range of partition values, so each partition folder gets
        # few files; the random tiebreaker splits a large partition over several tasks.
        rows = rows.repartitionByRange(n, *[F.col(f"`{c}`") for c in v.partition_columns],
                                       F.rand(seed=7))
    else:
        rows = rows.coalesce(n)
    return table.rewrite(rows, "OPTIMIZE", {"targetBytes": target_bytes, "files": n}, arranged=True)


def cluster(table: SnapshotTable, columns: list[str], target_bytes: int = DEFAULT_TARGET_BYTES,
            min_files: int = 1) -> Version:
    """``OPTIMIZE ... ZORDER BY``: rewrite the rows so that each file holds a narrow range of the
    clustering columns, letting min/max statistics skip files for filters on them.

    One column is range-partitioned directly.  Several columns are mapped to a Z-order value:
    each column's values fall into 2^k buckets bounded by the quantiles of a sample, and the bucket
    bits are interleaved.  A seeded random value is the last sort key, so a key holding a large
    share of the rows (exact copies included) is split over several files instead of one
    oversized task.
    """
    if not columns:
        raise ValueError("give at least one clustering column")
    v = table.current()
    n = max(min_files, math.ceil(_data_bytes(table.spark, v) / target_bytes))
    rows = table.read()
    names = rows.columns
    # A seeded random tiebreaker (stable for the same input) splits a key holding many rows,
    # exact copies included, over several files.
    spread = F.rand(seed=7).alias("_spread")
    if len(columns) == 1:
        keys = [F.col(f"`{columns[0]}`")]
        staged = rows.select("*", spread)
    else:
        staged = _zvalue(rows, columns).select("*", spread)
        keys = [F.col("_z")]
    # A file lies in one partition folder, so rows are arranged by the partition first.
    keys = [F.col(f"`{c}`") for c in v.partition_columns] + keys
    out = (staged.repartitionByRange(n, *keys, F.col("_spread"))
           .sortWithinPartitions(*keys, F.col("_spread"))
           .select(*names))
    return table.rewrite(out, "OPTIMIZE", {"zOrderBy": list(columns), "files": n}, arranged=True)


def _zvalue(df: DataFrame, columns: list[str], coarse: int = 8, sample_rows: int = 50_000):
    """Interleave per-column bucket numbers into one sortable long.  Buckets are bounded by the
    quantiles of a bounded sample of whole values, so any type that Spark can order will do.  A row
    finds its bucket in two steps, among every ``coarse``-th bound and then among those between."""
    size = max(df.count(), 1)
    sample = df.select(*[F.col(f"`{c}`") for c in columns]).sample(min(1.0, sample_rows / size), seed=3).limit(2 * sample_rows)
    buckets, z = coarse * coarse, F.lit(0).cast("long")
    for i, name in enumerate(columns):
        values = sorted(r[0] for r in sample.select(F.col(f"`{name}`")).collect() if r[0] is not None)
        kind, col = df.schema[name].dataType, F.col(f"`{name}`")
        bounds = [values[len(values) * k // buckets] for k in range(1, buckets)] if values else []
        def below(some):
            literals = F.array(*[F.lit(b).cast(kind) for b in some]) if some else F.array().cast(f"array<{kind.simpleString()}>")
            return F.size(F.filter(literals, lambda b: b <= col))
        outer = below(bounds[coarse - 1::coarse])
        inner = F.lit(0)
        for k in range(coarse if bounds else 0):
            inner = F.when(outer == k, below(bounds[k * coarse:(k + 1) * coarse - 1])).otherwise(inner)
        number = F.coalesce(outer * coarse + inner, F.lit(0)).cast("long")
        for bit in range((buckets - 1).bit_length()):
            z = z.bitwiseOR(F.shiftleft(F.shiftright(number, bit).bitwiseAND(F.lit(1)), bit * len(columns) + i))
    return df.select("*", z.alias("_z"))


def expire(table: SnapshotTable, retention_hours: float = SEVEN_DAYS_HOURS,
           allow_short_retention: bool = False, now_ms: int | None = None) -> list[str]:
    """``VACUUM``: delete the data folders that no version inside the retention period uses, as far as
    this run made them; ``unused_folders`` also lists those of earlier runs, for whoever looks after
    the store.  The current version is always kept and the history is never touched; versions whose
    folders are gone fail to read.  A retention below seven days must be asked for explicitly.
    Returns the deleted folders."""
    unused = unused_folders(table, retention_hours, allow_short_retention, now_ms)
    return [path for path in unused if fs.delete(table.spark, path)]


def unused_folders(table: SnapshotTable, retention_hours: float = SEVEN_DAYS_HOURS,
                   allow_short_retention: bool = False, now_ms: int | None = None) -> list[str]:
    """The table's data folders that no version inside the retention period uses."""
    if retention_hours < SEVEN_DAYS_HOURS and not allow_short_retention:
        raise TableError(
            f"retention of {retention_hours} hours is below the {SEVEN_DAYS_HOURS:.0f}-hour safety "
            "limit; pass allow_short_retention=True to remove files that recent readers may need"
        )
    now_ms = int(time.time() * 1000) if now_ms is None else now_ms
    cutoff = now_ms - int(retention_hours * 3600 * 1000)
    versions = table.versions()
    current = versions[-1]
    keep = set(current.dirs)
    # A version ages from the moment the next one replaced it.
    for v, following in zip(versions, versions[1:]):
        if following.timestamp_ms > cutoff:
            keep.update(v.dirs)
    keep_q = {fs.qualify(table.spark, d) for d in keep}
    return [st.path for st in fs.list_dir(table.spark, f"{table.root}/{DATA}")
            if st.is_dir and st.path not in keep_q and st.modified_ms <= cutoff]


def deep_clone(source: SnapshotTable, root: str, version: int | None = None) -> SnapshotTable:
    """``CREATE TABLE c DEEP CLONE t``: copy the rows into a table that owns its files, with the
    source's partitioning, comment and rules."""
    v = source.current() if version is None else source.version(version)
    clone = SnapshotTable(source.spark, root)
    clone.create_as(source.read(v.version), partition_by=v.partition_columns, comment=v.comment,
                    operation="CLONE")
    if v.constraints or v.not_null:
        clone.set_rules(constraints=dict(v.constraints), not_null=list(v.not_null),
                        operation="CLONE RULES")
    return clone


def shallow_clone(source: SnapshotTable, root: str, version: int | None = None) -> SnapshotTable:
    """``CREATE TABLE c SHALLOW CLONE t``: a read-only table pinned to the source's data folders
    of one version; no data is copied.  It stops working if the source expires those folders."""
    v = source.current() if version is None else source.version(version)
    clone = SnapshotTable(source.spark, root)
    clone._commit(None, "SHALLOW CLONE", v.dirs, schema_json=v.schema_json,
                  partition_columns=v.partition_columns, comment=v.comment,
                  constraints=dict(v.constraints), not_null=list(v.not_null), read_only=True,
                  parameters={"source": source.root, "sourceVersion": v.version})
    return clone
