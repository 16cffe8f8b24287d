"""Versioned tables on plain Parquet.

A table is a folder::

    <root>/_history/00000000000000000000.json   one small JSON document per version
    <root>/data/<version>-<id>/                  Parquet folders written by Spark jobs

Each version lists the data folders that make it up, so an append writes only the new rows and
a restore or a shallow clone writes no data at all.  Update, delete and merge results are full
rewrites of the current rows (copy on write).  A version exists once its history document does:
data is written first, and the document is created with "fail if present", so two writers racing
for one version number cannot both win.

The history documents are the only state read on the driver; rows are always read and written by
Spark jobs.
"""

from __future__ import annotations

import json
import time
import uuid
from dataclasses import dataclass, field
from typing import Iterable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshelf.storage import fs
from lakeshelf.storage.writes import for_partitioned_write

HISTORY = "_history"
DATA = "data"
SEVEN_DAYS_HOURS = 168.0
ROWS_WRITTEN = "numOutputRows"


class TableError(Exception):
    """Base class of snapshot-table errors."""


class VersionNotFound(TableError):
    pass


class VersionExpired(TableError):
    pass


class SchemaMismatch(TableError):
    pass


class ConstraintViolation(TableError):
    pass


class ReadOnlyTable(TableError):
    pass


class CommitConflict(TableError):
    pass


@dataclass
class Version:
    """The description of one table version, as stored in its history document."""

    version: int
    timestamp_ms: int
    operation: str
    dirs: list[str]
    schema_json: str
    partition_columns: list[str] = field(default_factory=list)
    comment: str | None = None
    constraints: dict[str, str] = field(default_factory=dict)
    not_null: list[str] = field(default_factory=list)
    read_only: bool = False
    parameters: dict = field(default_factory=dict)
    txn: str | None = None
    # Per writer (the part of a txn before "#"): its latest txn, carried from version to version.
    applied: dict[str, str] = field(default_factory=dict)

    @property
    def schema(self) -> T.StructType:
        return T.StructType.fromJson(json.loads(self.schema_json))

    def to_json(self) -> str:
        return json.dumps(self.__dict__, sort_keys=True)

    @classmethod
    def from_json(cls, text: str) -> "Version":
        return cls(**json.loads(text))


def _writer(txn: str) -> str:
    return txn.rpartition("#")[0]


def _history_name(version: int) -> str:
    return f"{version:020d}.json"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Match a DataFrame to a table schema by position, casting each column to the table's type
    (as ``INSERT INTO t SELECT ...`` does).  A different column count is refused."""
    if len(df.columns) != len(schema.fields):
        raise SchemaMismatch(
            "column count mismatch: table has "
            f"{[f.name for f in schema.fields]} but the data has {df.columns}"
        )
    return df.select(*[
        F.col(f"`{src}`").cast(dst.dataType).alias(dst.name)
        for src, dst in zip(df.columns, schema.fields)
    ])


def conform_by_name(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Match a DataFrame to a table schema by column name; missing or extra columns are refused."""
    have = set(df.columns)
    want = [f.name for f in schema.fields]
    if have != set(want):
        raise SchemaMismatch(
            f"column mismatch: table has {want} but the data has {df.columns} "
            f"(missing {sorted(set(want) - have)}, extra {sorted(have - set(want))})"
        )
    return df.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


class SnapshotTable:
    """A versioned Parquet table rooted at a folder.  See the module docstring for the layout.  With a
    ``name`` SQL queries can read it: after every write made here, that name shows the new version."""

    def __init__(self, spark: SparkSession, root: str, name: str | None = None):
        self.spark = spark
        self.name = name
        self.root = root.rstrip("/")
        self._cache: dict[int, Version] = {}
        self._rows_written: int | None = None

    # ------------------------------------------------------------------ metadata
    @property
    def history_dir(self) -> str:
        return f"{self.root}/{HISTORY}"

    def exists(self) -> bool:
        return bool(self._version_numbers())

    def _version_numbers(self) -> list[int]:
        nums = []
        for st in fs.list_dir(self.spark, self.history_dir):
            if st.name.endswith(".json") and st.name[:-5].isdigit():
                nums.append(int(st.name[:-5]))
        return sorted(nums)

    def versions(self) -> list[Version]:
        """All versions, oldest first."""
        out = []
        for n in self._version_numbers():
            if n not in self._cache:
                text = fs.read_text(self.spark, f"{self.history_dir}/{_history_name(n)}")
                self._cache[n] = Version.from_json(text)
            out.append(self._cache[n])
        return out

    def current(self) -> Version:
        nums = self._version_numbers()
        if not nums:
            raise VersionNotFound(f"no table at {self.root}")
        return self.version(nums[-1])

    def version(self, n: int) -> Version:
        if n not in self._cache:
            path = f"{self.history_dir}/{_history_name(n)}"
            if not fs.exists(self.spark, path):
                raise VersionNotFound(f"version {n} does not exist in {self.root}")
            self._cache[n] = Version.from_json(fs.read_text(self.spark, path))
        return self._cache[n]

    @property
    def schema(self) -> T.StructType:
        return self.current().schema

    def history(self) -> DataFrame:
        """The version log as a DataFrame: version, timestamp, operation, parameters, rows
        written by the operation (NULL for metadata-only versions), data folders, comment."""
        rows = [
            (v.version, v.timestamp_ms, v.operation, json.dumps(v.parameters, sort_keys=True),
             v.parameters.get(ROWS_WRITTEN), len(v.dirs), v.comment)
            for v in self.versions()
        ]
        df = self.spark.createDataFrame(
            rows,
            "version bigint, timestamp_ms bigint, operation string, parameters string, "
            "num_output_rows bigint, data_dirs int, comment string",
        )
        return df.withColumn("timestamp", F.timestamp_millis("timestamp_ms")).drop("timestamp_ms")

    # ------------------------------------------------------------------ reading
    def read(self, version: int | None = None) -> DataFrame:
        """Rows of a version (the current one by default)."""
        v = self.current() if version is None else self.version(version)
        schema = v.schema
        if not v.dirs:
            return self.spark.createDataFrame([], schema)
        for d in v.dirs:
            if not fs.exists(self.spark, d):
                raise VersionExpired(f"version {v.version} of {self.root}: data folder {d} was removed")
        return self._scan(v, v.dirs)

    def _scan(self, v: Version, dirs: list[str]) -> DataFrame:
        """One scan over the folders; a partitioned table's folders are separate partition
        roots, which Spark reads one by one and unions."""
        schema = v.schema
        cols = [F.col(f"`{f.name}`") for f in schema.fields]
        if not v.partition_columns:
            return self.spark.read.schema(schema).parquet(*dirs).select(*cols)
        parts = [self.spark.read.schema(schema).parquet(d).select(*cols) for d in dirs]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def read_dirs(self, dirs: list[str], version: int | None = None) -> DataFrame:
        """Rows of some of a version's data folders."""
        v = self.current() if version is None else self.version(version)
        if not dirs:
            return self.spark.createDataFrame([], v.schema)
        return self._scan(v, dirs)

    def dirs_holding(self, where: Column | None = None, rows_of=None) -> list[str]:
        """The current data folders holding at least one row that matches ``where`` (or that
        ``rows_of(current_rows)`` keeps, for join-based matches).  One scan with the predicate
        pushed to Parquet; only folder names reach the driver."""
        v = self.current()
        if not v.dirs:
            return []
        marker = f"/{DATA}/"
        tagged = self.read().withColumn("_file", F.col("_metadata.file_path"))
        if where is not None:
            tagged = tagged.where(where)
        if rows_of is not None:
            tagged = rows_of(tagged)
        # Folder names are unique and plain, while the path above them may be escaped in file names.
        found = (tagged.select(F.regexp_extract(F.col("_file"), f"^.*{marker}([^/]+)", 1).alias("d"))
                 .distinct().collect())
        hit = {r["d"] for r in found}
        return [d for d in v.dirs if d.rstrip("/").rpartition("/")[2] in hit]

    def replace_dirs(self, old_dirs: list[str], rows: DataFrame, operation: str,
                     parameters: dict | None = None) -> Version:
        """Commit a version in which ``old_dirs`` are replaced by one new folder holding
        ``rows`` (copy on write per data folder; the other folders are kept as they are)."""
        base = self.current()
        rows = conform_by_name(rows, base.schema)
        path = self._write_rows(rows, base, base.version + 1)
        kept = [d for d in base.dirs if d not in set(old_dirs)]
        return self._commit(base, operation, kept + [path], parameters=parameters or {})

    # ------------------------------------------------------------------ writing
    def _commit(self, base: Version | None, operation: str, dirs: list[str], **changes) -> Version:
        if base is not None and base.read_only:
            raise ReadOnlyTable(f"{self.root} is read-only")
        number = 0 if base is None else base.version + 1
        applied = dict(base.applied) if base else {}
        if changes.get("txn"):
            applied[_writer(changes["txn"])] = changes["txn"]
        fields = dict(
            version=number,
            timestamp_ms=int(time.time() * 1000),
            operation=operation,
            dirs=list(dirs),
            schema_json=base.schema_json if base else None,
            partition_columns=list(base.partition_columns) if base else [],
            comment=base.comment if base else None,
            constraints=dict(base.constraints) if base else {},
            not_null=list(base.not_null) if base else [],
            read_only=base.read_only if base else False,
            parameters={},
            txn=None,
            applied=applied,
        )
        fields.update(changes)
        if self._rows_written is not None:
            fields["parameters"] = dict(fields["parameters"] or {}, numOutputRows=self._rows_written)
            self._rows_written = None
        entry = Version(**fields)
        try:
            fs.write_text(self.spark, f"{self.history_dir}/{_history_name(number)}", entry.to_json())
        except Exception as exc:
            raise CommitConflict(f"version {number} of {self.root} was written concurrently") from exc
        self._cache[number] = entry
        if self.name:
            self._publish(entry)
        return entry

    def _publish(self, v: Version) -> None:
        """Let the table's SQL name show this version: a stored view over its data folders."""
        columns = ", ".join(f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in v.schema.fields)
        empty = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in v.schema.fields)
        scans = [f"SELECT {columns} FROM parquet.`{d}`" for d in v.dirs] or [f"SELECT {empty} WHERE false"]
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name} AS " + " UNION ALL ".join(scans))

    def _new_dir(self, number: int) -> str:
        return f"{self.root}/{DATA}/{number:06d}-{uuid.uuid4().hex[:12]}"

    def _enforce(self, df: DataFrame, v: Version) -> tuple[DataFrame, Observation]:
        """Attach the table's rules and a row count to a write.  Both are computed while the
        data is written, so they cost no extra pass over it."""
        checks: list[Column] = [F.count("*").alias(ROWS_WRITTEN)]
        for name, predicate in sorted(v.constraints.items()):
            checks.append(F.count_if(~F.coalesce(F.expr(predicate), F.lit(False))).alias(name))
        for col in v.not_null:
            checks.append(F.count_if(F.col(f"`{col}`").isNull()).alias(f"{col} IS NOT NULL"))
        obs = Observation(f"write_{uuid.uuid4().hex[:8]}")
        return df.observe(obs, *checks), obs

    def _write_rows(self, df: DataFrame, v: Version, number: int, arranged: bool = False) -> str:
        if v.read_only:
            raise ReadOnlyTable(f"{self.root} is read-only")
        self._rows_written = None
        df, obs = self._enforce(df, v)
        path = fs.claim(self.spark, self._new_dir(number))
        if v.partition_columns and not arranged:
            df = for_partitioned_write(df, v.partition_columns)
        writer = df.write.mode("errorifexists")
        if v.partition_columns:
            writer = writer.partitionBy(*v.partition_columns)
        writer.parquet(path)
        metrics = obs.get
        broken = {k: n for k, n in metrics.items() if n and k != ROWS_WRITTEN}
        if broken:
            fs.delete(self.spark, path)
            raise ConstraintViolation(f"write to {self.root} refused, rows break {broken}")
        self._rows_written = int(metrics.get(ROWS_WRITTEN, 0))
        return path

    def create(self, schema: T.StructType | str, partition_by: Iterable[str] = (),
               comment: str | None = None, replace: bool = False) -> Version:
        """Create an empty table (version 0), or with ``replace`` a new empty version."""
        if isinstance(schema, str):
            schema = self.spark.createDataFrame([], schema).schema
        if self.exists() and not replace:
            raise TableError(f"table already exists at {self.root}")
        base = self.current() if self.exists() else None
        return self._commit(base, "CREATE" if base is None else "CREATE OR REPLACE", [],
                            schema_json=schema.json(), partition_columns=list(partition_by),
                            comment=comment, constraints={}, not_null=[],
                            parameters={"partitionBy": list(partition_by)})

    def create_as(self, df: DataFrame, partition_by: Iterable[str] = (), comment: str | None = None,
                  replace: bool = False, operation: str | None = None) -> Version:
        """Create (or with ``replace`` replace) the table from a query's rows and schema."""
        base = self.current() if self.exists() else None
        if base is not None and not replace:
            raise TableError(f"table already exists at {self.root}")
        if base is not None and base.read_only:
            raise ReadOnlyTable(f"{self.root} is read-only")
        number = 0 if base is None else base.version + 1
        meta = Version(number, 0, "", [], df.schema.json(), list(partition_by), comment)
        path = self._write_rows(df, meta, number)
        op = operation or ("CREATE TABLE AS SELECT" if base is None else "CREATE OR REPLACE TABLE AS SELECT")
        return self._commit(base, op, [path], schema_json=df.schema.json(),
                            partition_columns=list(partition_by), comment=comment,
                            constraints={}, not_null=[], read_only=False,
                            parameters={"partitionBy": list(partition_by)})

    def append(self, df: DataFrame, operation: str = "WRITE", by_name: bool = False,
               txn: str | None = None) -> Version:
        """Add rows as a new version; earlier rows are not rewritten.  ``txn`` makes the call
        idempotent: if it is the latest that its writer applied (a replayed micro-batch), nothing
        is written, also when other changes came in between."""
        base = self.current()
        if txn is not None and base.applied.get(_writer(txn)) == txn:
            return base
        rows = conform_by_name(df, base.schema) if by_name else conform(df, base.schema)
        path = self._write_rows(rows, base, base.version + 1)
        return self._commit(base, operation, base.dirs + [path], parameters={"mode": "Append"}, txn=txn)

    def overwrite(self, df: DataFrame, operation: str = "WRITE", by_name: bool = False,
                  parameters: dict | None = None, txn: str | None = None, arranged: bool = False) -> Version:
        """Replace all rows, keeping the schema (``INSERT OVERWRITE``).  ``arranged`` rows are
        written as their partitions hold them."""
        base = self.current()
        if txn is not None and base.applied.get(_writer(txn)) == txn:
            return base
        rows = conform_by_name(df, base.schema) if by_name else conform(df, base.schema)
        path = self._write_rows(rows, base, base.version + 1, arranged)
        params = {"mode": "Overwrite"} if parameters is None else parameters
        return self._commit(base, operation, [path], parameters=params, txn=txn)

    def rewrite(self, df: DataFrame, operation: str, parameters: dict | None = None,
                arranged: bool = False) -> Version:
        """Replace all rows with a DataFrame derived from the current rows (update, delete,
        merge, compaction).  The data is written before the version is committed, so a failed
        job leaves the table as it was."""
        return self.overwrite(df, operation=operation, by_name=True, parameters=parameters or {},
                              arranged=arranged)

    def insert_values(self, rows: list[tuple]) -> Version:
        """Append literal rows, matched to columns by position and cast to the column types."""
        schema = self.schema
        width = len(schema.fields)
        for r in rows:
            if len(r) != width:
                raise SchemaMismatch(f"row {r!r} has {len(r)} values, the table has {width} columns")
        literals = [F.struct(*(F.lit(v).cast(f.dataType).alias(f"c{i}") for i, (v, f) in enumerate(zip(r, schema.fields))))
                    for r in rows]
        values = self.spark.range(1).select(F.inline(F.array(*literals))) if rows else self.spark.createDataFrame([], schema)
        return self.append(values, operation="WRITE")

    def restore(self, version: int) -> Version:
        """Make an earlier version current again with the rules it had, as a new version.  No data
        is copied."""
        base = self.current()
        old = self.version(version)
        for d in old.dirs:
            if not fs.exists(self.spark, d):
                raise VersionExpired(f"version {version} can no longer be restored: {d} was removed")
        return self._commit(base, "RESTORE", old.dirs, schema_json=old.schema_json,
                            partition_columns=old.partition_columns,
                            constraints=dict(old.constraints), not_null=list(old.not_null),
                            parameters={"version": version})

    # ------------------------------------------------------------------ rules
    def set_rules(self, constraints: dict[str, str] | None = None,
                  not_null: list[str] | None = None, operation: str = "ADD CONSTRAINT",
                  parameters: dict | None = None) -> Version:
        """Record new rules as a metadata-only version.  Callers check existing rows first."""
        base = self.current()
        return self._commit(base, operation, base.dirs,
                            constraints=base.constraints if constraints is None else constraints,
                            not_null=base.not_null if not_null is None else not_null,
                            parameters=parameters or {})
