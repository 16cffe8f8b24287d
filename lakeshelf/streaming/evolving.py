"""Load arriving files into a table that gains a column when a file brings one.

A file stream has one schema from its start to its end, so it leaves out what later files add.  Here the
stream only carries the names of the files.  Each micro-batch reads its own files, with the columns they
have, and stores their rows as they are in a folder of the table.  Next to it stands the schema of the
table from then on: the one before, extended by what the batch brought, also within structs and arrays.
Readers use the newest schema for all folders, so rows of files without a column have NULL there, and no
earlier row is written again.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lakeshelf.storage import fs
from lakeshelf.storage.snapshots import SchemaMismatch

# What Spark lists of a file when it is not opened, and its content.
FILE_COLUMNS = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"


def extended(known: T.DataType, found: T.DataType, path: str = "") -> T.DataType:
    """The known type with the fields that only the found one has at the end of their struct.  A field
    that changed its type is refused."""
    if isinstance(known, T.StructType) and isinstance(found, T.StructType):
        new = {f.name: f for f in found.fields}
        kept = [T.StructField(f.name, extended(f.dataType, new.pop(f.name).dataType, f"{path}{f.name}."))
                if f.name in new else f for f in known.fields]
        return T.StructType([*kept, *new.values()])
    if isinstance(known, T.ArrayType) and isinstance(found, T.ArrayType):
        return T.ArrayType(extended(known.elementType, found.elementType, path))
    if known != found:
        raise SchemaMismatch(f"column {path.rstrip('.')} is {known.simpleString()} in the table but {found.simpleString()} in arriving files")
    return known


class EvolvingTable:
    """A table below ``root`` that is fed from the files arriving in ``source``."""

    def __init__(self, spark: SparkSession, root: str, source: str, fmt: str = "parquet", **options):
        self.spark, self.root, self.source, self.fmt, self.options = spark, root.rstrip("/"), source, fmt, options

    def _loads(self) -> list[str]:
        """A small file for each micro-batch that was loaded, oldest first."""
        return sorted(s.path for s in fs.list_dir(self.spark, f"{self.root}/loads") if s.name.endswith(".json"))

    def _load(self, path: str) -> tuple[str, T.StructType]:
        load = json.loads(fs.read_text(self.spark, path))
        return f"{self.root}/rows/{load['folder']}", T.StructType.fromJson(load["schema"])

    def schema(self) -> T.StructType:
        """The columns of the table now; none before the first file."""
        loads = self._loads()
        return self._load(loads[-1])[1] if loads else T.StructType([])

    def _add(self, batch: DataFrame, batch_id: int) -> None:
        """Store the rows of a batch's files.  They count from the moment when the batch's small file is
        there, so a batch that failed is stored anew and one that is replayed after it succeeded is not."""
        load = f"{self.root}/loads/{batch_id:012d}.json"
        if fs.exists(self.spark, load):
            return
        files = [r.path for r in batch.select("path").collect()]  # at most maxFilesPerTrigger
        if not files:
            return
        rows = self.spark.read.format(self.fmt).options(mergeSchema=True, **self.options).load(files)
        schema, folder = extended(self.schema(), rows.schema), f"{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        rows.write.parquet(f"{self.root}/rows/{folder}")
        fs.write_text(self.spark, load, json.dumps({"folder": folder, "schema": schema.jsonValue()}))

    def start(self, max_files_per_trigger: int = 1000, interval: str | None = None) -> StreamingQuery:
        """Load every file that was not loaded yet and stop, or go on at an ``interval``."""
        files = (self.spark.readStream.format("binaryFile").schema(FILE_COLUMNS).option("maxFilesPerTrigger", max_files_per_trigger)
                 .load(self.source).select("path"))  # without the column content, no file is opened here
        writer = files.writeStream.foreachBatch(self._add).option("checkpointLocation", f"{self.root}/checkpoint")
        return (writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)).start()

    def read(self) -> DataFrame:
        """All rows so far, with every column that any file brought."""
        folders = [self._load(path)[0] for path in self._loads()]
        return self.spark.read.schema(self.schema()).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema())
