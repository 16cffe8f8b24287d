"""Small file-system calls through Hadoop's FileSystem API, so they work on any store Spark
reads (local, HDFS, object stores).  Only metadata passes through here: listings, sizes and the
tiny JSON documents that describe table versions.  Data always moves through Spark jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class FileStatus:
    path: str
    name: str
    is_dir: bool
    size: int
    modified_ms: int


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def qualify(spark: SparkSession, path: str) -> str:
    """The fully qualified form of a path (scheme included), as Spark reports file paths."""
    fs, p = _fs(spark, path)
    return fs.makeQualified(p).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dir(spark: SparkSession, path: str) -> list[FileStatus]:
    """Direct children of a folder; an absent folder lists as empty."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        sp = st.getPath()
        out.append(FileStatus(sp.toString(), sp.getName(), bool(st.isDirectory()),
                              int(st.getLen()), int(st.getModificationTime())))
    return out


def total_bytes(spark: SparkSession, path: str) -> int:
    """Bytes under a folder, from the file system's own summary."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return 0
    return int(fs.getContentSummary(p).getLength())


_claimed: set[str] = set()


def claim(spark: SparkSession, path: str) -> str:
    """Note a new path that this run is about to write, so that ``delete`` may remove it later.  A path
    that exists already is refused."""
    if exists(spark, path):
        raise FileExistsError(path)
    _claimed.add(qualify(spark, path))
    return path


def delete(spark: SparkSession, path: str) -> bool:
    """Delete a folder that this run claimed, with all it holds.  Anything else stays: returns False."""
    fs, p = _fs(spark, path)
    return qualify(spark, path) in _claimed and bool(fs.delete(p, True))


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def write_text(spark: SparkSession, path: str, text: str, overwrite: bool = False) -> None:
    """Create a small text file.  Without ``overwrite`` an existing file raises, which makes a
    create the commit point of an optimistic writer."""
    fs, p = _fs(spark, path)
    out = fs.create(p, overwrite)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def count_files(spark: SparkSession, path: str) -> int:
    """Data files below a folder at any depth (hidden and bookkeeping files excluded); an absent
    folder counts as zero."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return 0
    it = fs.listFiles(p, True)
    n = 0
    while it.hasNext():
        name = it.next().getPath().getName()
        if not name.startswith(("_", ".")):
            n += 1
    return n


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move a file or folder within one file system (a metadata operation, so an arriving file
    appears whole).  The destination's parent folder is created if needed."""
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")
