"""File sinks: delimited text and JSON lines.

Values are written exactly: leading and trailing spaces are kept (Spark's CSV writer trims them
unless told otherwise), NULL becomes an empty field and an empty string a quoted ``""``, and
quotes inside values are doubled.  The file count follows the data's partitioning; ``num_files``
asks for a coalesce, which reduces write parallelism, so use it for small outputs only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_delimited(df: DataFrame, path: str, sep: str = ";", header: bool = True,
                    mode: str = "append", num_files: int | None = None) -> None:
    out = df if num_files is None else df.coalesce(num_files)
    (out.write.mode(mode)
        .option("sep", sep)
        .option("header", header)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path))


def write_json_lines(df: DataFrame, path: str, mode: str = "append",
                     num_files: int | None = None, keep_nulls: bool = False) -> None:
    """One JSON object per line.  NULL fields are left out unless ``keep_nulls``."""
    out = df if num_files is None else df.coalesce(num_files)
    out.write.mode(mode).option("ignoreNullFields", not keep_nulls).json(path)
