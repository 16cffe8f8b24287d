"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """An in-memory DuckDB with every table of ``folder`` as a view under its name."""
    import os

    con = duckdb.connect()
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.sql(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dict):
        # A struct from DuckDB: fields in declared order, like a Spark Row.
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def rows_of_duck(con, sql: str) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in con.sql(sql).fetchall())


def assert_same(df, con, sql: str, empty_as_null: bool = False) -> None:
    """Same columns (by name, in order) and the same rows as a bag."""
    got_cols = df.columns
    want_cols = con.sql(sql).columns
    assert got_cols == want_cols, f"columns {got_cols} != {want_cols}"
    got, want = rows_of_spark(df), rows_of_duck(con, sql)
    if empty_as_null:
        fix = lambda c: Counter({tuple(None if v == "" else v for v in k): n for k, n in c.items()})
        got, want = fix(got), fix(want)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(f"rows differ: {sum((got - want).values())} unexpected, "
                             f"{sum((want - got).values())} missing\nunexpected {extra}\nmissing {missing}")
