"""Row-level changes as DataFrame transformations.

Plain Parquet tables cannot be updated in place, so each change is a function from the current
rows (and a source) to the new rows; ``SnapshotTable.rewrite`` then stores the result as a new
version.  All of them are single-pass projections or one join, so they run at the speed of a scan
plus, for merges, one shuffle on the key.

SQL semantics are kept exactly: a predicate that is NULL does not match, so such rows are left
alone by updates and kept by deletes, and NULL keys never match in a merge.
"""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshelf.operators.joins import fits_broadcast
from lakeshelf.storage.snapshots import SnapshotTable
from lakeshelf.storage.writes import stored

# Keys of these types can be compared with the least and greatest key of a merge source.
RANGED = (T.StringType, T.IntegralType, T.DecimalType, T.DateType)


def _as_column(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return F.expr(value)
    return F.lit(value)


def _matches(where) -> Column:
    return F.lit(True) if where is None else F.coalesce(_as_column(where), F.lit(False))


def update_where(df: DataFrame, assignments: Mapping[str, object], where=None) -> DataFrame:
    """``UPDATE t SET c = e, ... WHERE p``: every assignment sees the old row, and each new value
    is cast back to its column's type."""
    cond = _matches(where)
    types = {f.name: f.dataType for f in df.schema.fields}
    unknown = set(assignments) - set(types)
    if unknown:
        raise ValueError(f"unknown columns in update: {sorted(unknown)}")
    return df.select(*[
        F.when(cond, _as_column(assignments[c]).cast(types[c])).otherwise(F.col(f"`{c}`")).alias(c)
        if c in assignments else F.col(f"`{c}`")
        for c in df.columns
    ])


def delete_where(df: DataFrame, where=None) -> DataFrame:
    """``DELETE FROM t WHERE p``: rows whose predicate is NULL stay.  No predicate empties the
    table while keeping its schema."""
    if where is None:
        return df.limit(0)
    return df.where(~_matches(where))


def merge_upsert(target: DataFrame, source: DataFrame, keys: list[str],
                 update_when=None, update_set: Mapping[str, object] | None = None,
                 insert_when=None, small_source: bool = False, known: DataFrame | None = None) -> DataFrame:
    """``MERGE INTO t USING s ON keys WHEN MATCHED AND c THEN UPDATE SET ... WHEN NOT MATCHED
    [AND c] THEN INSERT *`` in one full outer join.  A ``small_source``, whose size the caller has
    checked, is broadcast instead, so the target is not shuffled; ``known`` then gives the source's
    keys that are not to be inserted, where the caller has looked them up (default: those in the target).

    Column expressions refer to the target as ``t.<col>`` and the source as ``s.<col>``.  The
    source must hold at most one row per key (reduce it first); target rows are never dropped
    or repeated.  Both sides are flagged, because a NULL key on either side never matches.
    """
    cols = target.columns
    t = target.select(*[F.col(f"`{c}`") for c in cols], F.lit(True).alias("_t")).alias("t")
    s = source.select(*[F.col(f"`{c}`") for c in cols], F.lit(True).alias("_s")).alias("s")
    on = [F.col(f"t.`{k}`") == F.col(f"s.`{k}`") for k in keys]
    if small_source:
        if known is None:
            known = target.select(*keys).join(F.broadcast(source.select(*keys)), keys, "left_semi")
        matched = known.select(*keys).distinct().alias("t")  # at most the keys of the source
        absent = s.join(F.broadcast(matched), on=on, how="left_anti").where(_matches(insert_when))
        joined = t.join(F.broadcast(s), on=on, how="left")
    else:
        joined = t.join(s, on=on, how="full")
    in_t = F.col("t._t").isNotNull()
    in_s = F.col("s._s").isNotNull()
    do_update = in_t & in_s & (_matches(update_when) if update_set else F.lit(False))
    do_insert = ~in_t & in_s & _matches(insert_when)
    types = {f.name: f.dataType for f in target.schema.fields}
    out = []
    for c in cols:
        kept = F.col(f"t.`{c}`")
        if update_set and c in update_set:
            kept = F.when(do_update, _as_column(update_set[c]).cast(types[c])).otherwise(kept)
        out.append(F.when(do_insert, F.col(f"s.`{c}`")).otherwise(kept).alias(c))
    if small_source:
        return joined.select(*out).union(absent.select(*[F.col(f"s.`{c}`") for c in cols]))
    return joined.where(in_t | do_insert).select(*out)


def absent_rows(target: DataFrame, source: DataFrame, keys: list[str], insert_when=None) -> DataFrame:
    """Qualifying source rows whose key is absent from the target (repeats included).  Only the
    target's key columns take part in the anti join; NULL keys never match."""
    candidates = source.where(_matches(insert_when)).select(*target.columns)
    # Distinct keys (reduced on the map side) keep a key repeated many times in the target
    # from landing whole in one join task.
    present = target.select(*keys).distinct()
    return candidates.join(present, on=[candidates[k] == present[k] for k in keys], how="left_anti")


def merge_insert_absent(target: DataFrame, source: DataFrame, keys: list[str],
                        insert_when=None) -> DataFrame:
    """``MERGE INTO t USING s ON keys WHEN NOT MATCHED AND c THEN INSERT *``: the target plus
    every qualifying source row whose key is absent from the target."""
    return target.unionByName(absent_rows(target, source, keys, insert_when))


def latest_per_key(df: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """One row per key: the row whose ``order_by`` columns are greatest, compared in order with
    NULL lowest (exact repeats collapse).  A ``max`` over a struct, so it aggregates partially
    on the map side and a hot key costs no more than any other."""
    rest = [c for c in df.columns if c not in keys]
    ranked = [c for c in order_by] + [c for c in rest if c not in order_by]
    best = F.max(F.struct(*[F.col(f"`{c}`") for c in ranked])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.`{c}`").alias(c) for c in rest]) \
        .select(*df.columns)


def update_table(table: SnapshotTable, assignments: Mapping[str, object], where=None):
    """Apply ``update_where`` to a snapshot table as an UPDATE version.  Only the data folders
    holding matching rows are rewritten; a table grown by appends keeps its untouched folders."""
    params = {"predicate": str(where), "set": {k: str(v) for k, v in assignments.items()}}
    if where is None:
        return table.rewrite(update_where(table.read(), assignments), "UPDATE", params)
    touched = table.dirs_holding(_matches(where))
    if not touched:
        return table.replace_dirs([], table.read().limit(0), "UPDATE", params)
    rows = update_where(table.read_dirs(touched), assignments, where)
    return table.replace_dirs(touched, rows, "UPDATE", params)


def delete_from_table(table: SnapshotTable, where=None):
    """Apply ``delete_where`` to a snapshot table as a DELETE version.  Without a predicate the
    new version is empty; with one, only folders holding matching rows are rewritten."""
    if where is None:
        return table.overwrite(table.read().limit(0), operation="DELETE", parameters={"predicate": "true"})
    touched = table.dirs_holding(_matches(where))
    rows = delete_where(table.read_dirs(touched), where)
    return table.replace_dirs(touched, rows, "DELETE", {"predicate": str(where)})


def within_keys(source: DataFrame, keys: list[str], target: T.StructType) -> Column:
    """A filter that every target row with a key of the source passes.  It only compares each key with
    the least and greatest one of the source, so the scan skips files and row groups outside, by the
    statistics that Parquet keeps."""
    ranged = [k for k in keys if isinstance(target[k].dataType, RANGED) and source.schema[k].dataType == target[k].dataType]
    if not ranged:
        return F.lit(True)
    ends = source.agg(*(end(F.col(f"`{k}`")) for k in ranged for end in (F.min, F.max))).first()
    inside = F.lit(True)
    for k, low, high in zip(ranged, ends[::2], ends[1::2]):
        inside = inside & (F.lit(False) if low is None else F.col(f"`{k}`").between(F.lit(low), F.lit(high)))
    return inside


def merge_into_table(table: SnapshotTable, source: DataFrame, keys: list[str], update_when=None,
                     update_set: Mapping[str, object] | None = None, insert_when=None):
    """``merge_upsert`` applied to a snapshot table as a MERGE version.  The source is computed once.
    Its keys are looked up in the row groups that can hold them, and only data folders with a row to
    update are rewritten, together with the inserted rows; every other folder is kept as it is.  A
    small source is broadcast, so no row of the target is shuffled.  A source with several rows for one
    (non-NULL) key is refused, as SQL ``MERGE`` does."""
    schema = table.schema
    source = stored(source.select(*schema.fieldNames()), "merge source")
    keyed = source.select(*keys).where(_all_not_null(keys))
    repeated = keyed.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if repeated:
        raise ValueError(f"merge source has several rows for key {tuple(repeated[0])[:-1]}; "
                         "reduce it to one row per key first (for example with latest_per_key)")
    found = []

    def met(rows: DataFrame) -> DataFrame:
        on = [F.col(f"t.`{k}`") == F.col(f"s.`{k}`") for k in keys]
        changes = _matches(update_when) if update_set else F.lit(False)
        joined = rows.alias("t").join(F.broadcast(source.alias("s")), on)
        found.append(stored(joined.select(*(F.col(f"t.`{k}`") for k in keys), "_file", changes.alias("_changes")).distinct(), "merge keys"))
        return found[0].where("_changes")

    small = fits_broadcast(source)
    touched = table.dirs_holding(within_keys(keyed, keys, schema),
                                 rows_of=met if small else lambda rows: rows.join(keyed, on=keys, how="left_semi"))
    merged = merge_upsert(table.read_dirs(touched), source, keys, update_when=update_when, update_set=update_set,
                          insert_when=insert_when, small_source=small, known=found[0] if found else None)
    return table.replace_dirs(touched, merged, "MERGE", {
        "matchedPredicate": str(update_when), "notMatchedPredicate": str(insert_when)})


def insert_absent_into_table(table: SnapshotTable, source: DataFrame, keys: list[str], insert_when=None):
    """``merge_insert_absent`` applied to a snapshot table: the new rows are appended as one
    MERGE version and no existing data is rewritten.  The source is computed once, and its keys are
    looked up as in ``merge_into_table``."""
    schema = table.schema
    source = stored(source.where(_matches(insert_when)).select(*schema.fieldNames()), "merge source")
    target = table.read().where(within_keys(source, keys, schema))
    if fits_broadcast(source):
        target = target.join(F.broadcast(source.select(*keys)), keys, "left_semi")
    return table.append(absent_rows(target, source, keys), operation="MERGE", by_name=True)


def _all_not_null(cols: list[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(f"`{c}`").isNotNull()
    return cond
