"""Data-quality rules: table constraints (refuse a whole write) and pipeline expectations
(drop failing rows and count them).

A row passes a rule only when the predicate is TRUE; NULL fails.  Counting every rule takes one
aggregate over the data, whatever the number of rules.
"""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from lakeshelf.storage.snapshots import SnapshotTable


def _passes(predicate) -> Column:
    col = F.expr(predicate) if isinstance(predicate, str) else predicate
    return F.coalesce(col, F.lit(False))


def rule_violations(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """One row per rule: ``rule``, ``violations`` (rows that do not pass), ``accepted``."""
    names = list(rules)
    counts = df.agg(*[F.count_if(~_passes(rules[n])).alias(f"v{i}") for i, n in enumerate(names)])
    pairs = F.array(*[
        F.struct(F.lit(n).alias("rule"), F.col(f"v{i}").cast("bigint").alias("violations"))
        for i, n in enumerate(names)
    ])
    return (counts.select(F.explode(pairs).alias("r"))
            .select("r.rule", "r.violations", (F.col("r.violations") == 0).alias("accepted")))


def add_check_constraints(table: SnapshotTable, rules: Mapping[str, str]) -> DataFrame:
    """``ALTER TABLE t ADD CONSTRAINT n CHECK (p)`` for each rule: existing rows are tested first
    and only rules they all pass are added (one metadata-only version).  Returns the report."""
    report = rule_violations(table.read(), rules)
    rows = report.collect()
    accepted = {r["rule"]: rules[r["rule"]] for r in rows if r["accepted"]}
    if accepted:
        merged = dict(table.current().constraints)
        merged.update(accepted)
        table.set_rules(constraints=merged, operation="ADD CONSTRAINT",
                        parameters={"added": sorted(accepted)})
    return report


def add_not_null(table: SnapshotTable, column: str) -> DataFrame:
    """``ALTER TABLE t ALTER COLUMN c SET NOT NULL``: counts NULLs first; adds the rule only when
    there are none.  An unknown column raises.  Returns ``column_name, nulls, accepted``."""
    names = [f.name for f in table.schema.fields]
    if column not in names:
        raise ValueError(f"column {column!r} does not exist in the table (columns: {names})")
    report = (table.read().agg(F.count_if(F.col(f"`{column}`").isNull()).cast("bigint").alias("nulls"))
              .select(F.lit(column).alias("column_name"), "nulls", (F.col("nulls") == 0).alias("accepted")))
    row = report.collect()[0]
    if row["accepted"]:
        table.set_rules(not_null=sorted(set(table.current().not_null) | {column}),
                        operation="CHANGE COLUMN", parameters={"not_null": column})
    return report


def expect_or_drop(df: DataFrame, rules: Mapping[str, str], name: str = "expectations"):
    """Keep rows that pass every rule and count, per rule, the rows dropped.  Works on batch and
    streaming DataFrames alike: the counts arrive as observed metrics (per micro-batch for a
    stream) without a second pass.  Returns ``(kept_rows, observation_name_or_Observation)``."""
    checks = [F.count_if(~_passes(p)).alias(n) for n, p in rules.items()]
    keep = F.lit(True)
    for p in rules.values():
        keep = keep & _passes(p)
    if df.isStreaming:
        return df.observe(name, *checks).where(keep), name
    obs = Observation(name)
    return df.observe(obs, *checks).where(keep), obs
