"""Enriching a large fact input with a lookup table that may itself be large.

``lookup_join`` measures the lookup once (one aggregate over its projected columns) and
broadcasts it only when the measured size is under a limit.  Beyond that it uses a salted
shuffle join: fact rows are spread over ``salt`` sub-keys and lookup rows are copied once per
sub-key, so a key that holds a large share of the facts (a wholesale account) is split across
``salt`` tasks instead of landing in one.  This matters most for streams, where adaptive
execution cannot split skewed partitions at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def measured_bytes(df: DataFrame) -> int:
    """Approximate in-memory size of a (static) DataFrame: the bytes of text and binary values, nested
    values as JSON text, 8 bytes per other value and 16 per row.  One distributed aggregate; only the total reaches the driver."""
    parts = [F.lit(16)]
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.StringType, T.BinaryType)):
            parts.append(F.coalesce(F.octet_length(c), F.lit(0)))
        elif isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            parts.append(F.octet_length(F.to_json(F.struct(c))))
        else:
            parts.append(F.lit(8))
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    row = df.agg(F.sum(total.cast("long")).alias("b")).collect()[0]
    return int(row["b"] or 0)


def broadcast_limit_bytes(spark) -> int:
    """The session's broadcast limit (``spark.sql.autoBroadcastJoinThreshold``), 0 if disabled."""
    raw = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760").strip().lower()
    units = {"b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20, "g": 1 << 30, "gb": 1 << 30}
    for suffix in sorted(units, key=len, reverse=True):
        if raw.endswith(suffix):
            return max(0, int(float(raw[: -len(suffix)]) * units[suffix]))
    return max(0, int(raw))


def fits_broadcast(lookup: DataFrame, broadcast_limit: int | None = None) -> bool:
    """Whether the measured lookup is under the broadcast limit."""
    limit = broadcast_limit_bytes(lookup.sparkSession) if broadcast_limit is None else broadcast_limit
    return limit > 0 and measured_bytes(lookup) <= limit


def lookup_join(facts: DataFrame, lookup: DataFrame, keys: list[str], how: str = "inner",
                broadcast_limit: int | None = None, salt: int = 16,
                broadcast: bool | None = None) -> DataFrame:
    """Join ``facts`` to ``lookup`` on equal ``keys`` (``inner`` or ``left``).  ``broadcast``
    passes a decision already taken with ``fits_broadcast`` (for example once per stream
    start); otherwise the lookup is measured here."""
    if how not in ("inner", "left"):
        raise ValueError("lookup_join supports inner and left joins")
    if broadcast is None:
        broadcast = fits_broadcast(lookup, broadcast_limit)
    if broadcast:
        return facts.join(F.broadcast(lookup), on=keys, how=how)
    # A seeded random salt splits a hot key even when its rows are exact copies; the join
    # result does not depend on the salt values.
    salted_facts = facts.withColumn("_salt", F.floor(F.rand(seed=13) * salt).cast("int"))
    salted_lookup = lookup.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salt - 1))))
    # Spark's own estimate leaves out the copies and would broadcast all of them through the driver.
    return salted_facts.join(salted_lookup.hint("merge"), on=keys + ["_salt"], how=how).drop("_salt")
