"""Group documents whose 64-bit SimHash fingerprints differ in few bits.

A fingerprint has a bit for every place that is set in more than half of the XXH64 hashes of a text's
shingles of three words, repeats included; ASCII capitals count as small letters.  Fingerprints meet in
the middle: each emits every variant of itself within half the radius, and two fingerprints within the
radius have a variant in common.  Variants are shuffled, not pairs, and equal fingerprints are one from
the start, so a variant is shared by no more fingerprints than there are variants of one (65 for a radius
of 2), however many copies a text has.  Those that share a variant are linked to the first of them, each
link is checked bit by bit, and links are joined to components by repeated minimum labels.

Defined results: a text of fewer words is one shingle; null texts and texts without words have the
fingerprint zero, linked like any other; rows without doc_id join the component of their fingerprint
and name none, so a component without any id is null; repeated rows give repeated rows; an empty table
gives none; other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeshelf.llm.near_duplicates import components
from lakeshelf.llm.tables import stored
from lakeshelf.llm.words import blocks

SHINGLE_WORDS, SEED = 3, 42
RADIUS = 2
COUNTED = 1 << 16  # hashes whose bits are counted at once


def fingerprint(text: bytes | None, size: int = SHINGLE_WORDS) -> int:
    """The SimHash of one text, unsigned."""
    data = b" ".join((text or b"").lower().split())  # splits at the six ASCII blanks
    if not data:
        return 0
    gaps = np.flatnonzero(np.frombuffer(data, np.uint8) == ord(" ")).tolist()
    starts, stops = [0, *(g + 1 for g in gaps)], [*gaps, len(data)]
    spans = list(zip(starts, stops[size - 1:], strict=False)) or [(0, len(data))]
    counts = np.zeros(64, np.int64)
    for low in range(0, len(spans), COUNTED):
        hashes = np.array([xxhash.xxh64_intdigest(data[a:b], SEED) for a, b in spans[low:low + COUNTED]], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(spans), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame) -> DataFrame:
    """(doc_id, bits) of every document; ``bits`` is the fingerprint as a signed long."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            bits = np.array([fingerprint(t) for t in batch.column("text").cast(pa.large_binary()).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits.view(np.int64))], names=["doc_id", "bits"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(found, f"doc_id {kind}, bits long")


def ball(radius: int) -> list[int]:
    """Every change of at most so many bits, as signed longs to combine by exclusive or."""
    changes = [sum(1 << b for b in bits) for n in range(radius + 1) for bits in combinations(range(64), n)]
    return [c - (1 << 64) if c >> 63 else c for c in changes]


def close_links(distinct: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Distinct pairs of fingerprints within the radius (column ``bits``, each value once) that connect
    all such pairs.

    One of two fingerprints need only go half the radius, rounded down, and the other the rest.  So all
    that share a variant are within the radius of those that went the shorter way, and are linked to the
    smallest of these."""
    inner, outer = ball(radius // 2), ball(radius - radius // 2)
    change = F.explode(F.array(*map(F.lit, outer))).alias("change")
    near = F.bit_count("change") <= radius // 2 if len(outer) > len(inner) else F.lit(True)
    variants = distinct.select("bits", change).select("bits", F.col("bits").bitwiseXOR(F.col("change")).alias("variant"), near.alias("near"))
    order = Window.partitionBy("variant").orderBy(F.desc("near"), "bits").rowsBetween(Window.unboundedPreceding, 0)
    hub = F.first(F.when(F.col("near"), F.col("bits"))).over(order)
    return (variants.select("bits", hub.alias("hub")).where("bits != hub").distinct()
            .where(F.bit_count(F.col("bits").bitwiseXOR(F.col("hub"))) <= radius))


def simhash_components(docs: DataFrame, radius: int = RADIUS) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``,
    the smallest doc_id that links reach from it."""
    signed = stored(fingerprints(docs), "fingerprints")
    distinct = stored(signed.groupBy("bits").agg(F.min("doc_id").alias("first")), "distinct")
    roots = components(stored(close_links(distinct.select("bits"), radius), "links"))
    rooted = distinct.join(roots, distinct["bits"] == roots["node"], "left").select("bits", "first", F.coalesce("root", "bits").alias("root"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "root").select("bits", "component_id")
    return signed.join(named, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
