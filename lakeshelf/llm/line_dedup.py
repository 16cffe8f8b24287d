"""Remove passages that stand elsewhere already, by overlapping windows of three lines.

Lines of more than LINE_WORDS words are cut by their content, after words whose hash is divisible by
CUT_WORDS, and at the latest after LINE_WORDS words: so a paragraph in a single line is cut alike
wherever it stands in the line.  Blank lines belong to the line before.  Three consecutive lines make
a window; with parts of long lines it needs LEAST_WORDS words, so that common phrases stay.
Windows that occur more than once anywhere in the corpus keep
their first occurrence, by doc_id and place; the lines under all later ones are merged to ranges and
removed.  Every removed line has an equal one before it in that order, so no line is lost from the
corpus, and the rest of a text stays as it was, byte for byte.

Only hashes and places are shuffled to find repeats, summed up before the shuffle; the texts move once
for the removal.  Defined results: texts of one or two lines never change; null texts stay null; rows
without doc_id stay whole; rows with the same doc_id and text count as one document and change alike, and
different texts under one doc_id are kept apart;
an empty table gives none; other columns are passed through.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshelf.llm.quality_rules import BLANKS, let
from lakeshelf.llm.tables import stored
from lakeshelf.llm.words import blocks, hash_spans, mix, text_bytes, words_of

LINE_WORDS, CUT_WORDS = 16, 8
WINDOW_LINES, LEAST_WORDS = 3, 12


def windows(column: pa.Array) -> tuple[np.ndarray, ...]:
    """For each window: the index of its text, the number of its first line, a hash, and the bytes of
    the text where it starts and stops."""
    words, (_, at) = words_of(column), text_bytes(column)
    text, number = words.text, np.arange(len(words.start))
    if not len(number):
        return (np.zeros(0, np.int64),) * 5
    word, end = hash_spans(words.data, words.start, words.length), words.start + words.length
    breaks = np.flatnonzero(words.data == ord("\n"))
    before = np.searchsorted(breaks, words.start)  # line breaks before each word
    opens = np.diff(text, prepend=-1) > 0
    whole = opens | (np.diff(before, prepend=0) > 0)
    line = np.cumsum(whole) - 1
    long = np.bincount(line)[line] > LINE_WORDS
    cut = whole | long & np.concatenate(([False], word[:-1] % np.uint64(CUT_WORDS) == 0))
    cut |= long & ((number - np.maximum.accumulate(np.where(cut, number, 0))) % LINE_WORDS == 0)

    first = np.flatnonzero(cut)
    start = np.where(whole, breaks[before - 1] + 1 if len(breaks) else 0, words.start)
    start = np.where(opens, at[text], start)[first]
    own = text[first]
    stop = np.where(np.append(np.diff(own) > 0, True), at[own + 1], np.append(start[1:], 0))
    # A line's hash is that of its words and what parts them, in order.
    gap = np.append(words.start[1:] - end[:-1], 0) * 256 + words.data[np.minimum(end, len(words.data) - 1)]
    gap[np.append(first[1:], len(word)) - 1] = 0
    place = number - np.repeat(first, np.diff(np.append(first, len(word))))
    value = mix(np.add.reduceat(mix(word ^ mix((gap * 65536 + place).astype(np.uint64), 3)), first))

    size, last = np.diff(np.append(first, len(word))), WINDOW_LINES - 1
    k = np.arange(max(len(first) - last, 0))
    parts = sum(long[first][k + i].astype(int) for i in range(WINDOW_LINES))
    k = k[(own[k] == own[k + last]) & ((parts == 0) | (sum(size[k + i] for i in range(WINDOW_LINES)) >= LEAST_WORDS))]
    window = value[k]
    for i in range(1, WINDOW_LINES):
        window = mix(window + value[k + i], i)
    return own[k], k - np.searchsorted(own, own[k]), window.astype(np.int64), start[k] - at[own[k]], stop[k + last] - at[own[k]]


def windows_of(docs: DataFrame) -> DataFrame:
    """(doc_id, version, place, window, start, stop) of every window; ``version`` tells texts of one id apart."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            text, *values = windows(batch.column("text"))
            own = [batch.column(c).take(pa.array(text)) for c in ("doc_id", "version")]
            yield pa.RecordBatch.from_arrays([*own, *(pa.array(v, pa.int64()) for v in values)], names=["doc_id", "version", "place", "window", "start", "stop"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.where("doc_id IS NOT NULL").select("doc_id", F.hash("text").alias("version"), "text").mapInArrow(found, f"doc_id {kind}, version int, place long, window long, start long, stop long")


def merged(starts: Column) -> Column:
    """Sorted windows (place, start, stop) as ranges of bytes: a range begins where no window before reaches,
    and ends with the last window that touches it."""
    def alone(step: int) -> Column:
        return F.filter(starts, lambda p, i: F.coalesce(F.abs(F.get(starts, i + step).place - p.place) > WINDOW_LINES, F.lit(True)))
    return F.zip_with(alone(-1), alone(1), lambda a, b: F.struct(a.start.alias("start"), b.stop.alias("stop")))


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """(doc_id, version, ranges): the bytes that each text repeats."""
    windows = windows_of(docs)
    repeated = stored(windows.groupBy("window").agg(F.count("*").alias("times"), F.min(F.struct("doc_id", "place")).alias("first"))
                      .where("times > 1").select("window", "first"), "repeated")
    later = windows.join(repeated, "window").where(F.struct("doc_id", "place") > F.col("first"))
    return later.groupBy("doc_id", "version").agg(F.sort_array(F.collect_set(F.struct("place", "start", "stop"))).alias("starts")).select(
        "doc_id", "version", let(F.col("starts"), merged).alias("ranges"))


def remove_repeats(docs: DataFrame, keep_emptied: bool = True) -> DataFrame:
    """The documents without the lines of windows that stand elsewhere before; all columns stay.
    Documents of which nothing is left have an empty text, or go."""
    ranges = repeated_ranges(docs.select("doc_id", "text"))
    data = F.col("doc.text").cast("binary")
    kept = F.zip_with(F.concat(F.array(F.lit(0).cast("long")), "ranges.stop"), F.concat("ranges.start", F.array(F.octet_length("doc.text").cast("long"))),
                      lambda start, stop: F.substring(data, (start + 1).cast("int"), (stop - start).cast("int")).cast("string"))
    # The document is one column, so that none of its columns can clash with those of the ranges.
    rows = docs.select(F.struct("*").alias("doc"), F.hash("text").alias("own")).join(
        ranges, (F.col("doc.doc_id") == ranges["doc_id"]) & (F.col("own") == F.col("version")), "left")
    cleaned = rows.withColumn("left", F.when(F.col("ranges").isNull(), F.col("doc.text")).otherwise(F.array_join(kept, "")))
    if not keep_emptied:
        cleaned = cleaned.where(F.col("ranges").isNull() | (F.btrim("left", F.lit(BLANKS)) != ""))
    return cleaned.select(*((F.col("left") if c == "text" else F.col(f"doc.`{c}`")).alias(c) for c in docs.columns))
