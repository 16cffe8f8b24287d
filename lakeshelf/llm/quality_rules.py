"""Quality rules whose limits adapt to each language and source.

Plain counts are taken from every text with built-in functions.  Their ratios go into mergeable
quantile sketches, one per language and source, which merged give those of the language.  A document
fails when a ratio lies far outside the middle half of its group: beyond a quartile by FENCE times the
distance between the quartiles, or by the ratio's least distance where a group hardly varies.  The limits
of a source are a weighted mean of its own and those of its language; its own count the more, the more
documents it has, and half at EVEN_DOCUMENTS.  The limits are joined to the documents' counts, never to their texts.

A word is a run of characters other than the six ASCII blanks.  Defined results: a null or empty text
has no words and fails; a null language or source is a group like any other; every row gives one row,
repeated rows as well; an empty table gives none; columns beyond doc_id, text, lang and source are
not read.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshelf.llm.tables import stored

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
LEAST_WORDS, MOST_REPEATED_PERCENT = 50, 50
WINDOW_WORDS = 3
FENCE = 6.0
EVEN_DOCUMENTS = 200
SKETCH_SIZE = 400
# Per ratio: the columns it divides, and the least distance of a limit from the quartile.
RATIOS = {
    "word_length": ("word_chars", "n_words", 2.0),
    "symbols": ("n_symbols", "word_chars", 0.03),
    "capitals": ("n_capitals", "word_chars", 0.15),
    "repeated_lines": ("n_dup_lines", "n_lines", 0.4),
}


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where a lambda inside refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def without(text: Column, signs: str) -> Column:
    return F.translate(text, signs, "")


def repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that the text holds at least twice.  Windows are
    compared by 64-bit hashes."""
    def windows(hashes: Column) -> Column:
        return F.transform(F.slice(hashes, 1, F.greatest(F.size(hashes) - (WINDOW_WORDS - 1), F.lit(0))),
                           lambda h, i: F.xxhash64(h, *(F.get(hashes, i + k) for k in range(1, WINDOW_WORDS))))

    def covered(found: Column) -> Column:
        """Words under the windows that stand beside an equal one in hash order."""
        placed = F.array_sort(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(placed, lambda rows: F.transform(
            F.filter(rows, lambda r, i: (F.get(rows, i - 1).h == r.h) | (F.get(rows, i + 1).h == r.h)), lambda r: r.i))
        return let(F.sort_array(twice), lambda starts: F.aggregate(
            F.transform(starts, lambda s, i: F.least(F.coalesce(F.get(starts, i + 1) - s, F.lit(WINDOW_WORDS)), F.lit(WINDOW_WORDS))),
            F.lit(0), lambda a, b: a + b))

    return let(let(F.transform(words, lambda w: F.xxhash64(w)), windows),
               lambda found: F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(covered(found)))


def text_counts(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, lang, source and counts over its whole text."""
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, f"[{BLANKS}]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: without(line, BLANKS) != "")
    dense = without(text, BLANKS)
    found = let(words, lambda w: F.struct(F.size(w).alias("n_words"), repeated_words(w).alias("n_repeat_words")))
    seen = let(lines, lambda x: F.struct(F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")))
    lost = {"n_symbols": SYMBOLS, "n_capitals": string.ascii_uppercase}
    counted = docs.select("doc_id", "lang", "source", found.alias("w"), seen.alias("l"), F.length(dense).alias("word_chars"),
                          *(F.length(text) - F.length(without(text, signs)) for signs in lost.values()))
    return counted.toDF("doc_id", "lang", "source", "w", "l", "word_chars", *lost).select(
        "doc_id", "lang", "source",
        *(F.col(c).cast("long").alias(c.split(".")[-1]) for c in ("w.n_words", "word_chars", "n_symbols", "l.n_dup_lines", "w.n_repeat_words", "l.n_lines", "n_capitals")))


def group_limits(counts: DataFrame) -> DataFrame:
    """Per language and source: the lowest and highest value of each ratio that passes."""
    ratios = {name: F.col(a) / F.nullif(F.col(b), F.lit(0)) for name, (a, b, _) in RATIOS.items()}
    groups = counts.where("n_words > 0").groupBy("lang", "source").agg(
        F.count("*").alias("size"), *(F.kll_sketch_agg_double(r, F.lit(SKETCH_SIZE)).alias(name) for name, r in ratios.items()))
    languages = groups.groupBy(F.col("lang").alias("language")).agg(
        *(F.kll_merge_agg_double(name, F.lit(SKETCH_SIZE)).alias(f"all_{name}") for name in RATIOS))
    own = F.col("size") / (F.col("size") + EVEN_DOCUMENTS)

    def around(sketch: str, least: float) -> tuple[Column, Column]:
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        apart = F.greatest(FENCE * (high - low), F.lit(least))
        return low - apart, high + apart

    limits = ["lang", "source"]
    for name, (_, _, least) in RATIOS.items():
        for bound, a, b in zip(("least", "most"), around(name, least), around(f"all_{name}", least), strict=True):
            limits.append((own * a + (1 - own) * b).alias(f"{bound}_{name}"))
    return groups.join(languages, F.col("lang").eqNullSafe(F.col("language"))).select(*limits)


def judge_quality(docs: DataFrame) -> DataFrame:
    """One row per document: its counts, ``base_failed`` (too few words, or mostly repeated ones) and
    ``kept`` (passes that and the limits of its language and source)."""
    counts = stored(text_counts(docs), "counts")
    limits = group_limits(counts).withColumnsRenamed({"lang": "of_lang", "source": "of_source"})
    within = F.lit(True)
    for name, (a, b, _) in RATIOS.items():
        within &= F.coalesce((F.col(a) / F.nullif(F.col(b), F.lit(0))).between(F.col(f"least_{name}"), F.col(f"most_{name}")), F.lit(True))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return (counts.join(limits, F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source")), "left")
            .select(*counts.columns, failed.alias("base_failed"), (~failed & within).alias("kept")))
