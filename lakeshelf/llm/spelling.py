"""Group spelling variants: words that differ in one letter from a much more frequent word.

Words are counted over the whole corpus.  Two words differ by a single inserted, deleted or replaced code
point if their common beginning and their common end together reach the length of the longer one less one.
This is computed densely: the words of a tile are a padded matrix of code points, and every word of one
tile is compared with every word of another at once.  To keep tiles few, only words that can match meet:
of two such words, either the first half or the second half is equal, so each word goes to the tiles of
its two halves, once as the longer and once as the shorter word.  A tile with too many words is split into
blocks, and each pair of blocks is compared in a task of its own.

A word's form is its most frequent near word, if that is RATIO times as frequent as the word.  Forms are
followed to the last one, the root, by doubling steps; frequencies grow along the way, so it ends.

Defined results: null and empty texts have no words; repeated rows count repeatedly; ties go to the
smaller word in code-point order; an empty table gives none; other columns are not read.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshelf.llm.tables import stored
from lakeshelf.llm.words import blocks

# Runs of ASCII letters and of the characters from À to ÿ are words; only A-Z count as small letters.
WORD = re.compile("[A-Za-zÀ-ÿ]+")
LEAST_LENGTH, LEAST_COUNT, RATIO = 6, 5, 5
TILE, BLOCK = 1_000, 4_000  # words that share a tile on average, and at most in a block


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n) of every word of column ``text``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            found = Counter()
            for text in batch.column("text").cast(pa.large_binary()).to_pylist():
                found.update(WORD.findall((text or b"").lower().decode()))
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], names=["word", "n"])

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def codes(words: list[str], width: int) -> np.ndarray:
    """Code points as rows, padded with zeros."""
    return np.array(words, f"<U{width}").view(np.uint32).reshape(len(words), width)


def common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many leading code points every row of one matrix has in common with every row of the other."""
    count, same = np.zeros((len(a), len(b)), np.int32), np.ones((len(a), len(b)), bool)
    for k in range(a.shape[1]):
        same &= a[:, k, None] == b[:, k]
        if not same.any():
            break
        count += same
    return count


def single_edits(left: list[str], right: list[str], longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the pairs that differ by one edit, of which the longer word has ``longest`` letters."""
    backwards = lambda words: codes([w[::-1] for w in words], longest)
    shared = common(codes(left, longest), codes(right, longest)) + common(backwards(left), backwards(right))
    return np.nonzero((shared >= longest - 1) & (shared < 2 * longest))  # equal words share all, both ways


def compare(tile: pd.DataFrame) -> pd.DataFrame:
    """All near words in the two blocks of a tile, both ways round."""
    found = []
    for longest, words in tile.drop_duplicates(["word", "longest"]).groupby("longest"):
        first = words["block"] == words["low"]
        a, b = words[first], words[~first] if (words["low"] != words["high"]).any() else words
        for low in range(0, len(a), TILE):
            some = a[low:low + TILE]
            i, j = single_edits(some["word"].tolist(), b["word"].tolist(), int(longest)) if len(b) else ([], [])
            one, other = some[["word", "n"]].to_numpy()[i], b[["word", "n"]].to_numpy()[j]
            found += [np.hstack((one, other)), np.hstack((other, one))] if len(one) else []
    rows = np.concatenate(found) if found else np.zeros((0, 4), object)
    return pd.DataFrame({"word": rows[:, 0], "near": rows[:, 2], "near_n": rows[:, 3].astype(np.int64)})


def near_words(words: DataFrame, block: int = BLOCK) -> DataFrame:
    """Distinct (word, near, near_n) for different words (word, n) of at least two letters that one edit parts."""
    length, half = F.char_length("word"), F.floor(F.col("longest") / 2).cast("int")
    tiles = max(1, 4 * words.count() // TILE)
    halves = F.array(F.struct(F.lit(0).alias("side"), F.substring("word", F.lit(1), half).alias("part")),
                     F.struct(F.lit(1).alias("side"), F.expr("right(word, longest - cast(floor(longest / 2) as int))").alias("part")))
    placed = (words.select("word", "n", F.explode(F.array(length, length + 1)).alias("longest")).select("word", "n", "longest", F.explode(halves).alias("half"))
              .select("word", "n", "longest", F.pmod(F.xxhash64("longest", "half"), F.lit(tiles)).alias("tile")))
    crowded = placed.groupBy("tile").count().where(F.col("count") > block).select("tile", F.ceil(F.col("count") / block).cast("int").alias("blocks"))
    dealt = (placed.join(crowded, "tile", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
             .withColumn("block", F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("word", "n", "longest", "tile", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    return dealt.groupBy("tile", "low", "high").applyInPandas(compare, "word string, near string, near_n long").distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form): each step doubles how far every word has followed its forms."""
    roots = stored(forms.toDF("word", "root"), "roots")
    while True:
        onward = roots.toDF("step", "next")
        followed = stored(roots.join(onward, F.col("root") == F.col("step"), "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = followed.select("word", "root")
        if followed.where("moved").isEmpty():
            return roots


def spelling_forms(docs: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT, ratio: int = RATIO) -> DataFrame:
    """One row per word that is long and frequent enough: ``word``, ``form`` (null: none), ``root`` (the
    word itself without a form), ``n``, ``n_near`` (how many words are near) and ``form_n``."""
    words = stored(word_counts(docs).where((F.char_length("word") >= least_length) & (F.col("n") >= least_count)), "words")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best"))
    joined = words.join(best, "word", "left")
    chosen = -F.col("best.less") >= ratio * F.col("n")
    known = stored(joined.select("word", F.when(chosen, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
                                 F.when(chosen, -F.col("best.less")).alias("form_n")), "forms")
    roots = last_forms(known.where("form IS NOT NULL").select("word", "form"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
