"""Group documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

Signatures are dart MinHash.  Every element of a set owns a region as high as its weight (1 for a
shingle).  Hashed darts fall on the regions in the course of time, on the same spots at the same
moments in every document that has the element.  A document looks only at its first few hundred
darts, however many elements it has; each dart belongs to one coordinate of the signature, and the
earliest dart of a coordinate is its value.  Two documents agree in a coordinate with a probability
equal to their (weighted) Jaccard similarity.

The signature is cut into bands.  Within each band value the smallest and the largest text by hash
are leaders, found in one aggregation, and every other text is compared with these two only, exactly
and on its shingles: work stays in proportion to the number of texts however large a group of near
copies is.  The links that hold are joined to classes by repeated minimum labels.  Texts that share
a band value but not a class are compared again.  Texts with the same words count as one from the start.

Texts made from one template share band values by the thousand although few of them are similar, and
drawn leaders would rarely meet those.  So these texts are matched by their rarest shingles: the ones that
no other has come first, then the others by how many texts have them.  Similar texts must share one of the
first fifth; and what a text shares with any other at all bounds its similarity to each, which rules out
nearly all pairs of a template before their shingles are read.  Among more than LEADERS + 1 texts with such a
shingle in common, each is compared with LEADERS of them, first with those that have least of their own, then
with drawn ones in rounds until a round finds no link.  Whatever is in different classes then is compared in
full, so no link depends on the draw.

Defined results: a class is named by its smallest doc_id; a document like no other is a class of its
own; texts of one to four words are one shingle; null texts and texts without words are like nothing
else, not even each other; rows without doc_id join the class of texts with the same words, and have
a null class where no row of it has an id; repeated rows are copies; an empty table gives no rows.
Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshelf.llm.tables import stored
from lakeshelf.llm.words import HASH_PRIME, Words, blocks, hash_spans, mix, uniform, words_of

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# 20 bands of 4: one pair in 38,000 at similarity 0.8 shares no band, and far fewer above it.
BANDS, BAND_ROWS = 20, 4
LEADERS = 6  # for each rare shingle in a round
BLOCK = 2000  # texts with a rare shingle in common that a task compares with as many others


def word_hashes(words: Words) -> np.ndarray:
    return hash_spans(words.data, words.start, words.length)


def copy_keys(words: Words, word: np.ndarray) -> np.ndarray:
    """A hash of each text's sequence of words."""
    place = (np.arange(len(word)) - words.first[:-1][words.text]).astype(np.uint64)
    summed = np.zeros(len(word) + 1, np.uint64)
    np.cumsum(mix(word ^ mix(place, 3)), out=summed[1:])
    return mix(summed[words.first[1:]] - summed[words.first[:-1]], 4).astype(np.int64)


def shingle_sets(words: Words, word: np.ndarray, size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The distinct shingle hashes of each text, sorted."""
    text, at = words.text, np.arange(len(word))
    left = words.first[1:][text] - at  # words from here to the end of the text
    value = np.zeros(len(word), np.uint64)
    for k in range(size):
        ahead = np.zeros(len(word), np.uint64)
        ahead[:max(len(word) - k, 0)] = word[k:]
        value = np.where(left > k, mix(value * HASH_PRIME + ahead, k), value)
    whole = (left >= size) | (at == words.first[:-1][text])
    ends = np.concatenate(([0], np.cumsum(whole)))[words.first]
    value = value[whole]
    return [np.unique(value[low:high]) for low, high in zip(ends[:-1], ends[1:], strict=True)]


def dart_signature(elements: np.ndarray, size: int, weights: np.ndarray | None = None) -> np.ndarray:
    """The earliest dart of each of ``size`` coordinates.  Without weights, every element has 1."""
    height = np.ones(len(elements)) if weights is None else np.asarray(weights, float)
    cells = np.ceil(height).astype(np.int64)  # a region is a pile of cells of height 1 at most
    if weights is not None:
        cell = np.arange(cells.sum()) - np.repeat(np.cumsum(cells) - cells, cells)
        elements, height = mix(np.repeat(elements, cells) + mix(cell.astype(np.uint64), 1)), np.repeat(height, cells) - cell
    until = size * (np.log(size) + 2) / height.sum()
    while True:
        spot, time, top, found = elements, np.zeros(len(elements)), height, []
        throw = 0
        while len(spot):
            dart = mix(spot, throw)
            time = time - np.log(uniform(dart))  # the wait for the next dart on each cell
            early = time <= until
            spot, time, top, dart = spot[early], time[early], top[early], dart[early]
            inside = uniform(mix(dart, 7)) <= top
            found.append((time[inside], dart[inside]))
            throw += 1
        dart = np.concatenate([d for _, d in found])[np.argsort(np.concatenate([t for t, _ in found]), kind="stable")]
        coordinates, first = np.unique(mix(dart, 5) % np.uint64(size), return_index=True)
        if len(coordinates) == size:
            return dart[first]
        until *= 2


def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document: its id, a hash of its words in order, a hash per band (null: no words) and how many
    different shingles it has."""
    for batch in blocks(batches, "text"):
        words = words_of(batch.column("text"))
        word = word_hashes(words)
        copies, known = copy_keys(words, word), {}
        for copy, shingles in zip(copies.tolist(), shingle_sets(words, word), strict=True):
            if len(shingles) and copy not in known:
                rows = dart_signature(shingles, BANDS * BAND_ROWS).reshape(BANDS, BAND_ROWS)
                band = np.zeros(BANDS, np.uint64)
                for k in range(BAND_ROWS):
                    band = mix(band * HASH_PRIME + rows[:, k], k)
                known[copy] = band.astype(np.int64), len(shingles)
        empty = words.counts == 0
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(copies, mask=empty),
             pa.array([known[c][0] if not e else None for c, e in zip(copies.tolist(), empty, strict=True)], pa.list_(pa.int64())),
             pa.array([known[c][1] if not e else 0 for c, e in zip(copies.tolist(), empty, strict=True)], pa.int32())],
            names=["doc_id", "copy", "bands", "shingles"])


def chosen_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles of the texts that are still those named by ``copy``."""
    for batch in blocks(batches, "text"):
        words = words_of(batch.column("text"))
        word = word_hashes(words)
        same = copy_keys(words, word) == batch.column("copy").to_numpy()
        sets = [s.astype(np.int64) for s, keep in zip(shingle_sets(words, word), same, strict=True) if keep]
        yield pa.RecordBatch.from_arrays(
            [batch.column("copy").filter(pa.array(same)), pa.array(sets, pa.list_(pa.int64())), batch.column("size").filter(pa.array(same))],
            names=["copy", "shingles", "size"])


def outer_links(banded: DataFrame) -> DataFrame:
    """Distinct pairs (member, leader): the texts of a band value with its two leaders."""
    # One order of texts for all bands, so that a group has the same few leaders in most of them.
    leaders = (banded.groupBy("band", "value")
               .agg(F.min("copy").alias("low"), F.max("copy").alias("high")).where("low < high"))
    return (banded.join(leaders, ["band", "value"])
            .select(F.col("copy").alias("member"), F.explode(F.array("low", "high")).alias("leader"), "low")
            .where("member != leader AND member != low")
            .select("member", "leader").distinct())


def with_roots(banded: DataFrame, roots: DataFrame) -> DataFrame:
    return (banded.join(roots.withColumnRenamed("node", "copy"), "copy", "left")
            .withColumn("root", F.coalesce("root", "copy")))


def unlinked(banded: DataFrame, roots: DataFrame, threshold: float) -> DataFrame:
    """(copy, shingles) of the texts that share a band value with a text of another class and of a size that
    allows them to be similar."""
    def of_several(rows: DataFrame, *keys: str) -> DataFrame:
        mixed = rows.groupBy(*keys).agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select(*keys)
        return rows.join(mixed, list(keys))

    # Sizes grow by 1 / threshold from step to step, so similar texts are at most one step apart.
    step = F.floor(F.log("shingles") / -F.log(F.lit(threshold)) + 1e-9)
    rows = of_several(with_roots(banded, roots), "band", "value")
    stepped = stored(rows.select("band", "value", "copy", "shingles", "root", F.explode(F.array(step, step + 1)).alias("step")), "mixed")
    return of_several(stepped, "band", "value", "step").select("copy", "shingles").distinct()


def rare_values(texts: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The rarest shingles of each text, of which similar texts share one: (value, copy, size, shared).
    ``shared`` is how many of a text's ``size`` shingles any other of these texts has."""
    each = sets.join(texts.select("copy"), "copy").select("copy", F.explode("shingles").alias("value"))
    several = each.groupBy("value").agg(F.count("*").cast("int").alias("texts")).where("texts > 1")
    known = (each.join(several, "value").groupBy("copy").agg(F.sort_array(F.collect_list(F.struct("texts", "value"))).alias("known"))
             .join(texts.withColumnRenamed("shingles", "size"), "copy"))
    shared = F.size("known")
    # So many of the rarest need be looked at; those that no other text has are among them.
    first = (F.col("size") - F.ceil(threshold * F.col("size") - 1e-6) + 1 - (F.col("size") - shared)).cast("int")
    return known.where(first > 0).select(F.explode(F.slice("known", F.lit(1), first)).alias("v"), "copy", "size", shared.alias("shared")).select("v.value", "copy", "size", "shared")


def crowded(values: DataFrame) -> DataFrame:
    """The rare shingles that more texts have than one round compares in full."""
    many = values.groupBy("value").count().where(F.col("count") > LEADERS + 1).select("value")
    return stored(values.join(many, "value"), "crowded")


def inner_links(values: DataFrame, roots: DataFrame, turn: int, threshold: float) -> DataFrame:
    """Distinct pairs of a text and a leader of another class with a rare shingle in common, as far as what
    they share with others allows them to be similar."""
    rooted = with_roots(values, roots)
    # One order for all shingles, so that texts meet the same few leaders.
    order = F.xxhash64("copy", F.lit(turn)) if turn else -F.col("shared") / F.col("size")
    rank = F.row_number().over(Window.partitionBy("value").orderBy(order, "copy"))
    leaders = (rooted.withColumn("rank", rank).where(F.col("rank") <= LEADERS).groupBy("value")
               .agg(F.collect_list(F.struct("copy", "root", "size", "shared")).alias("leaders")))
    least = threshold / (1 + threshold)  # similar texts have this share of their summed sizes in common
    able = F.filter("leaders", lambda other: (other.root != F.col("root")) & (
        F.least(other.shared, F.col("shared")) >= least * (other.size + F.col("size")) - 1e-6))
    return (rooted.join(leaders, "value").select("copy", F.explode(able).alias("leader"))
            .select(F.greatest("copy", "leader.copy").alias("member"), F.least("copy", "leader.copy").alias("leader")).distinct())


def remaining_links(values: DataFrame, roots: DataFrame, threshold: float) -> DataFrame:
    """All distinct pairs of texts of different classes with a rare shingle in common, as far as what they
    share with others allows them to be similar.  The texts of a shingle are cut into blocks, and each two
    blocks meet on their own, so no task holds a large group."""
    groups = (with_roots(values, roots).groupBy("value")
              .agg(F.min("root").alias("low"), F.max("root").alias("high"), F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
              .where("low < high").select("value", "blocks"))
    rows = (with_roots(values, roots).join(groups, "value")
            .withColumn("block", F.pmod(F.xxhash64("copy"), "blocks").cast("int")))
    others = F.sequence(F.lit(0), F.col("blocks") - 1)
    sides = [rows.select("value", F.struct("copy", "root", "size", "shared").alias(name), F.explode(others).alias(across), F.col("block").alias(own))
             for name, own, across in (("a", "x", "y"), ("b", "y", "x"))]
    least = threshold / (1 + threshold)
    able = F.least("a.shared", "b.shared") >= least * (F.col("a.size") + F.col("b.size")) - 1e-6
    return (sides[0].join(sides[1], ["value", "x", "y"]).where((F.col("a.copy") > F.col("b.copy")) & (F.col("a.root") != F.col("b.root")) & able)
            .select(F.col("a.copy").alias("member"), F.col("b.copy").alias("leader")).distinct())


def checked_links(candidates: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The candidates whose shingle sets are at least as similar as the threshold."""
    members = sets.select(F.col("copy").alias("member"), F.col("shingles").alias("a"))
    leaders = sets.select(F.col("copy").alias("leader"), F.col("shingles").alias("b"))
    shared = F.size(F.array_intersect("a", "b"))
    return (candidates.join(members, "member").join(leaders, "leader")
            .select("member", "leader", shared.alias("shared"), (F.size("a") + F.size("b")).alias("total"))
            .where(F.col("shared") >= threshold * (F.col("total") - F.col("shared")))
            .select("member", "leader"))


def components(links: DataFrame) -> DataFrame:
    """(node, root) for the nodes of undirected links (first two columns); the root is the smallest
    node that a node reaches, and has no row itself.

    Each round links the larger neighbours of every node to its smallest neighbour, then does the
    same with the smaller ones, until every node has one link, and that to a root.  Rounds grow with the
    logarithm of the longest chain, and no step gathers the neighbours of a node in one place."""
    def smallest(edges: DataFrame) -> DataFrame:
        return edges.groupBy("a").agg(F.min("b").alias("low"))

    edges = links.toDF("a", "b")
    while True:
        both = edges.union(edges.select("b", "a"))
        larger = (both.join(smallest(both), "a").where("b > a")
                  .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        low = smallest(larger)
        edges = stored(larger.join(low, "a").where("b > low").select("b", "low").union(low).distinct().toDF("a", "b"), "links")
        ends = edges.select("a", F.lit(1).alias("up")).union(edges.select("b", F.lit(0)))
        if ends.groupBy("a").agg(F.sum("up").alias("ups"), F.min("up").alias("least")).where("ups > 1 OR ups > least").isEmpty():
            return edges.toDF("node", "root")


def classified(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """One row per document: ``doc_id``, ``copy`` (a hash of its words in order; null without words), ``root``
    (the same for all of a class), ``class_id`` and ``class_size``."""
    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    signed = stored(docs.mapInArrow(signatures, f"doc_id {kind}, copy long, bands array<long>, shingles int"), "signatures")
    texts = stored(signed.where("copy IS NOT NULL").groupBy("copy")
                   .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("size"), F.first("bands").alias("bands"), F.first("shingles").alias("shingles")), "texts")
    banded = texts.select("copy", "shingles", F.posexplode("bands").alias("band", "value"))
    outer = stored(outer_links(banded), "candidates")
    wanted = outer.select(F.explode(F.array("member", "leader")).alias("copy")).distinct()
    chosen = docs.join(texts.join(wanted, "copy").select("copy", "doc_id", "size"), "doc_id").select("copy", "text", "size")
    found = stored(chosen.mapInArrow(chosen_shingles, "copy long, shingles array<long>, size long"), "shingles")
    # A document may stand there many times; its shingles are needed once.
    once = stored(found.where("size > 1").dropDuplicates(["copy"]), "shingles")
    sets = found.where("size = 1").union(once).select("copy", "shingles")
    roots = components(stored(checked_links(outer, sets, threshold), "links"))
    values, turn = stored(rare_values(stored(unlinked(banded, roots, threshold), "unlinked"), sets, threshold), "rare"), 0
    compared = outer.select(F.greatest("member", "leader").alias("member"), F.least("member", "leader").alias("leader"))
    while True:
        pairs = stored(inner_links(values, roots, turn, threshold).join(compared, ["member", "leader"], "left_anti"), "candidates")
        compared = compared.union(pairs)
        inner = stored(checked_links(pairs, sets, threshold), "links")
        if inner.isEmpty():
            break
        if not turn:  # smaller groups have been compared in full
            values = crowded(values)
        roots, turn = components(roots.union(inner)), turn + 1
    if not turn:
        values = crowded(values)
    pairs = stored(remaining_links(values, roots, threshold).join(compared, ["member", "leader"], "left_anti"), "candidates")
    rest = stored(checked_links(pairs, sets, threshold), "links")
    if not rest.isEmpty():
        roots = components(roots.union(rest))

    rooted = (texts.select("copy", "doc_id", "size").join(roots, F.col("copy") == F.col("node"), "left")
              .withColumn("root", F.coalesce("root", "copy")))
    classes = rooted.groupBy("root").agg(F.min("doc_id").alias("class_id"), F.sum("size").alias("class_size"))
    named = rooted.select("copy", "root").join(classes, "root")
    return signed.select("doc_id", "copy").join(named, "copy", "left").select(
        "doc_id", "copy", "root", F.when(F.col("copy").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"))


def near_duplicate_classes(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id`` (smallest doc_id of its class) and
    ``class_size`` (documents in the class)."""
    return classified(docs, threshold).select("doc_id", "class_id", "class_size")


def with_copy(docs: DataFrame) -> DataFrame:
    """The documents as (doc, copy): all their columns in one, and the hash of their words."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            words = words_of(batch.column("text"))
            copies = pa.array(copy_keys(words, word_hashes(words)), mask=words.counts == 0)
            yield pa.RecordBatch.from_arrays([batch.column("doc"), copies], names=["doc", "copy"])

    rows = docs.select(F.struct("*").alias("doc"), "text")
    return rows.mapInArrow(add, T.StructType([rows.schema["doc"], T.StructField("copy", T.LongType())]))


def one_of_each(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """One document of every class of near duplicates, with all its columns: the one that names the class,
    or any where none has a doc_id.  Documents without words are like nothing else and stay.  Of repeated
    rows one stays."""
    known = stored(classified(docs, threshold), "classes")
    several = known.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id")
    gone = several.union(known.where("doc_id != class_id").select("doc_id"))
    plain = docs.where("doc_id IS NOT NULL").join(gone, "doc_id", "left_anti").select(docs.columns)
    # Rows that repeat a doc_id or have none are few; only these are told apart by their words.
    odd = docs.join(several, "doc_id", "left_semi").select(docs.columns).union(docs.where("doc_id IS NULL"))
    odd = stored(with_copy(odd), "odd rows")
    classes = known.where("copy IS NOT NULL").select(F.col("copy").alias("own"), "root", "class_id").distinct()
    named = odd.join(classes, F.col("copy") == F.col("own"), "left").select("doc", "copy", "root", "class_id", F.col("doc.doc_id").alias("id"))
    return plain.union(named.where(F.col("copy").isNull() | F.col("id").eqNullSafe(F.col("class_id"))).dropDuplicates(["root", "id"]).select("doc.*"))
