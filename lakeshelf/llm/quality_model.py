"""Score the quality of texts with word vectors from random indexing and a small neural network.

Every word has a fixed sparse random index vector, drawn from a hash of the word, so no word is out of
the vocabulary.  Its context vector adds up the index vectors of its neighbours over the whole corpus, and
words used alike get vectors alike.  Context vectors are kept in BUCKETS places by hash, which bounds the
model whatever the vocabulary; a rare word shares its place, but has its own index vector beside it.  A text
is the mean of its words' vectors, and apart from them the mean of the index vectors of their forms (runs of
small letters, capitals, digits and each kind of sign, and whether a word repeats the one before), which tell
shouting, sign noise and stuttering in any language.  A network of two layers, written in numpy, turns that into a
probability, whose temperature is set on examples that the network did not learn from.

At most MOST_EXAMPLES documents per label value are learned from; neighbours are counted in all documents.

Defined results: null and empty texts are scored as texts without words, by the same network;
without labels of both values to learn from every score is the share of good ones (0.5 without any); each row
gives one row; an empty table gives none; other columns are not read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshelf.llm.tables import label_share, labelled_examples
from lakeshelf.llm.words import LOWER, blocks, hash_spans, mix, words_of

MOST_EXAMPLES = 10_000
BUCKETS = 1 << 14
WIDTH, INDEX_SIGNS = 64, 8
HIDDEN = 32
BLOCK_BYTES = 1 << 20  # of text at once, which bounds a task's memory
LEAST_SCORE = 0.7  # of a document worth keeping
EPOCHS, BATCH, RATE = 60, 256, 0.003
# The kind of each byte: small letters and bytes of other scripts, capitals, digits, other signs.
KIND = np.arange(256, dtype=np.uint8)
KIND[ord("a"):ord("z") + 1] = KIND[128:] = ord("a")
KIND[ord("A"):ord("Z") + 1] = ord("A")
KIND[ord("0"):ord("9") + 1] = ord("0")


def items_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every word, in lower case, and its form as hashes, text after text, and where each text's words start."""
    words = words_of(column)
    word = hash_spans(LOWER[words.data], words.start, words.length)
    kind = KIND[words.data]
    new = np.ones(len(kind), bool)  # the first byte of a run of one kind, or of a word
    new[1:] = kind[1:] != kind[:-1]
    new[words.start] = True
    at = np.concatenate(([0], np.cumsum(new)))
    start = at[words.start]
    form = hash_spans(kind[new], start, at[words.start + words.length] - start)
    again = np.zeros(len(word), bool)
    again[1:] = word[1:] == word[:-1]
    again[words.first[:-1][words.counts > 0]] = False
    return word, np.where(again, mix(form, 1), form), words.first


def index_entries(items: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Place and sign of the k-th entry of each item's index vector."""
    drawn = mix(items, 10 + k)
    return ((drawn >> np.uint64(8)) % np.uint64(WIDTH)).astype(np.int64), np.where(drawn & np.uint64(1), 1.0, -1.0)


def index_vectors(items: np.ndarray) -> np.ndarray:
    """Sparse random vectors of INDEX_SIGNS entries +1 or -1, fixed by the item."""
    out = np.zeros((len(items), WIDTH), np.float32)
    for k in range(INDEX_SIGNS):
        place, sign = index_entries(items, k)
        np.add.at(out, (np.arange(len(items)), place), sign)
    return out


def bucket_of(words: np.ndarray) -> np.ndarray:
    return (mix(words, 9) % np.uint64(BUCKETS)).astype(np.int64)


def add_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per bucket, the sum of the index vectors of all neighbours that its words have."""
    total = np.zeros(BUCKETS * WIDTH)
    for batch in blocks(batches, "text", BLOCK_BYTES):
        word, _, first = items_of(batch.column("text"))
        if not len(word):
            continue
        found, number = np.unique(word, return_inverse=True)
        inside = np.ones(len(word) - 1, bool)  # neighbours stand in one text
        ends = first[1:-1]
        inside[ends[(ends > 0) & (ends < len(word))] - 1] = False
        row, left, right = bucket_of(found) * WIDTH, number[:-1][inside], number[1:][inside]
        for k in range(INDEX_SIGNS):
            place, sign = index_entries(found, k)
            for own, other in ((left, right), (right, left)):
                total += np.bincount(row[own] + place[other], sign[other], BUCKETS * WIDTH)
    rows = total.reshape(BUCKETS, WIDTH)
    used = np.flatnonzero(rows.any(1))
    yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(column) for column in rows[used].T)], names=["bucket", *(f"v{i}" for i in range(WIDTH))])


def mean_vectors(items: np.ndarray, first: np.ndarray, vectors_of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The mean vector of each text's items; zeros without any."""
    counts = np.diff(first)
    found, number = np.unique(items, return_inverse=True)
    vectors = vectors_of(found)
    pair, times = np.unique(np.repeat(np.arange(len(counts)), counts) * max(len(found), 1) + number, return_counts=True)
    out = np.zeros((len(counts), WIDTH), np.float32)
    for low in range(0, len(pair), 100_000):
        part = slice(low, low + 100_000)
        rows, which = np.divmod(pair[part], max(len(found), 1))
        new = np.flatnonzero(np.diff(rows, prepend=-1))
        out[rows[new]] += np.add.reduceat(vectors[which] * times[part, None], new, axis=0)
    return out / np.maximum(counts, 1)[:, None]


class WordVectors:
    def __init__(self, buckets: np.ndarray, sums: np.ndarray):
        """From the summed neighbours of some buckets."""
        self.contexts = np.zeros((BUCKETS, WIDTH), np.float32)
        self.contexts[buckets] = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)

    def of(self, words: np.ndarray) -> np.ndarray:
        return self.contexts[bucket_of(words)] + index_vectors(words) / np.float32(INDEX_SIGNS ** 0.5)

    def pool(self, column: pa.Array) -> np.ndarray:
        """The mean vector of each text's words and that of their forms, and the logarithm of their number."""
        word, form, first = items_of(column)
        return np.hstack((mean_vectors(word, first, self.of), mean_vectors(form, first, index_vectors), np.log1p(np.diff(first))[:, None])).astype(np.float32)


class Network:
    """Two layers: tanh units, then one logistic output."""

    def __init__(self, x: np.ndarray, label: np.ndarray, weight: np.ndarray, seed: int = 11):
        draw = np.random.default_rng(seed)
        self.mean, self.scale = x.mean(0), x.std(0) + 1e-3
        self.layers = [draw.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
                       draw.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]
        self.temperature = 1.0
        apart = draw.random(len(x)) < 0.2  # these set the temperature
        learn = np.flatnonzero(~apart)
        x_learn = (x - self.mean) / self.scale
        moments = [[np.zeros_like(p), np.zeros_like(p)] for p in self.layers]
        step = 0
        for _ in range(EPOCHS):
            for rows in np.array_split(draw.permutation(learn), max(len(learn) // BATCH, 1)):
                step += 1
                hidden = np.tanh(x_learn[rows] @ self.layers[0] + self.layers[1])
                off = (1 / (1 + np.exp(-(hidden @ self.layers[2] + self.layers[3]))) - label[rows]) * weight[rows] / max(weight[rows].sum(), 1e-9)
                back = np.outer(off, self.layers[2]) * (1 - hidden ** 2)
                slopes = [x_learn[rows].T @ back + 1e-5 * self.layers[0], back.sum(0), hidden.T @ off + 1e-5 * self.layers[2], off.sum(keepdims=True)]
                for p, (m, v), g in zip(self.layers, moments, slopes, strict=True):  # Adam
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    p -= RATE * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
        if apart.any():
            raw, y, w = self.raw(x[apart]), label[apart], weight[apart]
            choices = np.geomspace(0.25, 8, 41)
            self.temperature = float(choices[np.argmin([(w * np.logaddexp(0, np.where(y > 0, -raw, raw) / t)).sum() for t in choices])])

    def raw(self, x: np.ndarray) -> np.ndarray:
        return np.tanh((x - self.mean) / self.scale @ self.layers[0] + self.layers[1]) @ self.layers[2] + self.layers[3]

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.raw(x) / self.temperature))


def quality_model(docs: DataFrame, labels: DataFrame, parts: int = 4, held_out: int = 2) -> Callable[[pa.Array], np.ndarray]:
    """A function from texts to their probabilities of good quality.  Labels are learned from
    documents whose part (``tables.remainder``) is not ``held_out``."""
    docs = docs.select("doc_id", "text")
    places = [f"v{i}" for i in range(WIDTH)]
    sums = (docs.mapInArrow(add_contexts, "bucket long, " + ", ".join(f"{v} double" for v in places)).groupBy("bucket")
            .agg(*(F.sum(v).alias(v) for v in places)).toPandas())
    vectors = WordVectors(sums["bucket"].to_numpy(np.int64), sums[places].to_numpy(np.float32))

    def pooled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text", BLOCK_BYTES):
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(list(vectors.pool(batch.column("text"))), pa.list_(pa.float32()))],
                                             names=["label", "vector"])

    examples = labelled_examples(docs, labels, "quality", parts, held_out, MOST_EXAMPLES)
    rows = examples.mapInArrow(pooled, "label int, vector array<float>").toPandas()
    label = rows["label"].to_numpy(float)
    share = label_share(labels, "quality", parts, held_out)
    share = 0.5 if share is None else share
    model = None
    if 0 < label.sum() < len(label):
        # Drawn examples stand for all labelled documents of their value.
        weight = np.where(label > 0, share / label.mean(), (1 - share) / (1 - label.mean()))
        x = np.stack(rows["vector"].to_numpy())
        order = np.lexsort((*x.T[:4], label))  # the same order, and so the same model, in every run
        model = Network(x[order], label[order], weight[order])

    return lambda texts: model.probability(vectors.pool(texts)) if model else np.full(len(texts), share)


def quality_scores(docs: DataFrame, labels: DataFrame, **split: int) -> DataFrame:
    """One row per document: ``doc_id`` and ``score``, the probability of good quality."""
    probability = quality_model(docs, labels, **split)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text", BLOCK_BYTES):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(probability(batch.column("text")), pa.float64())],
                                             names=["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")


def keep_good(docs: DataFrame, labels: DataFrame, least: float = LEAST_SCORE, **split: int) -> DataFrame:
    """The documents, with all their columns, that score at least so high."""
    probability = quality_model(docs, labels, **split)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text", BLOCK_BYTES):
            yield batch.filter(pa.array(probability(batch.column("text")) >= least))

    return docs.mapInArrow(keep, docs.schema)
