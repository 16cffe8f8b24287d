"""The log-probability of whole texts under word counts and under a gated recurrent network.

Both models learn from the same documents.  The counts cover every word of all of them and score a
text by itself.  The network reads a text word by word and carries its state to the end of the text;
from that state it gives a probability to the next word in two steps: first one of the classes into
which words are parted by frequency, then the word within its class.  Words outside its vocabulary
share the last class and are told apart by their counts, so every text has a proper probability.

The network is trained by truncated backpropagation in numpy.  Every task trains a copy on all the
documents of its partition; the copies are averaged by the number of their words, first after a tenth
of the documents and then after the rest.

The FREQUENT commonest words travel to every task with their counts; the counts of all others are
joined to the texts by word, where no word is common enough to make a hot key.

A word is a run of characters other than the six ASCII blanks, with A-Z in lower case, and every text
ends with an end token.  Words are told apart by 64-bit hashes.  Defined results: a null or empty text
is its end token; rows with equal or null ids are scored each for itself; without documents to learn
from, both scores rest on an empty vocabulary; an empty table gives no rows; other columns are not
read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heapreplace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshelf.llm.near_duplicates import copy_keys
from lakeshelf.llm.tables import remainder, stored
from lakeshelf.llm.words import blocks, hash_spans, words_of

END = np.int64(-1)
FREQUENT = 65_536
LEADING_BITS = 18
VOCABULARY, CLASS_WORDS = 4_096, 64
HIDDEN = 32
TRAIN_LANES, TRAIN_STEPS = 512, 16
SCORE_LANES, SCORE_STEPS, SCORE_BYTES = 512, 16, 16 << 20
RATE, LARGEST_STEP = 0.2, 1.0
ROUNDS = ((0, 1), (1, 10))  # tenths of the documents
MOST_ADDED = 8  # networks added up in one task, about


def tokens_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all tokens, text after text, where each text's begin, and a key of each text."""
    words = words_of(column, lower=True)
    word = hash_spans(words.data, words.start, words.length)
    keys = copy_keys(words, word)
    return np.insert(word.astype(np.int64), words.first[1:], END), words.first + np.arange(len(words.first)), keys


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches, "text", SCORE_BYTES):
        word, count = np.unique(tokens_of(batch.column("text"))[0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(count)], names=["word", "count"])


@dataclass
class Lexicon:
    """The commonest words of the corpus, ordered by hash, with their counts and numbers: the end
    token is 0, and words from VOCABULARY on are outside the network's vocabulary."""

    word: np.ndarray
    count: np.ndarray
    number: np.ndarray

    def __post_init__(self):
        """Hashes are spread evenly, so their first bits lead to within a few places of a word."""
        half = 1 << LEADING_BITS - 1
        self.begin = np.searchsorted(self.word, np.arange(-half, half) << 64 - LEADING_BITS).astype(np.int32)
        self.most = int(np.diff(self.begin, append=len(self.word)).max())

    @classmethod
    def of(cls, word: np.ndarray, count: np.ndarray) -> Lexicon:
        """From words by falling count, the end token first."""
        order = np.argsort(word)
        return cls(word[order], count[order], order)

    def find(self, token: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of each token in the lexicon, and whether it is there."""
        last = np.int32(len(self.word) - 1)
        at = self.begin[(token >> 64 - LEADING_BITS) + (1 << LEADING_BITS - 1)]
        np.minimum(at, last, out=at)
        for _ in range(self.most):
            at += self.word[at] < token
            np.minimum(at, last, out=at)
        return at, self.word[at] == token

    def numbers(self, token: np.ndarray) -> np.ndarray:
        at, known = self.find(token)
        return np.where(known, np.minimum(self.number[at], VOCABULARY), VOCABULARY)


def sigmoid(x: np.ndarray) -> np.ndarray:
    """Of each value, in place."""
    np.exp(np.negative(x, out=x), out=x)
    x += 1
    return np.divide(1, x, out=x)


def shares(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The exponentials of each row, in place, and their sums.  Values are logarithms of counts and
    small corrections, far from the range of floats."""
    np.exp(np.minimum(x, 80, out=x), out=x)
    return x, x @ np.ones(x.shape[1], x.dtype)


class Network:
    """A gated recurrent unit and a softmax over classes, then over the words of a class."""

    def __init__(self, counts: np.ndarray):
        """``counts`` of the vocabulary by number, and of all other words as the last."""
        draw = np.random.default_rng(3)
        classes = np.add.reduceat(counts, np.arange(0, VOCABULARY + 1, CLASS_WORDS))
        small = lambda *shape: (draw.standard_normal(shape) * 0.1).astype(np.float32)
        self.inputs = small(VOCABULARY + 1, 3 * HIDDEN)
        self.inner = small(HIDDEN, 3 * HIDDEN) * 2
        self.to_class, self.class_bias = small(HIDDEN, len(classes)), np.log(classes + 0.5).astype(np.float32)
        self.to_word, self.word_bias = small(VOCABULARY, HIDDEN), np.log(counts[:-1] + 0.5).astype(np.float32)
        self.squares = [np.full_like(p, 1e-2) for p in self.parameters]

    @property
    def parameters(self) -> list[np.ndarray]:
        return [self.inputs, self.inner, self.to_class, self.class_bias, self.to_word, self.word_bias]

    def packed(self) -> np.ndarray:
        return np.concatenate([p.ravel() for p in self.parameters])

    def unpack(self, values: np.ndarray) -> None:
        for p in self.parameters:
            p[...], values = values[:p.size].reshape(p.shape), values[p.size:]

    @property
    def inner_gates(self) -> np.ndarray:
        """The inner weights of each gate, a view."""
        return self.inner.reshape(HIDDEN, 3, HIDDEN).transpose(1, 0, 2)

    def step(self, state: np.ndarray, token: np.ndarray) -> tuple[np.ndarray, ...]:
        """The next state, and what backpropagation needs; an end token clears the state."""
        x = self.inputs.reshape(-1, HIDDEN).take(3 * token + np.arange(3)[:, None], 0)
        h = np.matmul(state, self.inner_gates)
        x[:2] += h[:2]
        reset, keep = sigmoid(x[:2])
        new = reset * h[2]
        new += x[2]
        np.tanh(new, out=new)
        after = state - new
        after *= keep
        after += new
        after[token == 0] = 0
        return after, reset, keep, new, h[2]

    def outputs(self, state: np.ndarray, token: np.ndarray, learn: bool = False):
        """log p(token | state), with the class alone for words outside the vocabulary.  To learn:
        also the slopes of the summed loss by state and by the output parameters."""
        kind, rows = token // CLASS_WORDS, np.arange(len(token))
        off = state @ self.to_class
        off += self.class_bias
        off, total = shares(off)
        score = np.log(off[rows, kind] / total)
        if learn:
            off /= total[:, None]
            off[rows, kind] -= 1
            back, slopes = off @ self.to_class.T, [state.T @ off, off.sum(0), np.zeros_like(self.to_word), np.zeros_like(self.word_bias)]
        order = np.argsort(kind.astype(np.uint8), kind="stable")
        ends = np.searchsorted(kind[order], np.arange(VOCABULARY // CLASS_WORDS + 1))
        sorted_state, sorted_token = state.take(order, 0), token[order]
        within, sorted_back = np.ones(len(token), score.dtype), np.zeros_like(state) if learn else None
        for c in np.flatnonzero(np.diff(ends)).tolist():
            some, words = slice(ends[c], ends[c + 1]), slice(c * CLASS_WORDS, (c + 1) * CLASS_WORDS)
            off = sorted_state[some] @ self.to_word[words].T
            off += self.word_bias[words]
            off, total = shares(off)
            own = rows[:len(off)], sorted_token[some] - c * CLASS_WORDS
            within[some] = off[own] / total
            if learn:
                off /= total[:, None]
                off[own] -= 1
                np.matmul(off, self.to_word[words], out=sorted_back[some])
                slopes[2][words], slopes[3][words] = off.T @ sorted_state[some], off.sum(0)
        score[order] += np.log(within)
        if learn:
            back[order] += sorted_back
        return (score, back, slopes) if learn else score

    def train(self, tokens: np.ndarray) -> None:
        """One pass over a stream of texts, read in parallel lanes with the state carried on from
        window to window; slopes go back through one window."""
        lanes = min(TRAIN_LANES, max(1, len(tokens) // TRAIN_STEPS))
        stream = tokens[:len(tokens) - len(tokens) % lanes].reshape(lanes, -1).T
        state = np.zeros((lanes, HIDDEN), np.float32)
        for low in range(0, len(stream), TRAIN_STEPS):
            window = stream[low:low + TRAIN_STEPS]
            states, saved = [], []
            for token in window:
                states.append(state)
                state, *rest = self.step(state, token)
                saved.append(rest)
            _, back, slopes = self.outputs(np.concatenate(states), window.ravel(), learn=True)
            back = back.reshape(len(window), lanes, HIDDEN)
            into, inner, later = np.empty((3, len(window), lanes, HIDDEN), np.float32), np.zeros((3, HIDDEN, HIDDEN), np.float32), np.zeros_like(state)
            for t in range(len(window) - 1, -1, -1):
                before, (reset, keep, new, h), (by_reset, by_keep, by_new) = states[t], saved[t], into[:, t]
                later[window[t] == 0] = 0
                kept = later * keep
                np.subtract(later, kept, out=by_new)
                by_new *= 1 - new * new
                through = by_new * reset
                np.multiply(through, h, out=by_reset)
                by_reset *= 1 - reset
                np.subtract(before, new, out=by_keep)
                by_keep *= kept
                by_keep *= 1 - keep
                later = kept
                later += back[t]
                for gate, slope in enumerate((by_reset, by_keep, through)):
                    inner[gate] += before.T @ slope
                    later += slope @ self.inner_gates[gate].T
            order = np.argsort(window.ravel(), kind="stable")
            token, first = np.unique(window.ravel()[order], return_index=True)
            by_token = [np.add.reduceat(slope.reshape(-1, HIDDEN).take(order, 0), first) for slope in into]
            self.learn(0, np.concatenate(by_token, 1), window.size, token)
            inner = inner.transpose(1, 0, 2).reshape(self.inner.shape)
            for i, slope in enumerate((inner, *slopes), 1):
                self.learn(i, slope, window.size)

    def learn(self, which: int, slope: np.ndarray, size: int, rows=slice(None)) -> None:
        """A step down the slope, smaller where earlier slopes were steep (Adagrad)."""
        slope = np.clip(slope / size ** 0.5, -LARGEST_STEP, LARGEST_STEP)
        self.squares[which][rows] += slope * slope
        self.parameters[which][rows] -= RATE * slope / np.sqrt(self.squares[which][rows])

    def score(self, tokens: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The natural log-probability of each text, read whole and in parallel lanes."""
        size = np.diff(first)
        order = np.argsort(-size, kind="stable")
        lanes = [(0, i) for i in range(min(SCORE_LANES, len(size)))]
        texts: list[list[int]] = [[] for _ in lanes]
        for text in order.tolist():
            length, lane = lanes[0]
            heapreplace(lanes, (length + int(size[text]), lane))
            texts[lane].append(text)
        lengths = np.zeros(len(lanes), np.int64)
        for length, lane in lanes:
            lengths[lane] = length
        by_length = np.argsort(-lengths, kind="stable")
        lengths, of_text = lengths[by_length], np.concatenate([texts[i] for i in by_length])
        starts = np.cumsum(lengths) - lengths
        text = np.repeat(of_text, size[of_text])
        flat = tokens[np.repeat(first[of_text] - (np.cumsum(size[of_text]) - size[of_text]), size[of_text]) + np.arange(len(text))]
        out, state = np.zeros(len(size)), np.zeros((len(lanes), HIDDEN), np.float32)
        for low in range(0, int(lengths[0]), SCORE_STEPS):
            states, places = [], []
            for t in range(low, min(low + SCORE_STEPS, int(lengths[0]))):
                state = state[:np.searchsorted(-lengths, -t)]  # lanes that have a token left
                states.append(state)
                places.append(starts[:len(state)] + t)
                state = self.step(state, flat[places[-1]])[0]
            place = np.concatenate(places)
            out += np.bincount(text[place], self.outputs(np.concatenate(states), flat[place]), len(size))
        return out


def trained(learned: DataFrame, lexicon: Lexicon, counts: np.ndarray) -> Network:
    network = Network(counts)
    part = F.pmod(F.xxhash64("doc_id", "text"), F.lit(10))
    for low, high in ROUNDS:
        start = network.packed()

        def copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, size = Network(counts), 0
            own.unpack(start)
            for batch in blocks(batches, "text"):
                tokens = lexicon.numbers(tokens_of(batch.column("text"))[0])
                own.train(tokens)
                size += len(tokens)
            if size:
                yield pa.RecordBatch.from_arrays([pa.array([size]), pa.array([own.packed().tobytes()])], names=["size", "values"])

        def add(a: tuple, b: tuple) -> tuple:
            return a[0] + b[0], a[1] + b[1]

        networks = (learned.where((part >= low) & (part < high)).select("text").mapInArrow(copies, "size long, values binary").rdd
                    .map(lambda row: (row["size"], np.frombuffer(row["values"], np.float32) * np.float64(row["size"]))))
        # As many levels as it takes for every task, and the driver, to add up no more than a few networks.
        levels = max(2, int(np.ceil(np.log(max(networks.getNumPartitions(), 1)) / np.log(MOST_ADDED))))
        size, total = networks.treeAggregate((0, 0.0), add, add, levels)
        if size:
            network.unpack((total / size).astype(np.float32))
    return network


def text_likelihoods(docs: DataFrame, parts: int = 5, held_out: int = 1) -> DataFrame:
    """One row per document: ``doc_id``, ``n_tokens``, ``n_known`` (tokens that occur in the documents
    learned from), ``train_tokens``, and the log10-probability of the text by counts (``base_score``)
    and by the network (``score``).  Documents of the part ``held_out`` are not learned from."""
    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    learned = docs.where(remainder(F.col("doc_id"), parts) != held_out)
    counts = stored(learned.select("text").mapInArrow(count_words, "word long, count long").groupBy("word").agg(F.sum("count").alias("count")), "words")
    size, different = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    ends = counts.where(F.col("word") == int(END)).first()
    common = counts.where(F.col("word") != int(END)).orderBy(F.desc("count"), "word").limit(FREQUENT - 1).toPandas()
    word = np.append(END, common["word"].to_numpy(np.int64))
    count = np.append(ends["count"] if ends else 0, common["count"].to_numpy(np.int64))
    lexicon = Lexicon.of(word, count)
    inside = np.zeros(VOCABULARY + 1)
    inside[:min(len(count), VOCABULARY)] = count[:VOCABULARY]
    outside = size - inside.sum()
    inside[-1] = outside
    network = trained(learned, lexicon, inside)
    base_mass = np.log10(size + 0.5 * (different + 1))
    outside_mass = np.log10(outside + 0.5 * (max(different - VOCABULARY, 0) + 1))

    def rare_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How often each text has each word beyond the common ones; and one row without a word, to
        count equal texts."""
        for batch in blocks(batches, "text"):
            token, first, keys = tokens_of(batch.column("text"))
            rare = np.flatnonzero(~lexicon.find(token)[1])
            text = np.searchsorted(first, rare, side="right") - 1
            order = np.lexsort((token[rare], text))
            token, text = token[rare][order], text[order]
            new = np.flatnonzero((np.diff(token, prepend=0) != 0) | (np.diff(text, prepend=-1) != 0))
            times = np.diff(np.append(new, len(token)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(keys[text[new]], keys)), pa.array(np.append(token[new], keys)),
                 pa.array(np.append(times, np.zeros(len(keys), np.int64)).astype(np.int32))], names=["key", "word", "times"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        logs = np.log10(lexicon.count + 0.5)
        for batch in blocks(batches, "text", SCORE_BYTES):
            token, first, keys = tokens_of(batch.column("text"))
            at, known = lexicon.find(token)
            number = np.where(known, np.minimum(lexicon.number[at], VOCABULARY), VOCABULARY)
            text = np.repeat(np.arange(len(keys)), np.diff(first))
            total = lambda values: np.bincount(text, values, len(keys))
            tokens, log = np.diff(first), np.where(known, logs[at], 0)
            base = total(log) - tokens * base_mass
            own = network.score(number, first) / np.log(10) + total((log - outside_mass) * (number == VOCABULARY))
            seen = total(known & (lexicon.count[at] > 0)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, (keys, tokens, seen, base, own))],
                                             names=["doc_id", "key", "n_tokens", "seen", "base", "own"])

    rare = (docs.select("text").mapInArrow(rare_words, "key long, word long, times int").join(counts, "word", "left").groupBy("key")
            .agg(F.sum(F.col("times") * F.log10(F.coalesce("count", F.lit(0)) + 0.5)).alias("log"),
                 F.sum(F.when(F.col("count") > 0, F.col("times")).otherwise(0)).alias("found"), F.count_if(F.col("times") == 0).alias("texts")))
    scored = docs.mapInArrow(score, f"doc_id {kind}, key long, n_tokens long, seen long, base double, own double")
    log = F.col("log") / F.col("texts")
    return scored.join(rare, "key").select(
        "doc_id", "n_tokens", (F.col("seen") + F.col("found") / F.col("texts")).cast("long").alias("n_known"),
        F.lit(size).cast("long").alias("train_tokens"), (F.col("base") + log).alias("base_score"), (F.col("own") + log).alias("score"))
