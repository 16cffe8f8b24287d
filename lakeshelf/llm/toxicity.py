"""Score texts for toxicity by their nearest labelled examples.

Terms are words and word beginnings of four and five letters, which also catch inflected insults.
From labelled documents come the terms that tell toxic from other texts (chi-square test).  Over
these terms every text is a TF-IDF vector, and its nearest examples by exact cosine vote, each with
its similarity as weight.  The examples lie in an inverted index whose postings are parted into
blocks with their largest weights: blocks are opened in the order of what they could reach, until
none left can beat the nearest found.  A logistic curve, fitted on the examples with each left out of
its own vote, turns votes into probabilities.  The nearest examples are returned as evidence.

At most MOST_EXAMPLES documents per label value are learned from, which bounds the index.

Defined results: texts without any telling term (null and empty ones too) get the share of toxic
documents among such examples; with no toxic example at all every score is 0; each row gives one row;
an empty table gives none; other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from lakeshelf.llm.tables import label_share, labelled_examples, stored
from lakeshelf.llm.words import blocks, hash_spans, mix, words_of

MOST_EXAMPLES = 5_000
MOST_TERMS = 8_192
LEAST_CHI_SQUARE, LEAST_TOXIC = 30.0, 4
NEIGHBOURS = 15
BLOCK, TEXTS = 64, 128  # examples in a block of the index, texts looked up together
# Everything but ASCII letters, digits and bytes of other scripts parts words.
NO_LETTER = np.array([not (chr(b).isalnum() and b < 128 or b >= 128) for b in range(256)])
BEGINNINGS = (4, 5)


def terms_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, term, count) for every different term of every text, ordered by text."""
    words = words_of(column, lower=True, blanks=NO_LETTER)
    hashes = [hash_spans(words.data, words.start, words.length)]
    hashes += [mix(hash_spans(words.data, words.start, np.minimum(words.length, n)), n) for n in BEGINNINGS]
    text, term = np.tile(words.text, len(hashes)), np.concatenate(hashes)
    order = np.lexsort((term, text))
    text, term = text[order], term[order]
    new = np.ones(len(term), bool)
    new[1:] = (term[1:] != term[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    return text[first], term[first].astype(np.int64), np.diff(np.append(first, len(term)))


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and in how many other examples each term occurs."""
    for batch in blocks(batches, "text"):
        text, term, _ = terms_of(batch.column("text"))
        toxic = batch.column("label").to_numpy()[text]
        found, where = np.unique(term, return_inverse=True)
        inside = np.bincount(where, toxic, len(found)).astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(found), pa.array(inside), pa.array(np.bincount(where, minlength=len(found)) - inside)],
            names=["term", "toxic", "other"])


class Vectors:
    """TF-IDF vectors of length 1 over the telling terms."""

    def __init__(self, terms: np.ndarray, idf: np.ndarray):
        order = np.argsort(terms)
        self.terms, self.idf = terms[order], idf[order]

    def of(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        words = words_of(column, lower=True, blanks=NO_LETTER)
        text, found = [], []
        for n in (0, *BEGINNINGS):
            value = hash_spans(words.data, words.start, np.minimum(words.length, n) if n else words.length)
            value = (mix(value, n) if n else value).astype(np.int64)
            at = np.minimum(np.searchsorted(self.terms, value), max(len(self.terms) - 1, 0))
            hit = self.terms[at] == value if len(self.terms) else np.zeros(len(value), bool)
            text.append(words.text[hit])
            found.append(at[hit])
        pair, count = np.unique(np.concatenate(text) * (len(self.terms) + 1) + np.concatenate(found), return_counts=True)
        text, term = pair // (len(self.terms) + 1), pair % (len(self.terms) + 1)
        weight = (1 + np.log(count)) * self.idf[term]
        ends = np.searchsorted(text, np.arange(len(column) + 1))
        for low, high in zip(ends[:-1], ends[1:], strict=True):
            yield term[low:high], weight[low:high] / (np.sqrt((weight[low:high] ** 2).sum()) or 1)


class BlockMaxIndex:
    """Examples in blocks.  A block holds the postings of its terms as a small matrix of weights (term,
    example), and ``most`` the largest weight of every term in every block."""

    def __init__(self, vectors: list[tuple[np.ndarray, np.ndarray]], terms: int):
        self.size, self.blocks = len(vectors), []
        self.most = np.zeros((terms, -(-self.size // BLOCK)))
        for low in range(0, self.size, BLOCK):
            some = vectors[low:low + BLOCK]
            own, row = np.unique(np.concatenate([t for t, _ in some]), return_inverse=True)
            postings = np.zeros((len(own), len(some)))
            postings[row, np.repeat(np.arange(len(some)), [len(t) for t, _ in some])] = np.concatenate([w for _, w in some])
            self.most[own, len(self.blocks)] = postings.max(1)
            self.blocks.append((own, postings))

    def open(self, texts: np.ndarray, chosen: np.ndarray, cosine: np.ndarray) -> None:
        """Fill in the cosines of the chosen blocks (text, block), rounded so that copies tie."""
        for block in np.flatnonzero(chosen.any(0)).tolist():
            own, postings = self.blocks[block]
            rows, low = np.flatnonzero(chosen[:, block]), block * BLOCK
            cosine[rows, low:low + postings.shape[1]] = (texts[rows[:, None], own] @ postings).round(12)

    def nearest(self, vectors: list[tuple[np.ndarray, np.ndarray]], k: int,
                own: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each text the k examples of largest cosine above 0, ties to the earlier.  With ``own``
        the texts are the examples themselves, and each leaves itself out.  The blocks that promise
        most are opened first, then all that could still hold a nearer example.  Only the first ones
        are ranked for the bound, so the time for it does not grow with the number of examples."""
        first = -(-2 * k // BLOCK) + 1
        for low in range(0, len(vectors), TEXTS):
            some = vectors[low:low + TEXTS]
            texts, cosine = np.zeros((len(some), len(self.most))), np.zeros((len(some), len(self.blocks) * BLOCK))
            for row, (terms, weights) in zip(texts, some, strict=True):
                row[terms] = weights
            reach, rows = texts @ self.most, np.arange(len(some))
            best = np.argsort(-reach, axis=1)[:, :first]
            chosen = np.zeros(reach.shape, bool)
            np.put_along_axis(chosen, best, True, 1)
            self.open(texts, chosen, cosine)
            if own:
                cosine[rows, low + rows] = 0
            least = np.zeros(len(some))
            if self.size > k:
                opened = cosine.reshape(len(some), -1, BLOCK)[rows[:, None], best].reshape(len(some), -1)
                least = np.partition(opened, -k, axis=1)[:, -k]
            self.open(texts, ~chosen & (reach > 0) & (reach >= least[:, None] - 1e-9), cosine)
            if own:
                cosine[rows, low + rows] = 0
            for row, bound in zip(cosine, least, strict=True):
                best = np.flatnonzero((row >= bound) & (row > 0))
                best = best[np.argsort(-row[best], kind="stable")[:k]]
                yield best, row[best]


def logistic(vote: np.ndarray, label: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the curve through weighted labels, by Newton's method, kept finite by a
    small penalty."""
    a = np.zeros(2)
    x = np.column_stack((vote, np.ones(len(vote))))
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ a))
        slope = x.T @ (weight * (p - label)) + 0.02 * a
        a = a - np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 0.02 * np.eye(2), slope)
    return float(a[0]), float(a[1])


def toxicity_scores(docs: DataFrame, labels: DataFrame, parts: int = 5, held_out: int = 0) -> DataFrame:
    """One row per document: ``doc_id``, ``score`` (probability of being toxic) and ``evidence``, the
    nearest examples as (doc_id, similarity, toxic).  Labels are learned from documents whose part
    (``tables.remainder``) is not ``held_out``."""
    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    examples = stored(labelled_examples(docs, labels, "toxic", parts, held_out, MOST_EXAMPLES), "examples")
    sizes = dict(examples.groupBy("label").count().collect())
    toxic, other = sizes.get(1, 0), sizes.get(0, 0)
    counts = examples.mapInArrow(count_terms, "term long, toxic long, other long").groupBy("term").agg(
        F.sum("toxic").alias("a"), F.sum("other").alias("b"))
    c, d = toxic - F.col("a"), other - F.col("b")
    off = F.col("a") * d - F.col("b") * c
    chi = (toxic + other) * off * off / ((F.col("a") + F.col("b")) * (c + d) * F.lit(max(toxic * other, 1)).cast("double"))
    telling = (counts.where((F.col("a") >= LEAST_TOXIC) & (off > 0) & (c + d > 0)).withColumn("chi", chi)
               .where(F.col("chi") >= LEAST_CHI_SQUARE).orderBy(F.desc("chi"), "term").limit(MOST_TERMS).collect())
    vectors = Vectors(np.array([r.term for r in telling], np.int64),
                      np.log((1 + toxic + other) / np.array([r.a + r.b for r in telling], float)) + 1)

    def example_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            found = list(vectors.of(batch.column("text")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("label"), pa.array([t for t, _ in found], pa.list_(pa.int64())),
                 pa.array([w for _, w in found], pa.list_(pa.float64()))], names=["doc_id", "label", "terms", "weights"])

    rows = examples.mapInArrow(example_vectors, f"doc_id {kind}, label int, terms array<long>, weights array<double>").collect()
    # Examples with the same strongest term lie together, so blocks differ in what they can reach.
    known = sorted((r for r in rows if r.terms), key=lambda r: (r.terms[int(np.argmax(r.weights))], r.doc_id))
    known_vectors = [(np.array(r.terms), np.array(r.weights)) for r in known]
    index = BlockMaxIndex(known_vectors, len(telling))
    label = np.array([r.label for r in known], float)
    # Sampled examples stand for all labelled documents of their value.
    share = label_share(labels, "toxic", parts, held_out) or 0.0
    stand = np.array([(1 - share) / max(other, 1), share / max(toxic, 1)]) * (toxic + other)

    def vote(near: np.ndarray, cosine: np.ndarray) -> float:
        force = cosine * stand[label[near].astype(int)]
        return float((force * label[near]).sum() / force.sum()) if len(near) else 0.5

    votes = np.array([vote(*found) for found in index.nearest(known_vectors, NEIGHBOURS, own=True)])
    slope, offset = logistic(votes, label, stand[label.astype(int)]) if len(known) else (0.0, 0.0)
    plain = sum(stand[r.label] for r in rows if not r.terms)
    silent = float(sum(stand[1] for r in rows if not r.terms and r.label) / plain) if plain else float(share)
    names = [r.doc_id for r in known]
    evidence_type = pa.list_(pa.struct([("doc_id", to_arrow_type(docs.schema["doc_id"].dataType)), ("similarity", pa.float64()), ("toxic", pa.int32())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            found = list(vectors.of(batch.column("text")))
            near = index.nearest([v for v in found if len(v[0])], NEIGHBOURS)
            scores, evidence = [], []
            for terms, _ in found:
                best, cosine = next(near) if len(terms) else ((), ())
                scores.append(1 / (1 + np.exp(-(slope * vote(best, cosine) + offset))) if len(terms) else silent)
                evidence.append([{"doc_id": names[i], "similarity": float(c), "toxic": int(label[i])} for i, c in zip(best[:3], cosine[:3])])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64()), pa.array(evidence, evidence_type)],
                                             names=["doc_id", "score", "evidence"])

    return docs.mapInArrow(score, f"doc_id {kind}, score double, evidence array<struct<doc_id: {kind}, similarity: double, toxic: int>>")
