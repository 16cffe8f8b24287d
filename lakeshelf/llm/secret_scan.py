"""Find credentials in texts, with a trigram index that spares most texts the expensive patterns.

From each rule's regular expression follows a Boolean query over trigrams: every text that matches
must hold all trigrams of at least one spelling of the rule's fixed parts.  Each block of texts gets
an inverted index of the trigrams that any rule asks for; postings are intersected and united as the
queries say, and only the texts that remain are searched with the expression itself.  A rule without
a fixed part of three characters searches every text.

Matches are leftmost and do not overlap within a rule; a match whose secret is shorter than the rule
asks for is dropped after it was found.  Defined results: a null or empty text has no spans; every
row gives one row, repeated rows as well; an empty table gives none; other columns are not read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lakeshelf.llm.words import LOWER, blocks, text_bytes


@dataclass(frozen=True)
class Rule:
    kind: str
    pattern: str
    group: int = 0  # the part that must have the least length
    least: int = 1


RULES = [
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("repository_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
]
# A fixed part with more spellings than this is cut where it grows too wide.
MOST_SPELLINGS = 64

# Alternatives, each a set of trigrams that must all be there; a query asks for one of each clause.
Clause = list[frozenset[bytes]]


def trigram_query(pattern: str) -> list[Clause]:
    """What every match of the expression must contain, in lower case."""
    clauses: list[Clause] = []

    def close(spellings: set[str]) -> None:
        texts = [s.encode().translate(LOWER.tobytes()) for s in spellings]
        if min(map(len, texts)) >= 3:
            clauses.append([frozenset(t[i:i + 3] for i in range(len(t) - 2)) for t in texts])

    def spellings_of(node) -> set[str] | None:
        """All texts that a part can match, if they are few."""
        kind, value = str(node[0]), node[1]
        if kind == "LITERAL":
            return {chr(value)}
        if kind == "IN":
            return {chr(v) for k, v in value if str(k) == "LITERAL"} if all(str(k) == "LITERAL" for k, _ in value) else None
        if kind == "SUBPATTERN":
            return sequence(value[-1])
        if kind == "BRANCH":
            found = [sequence(branch) for branch in value[1]]
            return None if None in found else set().union(*found)
        if kind == "MAX_REPEAT" and value[1] == 1:
            found = sequence(value[2])
            return None if found is None else found | ({""} if value[0] == 0 else set())
        return None

    def sequence(nodes) -> set[str] | None:
        found = {""}
        for node in nodes:
            more = spellings_of(node)
            if more is None or len(found) * len(more) > MOST_SPELLINGS:
                return None
            found = {a + b for a, b in product(found, more)}
        return found

    run = {""}
    for node in re._parser.parse(pattern):
        more = spellings_of(node)
        if more is None or len(run) * len(more) > MOST_SPELLINGS:
            close(run)
            run = {""} if more is None else more
        else:
            run = {a + b for a, b in product(run, more)}
    close(run)
    return clauses


class TrigramIndex:
    """Which texts of a block hold which of the wanted trigrams."""

    def __init__(self, wanted: set[bytes]):
        self.number = {gram: i + 1 for i, gram in enumerate(sorted(wanted))}
        self.lookup = np.zeros(1 << 24, np.uint16)
        for gram, i in self.number.items():
            self.lookup[int.from_bytes(gram, "big")] = i

    def read(self, column: pa.Array) -> None:
        data, at = text_bytes(column)
        data, self.texts = LOWER[data].astype(np.int32), np.arange(len(column))
        gram = self.lookup[data[:-2] << 16 | data[1:-1] << 8 | data[2:]]
        place = np.flatnonzero(gram)
        text = np.searchsorted(at, place, side="right") - 1
        pairs = np.unique(gram[place].astype(np.int64) * len(column) + text)
        first = np.searchsorted(pairs, np.arange(len(self.number) + 2) * len(column))
        self.postings = [pairs[a:b] % len(column) for a, b in zip(first[:-1], first[1:], strict=True)]

    def candidates(self, query: list[Clause]) -> np.ndarray:
        found = self.texts
        for clause in query:
            either = np.zeros(0, np.int64)
            for grams in clause:
                both = found
                for gram in grams:
                    both = np.intersect1d(both, self.postings[self.number[gram]], assume_unique=True)
                either = np.union1d(either, both)
            found = either
        return found


def find_secrets(docs: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """One row per document: ``doc_id`` and ``spans``, an array of (kind, start, end) in code
    points, end exclusive, ordered by start and then as the rules are listed."""
    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    queries = [trigram_query(rule.pattern) for rule in rules]
    spans_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = TrigramIndex({g for query in queries for clause in query for grams in clause for g in grams})
        searches = [re.compile(rule.pattern, re.ASCII).finditer for rule in rules]
        for batch in blocks(batches, "text"):
            column = batch.column("text")
            index.read(column)
            texts, spans = column.to_pylist(), [[] for _ in range(len(batch))]
            for order, (rule, query, search) in enumerate(zip(rules, queries, searches, strict=True)):
                for i in index.candidates(query).tolist():
                    for match in search(texts[i] or ""):
                        if len(match[rule.group]) >= rule.least:
                            spans[i].append((match.start(), order, match.end()))
            rows = [[{"kind": rules[order].kind, "start": start, "end": end} for start, order, end in sorted(found)] for found in spans]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, spans_type)], names=["doc_id", "spans"])

    return docs.mapInArrow(scan, f"doc_id {kind}, spans array<struct<kind: string, start: long, end: long>>")
