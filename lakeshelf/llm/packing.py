"""Pack tokenised documents into fixed-length training sequences with hardly any padding.

Every document becomes its byte-pair ids followed by one separator id.  Full windows of a long
document are sequences of their own; what remains of it, and every shorter document, goes to an
open window by the online sum-of-squares rule: of all fill levels that have room, take the one
that leaves the smallest sum of squared counts of partly filled windows.  The counts per level are
one small array, so placing a document costs the same however many windows are open.

Each partition packs its own documents as they come, without a shuffle, and keeps only the ids of
its open windows.  At its end the few windows still open are filled up by cutting documents from
the emptiest ones, and the last rest is dealt out to sequences whose lengths are powers of two,
which need no padding.

Defined results: a null or empty text is its separator alone; rows with equal or null ids are
packed each for itself; an empty table gives no pieces; other columns are not read.
"""

from __future__ import annotations

import base64
import json
import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from lakeshelf.llm.words import blocks

WINDOW = 1024
SEPARATOR = 0
# How byte-level vocabularies of this family split a text before merging bytes; the possessive
# form of the usual pattern, which matches the same pieces faster.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
FLUSH_ROWS = 20_000


def default_ranks() -> str:
    """The rank file of the 50k byte-level vocabulary in the folder TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def read_ranks(path: str) -> list[bytes]:
    """Tokens by id, from lines of a base64 token and its id."""
    with open(path, "rb") as file:
        pairs = [line.split() for line in file if line.strip()]
    return [base64.b64decode(token) for token, _ in sorted(pairs, key=lambda p: int(p[1]))]


def added_tokens(path: str) -> dict[str, int]:
    """Ids of the tokens that the tokenizer file beside a rank file, if there is one, adds to it."""
    path = os.path.splitext(path)[0] + ".json"
    if not os.path.exists(path):
        return {}
    with open(path, encoding="utf-8") as file:
        return {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}


def encoder(tokens: list[bytes], added: dict[str, int] | None = None):
    import tiktoken

    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, special_tokens=added or {},
                             mergeable_ranks={token: i for i, token in enumerate(tokens)})


class Packer:
    """Places pieces (document, start, ids, document length) into windows of one partition."""

    def __init__(self, window: int = WINDOW):
        self.window = window
        self.levels = np.zeros(window + 1, np.int64)  # open windows by how full they are
        self.open: dict[int, list[list]] = defaultdict(list)

    def place(self, document, ids: np.ndarray) -> Iterator[list]:
        """Yield each window that the document completes, as a list of its pieces."""
        whole = len(ids) - len(ids) % self.window
        for start in range(0, whole, self.window):
            yield [(document, start, ids[start:start + self.window], len(ids))]
        size = len(ids) - whole
        if not size:
            return
        room = self.window - size
        # What the sum of squares gains when a window moves from level h to h + size, less a
        # constant.  Level 0 stands for a new window; a full window no longer counts.
        change = 2 * (self.levels[size:] - self.levels[:room + 1])
        change[self.levels[:room + 1] == 0] = np.iinfo(np.int64).max
        change[room] -= self.levels[room] > 0
        change[0] = 2 * self.levels[size] - 1
        level = room - int(np.argmin(change[::-1]))  # ties go to the fullest window
        pieces = []
        if level:
            pieces = self.open[level].pop()
            self.levels[level] -= 1
        pieces.append((document, whole, ids[whole:], len(ids)))
        if level + size == self.window:
            yield pieces
        else:
            self.open[level + size].append(pieces)
            self.levels[level + size] += 1

    def finish(self) -> Iterator[list]:
        """Close the open windows: the fullest are topped up with cuts from the emptiest."""
        left = [(level, pieces) for level in sorted(self.open, reverse=True) for pieces in self.open[level]]
        kept = sum(level for level, _ in left) // self.window
        spare = [piece for _, pieces in left[kept:] for piece in pieces]

        def take(size: int) -> Iterator[tuple]:
            while size:
                document, start, ids, total = spare.pop()
                if len(ids) > size:
                    spare.append((document, start + size, ids[size:], total))
                    ids = ids[:size]
                size -= len(ids)
                yield document, start, ids, total

        for level, pieces in left[:kept]:
            yield pieces + list(take(self.window - level))
        rest = sum(len(piece[2]) for piece in spare)
        while rest:
            size = min(1 << rest.bit_length() - 1, self.window)
            yield list(take(size))
            rest -= size


def pack_documents(docs: DataFrame, ranks: str | None = None, window: int = WINDOW,
                   separator: int = SEPARATOR, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """One row per piece of a document: its id, ``start`` (ids of the document before the piece),
    ``ids`` (little-endian unsigned 32-bit), ``doc_tokens`` (separator included), ``sequence_id``
    and ``offset`` in that sequence.  ``ranks`` is the path of a byte-level rank file."""
    ranks = ranks or default_ranks()
    tokens, added = read_ranks(ranks), added_tokens(ranks)
    kept = docs.select(id_column, text_column)
    schema = T.StructType([
        kept.schema[id_column], T.StructField("start", T.LongType()), T.StructField("ids", T.BinaryType()),
        T.StructField("doc_tokens", T.LongType()), T.StructField("sequence_id", T.LongType()),
        T.StructField("offset", T.LongType()),
    ])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = encoder(tokens, added).encode, Packer(window)
        sequence, rows, kind = TaskContext.get().partitionId() << 33, [], None

        def add(pieces: list) -> None:
            nonlocal sequence
            offset = 0
            for document, start, ids, total in pieces:
                rows.append((document, start, ids.tobytes(), total, sequence, offset))
                offset += len(ids)
            sequence += 1

        def flush() -> pa.RecordBatch:
            types = [kind, pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            columns = [pa.array(column, t) for column, t in zip(zip(*rows), types, strict=True)]
            rows.clear()
            return pa.RecordBatch.from_arrays(columns, names=schema.names)

        for batch in blocks(batches, text_column):
            kind = batch.column(id_column).type
            for document, text in zip(batch.column(id_column).to_pylist(), batch.column(text_column).to_pylist(), strict=True):
                ids = np.array([*encode(text or "", allowed_special="all"), separator], "<u4")
                for pieces in packer.place(document, ids):
                    add(pieces)
                if len(rows) >= FLUSH_ROWS:
                    yield flush()
        for pieces in packer.finish():
            add(pieces)
        if rows:
            yield flush()

    return kept.mapInArrow(pack, schema)
