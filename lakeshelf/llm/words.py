"""The words of a whole column of texts as numpy arrays, without a Python object per word.

A word is a run of bytes other than the six ASCII blanks (space, tab, newline, vertical tab, form
feed, carriage return).  Texts come as Arrow columns; a null text has no words.  Work goes in
blocks of a few megabytes, so memory does not depend on how many rows a batch holds; one text
longer than a block makes a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLANKS = np.zeros(256, bool)
BLANKS[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BLOCK_BYTES = 4 << 20
# Words are hashed byte by byte up to this length; longer ones get a digest of all their bytes.
STEPWISE_BYTES = 48
# Offset and prime of the 64-bit FNV-1a hash.
HASH_START, HASH_PRIME = np.uint64(14695981039346656037), np.uint64(1099511628211)


@dataclass
class Words:
    """Words of a block of texts: word ``i`` is ``data[start[i]:start[i] + length[i]]``, and text
    ``d`` has the words from ``first[d]`` up to ``first[d + 1]``."""

    data: np.ndarray
    start: np.ndarray
    length: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text(self) -> np.ndarray:
        """The index of each word's text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and where each text starts (one more entry than texts)."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[at[0]:at[-1]], at - at[0]


def blocks(batches: Iterator[pa.RecordBatch], column: str, most: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices whose texts hold at most so many bytes, or a single text."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, low = np.cumsum(size, dtype=np.int64), 0
        while low < len(ends):
            before = ends[low - 1] if low else 0
            high = max(low + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(low, high - low)
            low = high


def words_of(column: pa.Array, lower: bool = False, blanks: np.ndarray = BLANKS) -> Words:
    """``blanks`` marks the byte values that part words."""
    data, at = text_bytes(column)
    if lower:
        data = LOWER[data]
    solid = np.zeros(len(data) + 2, bool)
    solid[1:-1] = ~blanks[data]
    edge = np.zeros(len(data) + 1, bool)  # a text starts here, so a word ends before
    edge[at] = True
    start = np.flatnonzero(solid[1:] & (~solid[:-1] | edge))
    stop = np.flatnonzero(solid[:-1] & (~solid[1:] | edge))
    return Words(data, start, stop - start, np.searchsorted(start, at))


def hash_spans(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, the same on every machine."""
    short = np.minimum(length, STEPWISE_BYTES + 1).astype(np.uint8)
    order = np.argsort(short, kind="stable")
    at, size = start[order], short[order]
    value = np.full(len(start), HASH_START)
    for k in range(min(int(size[-1]) if len(size) else 0, STEPWISE_BYTES)):
        low = np.searchsorted(size, k, side="right")
        value[low:] = (value[low:] ^ data[at[low:] + k]) * HASH_PRIME
    for i in range(np.searchsorted(size, STEPWISE_BYTES, side="right"), len(size)):
        whole = data[at[i]:at[i] + length[order[i]]].tobytes()
        value[i] = int.from_bytes(blake2b(whole, digest_size=8).digest(), "little")
    out = np.empty_like(value)
    out[order] = value
    return mix(out)


def mix(value: np.ndarray, salt: int = 0) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64); ``salt`` gives other values."""
    value = value + np.uint64((salt + 1) * 0x9E3779B97F4A7C15 % 2**64)
    value = (value ^ (value >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    value = (value ^ (value >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return value ^ (value >> np.uint64(31))


def uniform(value: np.ndarray) -> np.ndarray:
    """Hashes as numbers over 0 and up to 1."""
    return ((value >> np.uint64(11)).astype(np.float64) + 1) / 2**53
