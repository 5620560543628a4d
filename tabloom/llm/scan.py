"""Vectorised fingerprints of the words and byte strings in Arrow columns of text.

Fingerprints are polynomial hashes modulo 2**64, taken from prefix sums, so that any
string's fingerprint costs a subtraction and a multiplication. Equal strings have equal
fingerprints; different ones differ but for a chance of about 2**-64 a pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
BYTES = np.random.default_rng(20240901).integers(1, 2**63, 256, dtype=np.uint64)
SLICE_BYTES = 1 << 20


class Powers:
    """Powers of the base and of its inverse, kept for the next slice."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, SLICE_BYTES * 2)
            cls.up, cls.down = (np.full(size, x, np.uint64) for x in (BASE, INVERSE))
            for powers in (cls.up, cls.down):
                powers[0] = 1
                np.multiply.accumulate(powers, out=powers)
        return cls.up[:n], cls.down[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of the hashes over all others."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Slice:
    """Some documents in a row: ids, their bytes one after the other, where each begins, and any further columns."""

    def __init__(self, ids: pa.Array, texts: pa.Array, *others: pa.Array):
        self.others = others
        texts = texts.cast(pa.large_binary())
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        self.ids = np.asarray(ids)
        self.bounds = ends - ends[0]
        buffer = texts.buffers()[2]
        self.data = np.frombuffer(buffer, np.uint8)[ends[0] : ends[-1]] if buffer else np.zeros(0, np.uint8)

    def __len__(self) -> int:
        return len(self.ids)


def slices(batches: Iterator[pa.RecordBatch], most: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut batches of (doc_id, text, ...) into slices of at most so many bytes, or one longer document."""
    for batch in batches:
        if not batch.num_rows:
            continue
        whole = Slice(batch.column(0), batch.column(1))
        first = 0
        while first < len(whole):
            last = max(first + 1, int(np.searchsorted(whole.bounds, whole.bounds[first] + most, "right")) - 1)
            yield Slice(*(c.slice(first, last - first) for c in batch.columns))
            first = last


class Words:
    """The words of a slice: fingerprint, first byte, end, and the index of the first word of each document."""

    def __init__(self, part: Slice, separators: np.ndarray, lower: bool = False):
        """``separators``: 256 booleans, true for bytes that end a word. ``lower``: take A-Z as a-z."""
        data, n = part.data, len(part.data)
        inside = np.zeros(n + 2, bool)
        inside[1:-1] = ~separators[data]
        starts = inside[1:-1] & ~inside[:-2]
        cuts = part.bounds[1:-1]
        cuts = cuts[cuts < n]
        starts[cuts] = inside[1:-1][cuts]
        self.start = np.flatnonzero(starts)
        ends = inside[1:-1] & ~inside[2:]
        before = cuts[cuts > 0] - 1
        ends[before] = inside[1:-1][before]
        self.end = np.flatnonzero(ends) + 1
        table = BYTES.copy()
        if lower:
            table[65:91] = table[97:123]
        up, down = Powers.upto(n + 1)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(table[data] * up[:n], out=sums[1:])
        self.hash = mix((sums[self.end] - sums[self.start]) * down[self.start])
        self.first = np.searchsorted(self.start, part.bounds)
        self.doc = np.repeat(np.arange(len(part)), np.diff(self.first))

    def __len__(self) -> int:
        return len(self.hash)

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Of each run of n words within a document: the index of its first word, and its fingerprint."""
        many = len(self) - n + 1
        if many <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        h = np.zeros(many, np.uint64)
        for i in range(n):
            h = h * np.uint64(BASE) + self.hash[i : i + many]
        at = np.flatnonzero(self.doc[:many] == self.doc[n - 1 :])
        return at, mix(h[at])


def byte_set(pattern_bytes: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(pattern_bytes)] = True
    return out


WHITE = byte_set(b"\x20\x09\x0a\x0b\x0c\x0d")
