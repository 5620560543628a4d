"""A count-min sketch that tells which fingerprints may occur more than once in a corpus.

Counts stop at two, so the merged sketch is one bit a cell: set if the cell was hit twice.
Its size is fixed: 64 MB at most reach the driver and each executor, whatever the corpus. A
fingerprint that repeats always has its bit set. One that doesn't may share a cell; that
grows with the corpus and costs the later exact step work, but never a result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.llm.scan import Slice, slices

CELL_BITS, SLOT_BITS = 29, 16
SLOTS = 1 << (CELL_BITS - SLOT_BITS)
FLUSH = 1 << 22
#: Parts in which the driver fetches the bit map, and the least number of tasks that merge it.
PARTS = 16
#: Cells that tell common fingerprints from rare ones, and how many of them make a row when they are added up.
LEVELS, LEVEL_ROW = 1 << 18, 1 << 10


def cells(fingerprints: np.ndarray) -> np.ndarray:
    return (fingerprints >> np.uint64(64 - CELL_BITS)).astype(np.uint32)


def packed(offsets: np.ndarray) -> bytes:
    """Sorted offsets as the steps between them: all low bytes, then the high ones, which are mostly 0 and so compress well."""
    return np.diff(offsets, prepend=np.uint16(0)).view(np.uint8).reshape(-1, 2).T.tobytes()


def unpacked(steps: bytes) -> np.ndarray:
    low_high = np.frombuffer(steps, np.uint8).reshape(2, -1)
    return np.cumsum(np.ascontiguousarray(low_high.T).view(np.uint16).ravel(), dtype=np.uint16)


def partial(found: list[np.ndarray]) -> pa.RecordBatch:
    """The cells hit by some fingerprints: by slot, those hit once and those hit more often, as offsets in the slot."""
    hit, times = np.unique(np.concatenate(found), return_counts=True)
    cuts = np.searchsorted(hit, np.arange(SLOTS + 1, dtype=np.uint64) << np.uint64(SLOT_BITS))
    slots = np.flatnonzero(np.diff(cuts))
    low, twice = hit.astype(np.uint16), times > 1
    pieces = [slice(cuts[s], cuts[s + 1]) for s in slots]
    return pa.record_batch(
        {
            "slot": pa.array(slots, pa.int32()),
            "once": pa.array([packed(low[p][~twice[p]]) for p in pieces], pa.binary()),
            "twice": pa.array([packed(low[p][twice[p]]) for p in pieces], pa.binary()),
        }
    )


def merged(pieces: DataFrame, least: int) -> Broadcast:
    """The bit map of all cells hit so many times, one or two, at every executor."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, np.ndarray] = {}
        for batch in batches:
            for slot, once, twice in zip(*(c.to_pylist() for c in batch.columns)):
                have = counts.setdefault(slot, np.zeros(1 << SLOT_BITS, np.uint8))
                once = unpacked(once)
                have[once] = np.minimum(have[once] + 1, 2)
                have[unpacked(twice)] = 2
        for slot, have in counts.items():
            if (have >= least).any():
                yield pa.record_batch({"slot": pa.array([slot], pa.int32()), "bits": pa.array([np.packbits(have >= least).tobytes()], pa.binary())})

    # partial counts grow with the corpus, so they are merged by as many tasks as any shuffle has
    tasks = max(PARTS, int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    slots = pieces.repartition(tasks, "slot").mapInArrow(merge, "slot int, bits binary").repartition(PARTS, "slot")
    bits = np.zeros((SLOTS, (1 << SLOT_BITS) // 8), np.uint8)
    for row in slots.toLocalIterator():  # a part at a time, as the driver holds the bit map besides
        bits[row.slot] = np.frombuffer(row.bits, np.uint8)
    return pieces.sparkSession.sparkContext.broadcast(bits.ravel())


def repeated(docs: DataFrame, fingerprints: Callable[[Slice], np.ndarray]) -> Broadcast:
    """Which fingerprints, of those that the function makes from (doc_id, text), may occur more than once."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n = [], 0
        for part in slices(batches):
            found.append(cells(fingerprints(part)))
            n += len(found[-1])
            if n >= FLUSH:
                yield partial(found)
                found, n = [], 0
        if n:
            yield partial(found)

    return merged(docs.mapInArrow(count, "slot int, once binary, twice binary"), 2)


def present(fingerprints: DataFrame) -> Broadcast:
    """Which fingerprints may be in a column of them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield partial([cells(batch.column(0).to_numpy().view(np.uint64))])

    return merged(fingerprints.mapInArrow(count, "slot int, once binary, twice binary"), 1)


def marked(sketch: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    """Whether each fingerprint's bit is set."""
    at = cells(fingerprints)
    return (sketch[at >> np.uint32(3)] >> (np.uint32(7) - (at & np.uint32(7))).astype(np.uint8)) & 1 > 0


def levels(docs: DataFrame, fingerprints: Callable[[Slice], np.ndarray]) -> Broadcast:
    """How common fingerprints are: for each of ``LEVELS`` cells, the binary logarithm of how many fall into it.

    A common fingerprint always has a high level; a rare one may share its cell. Each task adds
    up its own documents first and passes on 1 MB at most.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hits = np.zeros(LEVELS, np.int64)
        for part in slices(batches):
            hits += np.bincount(level_cells(fingerprints(part)), minlength=LEVELS)
        rows = hits.reshape(-1, LEVEL_ROW)
        used = np.flatnonzero(rows.any(axis=1))
        yield pa.record_batch({"row": pa.array(used, pa.int32()), "hits": pa.array([rows[r].astype(np.uint32).tobytes() for r in used], pa.binary())})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, hits in zip(*(c.to_pylist() for c in batch.columns)):
                total[row] = total.get(row, 0) + np.frombuffer(hits, np.uint32).astype(np.int64)
        logs = [np.frexp(hits.astype(float))[1].astype(np.uint8).tobytes() for hits in total.values()]
        yield pa.record_batch({"row": pa.array(list(total), pa.int32()), "levels": pa.array(logs, pa.binary())})

    counted = docs.mapInArrow(count, "row int, hits binary").repartition("row").mapInArrow(add, "row int, levels binary")
    out = np.zeros((LEVELS // LEVEL_ROW, LEVEL_ROW), np.uint8)
    for row in counted.collect():  # a byte a cell
        out[row.row] = np.frombuffer(row.levels, np.uint8)
    return docs.sparkSession.sparkContext.broadcast(out.ravel())


def level_cells(fingerprints: np.ndarray) -> np.ndarray:
    return (fingerprints & np.uint64(LEVELS - 1)).astype(np.int64)
