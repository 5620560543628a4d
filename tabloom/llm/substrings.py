"""Removing long byte strings that occur more than once in a corpus.

The method is prefix doubling, as in building a suffix array: positions are ranked by the
string of some length that starts there, and positions whose rank is unique drop out before
the length is doubled. Here a rank is a fingerprint, since only equality matters.

A string of the full length holds many strings of half the length. The one among them with
the smallest fingerprint is its anchor; equal strings have equal anchors at equal places.
So the first round ranks anchors only, one position in fifty, and each speaks for the run of
full strings that it anchors. Runs that repeat as a whole are settled there. Only where an
anchor repeats but its run doesn't, as at the edges of a copied passage, does the second
round rank every position, by the pair of half-length ranks at offsets 0 and half.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tabloom.llm import tables
from tabloom.llm.scan import BASE, BYTES, Powers, Slice, mix, slices

LENGTH = 200


class Ranks:
    """Ranks of the byte strings of a slice."""

    def __init__(self, part: Slice):
        n = len(part.data)
        self.up, self.down = Powers.upto(n + 1)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(BYTES[part.data] * self.up[:n], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start])

    def all(self, length: int) -> np.ndarray:
        """The rank of the string of this length at every position that has room for one."""
        return mix((self.sums[length:] - self.sums[:-length]) * self.down[: len(self.sums) - length])


def pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The rank of a string from the ranks of its halves."""
    return mix(first * np.uint64(BASE) + second)


def anchors(half: np.ndarray, many: int) -> np.ndarray:
    """Of each position, the one with the smallest rank among it and the next ``many - 1``; the first of equals."""
    bits = np.uint64(len(half).bit_length())
    low = (np.uint64(1) << bits) - np.uint64(1)
    best = (half & ~low) | np.arange(len(half), dtype=np.uint64)
    width = 1
    while width * 2 <= many:
        best = np.minimum(best[:-width], best[width:])
        width *= 2
    if width < many:
        best = np.minimum(best[: len(best) - (many - width)], best[many - width :])
    return (best & low).astype(np.int64)


def anchored_runs(docs: DataFrame, length: int) -> DataFrame:
    """(seed, run, doc_id, at, more, times): runs of full strings with one anchor.

    The run has the strings that start at ``at`` and the ``more`` positions after it. ``seed``
    is the anchor's rank and ``run`` that of the run's whole text and the anchor's place in it.
    Equal runs that meet within a slice are settled there: one of them goes on with ``times``
    2, and a row with ``times`` 0 tells of each place.
    """
    half = length // 2

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            if len(part.data) < length:
                continue
            ranks = Ranks(part)
            by_half = ranks.all(half)
            anchor = anchors(by_half, half + 1)
            doc = np.repeat(np.arange(len(part)), np.diff(part.bounds))[: len(anchor)]
            room = np.arange(len(anchor)) + length <= part.bounds[1:][doc]
            new = np.ones(len(anchor), bool)
            new[1:] = (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1])
            at = np.flatnonzero(new & room)
            if not len(at):
                continue
            turns = np.flatnonzero(new | ~room)
            ends = np.append(turns, len(anchor))[np.searchsorted(turns, at, "right")]
            more = ends - at - 1
            seed = by_half[anchor[at]]
            run = mix(ranks.of(at, at + more + length) + (anchor[at] - at).astype(np.uint64) * np.uint64(BASE) + more.astype(np.uint64))
            owner = doc[at]
            _, first, group, times = np.unique(run, return_index=True, return_inverse=True, return_counts=True)
            twice = times[group] > 1
            spread = mix(np.flatnonzero(twice).astype(np.uint64) + seed[twice])
            take = lambda x: np.concatenate([x[first], x[twice]])
            yield pa.record_batch(
                {
                    "seed": np.concatenate([seed[first], spread]).view(np.int64),
                    "run": np.concatenate([run[first], spread]).view(np.int64),
                    "doc_id": part.ids[take(owner)],
                    "at": take(at - part.bounds[owner]).astype(np.int32),
                    "more": take(more).astype(np.int16),
                    "times": np.concatenate([np.minimum(times, 2), np.zeros(twice.sum(), np.int64)]).astype(np.int8),
                }
            )

    return docs.mapInArrow(find, "seed long, run long, doc_id long, at int, more short, times byte")


def repeated_runs(docs: DataFrame, length: int) -> DataFrame:
    """(doc_id, at, more) of runs of positions at which a string starts that also starts elsewhere."""
    runs = anchored_runs(docs, length)
    same_seed, same_run = Window.partitionBy("seed"), Window.partitionBy("seed", "run")
    counted = (
        runs.withColumn("seeds", F.sum("times").over(same_seed))
        .where("times = 0 or seeds > 1")
        .withColumn("copies", F.sum("times").over(same_run))
        .withColumn("lead", F.row_number().over(same_run.orderBy("doc_id", "at")) == 1)
        .withColumn("fewest", F.min("copies").over(same_seed))
    )
    # of runs whose anchor also has an unmatched run, one of each kind goes on to the second round
    doubled = (F.col("fewest") == 1) & F.col("lead") & (F.col("times") > 0)
    settled = (F.col("times") == 0) | (F.col("copies") > 1)
    counted = tables.written(
        counted.select("doc_id", "at", "more", settled.alias("settled"), doubled.alias("doubled"), F.least(F.col("copies"), F.lit(2)).cast("byte").alias("copies"))
        .where("settled or doubled")
    )
    return counted.where("settled").select("doc_id", "at", "more").union(repeated_starts(docs, counted.where("doubled"), length))


def repeated_starts(docs: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """(doc_id, at, more) of the single positions within some runs whose full string also starts at another of them."""
    half = length // 2
    wanted = runs.groupBy("doc_id").agg(F.collect_list(F.struct("at", "more", "copies")).alias("runs"))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            begun = 0
            for part in slices(iter([batch])):
                lists = batch.column(2).slice(begun, len(part))
                begun += len(part)
                at, more, copies = (x.to_numpy().astype(np.int64) for x in lists.flatten().flatten())
                at = at + np.repeat(part.bounds[:-1], lists.value_lengths().to_numpy())
                owner = np.repeat(np.arange(len(part)), lists.value_lengths().to_numpy())
                each = more + 1
                start = np.repeat(at - np.cumsum(each) + each, each) + np.arange(each.sum())
                by_half = Ranks(part).all(half)
                owner = np.repeat(owner, each)
                yield pa.record_batch(
                    {
                        "rank": pair(by_half[start], by_half[start + half]).view(np.int64),
                        "doc_id": part.ids[owner],
                        "at": (start - part.bounds[owner]).astype(np.int32),
                        "copies": np.repeat(copies, each).astype(np.int8),
                    }
                )

    ranked = docs.join(wanted, "doc_id").mapInArrow(rank, "rank long, doc_id long, at int, copies byte")
    found = ranked.withColumn("all", F.sum("copies").over(Window.partitionBy("rank"))).where("all > 1 and copies = 1")
    return found.select("doc_id", "at", F.lit(0).cast("short").alias("more"))


def drop_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) of every document.

    Each byte covered by a string of ``length`` bytes that also starts anywhere else is removed;
    ``n_spans`` counts the runs of removed bytes, and ``kept`` is what is left, in bytes, since
    a cut can fall inside a character. Strings are judged on the input. A null text is empty;
    rows without a doc_id are left out; repeated rows are copies of each other, and other rows
    that share a doc_id are documents of their own.
    """
    own = F.when(F.col("version") == 0, F.col("doc_id")).otherwise(F.xxhash64("doc_id", "version"))
    docs = tables.told_apart(docs).select("doc_id", "text", own.alias("row"))
    runs = repeated_runs(docs.select(F.col("row").alias("doc_id"), "text"), length)
    cuts = runs.groupBy(F.col("doc_id").alias("row")).agg(F.collect_list(F.struct("at", "more")).alias("cuts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, runs in zip(batch.column(1).cast(pa.large_binary()), batch.column(2)):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                edges = np.zeros(len(data) + 1, np.int64)
                if runs.is_valid:
                    at, more = (x.to_numpy().astype(np.int64) for x in runs.values.flatten())
                    np.add.at(edges, at, 1)
                    np.add.at(edges, at + more + length, -1)
                gone = np.cumsum(edges)[:-1] > 0
                spans = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[:1].sum())
                rows.append((len(data), int(gone.sum()), spans, data[~gone].tobytes() if spans else text.as_py()))
            columns = zip(*rows) if rows else [()] * 4
            types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.record_batch([batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types))], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return docs.join(cuts, "row", "left").select("doc_id", "text", "cuts").mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def distinct_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each row of the documents table, as counts and a checksum."""
    kept = drop_repeats(tables.read(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
