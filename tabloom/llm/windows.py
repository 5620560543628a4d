"""Removing passages that an earlier document already has.

A passage counts from 13 words on. A count-min sketch of all windows of 13 words rules out
those that occur once; only the rest are grouped by their fingerprint to find the first
document of each.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tabloom.llm import sketch, tables
from tabloom.llm.scan import BASE, WHITE, Words, mix, slices

WIDTH = 13


def later_windows(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """(doc_id, version, at) of each window of words whose sequence also starts in a document with a smaller id.

    ``docs`` has the columns doc_id, text and version, which tells rows of one doc_id apart.
    Equal windows that meet within a slice of documents are settled there, and only the one in
    the smallest document goes on, so that a window in a third of all documents is grouped as
    one row for each slice.
    """
    seen = sketch.repeated(docs, lambda part: Words(part, WHITE).grams(width)[1])

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words = Words(part, WHITE)
            at, h = words.grams(width)
            maybe = sketch.marked(seen.value, h)
            at, h = at[maybe], h[maybe]
            order = np.lexsort((part.ids[words.doc[at]], h))
            at, h = at[order], h[order]
            doc = words.doc[at]
            ids, at = part.ids[doc], at - words.first[doc]
            new = np.ones(len(h), bool)
            new[1:] = h[1:] != h[:-1]
            least = ids[np.flatnonzero(new)][np.cumsum(new) - 1] if len(h) else ids
            later = ids > least
            # settled windows need no partner: document and place, mixed, spread them over the tasks
            h[later] = mix(ids[later].astype(np.uint64) * np.uint64(BASE) + at[later].astype(np.uint64))
            versions = part.others[0].to_numpy()[doc]
            yield pa.record_batch({"h": h.view(np.int64), "doc_id": ids, "version": versions, "at": at.astype(np.int32), "later": later})

    rows = docs.mapInArrow(candidates, "h long, doc_id long, version int, at int, later boolean")
    first = F.min("doc_id").over(Window.partitionBy("h", "later"))
    return rows.withColumn("first", first).where("later or first < doc_id").select("doc_id", "version", "at")


def keep_first(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """(doc_id, n_words, n_removed, text): each document without the words of passages that an earlier one has.

    Words are runs of characters other than ASCII white space; those kept are joined by one
    space. Windows are judged on the input, not on what is left. A null text has no words;
    rows without a doc_id are left out. Rows of one doc_id, equal or not, don't count against
    each other, as none has the smaller id.
    """
    docs = tables.told_apart(docs)
    cuts = later_windows(docs, width).groupBy("doc_id", "version").agg(F.collect_list("at").alias("cuts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            starts = batch.column(2)
            for i, text in enumerate(batch.column(1).cast(pa.large_binary())):
                words = text.as_py().split()
                removed = 0
                if starts[i].is_valid:
                    edges = np.zeros(len(words) + 1, np.int64)
                    at = np.unique(starts[i].values.to_numpy())
                    edges[at] += 1
                    edges[at + width] -= 1
                    keep = np.cumsum(edges[:-1]) == 0
                    removed = len(words) - int(keep.sum())
                    out.append((len(words), removed, b" ".join(itertools.compress(words, keep.tolist()))))
                else:
                    out.append((len(words), removed, b" ".join(words)))
            n, removed, kept = zip(*out) if out else ((), (), ())
            yield pa.record_batch(
                {"doc_id": batch.column(0), "n_words": pa.array(n, pa.int64()), "n_removed": pa.array(removed, pa.int64()), "text": pa.array(kept, pa.binary()).cast(pa.string())}
            )

    return docs.join(cuts, ["doc_id", "version"], "left").select("doc_id", "text", "cuts").mapInArrow(cut, "doc_id long, n_words long, n_removed long, text string")


def distinct_windows(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each row of the documents table, as counts and a checksum."""
    kept = keep_first(tables.read(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
