"""Ranked lexical search: the documents that match each item best, exactly.

Every document becomes a vector of impacts, one for each item term it has; its score is the
sum of those the item asks for. The table of vectors is searched a shard at a time. There,
each term's posting list is clustered by the likeness of its documents, and each block of it
keeps the largest impact at every coordinate. A block is skipped only if even those maxima
don't add up to the item's worst result so far, so nothing that belongs to the best is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tabloom.llm import tables
from tabloom.llm.scan import Words, byte_set, slices

BEST = 50
SEPARATORS = byte_set(bytes(i for i in range(128) if not chr(i).isalnum()))
#: Item terms looked for in one pass over the documents; more items take more passes.
PASS_TERMS = 1 << 20
#: Terms of the items that are searched together, cells of a shard (documents by terms), and postings to a block.
GROUP_TERMS, CELLS, BLOCK = 1 << 12, 1 << 23, 16
#: Dimensions in which the likeness of documents is measured.
DIRECTIONS = 32
#: One document in so many is searched first, to know early what can't be among the best.
FIRST_LOOK = 32
#: Documents to a task of the search.
TASK_DOCS = 1 << 14


def item_terms(items: DataFrame) -> DataFrame:
    """(item_id, terms): fingerprints of the different terms of each item. Rows that share an id are one item."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words = Words(part, SEPARATORS, lower=True)
            lists = pa.ListArray.from_arrays(pa.array(words.first, pa.int32()), pa.array(words.hash.view(np.int64)))
            yield pa.record_batch({"item_id": pa.array(part.ids, pa.int64()), "terms": lists})

    rows = tables.texts(items.select(F.col("item_id").alias("doc_id"), "text")).mapInArrow(read, "item_id long, terms array<long>")
    return rows.groupBy("item_id").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms")).where("size(terms) > 0")


def passes(items: DataFrame) -> Iterator[list[tuple[int, np.ndarray]]]:
    """The items in batches of bounded size."""
    batch, size = [], 0
    for row in items.toLocalIterator():
        batch.append((row.item_id, np.array(row.terms, np.int64).view(np.uint64)))
        size += len(row.terms)
        if size >= PASS_TERMS:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def vectors(docs: DataFrame, known: np.ndarray) -> DataFrame:
    """(doc_id, n, terms, times): each document's number of terms, and which known ones it has how often."""
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = shared.value
        for part in slices(batches):
            words = Words(part, SEPARATORS, lower=True)
            at = np.minimum(np.searchsorted(terms, words.hash), len(terms) - 1)
            hit = terms[at] == words.hash
            pairs, times = np.unique(words.doc[hit] * len(terms) + at[hit], return_counts=True)
            cuts = pa.array(np.searchsorted(pairs, np.arange(len(part) + 1) * len(terms)), pa.int32())
            lists = lambda x: pa.ListArray.from_arrays(cuts, pa.array(x, pa.int32()))
            yield pa.record_batch(
                {"doc_id": pa.array(part.ids, pa.int64()), "n": pa.array(np.diff(words.first), pa.int64()), "terms": lists(pairs % len(terms)), "times": lists(times)}
            )

    found = tables.written(docs.mapInArrow(count, "doc_id long, n long, terms array<int>, times array<int>"))
    shared.destroy()
    return found


class Group:
    """Some items that are searched together: ids, and the columns of a shard that each asks for."""

    def __init__(self, items: list[tuple[int, np.ndarray]]):
        self.ids = np.array([i for i, _ in items])
        self.terms = np.unique(np.concatenate([t for _, t in items]))
        self.columns = [np.searchsorted(self.terms, t) for _, t in items]
        self.asks = np.zeros((len(self.terms), len(items)), np.float32)
        for j, columns in enumerate(self.columns):
            self.asks[columns, j] = 1


def grouped(items: list[tuple[int, np.ndarray]]) -> list[Group]:
    groups, now, size = [], [], 0
    for item in items:
        if now and size + len(item[1]) > GROUP_TERMS:
            groups.append(Group(now))
            now, size = [], 0
        now.append(item)
        size += len(item[1])
    return [*groups, Group(now)]


def worth_reading(impacts: np.ndarray, group: Group, least: np.ndarray) -> np.ndarray:
    """Which documents (rows) of a shard may score as much as an item (column) needs."""
    rounded = np.nextafter(impacts.astype(np.float32), np.float32(np.inf), where=impacts > 0, out=np.zeros(impacts.shape, np.float32))
    top = rounded.max(0)
    readers: dict[int, list[int]] = {}
    for j, columns in enumerate(group.columns):
        # an item's weakest lists needn't be read if together they can't reach what it needs
        order = columns[np.argsort(top[columns])]
        for t in order[np.cumsum(top[order].astype(np.float64)) >= least[j]]:
            readers.setdefault(int(t), []).append(j)
    places = rounded @ np.random.default_rng(1).standard_normal((len(top), DIRECTIONS), np.float32)
    places /= np.maximum(np.linalg.norm(places, axis=1, keepdims=True), 1e-9)
    worth = np.zeros((len(impacts), len(group.ids)), bool)
    for t, items in readers.items():
        postings = np.flatnonzero(rounded[:, t])
        if not len(postings):
            continue
        block = (places[postings] @ places[postings[::BLOCK]].T).argmax(1)
        order = np.argsort(block, kind="stable")
        postings, block = postings[order], block[order]
        new = np.diff(block, prepend=-1) > 0
        asks = group.asks[:, items]
        coordinates = np.flatnonzero(asks.any(1))
        summaries = np.maximum.reduceat(rounded[np.ix_(postings, coordinates)], np.flatnonzero(new))
        # the margin covers the rounding of sums
        reach = (summaries @ asks[coordinates]) * np.float32(1.0001) >= least[items]
        worth[np.ix_(postings, items)] |= reach[np.cumsum(new) - 1]
    return worth


def best_of(vectors: DataFrame, groups: list[Group], known: np.ndarray, weights: np.ndarray, filled: int, length: int, floors: dict[int, int]) -> DataFrame:
    """(item_id, rank, doc_id, score): each item's best documents among those of the vectors, none under its floor."""
    places = [np.searchsorted(known, g.terms) for g in groups]
    shared = vectors.sparkSession.sparkContext.broadcast((groups, places, weights, floors))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups, places, weights, floors = shared.value
        found = {i: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for g in groups for i in g.ids}
        least = [np.array([max(1, floors.get(i, 1)) for i in g.ids], np.float64) for g in groups]
        for batch in batches:
            ids, n = (batch.column(i).to_numpy() for i in (0, 1))
            cuts = batch.column(2).offsets.to_numpy()
            terms, times = (batch.column(i).values.to_numpy().astype(np.int64) for i in (2, 3))
            spread = 50 + (50 * n * filled) // max(length, 1)
            row = np.repeat(np.arange(len(ids)), np.diff(cuts))
            terms, times = terms[cuts[0] : cuts[-1]], times[cuts[0] : cuts[-1]]
            impact = weights[terms] * ((1_000_000_000 * times) // (1000 * times + 20 * spread[row]))
            for group, at, needs in zip(groups, places, least):
                column = np.minimum(np.searchsorted(at, terms), len(at) - 1)
                mine = at[column] == terms
                height = max(1, CELLS // len(at))
                for first in range(0, len(ids), height):
                    here = mine & (row >= first) & (row < first + height)
                    shard = np.zeros((min(height, len(ids) - first), len(at)))
                    shard[row[here] - first, column[here]] = impact[here]
                    worth = worth_reading(shard, group, needs)
                    for j, item in enumerate(group.ids):
                        rows = np.flatnonzero(worth[:, j])
                        scores = shard[np.ix_(rows, group.columns[j])].sum(1)
                        good = scores >= needs[j]
                        if good.any():
                            docs = np.append(found[item][0], ids[first + rows[good]])
                            scores = np.append(found[item][1], scores[good].astype(np.int64))
                            top = np.lexsort((docs, -scores))[:BEST]
                            found[item] = docs[top], scores[top]
                            if len(top) == BEST:
                                needs[j] = max(needs[j], scores[top[-1]])
        for item, (docs, scores) in found.items():
            if len(docs):
                yield pa.record_batch({"item_id": pa.array(np.full(len(docs), item), pa.int64()), "doc_id": pa.array(docs, pa.int64()), "score": pa.array(scores, pa.int64())})

    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    rows = vectors.mapInArrow(search, "item_id long, doc_id long, score long")
    return rows.withColumn("rank", place).where(F.col("rank") <= BEST).select("item_id", "rank", "doc_id", "score")


def best_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(item_id, rank, doc_id, score) of the 50 documents that match each item best, from rank 1 on.

    A term counts the more, the fewer documents have it, the more often it stands in the
    document, and the shorter the document is. Only scores above 0 are listed; of equal ones, the
    smaller doc_id comes first. Terms are runs of ASCII letters and digits and of all characters
    beyond ASCII; only A-Z are taken as lower case. A null text has no terms; rows without an id
    are left out; repeated rows of documents each count and are listed.
    """
    spark = docs.sparkSession
    docs = tables.texts(docs)
    results = [spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")]
    for items_now in passes(item_terms(items)):
        known = np.unique(np.concatenate([t for _, t in items_now]))
        table = vectors(docs, known)
        filled, length = table.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        have = np.zeros(len(known), np.int64)
        for term, many in table.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
            have[term] = many
        weights = np.floor(1000 * np.log((2 * filled + 2) / (2 * have + 1))).astype(np.int64)
        search = lambda rows, floors: best_of(rows, grouped(items_now), known, weights, filled, length, floors)
        first = search(table.where(F.pmod(F.xxhash64("doc_id"), F.lit(FIRST_LOOK)) == 0), {})
        floors = {r.item_id: r.score for r in first.where(F.col("rank") == BEST).toLocalIterator()}
        tasks = max(spark.sparkContext.defaultParallelism, math.ceil(filled / TASK_DOCS))
        results.append(tables.written(search(table.repartition(tasks), floors)))
    out = results[0]
    for part in results[1:]:
        out = out.union(part)
    return out


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The best documents of the whole table for each benchmark item."""
    return best_documents(tables.read(spark, folder, "documents"), tables.read(spark, folder, "benchmark"))
