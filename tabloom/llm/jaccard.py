"""Near copies: documents whose sets of word shingles overlap by most of their size.

The join looks only at the rarest shingles of each document. Two sets that overlap enough
must share one of those, so documents that share none are never compared. Lengths, the
places of the shared shingles and how many shingles lie in parts of the hash range rule out
most other pairs; what is left is compared in full, each pair once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.llm import graph, sketch, tables
from tabloom.llm.scan import BASE, WHITE, Slice, Words, mix, slices

#: Words of a shingle, and the least overlap of near copies in percent.
SHINGLE, PERCENT = 5, 80


def shingles(part: Slice, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(document's index in the slice, fingerprint) of each different shingle, by document.

    A document with fewer words than a shingle has all its words as one; without words it has none.
    """
    words = Words(part, WHITE, lower=True)
    at, h = words.grams(width)
    doc = words.doc[at]
    many = np.diff(words.first)
    for i in np.flatnonzero((many > 0) & (many < width)):
        one = np.uint64(many[i])
        for x in words.hash[words.first[i] : words.first[i + 1]]:
            one = np.uint64((int(one) * BASE + int(x)) % 2**64)
        doc, h = np.append(doc, i), np.append(h, mix(np.array([one], np.uint64)))
    order = np.lexsort((h, doc))
    doc, h = doc[order], h[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (doc[1:] != doc[:-1])
    return doc[new], h[new]


def signatures(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """(doc_id, n, low, odd, same, prefix, places, shingles) of each document.

    ``n`` is the size of its set, ``low`` how many lie in the lower half of the hash range,
    ``odd`` 256 bits that tell which of as many parts of the set have an odd size, and ``same``
    a fingerprint of the whole set. ``prefix`` holds those of its rarest shingles that
    may occur in other documents, and ``places`` where they stand in the order by rarity: first
    those that occur once, then by level of frequency, then by fingerprint. If none may, no
    document is near it, and its set isn't kept.
    """
    seen = sketch.repeated(docs, lambda part: shingles(part, width)[1])

    def shared_shingles(part: Slice) -> np.ndarray:
        h = shingles(part, width)[1]
        return h[sketch.marked(seen.value, h)]

    often = sketch.levels(docs, shared_shingles)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            doc, h = shingles(part, width)
            common = sketch.marked(seen.value, h)
            level = often.value[sketch.level_cells(h)]
            cuts = np.searchsorted(doc, np.arange(len(part) + 1))
            rows = []
            for first, last in zip(cuts, cuts[1:]):
                own, n = h[first:last], int(last - first)
                rare = n - int(np.count_nonzero(common[first:last]))
                prefix = n - -(-percent * n // 100) + 1 if n else 0
                shared = own[:0]
                if prefix > rare:
                    shared, by = own[common[first:last]], level[first:last][common[first:last]]
                    shared = shared[np.argsort(by, kind="stable")[: prefix - rare]]
                low = int(np.searchsorted(own, np.uint64(1 << 63)))
                same = int(np.bitwise_xor.reduce(mix(own + np.uint64(n)))) if n else 0
                odd = np.packbits(np.bincount(own & np.uint64(255), minlength=256) & 1).view(np.int64)
                rows.append((n, low, odd, same - 2**64 * (same >= 2**63), shared.view(np.int64), np.arange(rare, rare + len(shared)), own.tobytes() if len(shared) else None))
            n, low, odd, same, prefix, places, sets = zip(*rows)
            yield pa.record_batch(
                {
                    "doc_id": pa.array(part.ids, pa.int64()),
                    "n": pa.array(n, pa.int32()),
                    "low": pa.array(low, pa.int32()),
                    "odd": pa.array(odd, pa.list_(pa.int64())),
                    "same": pa.array(same, pa.int64()),
                    "prefix": pa.array(prefix, pa.list_(pa.int64())),
                    "places": pa.array(places, pa.list_(pa.int32())),
                    "shingles": pa.array(sets, pa.binary()),
                }
            )

    signed = tables.written(docs.mapInArrow(sign, "doc_id long, n int, low int, odd array<long>, same long, prefix array<long>, places array<int>, shingles binary"))
    seen.destroy()
    often.destroy()
    return signed


def promising(percent: int):
    """Whether the rows x and y of a shared rare shingle can belong to sets that overlap enough."""
    total = F.col("x.n") + F.col("y.n")
    # 100 * both >= percent * (total - both)
    needed = (percent * total) / (100 + percent) - 1e-6
    after = F.least(F.col("x.n") - F.col("x.place"), F.col("y.n") - F.col("y.place"))
    halves = F.least("x.low", "y.low") + F.least(F.col("x.n") - F.col("x.low"), F.col("y.n") - F.col("y.low"))
    # an element of one set only changes one bit, so that so many elements at least aren't in both
    apart = sum((F.bit_count(F.col("x.odd")[i].bitwiseXOR(F.col("y.odd")[i])) for i in range(4)), F.lit(0))
    sizes = 100 * F.least("x.n", "y.n") >= percent * F.greatest("x.n", "y.n")
    return sizes & (after >= needed) & (halves >= needed) & (total - apart >= 2 * needed)


def linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose sets overlap enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
                both = len(np.intersect1d(x, y, assume_unique=True))
                near.append(100 * both >= percent * (len(x) + len(y) - both))
            yield pa.record_batch({"a": batch.column(0), "b": batch.column(1)}).filter(pa.array(near, pa.bool_()))

    named = lambda c, s: sets.select(F.col("doc_id").alias(c), F.col("shingles").alias(s))
    return pairs.join(named("a", "x"), "a").join(named("b", "y"), "b").select("a", "b", "x", "y").mapInArrow(compare, "a long, b long")


def near_copies(docs: DataFrame, width: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document.

    Documents link when the shingles that both have are at least ``percent`` of those that
    either has; the component's id is the smallest doc_id that links lead to. Documents
    without words link with nothing. A null text has no words; rows without a doc_id are left
    out; repeated rows are copies of each other.

    Documents with equal sets count as one. Each other document is first compared with the
    one that leads most of its rare shingles, which joins large groups of copies at once. Pairs
    that these links already connect are then left out, so that a group's size doesn't
    count squared; every remaining pair across components is compared.
    """
    signed = signatures(tables.texts(docs), width, percent)
    full = signed.where("n > 0")
    same = full.groupBy("same", "n").agg(F.min("doc_id").alias("first"))
    leads = signed.where("size(prefix) > 0").join(same.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    sets = tables.written(leads.dropDuplicates(["doc_id"]))
    rows = sets.select("doc_id", "n", "low", "odd", F.explode(F.arrays_zip("prefix", "places")).alias("p")).select(
        "doc_id", "n", "low", "odd", F.col("p.prefix").alias("shingle"), F.col("p.places").alias("place")
    )
    groups = rows.groupBy("shingle").agg(F.count("*").alias("many"), F.min(F.struct("doc_id", "n", "low", "odd", "place")).alias("y")).where("many > 1")
    shared = tables.written(rows.join(groups.select("shingle", "y"), "shingle"))
    pair = [F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")]
    stars = shared.select("y", F.struct("doc_id", "n", "low", "odd", "place").alias("x")).where("x.doc_id <> y.doc_id").where(promising(percent))
    likely = stars.groupBy("x.doc_id", F.col("y.doc_id").alias("other")).agg(F.count("*").alias("common"))
    likely = likely.groupBy("doc_id").agg(F.max_by("other", F.struct("common", "other")).alias("other"))
    links = tables.written(linked(likely.select(F.col("doc_id").alias("a"), F.col("other").alias("b")), sets, percent))

    known = graph.components(links)
    placed = shared.drop("y").join(known.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    sizes = placed.groupBy("shingle", "component").agg(F.count("*").alias("rows"))
    mixed = sizes.groupBy("shingle").agg(F.count("*").alias("parts"), F.max(F.struct("rows", "component")).alias("top")).where("parts > 1")
    open_rows = tables.written(placed.join(mixed.select("shingle", F.col("top.component").alias("largest")), "shingle"))
    # of two documents in different components, one at least is outside the shingle's largest
    few, all_rows = open_rows.where("component <> largest").alias("x"), open_rows.alias("y")
    across = (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.component") != F.col("y.component"))
    rest = few.join(all_rows, across & promising(percent)).select(*pair).distinct()
    links = links.union(linked(rest, sets, percent))
    final = graph.components(links).withColumnRenamed("node", "first")
    return (
        signed.join(same, ["same", "n"], "left")
        .join(final, "first", "left")
        .select("doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component", "first", "doc_id").alias("component_id"))
    )


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group that each row of the documents table belongs to, by runs of four words and an overlap of 85 %."""
    return near_copies(tables.read(spark, folder, "documents"), width=4, percent=85)
