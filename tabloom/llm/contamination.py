"""Finding benchmark items in training documents, even when edited.

Runs of a few words from the items are looked for in all documents. Every run found is a
seed, since an edited copy may have few runs left. Around every seed, item and passage are aligned word by word (Smith-Waterman), so that changed, added and missing
words lower the score but don't hide a copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.llm import sketch, tables
from tabloom.llm.scan import Words, byte_set, slices

SEED_WORDS = 4
#: The least score of a copy.
LEAST_SCORE = 0.6
MATCH, MISS, GAP = 1.0, -0.5, 0.5
PUNCTUATION = byte_set(bytes(i for i in range(128) if not chr(i).isalnum()))


def plain(text: Column) -> Column:
    """The text in lower case, letters beyond ASCII included; null is empty."""
    return F.lower(F.coalesce(text, F.lit("")))


def item_words(items: DataFrame) -> DataFrame:
    """(item_id, words, seeds): the fingerprints of each item's words and runs of words, in order."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words = Words(part, PUNCTUATION)
            at, h = words.grams(SEED_WORDS)
            cuts = np.searchsorted(words.doc[at], np.arange(len(part) + 1))
            lists = lambda x, cuts: pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(x.view(np.int64)))
            yield pa.record_batch({"item_id": pa.array(part.ids, pa.int64()), "words": lists(words.hash, words.first), "seeds": lists(h, cuts)})

    rows = items.select(F.col("item_id").cast("long").alias("item_id"), plain(F.col("text")).alias("text")).where("item_id is not null")
    return rows.mapInArrow(read, "item_id long, words array<long>, seeds array<long>")


def passages(docs: DataFrame, seeds: DataFrame, reach: int) -> DataFrame:
    """(doc_id, begin, words, places, seeds): stretches of documents with item seeds no more than ``reach`` words apart.

    ``words`` has the fingerprints of the stretch and of ``reach`` words around it, from word ``begin`` on.
    """
    known = sketch.present(seeds)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words = Words(part, PUNCTUATION)
            at, h = words.grams(SEED_WORDS)
            hit = sketch.marked(known.value, h)
            at, h = at[hit], h[hit]
            if not len(at):
                continue
            doc = words.doc[at]
            cuts = np.flatnonzero((np.diff(at) > reach) | (np.diff(doc) > 0)) + 1
            first, last = np.append(0, cuts), np.append(cuts, len(at))
            owner = doc[first]
            begin = np.maximum(at[first] - reach, words.first[owner])
            end = np.minimum(at[last - 1] + reach + SEED_WORDS, words.first[owner + 1])
            yield pa.record_batch(
                {
                    "doc_id": pa.array(part.ids[owner], pa.int64()),
                    "begin": pa.array(begin - words.first[owner], pa.int32()),
                    "words": pa.array([words.hash[b:e].view(np.int64) for b, e in zip(begin, end)], pa.list_(pa.int64())),
                    "places": pa.array([at[f:t] - b for f, t, b in zip(first, last, begin)], pa.list_(pa.int32())),
                    "seeds": pa.array([h[f:t].view(np.int64) for f, t in zip(first, last)], pa.list_(pa.int64())),
                }
            )

    texts = tables.texts(docs).withColumn("text", plain(F.col("text")))
    found = tables.written(texts.mapInArrow(find, "doc_id long, begin int, words array<long>, places array<int>, seeds array<long>"))
    known.destroy()
    return found


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int]:
    """Best local alignment of two word sequences: its score, and where it ends in the passage."""
    steps = np.arange(len(passage) + 1) * GAP
    row, best, end = np.zeros(len(passage) + 1), 0.0, 0
    for word in item:
        new = np.maximum(row - GAP, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(passage == word, MATCH, MISS))
        row = np.maximum.accumulate(new + steps) - steps
        if row.max() > best:
            best, end = float(row.max()), int(row.argmax())
    return best, end


def leaks(docs: DataFrame, items: DataFrame, least: float = LEAST_SCORE) -> DataFrame:
    """(doc_id, item_id, score, first_word, last_word) of the best copy of each item in each document that has one.

    The score is the alignment's, relative to that of the item with itself. Words are runs of
    ASCII letters and digits and of all characters beyond ASCII; case doesn't count. Items with fewer than four words are too short to tell and match nothing, as
    do null texts; rows without an id are left out; repeated rows count once.
    """
    items = tables.written(item_words(items))
    longest = items.agg(F.max(F.size("words"))).first()[0] or 0
    if longest < SEED_WORDS:
        return docs.sparkSession.createDataFrame([], "doc_id long, item_id long, score double, first_word int, last_word int")
    runs = items.select("item_id", F.posexplode("seeds").alias("place", "seed"))
    near = passages(docs, runs.select("seed"), longest)
    hits = near.select("doc_id", "begin", F.explode(F.arrays_zip("places", "seeds")).alias("s")).select("doc_id", "begin", F.col("s.places").alias("at"), F.col("s.seeds").alias("seed"))
    sizes = items.select("item_id", "words", F.size("words").alias("size"))
    # seeds of one copy lie on about one diagonal: each stretch of an item's length is aligned once
    starts = hits.join(runs, "seed").join(sizes.select("item_id", "size"), "item_id")
    blocks = starts.select("doc_id", "begin", "item_id", F.floor((F.col("at") - F.col("place")) / F.col("size")).alias("block"), "size").distinct()
    spots = near.select("doc_id", "begin", F.col("words").alias("stretch")).dropDuplicates(["doc_id", "begin"])
    cut = F.greatest(F.lit(0), ((F.col("block") - 0.5) * F.col("size")).cast("int"))
    upto = ((F.col("block") + 2.5) * F.col("size")).cast("int") + 1
    pairs = blocks.join(spots, ["doc_id", "begin"]).select("doc_id", "item_id", (F.col("begin") + cut).alias("begin"), F.slice("stretch", cut + 1, F.greatest(F.lit(0), upto - cut)).alias("stretch"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, item_id, begin, stretch, words in zip(*batch.columns):
                item, passage = words.values.to_numpy(), stretch.values.to_numpy()
                best, end = align(item, passage)
                if best >= least * len(item) * MATCH:
                    back = align(item[::-1], passage[:end][::-1])[1]
                    rows.append((doc.as_py(), item_id.as_py(), best / (len(item) * MATCH), begin.as_py() + end - back, begin.as_py() + end - 1))
            columns = zip(*rows) if rows else [()] * 5
            types = (pa.int64(), pa.int64(), pa.float64(), pa.int32(), pa.int32())
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "item_id", "score", "first_word", "last_word"])

    scored = pairs.join(sizes.select("item_id", "words"), "item_id").select("doc_id", "item_id", "begin", "stretch", "words")
    found = scored.mapInArrow(score, "doc_id long, item_id long, score double, first_word int, last_word int")
    best = F.max(F.struct("score", (-F.col("first_word")).alias("early"), "last_word")).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.score", (-F.col("best.early")).alias("first_word"), "best.last_word")


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every copy of a benchmark item in the whole documents table."""
    return leaks(tables.read(spark, folder, "documents"), tables.read(spark, folder, "benchmark"))
