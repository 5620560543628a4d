"""Scoring the quality of documents by a kernel method that is learned from labelled ones.

Each document is described by statistics of its characters and words. Random Fourier features
turn the statistics into a vector whose inner products approximate a Gaussian kernel, so that a
linear fit in that space follows curved borders. The fit needs only sums over the labelled
documents, which every task makes for its part. Isotonic calibration then turns raw scores into
the share of good documents among those that score alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.llm import tables
from tabloom.llm.scan import WHITE, Slice, Words, byte_set, slices

#: Random Fourier features, the kernel's width in standard deviations of a statistic, and the penalty of large coefficients.
FEATURES, WIDTH, RIDGE = 256, 4.0, 1e-3
#: Steps that raw scores are rounded to for calibration.
STEPS = 4096
#: The share of good documents from which a document is taken as one.
LEAST_SCORE = 0.3
SEED = 20240901

#: Classes of bytes whose share of a text is a statistic.
CLASSES = {
    "capitals": byte_set(bytes(range(65, 91))),
    "small": byte_set(bytes(range(97, 123))),
    "digits": byte_set(b"0123456789"),
    "beyond_ascii": byte_set(bytes(range(128, 256))),
    "white": WHITE,
    "breaks": byte_set(b"\n"),
    "stops": byte_set(b".,;:"),
    "calls": byte_set(b"!?"),
    "brackets": byte_set(b"()[]{}<>\"'`"),
    "bars": byte_set(b"|\\/_-=~"),
    "signs": byte_set(b"#$%&*@^+"),
}
STATISTICS = [*CLASSES, "words", "word_length", "different_words", "repeats", "different_pairs"]


def statistics(part: Slice) -> np.ndarray:
    """One row of statistics for each document of a slice."""
    size = np.diff(part.bounds)
    share = lambda many, of: many / np.maximum(of, 1)
    sums = lambda flags: np.diff(np.append(0, np.cumsum(flags))[part.bounds])
    columns = [np.sqrt(share(sums(inside[part.data]), size)) for inside in CLASSES.values()]
    words = Words(part, WHITE, lower=True)
    many = np.diff(words.first)
    columns += [np.log1p(many), np.log1p(share(size, many))]

    def different(at: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        doc = words.doc[at]
        order = np.lexsort((hashes, doc))
        new = np.ones(len(doc), bool)
        new[1:] = (np.diff(hashes[order]) != 0) | (np.diff(doc[order]) != 0)
        return np.bincount(doc[order][new], minlength=len(part))

    pairs, hashes = words.grams(2)
    same = words.hash[pairs] == words.hash[pairs + 1]
    # the number of different words grows with about the root of a text's length
    columns += [np.log1p(different(np.arange(len(words)), words.hash)) - np.log1p(many) / 2]
    columns += [np.sqrt(share(np.bincount(words.doc[pairs][same], minlength=len(part)), many)), share(different(pairs, hashes), many - 1)]
    return np.column_stack(columns)


def described(docs: DataFrame) -> DataFrame:
    """(doc_id, stats) of each document."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            rows = statistics(part)
            cuts = pa.array(np.arange(len(part) + 1) * rows.shape[1], pa.int32())
            yield pa.record_batch({"doc_id": pa.array(part.ids, pa.int64()), "stats": pa.ListArray.from_arrays(cuts, pa.array(rows.ravel()))})

    return docs.mapInArrow(describe, "doc_id long, stats array<double>")


class Features:
    """Random Fourier features of statistics, brought to a common scale first."""

    def __init__(self, centre: np.ndarray, spread: np.ndarray):
        random = np.random.default_rng(SEED)
        self.centre, self.spread = centre, np.where(spread > 1e-9, spread, 1)
        self.waves = random.standard_normal((len(centre), FEATURES)) / WIDTH
        self.shift = random.uniform(0, 2 * np.pi, FEATURES)

    def __call__(self, rows: pa.ListArray) -> np.ndarray:
        flat = rows.flatten().to_numpy().reshape(len(rows), len(self.centre))
        # far values stay near enough for the kernel to tell their side
        scaled = np.clip((flat - self.centre) / self.spread, -8, 8)
        return np.column_stack([np.cos(scaled @ self.waves + self.shift), np.ones(len(rows))])


def fitted(rows: DataFrame, features: Features) -> np.ndarray:
    """Ridge coefficients from (stats, good): every task sums the normal equations of its part."""
    size = FEATURES + 1

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((size, size + 1))
        for batch in batches:
            if batch.num_rows:
                x = features(batch.column(0))
                sums += x.T @ np.column_stack([x, batch.column(1).to_numpy()])
        if sums.any():
            yield pa.record_batch({"line": pa.array(range(size), pa.int32()), "sums": pa.array(list(sums), pa.list_(pa.float64()))})

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines: dict[int, np.ndarray] = {}
        for batch in batches:
            for line, sums in zip(batch.column(0).to_pylist(), batch.column(1)):
                lines[line] = lines.get(line, 0) + sums.values.to_numpy()
        if lines:
            yield pa.record_batch({"line": pa.array(lines, pa.int32()), "sums": pa.array(list(lines.values()), pa.list_(pa.float64()))})

    kind = "line int, sums array<double>"
    equations = np.zeros((size, size + 1))
    for row in rows.select("stats", F.col("good").cast("double")).mapInArrow(add, kind).repartition("line").mapInArrow(total, kind).collect():
        equations[row.line] = row.sums
    many = max(equations[-1, -2], 1)
    return np.linalg.solve(equations[:, :-1] + RIDGE * many * np.eye(size), equations[:, -1])


def scored(rows: DataFrame, features: Features, coefficients: np.ndarray) -> DataFrame:
    """The raw score of rows of a number and ``stats``, in whole steps, beside that number."""
    name = rows.columns[0]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                raw = features(batch.column(1)) @ coefficients
                yield pa.record_batch({name: batch.column(0), "step": pa.array((np.clip(raw, -0.5, 1.5) * STEPS / 2).round().astype(np.int32))})

    return rows.mapInArrow(score, f"{name} long, step int")


def isotonic(steps: list[tuple[int, int, int]]) -> list[tuple[int, float]]:
    """From (step, documents, good ones): the least step of each level, and its share of good documents, both ascending.

    Neighbouring levels are merged until shares ascend. One good and one bad document are taken for granted, so that no share is 0 or 1.
    """
    levels: list[list[int]] = []
    for step, many, good in sorted(steps):
        levels.append([step, many, good])
        while len(levels) > 1 and levels[-1][2] * levels[-2][1] <= levels[-2][2] * levels[-1][1]:
            _, many, good = levels.pop()
            levels[-1][1] += many
            levels[-1][2] += good
    shares = [(good + 1) / (many + 2) for _, many, good in levels]
    return list(zip((level[0] for level in levels), np.maximum.accumulate(shares).tolist() if shares else []))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, score, predicted) of every document: how likely it is a good one, and whether it is taken as one.

    ``labels`` has (doc_id, good); all of them are learned from. Only the text counts. Null texts
    are empty, and get a score too; rows without a doc_id are left out; repeated rows score
    alike. Without any label, every score is 0.5. Documents with several labels count once for each.
    """
    table = tables.written(described(tables.texts(docs)))
    n = len(STATISTICS)
    moments = table.agg(*(f(F.col("stats")[i]) for f in (F.avg, F.stddev_pop) for i in range(n))).first()
    moments = np.array([x or 0.0 for x in moments])
    features = Features(moments[:n], moments[n:])
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("good").cast("int").alias("good")).where("good is not null")
    learned = tables.written(table.dropDuplicates(["doc_id"]).join(known, "doc_id"))
    coefficients = fitted(learned, features)
    steps = scored(learned.select(F.col("good").cast("long"), "stats"), features, coefficients).groupBy("step").agg(F.count("*"), F.sum("good")).collect()
    levels = isotonic([tuple(s) for s in steps]) or [(0, 0.5)]
    starts, shares = zip(*levels)

    rows = scored(table, features, coefficients)
    level = F.greatest(F.lit(1), F.size(F.filter(F.array(*map(F.lit, starts)), lambda s: s <= F.col("step"))))
    score = F.element_at(F.array(*map(F.lit, shares)), level)
    return rows.select("doc_id", score.alias("score")).withColumn("predicted", (F.col("score") >= LEAST_SCORE).cast("int"))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept back to measure by: one in five."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def rated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every row of the documents table, learned from four fifths of the labels."""
    labels = tables.read(spark, folder, "labels").select("doc_id", F.col("quality").alias("good")).where(~held_out(F.col("doc_id")))
    rated = score_documents(tables.read(spark, folder, "documents"), labels)
    return rated.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
