"""Quality rules: simple limits, and outliers among the documents of one language and source.

The outlier test fits a minimum covariance determinant (MCD) estimate to each group: mean and
covariance of the half of its documents that lie closest together, so that junk doesn't shape
the picture of what is usual. Refits to the nearest half start from several fixed points and
go on until the determinant no longer falls; the smallest one wins. Small groups lean on the
estimate of their language, and that on the one of the whole corpus.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.llm import tables
from tabloom.llm.tables import let

#: The statistics compared, each a rate, and the least spread of each. Over half of all documents
#: have no symbols or repeats at all, so the nearest half shows no spread of these to go by.
FEATURES = {"word_length": 0.04, "symbol_rate": 0.04, "dup_line_rate": 0.08, "repeat_rate": 0.04}
#: Quantiles of the statistics that the fits start from, and the least relative fall of the determinant that calls for another refit.
STARTS, LEAST_FALL = (0.25, 0.5, 0.75), 1e-3
#: Ratio of the covariance of normal data in four dimensions to that of its nearest half, and the 99.9 % quantile of chi-square.
WHOLE, FAR = 2.109, 18.467
#: Different documents that the estimate of the next larger group counts for in a smaller one.
WEIGHT = 20
GRAM = 5


def repeated_words(ws: Column) -> Column:
    """Number of words that lie in a run of five words found twice or more in the array."""
    grams = F.when(
        F.size(ws) > GRAM,
        F.transform(F.sequence(F.lit(0), F.size(ws) - GRAM), lambda i: F.xxhash64(*(ws[i + k] for k in range(GRAM)))),
    ).otherwise(F.array().cast("array<bigint>"))

    def covered(found: Column) -> Column:
        ordered = F.array_sort(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = lambda s: F.array_sort(
            F.transform(
                F.filter(s, lambda x, j: (x["h"] == F.get(s, j - 1)["h"]) | F.coalesce(x["h"] == F.get(s, j + 1)["h"], F.lit(False))),
                lambda x: x["i"],
            )
        )
        width = lambda at: F.aggregate(
            at,
            F.struct(F.lit(0).alias("n"), F.lit(-GRAM).alias("last")),
            lambda a, i: F.struct((a["n"] + F.least(F.lit(GRAM), i - a["last"])).alias("n"), i.alias("last")),
            lambda a: a["n"],
        )
        return let(let(ordered, twice), width)

    return let(grams, lambda g: F.when(F.size(F.array_distinct(g)) == F.size(g), 0).otherwise(covered(g)))


def statistics(docs: DataFrame) -> DataFrame:
    """The counts that the rules use, for each document; a null text has no words."""
    lines = F.filter(F.split("text", "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return (
        docs.select("doc_id", "lang", "source", F.coalesce("text", F.lit("")).alias("text"))
        .select(
            "doc_id",
            "lang",
            "source",
            let(
                tables.words(F.col("text")),
                lambda ws: F.struct(
                    F.size(ws).cast("long").alias("n_words"),
                    F.length(F.array_join(ws, "")).cast("long").alias("word_chars"),
                    repeated_words(ws).cast("long").alias("n_repeat_words"),
                ),
            ).alias("w"),
            F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            F.regexp_count("text", F.lit("\n")).alias("n_breaks"),
        )
        .select("doc_id", "lang", "source", "w.*", "n_symbols", "n_dup_lines", "n_breaks")
    )


def inverse(matrix: Column, size: int) -> Column:
    """(inverse, determinant) of a positive definite matrix, an array of rows, by Gauss-Jordan elimination."""

    def pivot(done: Column, k: Column) -> Column:
        m = done["inverse"]
        top = m[k]
        rows = F.transform(
            m,
            lambda row, i: F.transform(
                row,
                lambda x, j: F.when((i == k) & (j == k), 1 / x)
                .when(i == k, x / top[k])
                .when(j == k, -x / top[k])
                .otherwise(x - row[k] * top[j] / top[k]),
            ),
        )
        return F.struct(rows.alias("inverse"), (done["determinant"] * top[k]).alias("determinant"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(size - 1)), F.struct(matrix.alias("inverse"), F.lit(1.0).alias("determinant")), pivot)


def squared_distance(n: int) -> Column:
    """Squared Mahalanobis distance of array ``x`` from ``centre`` by the matrix ``precision``."""
    off = [F.col("x")[i] - F.col("centre")[i] for i in range(n)]
    return sum((off[i] * off[j] * F.col("precision")[i][j] * (1 if i == j else 2) for i, j in combinations_with_replacement(range(n), 2)), F.lit(0.0))


def nearest_halves(points: DataFrame, floors: list[float]) -> DataFrame:
    """(key, n, centre, cov): the MCD estimate of each group of different vectors (key, x).

    Every step is an aggregate by group, combined before it is shuffled.
    """
    n = len(floors)
    each = lambda f: F.array(*(f(i) for i in range(n)))
    square = lambda f: F.array(*(F.array(*(f(i, j) for j in range(n))) for i in range(n)))
    quantiles = points.groupBy("key").agg(F.count("*").alias("n"), each(lambda i: F.percentile_approx(F.col("x")[i], list(STARTS), 1000)).alias("q"))
    spread = lambda i: F.greatest(F.lit(floors[i]), (F.col("q")[i][len(STARTS) - 1] - F.col("q")[i][0]) / 1.349)
    fit = tables.written(
        quantiles.select("key", "n", "q", F.explode(F.sequence(F.lit(0), F.lit(len(STARTS) - 1))).alias("start")).select(
            "key",
            "start",
            "n",
            each(lambda i: F.col("q")[i][F.col("start")]).alias("centre"),
            square(lambda i, j: F.lit(0.0)).alias("cov"),
            square(lambda i, j: 1 / F.pow(spread(i), 2) if i == j else F.lit(0.0)).alias("precision"),
            F.lit(float("inf")).alias("determinant"),
            F.lit(True).alias("moving"),
        )
    )
    cells = list(combinations_with_replacement(range(n), 2))
    same = ["key", "start"]
    while not fit.where("moving").isEmpty():
        placed = points.join(fit.where("moving").select(*same, "centre", "precision"), "key").select(*same, "x", squared_distance(n).alias("distance2"))
        limit = placed.groupBy(*same).agg(F.percentile_approx("distance2", 0.5, 1000).alias("limit"))
        moments = placed.join(limit, same).where("distance2 <= limit").groupBy(*same).agg(
            each(lambda i: F.avg(F.col("x")[i])).alias("centre"),
            F.array(*(F.covar_pop(F.col("x")[i], F.col("x")[j]) for i, j in cells)).alias("flat"),
        )
        at = lambda i, j: F.col("flat")[cells.index((min(i, j), max(i, j)))] * WHOLE + (floors[i] ** 2 if i == j else 0.0)
        new = moments.select(*same, "centre", square(at).alias("cov")).withColumn("i", inverse(F.col("cov"), n))
        new = new.select(*same, F.struct("centre", "cov", F.col("i.inverse").alias("precision"), F.col("i.determinant").alias("determinant")).alias("new"))
        better = F.coalesce(F.col("new.determinant") < F.col("determinant") * (1 - LEAST_FALL), F.lit(False))
        parts = ["centre", "cov", "precision", "determinant"]
        fit = tables.written(fit.join(new, same, "left").select(*same, "n", *(F.when(better, F.col(f"new.{c}")).otherwise(F.col(c)).alias(c) for c in parts), better.alias("moving")))
    best = F.min_by(F.struct("n", "centre", "cov"), F.struct("determinant", "start")).alias("best")
    return fit.groupBy("key").agg(best).select("key", "best.*")


def distances(rows: DataFrame, groups: list[str], floors: list[float]) -> DataFrame:
    """Add ``distance2``, the squared robust distance of array column ``x`` within its group.

    ``groups`` are columns from the widest to the narrowest. Each group's estimate is averaged
    with that of the group around it, which counts as much as ``WEIGHT`` documents. Equal vectors
    count once, so that copies don't pass for what is usual. Groups with a null in their key are
    groups like any other.
    """
    n = len(floors)
    # the number of columns tells a whole language from its documents without a source
    key = lambda depth: F.to_json(F.struct(F.lit(depth).alias("depth"), *(F.col(c).alias(f"g{i}") for i, c in enumerate(groups[:depth]))))
    depths = range(len(groups) + 1)
    points = tables.written(rows.select(F.explode(F.array(*map(key, depths))).alias("key"), "x").distinct())
    fits = tables.written(nearest_halves(points, floors))
    keys = rows.select(*(key(d).alias(f"key{d}") for d in depths)).distinct()
    mix = lambda old, new: (F.col("n") * new + WEIGHT * old) / (F.col("n") + WEIGHT)
    for d in depths:
        keys = keys.join(fits.withColumnRenamed("key", f"key{d}"), f"key{d}")
        if d:
            keys = keys.withColumn("centre", F.zip_with("centre0", "centre", mix)).withColumn("cov", F.zip_with("cov0", "cov", lambda a, b: F.zip_with(a, b, mix)))
        keys = keys.drop("n", "centre0", "cov0")
        if d < len(groups):
            keys = keys.withColumnsRenamed({"centre": "centre0", "cov": "cov0"})
    fit = tables.written(keys.select(F.col(f"key{len(groups)}").alias("key"), "centre", inverse(F.col("cov"), n)["inverse"].alias("precision")))
    return rows.withColumn("key", key(len(groups))).join(fit, "key").withColumn("distance2", squared_distance(n)).drop("key", "centre", "precision")


def judge(docs: DataFrame) -> DataFrame:
    """Every document's counts, whether the limits reject it, its distance, and the verdict.

    ``base_failed``: under ten words, or over a fifth of the words repeated. ``kept``: it
    passed, and lies near the other documents of its language and source that passed. Repeated
    rows are judged alike, each on its own row.
    """
    counted = tables.written(statistics(docs))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    rows = F.greatest(F.lit(1), F.col("n_words"))
    vector = F.array(
        F.log(F.greatest(F.lit(1), F.col("word_chars")) / rows),
        F.log1p(F.col("n_symbols") / rows),
        F.col("n_dup_lines") / (F.col("n_breaks") + 1),
        F.col("n_repeat_words") / rows,
    )
    ready = counted.withColumn("base_failed", failed).withColumn("x", vector)
    placed = distances(ready.where("not base_failed"), ["lang", "source"], list(FEATURES.values()))
    out = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    kept = F.col("distance2") <= FAR
    return placed.select(*out, kept.alias("kept"), "distance2").unionByName(
        ready.where("base_failed").select(*out, F.lit(False).alias("kept"), F.lit(None).cast("double").alias("distance2"))
    )


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every row of the documents table."""
    return judge(tables.read(spark, folder, "documents"))
