"""Packing documents into padded training batches with little padding.

Sequences of like length share a bucket and are padded to its boundary. Dynamic programming
over the histogram of all lengths picks the boundaries that waste the fewest tokens; batches
are then filled inside each bucket up to a budget of padded tokens.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tabloom.llm import tables

CONTEXT = 4096
BUCKETS = 16
BATCH_TOKENS = 65_536
SHARD_ROWS = 100_000
TOKEN = r"[\p{L}\p{M}\p{N}]++|[^\s\p{L}\p{M}\p{N}]"


def token_count(text: Column) -> Column:
    """Tokens of a text, counted as words and single punctuation marks; null counts as empty."""
    return F.coalesce(F.regexp_count(text, F.lit(TOKEN)), F.lit(0))


def boundaries(histogram: dict[int, int], buckets: int) -> list[int]:
    """The bucket boundaries that minimise padding, ascending; the last one is the longest length.

    ``histogram`` maps each length to its number of sequences. With fewer different lengths
    than buckets, every length is a boundary and nothing is padded.
    """
    lengths = np.array(sorted(histogram), dtype=np.int64)
    if len(lengths) <= buckets:
        return lengths.tolist()
    rows = np.concatenate([[0], np.cumsum([histogram[x] for x in lengths.tolist()])]).astype(float)
    best = np.concatenate([[0.0], lengths * rows[1:]])
    came = []
    for _ in range(buckets - 1):
        step = np.empty_like(best)
        step[0], source = 0, np.zeros(len(best), np.int64)
        for j in range(1, len(best)):
            cost = best[:j] + lengths[j - 1] * (rows[j] - rows[:j])
            source[j] = np.argmin(cost)
            step[j] = cost[source[j]]
        best = step
        came.append(source)
    out, j = [], len(lengths)
    for source in reversed(came):
        out.append(int(lengths[j - 1]))
        j = int(source[j])
        if not j:
            return out[::-1]
    return [int(lengths[j - 1]), *out[::-1]]


def pack(
    sequences: DataFrame, buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Give each row of (doc_id, segment, n_tokens) its bucket_length, batch and place in the batch.

    A batch holds as many sequences as fit the token budget when padded to the bucket's
    length, one at least. All batches of a bucket are full but its last. Every row is kept;
    the histogram has at most one entry for each length up to the context.
    """
    sequences = tables.written(sequences)  # else each of the three passes would count tokens anew
    counts = {r.n_tokens: r["count"] for r in sequences.groupBy("n_tokens").count().collect()}
    edges = boundaries(counts, buckets)
    if not edges:
        return sequences.selectExpr(
            "*", "cast(null as int) bucket_length", "cast(null as long) batch", "cast(null as long) place"
        )
    bucket = F.element_at(F.filter(F.array(*map(F.lit, edges)), lambda e: e >= F.col("n_tokens")), 1)
    largest = max(sum(n for x, n in counts.items() if lo < x <= hi) for lo, hi in zip([-1, *edges], edges))
    shards = largest // shard_rows + 1
    dealt = sequences.withColumn("bucket_length", bucket).withColumn("shard", F.pmod(F.xxhash64("doc_id", "segment"), F.lit(shards)))
    sizes = dealt.groupBy("bucket_length", "shard").agg(F.count("*").alias("rows"))
    before = Window.partitionBy("bucket_length").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("bucket_length", "shard", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("skipped"))
    inside = Window.partitionBy("bucket_length", "shard").orderBy("doc_id", "segment")
    place = F.col("skipped") + F.row_number().over(inside) - 1
    fit = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.greatest(F.lit(1), F.col("bucket_length"))))
    return (
        dealt.join(offsets, ["bucket_length", "shard"])
        .withColumn("place", place)
        .select(*sequences.columns, "bucket_length", F.floor(F.col("place") / fit).alias("batch"), (F.col("place") % fit).alias("place"))
    )


def segments(docs: DataFrame, context: int = CONTEXT) -> DataFrame:
    """Sequences of at most ``context`` tokens that together hold each document whole: (doc_id, segment, n_tokens).

    An empty document is one sequence without tokens; a longer one is cut every ``context`` tokens.
    """
    counted = tables.texts(docs).select("doc_id", token_count(F.col("text")).alias("total"))
    last = F.greatest(F.lit(0), F.ceil(F.col("total") / context).cast("int") - 1)
    return counted.select("doc_id", "total", F.explode(F.sequence(F.lit(0), last)).alias("segment")).select(
        "doc_id", "segment", F.least(F.lit(context), F.col("total") - F.col("segment") * context).alias("n_tokens")
    )


def texts_in_segments(docs: DataFrame, context: int = CONTEXT) -> DataFrame:
    """The same sequences with their text: (doc_id, segment, n_tokens, text).

    White space stays with the token before it, so a document's segments in order make up its text.
    """
    counted = tables.texts(docs).withColumn("total", token_count(F.col("text")))
    pieces = F.regexp_extract_all("text", F.lit(rf"(?:\A\s++)?(?:{TOKEN})\s*+"), F.lit(0))
    starts = F.sequence(F.lit(1), F.col("total"), F.lit(context))
    cut = tables.let(pieces, lambda p: F.transform(starts, lambda at: F.array_join(F.slice(p, at, F.lit(context)), "")))
    parts = F.when(F.col("total") <= context, F.array("text")).otherwise(cut)
    return counted.select("doc_id", "total", F.posexplode(parts).alias("segment", "text")).select(
        "doc_id", "segment", F.least(F.lit(context), F.col("total") - F.col("segment") * context).alias("n_tokens"), "text"
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Batches of padded sequences for the whole documents table."""
    return pack(segments(tables.read(spark, folder, "documents")))
