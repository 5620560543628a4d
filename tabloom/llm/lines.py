"""Removing lines that repeat an earlier line, exactly or but for a few characters.

Two strings within k edits share at least one of k + 1 segments, shifted by k at most. So each
line is filed under its segments, and looked up under those of its substrings that could be a
segment of a line of like length. Only lines that meet there are compared, by an edit
distance that gives up beyond the threshold.

Where very many lines share a segment, as log lines share their beginning, they are cut into
more and shorter pieces. Of m pieces two similar lines share all but k, so it's enough to file
each line under its k + 1 rarest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tabloom.llm import tables

EDITS = 2
#: Shorter lines are only compared exactly: a few edits make another word of them.
LEAST_LENGTH = 20
#: Masks of the filter that picks lines to compare.
MASKS = 1 << 19
#: Lines filed under one segment from which on their shorter pieces are compared instead, and the number of these.
CROWD, PIECES = 200, 16
BLANK = "\t\n\x0b\f\r "


def numbered_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, no, line, id, length) of every line that isn't blank, without white space around it."""
    split = tables.texts(docs).select("doc_id", F.posexplode(F.split("text", "\n", -1)).alias("no", "line"))
    trimmed = split.withColumn("line", F.btrim("line", F.lit(BLANK))).where("line <> ''")
    return trimmed.withColumn("id", F.xxhash64("line")).withColumn("length", F.length("line"))


def segment(text: Column, length: int | Column, k: int, i: int, shift: int = 0) -> Column:
    """Key of the i-th of k + 1 segments that a line of this length has, taken from the text at a shift."""
    width = F.floor(length / (k + 1)).cast("int")
    begin = width * i
    size = length - begin if i == k else width
    return F.xxhash64(F.lit(i), length, F.substring(text, begin + shift + 1, size))


def keys(text: Column, length: Column, k: int) -> tuple[Column, list[Column]]:
    """The keys a line is filed under, and the others it is looked up under among lines shorter by 0 to k characters.

    With i segments before the shared one and k - i after it, the edits before it can't exceed i
    nor those after it k - i, if the first or the last untouched segment counts; this bounds the shift.
    """
    filed = F.array(*(segment(text, length, k, i) for i in range(k + 1)))
    asked = []
    for less in range(k + 1):
        ranges = [(i, range(max(-i, less - (k - i)), min(i, less + (k - i)) + 1)) for i in range(k + 1)]
        # lines of one length that share a segment in place already meet where both are filed
        asked.append(F.array(*(segment(text, length - less, k, i, shift) for i, shifts in ranges for shift in shifts if less or shift)))
    return filed, asked


def pieces(text: Column, length: Column, shift: int = 0) -> Column:
    """Keys of the pieces that a line of this length has, taken from the text at a shift."""
    begin = lambda i: F.floor(length * i / PIECES).cast("int")
    key = lambda i: F.xxhash64(i, length, F.substring(text, begin(i) + shift + 1, begin(i + 1) - begin(i)))
    # at a negative shift the first piece would begin before the text, so that no line can share it there
    return F.transform(F.sequence(F.lit(int(shift < 0)), F.lit(PIECES - 1)), key)


def similar_in_crowds(rows: DataFrame, edits: int) -> DataFrame:
    """(id) of the lines within some edits of one at an earlier place, among (id, at, less, line) that share a hot segment.

    ``less`` is -1 for lines that are filed, and for others how much shorter the lines are that they are looked up among.
    """
    rows = tables.written(rows.select("id", "at", "less", "line").distinct())
    length = F.length("line")
    filed = rows.where("less < 0").select("id", "at", "line", F.explode(pieces(F.col("line"), length)).alias("key"))
    counts = filed.groupBy("key").agg(F.count("*").alias("many"))
    rarest = F.slice(F.array_sort(F.collect_list(F.struct("many", "key"))), 1, edits + 1)
    chosen = filed.select("id", "key").join(counts, "key").groupBy("id").agg(rarest.alias("rarest")).select("id", F.explode("rarest.key").alias("key"))
    files = tables.written(chosen.join(rows.where("less < 0").select("id", "at", "line"), "id"))
    # edits before a piece and after it add up, which bounds its shift
    shifts = {less: [s for s in range(-edits, edits + 1) if abs(s) + abs(less - s) <= edits] for less in range(edits + 1)}
    asked = [F.when(F.greatest("less", F.lit(0)) == less, F.flatten(F.array(*(pieces(F.col("line"), length - less, s) for s in found)))) for less, found in shifts.items()]
    asks = rows.select("id", "at", "line", F.explode(F.array_distinct(F.coalesce(*asked))).alias("key"))
    asks = tables.written(asks.join(files.select("key").distinct(), "key", "left_semi"))
    return later(files, asks, edits).union(later(asks, files, edits))


def later(x: DataFrame, y: DataFrame, edits: int) -> DataFrame:
    """(id) of the lines of x that share a key with a similar line of y at an earlier place."""
    near = (F.col("x.key") == F.col("y.key")) & (F.col("x.at") > F.col("y.at")) & (F.levenshtein("x.line", "y.line", edits) >= 0)
    return x.alias("x").join(y.alias("y"), near, "left_semi").select("id")


def probable(lines: DataFrame, wanted: DataFrame) -> DataFrame:
    """All lines whose (doc_id, no) is wanted, and few others, found without a shuffle of their text.

    The wanted places set bits in ``MASKS`` masks of 64 bits, the most that is ever broadcast.
    """
    place = F.xxhash64("doc_id", "no")
    mask, bit = F.pmod(F.shiftright(place, 6), F.lit(MASKS)), place.bitwiseAND(F.lit(63)).cast("int")
    bits = wanted.select(mask.alias("mask"), bit.alias("bit")).groupBy("mask").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits"))
    return lines.withColumn("mask", mask).join(F.broadcast(bits), "mask").where(F.getbit("bits", bit) == 1).select(lines.columns)


def similar_lines(lines: DataFrame, edits: int) -> DataFrame:
    """(id) of the different lines that are within some edits of a line that comes first at an earlier place."""
    filed, asked = keys(F.col("line"), F.col("length"), edits)
    role = lambda found, less: F.transform(found, lambda k: F.struct(k.alias("key"), F.lit(less).cast("byte").alias("less")))
    roles = F.concat(role(filed, -1), *(role(found, less) for less, found in enumerate(asked)))
    signed = lines.where(F.col("length") >= LEAST_LENGTH).select("id", "doc_id", "no", roles.alias("roles"))
    # copies of a line are combined before the shuffle, however many there are
    once = signed.groupBy("id").agg(F.min(F.struct("doc_id", "no")).alias("at"), F.first("roles").alias("roles"))
    rows = once.select("id", "at", F.inline("roles"))
    each = Window.partitionBy("key")
    met = rows.withColumn("filed", F.count_if(F.col("less") < 0).over(each)).withColumn("many", F.min("id").over(each) != F.max("id").over(each))
    met = tables.written(met.where("filed > 0 and many").select("key", "less", "id", "at", (F.col("filed") > CROWD).alias("crowd")).distinct())
    wanted = met.select("at.*").distinct()
    texts = probable(lines.select("doc_id", "no", "line"), wanted).join(wanted, ["doc_id", "no"])  # a semi-join would be moved before the filter
    texts = tables.written(texts.select(F.struct("doc_id", "no").alias("at"), "line"))
    rows = met.where("not crowd").join(texts, "at")
    files, asks = rows.where("less < 0"), rows.where("less >= 0")
    found = later(files, rows, edits).union(later(asks, files, edits))
    if not met.where("crowd").isEmpty():
        found = found.union(similar_in_crowds(met.where("crowd").join(texts, "at"), edits))
    return found.distinct()


def repeats(docs: DataFrame, edits: int = EDITS) -> DataFrame:
    """(doc_id, no) of every line that repeats an earlier one; lines count from 0.

    Earlier means in a document with a smaller id, or further up in the same one. A line goes
    if an earlier line equals it, or differs by ``edits`` characters at most.
    """
    lines = numbered_lines(docs)
    firsts = lines.groupBy("id").agg(F.min(F.struct("doc_id", "no")).alias("first"))
    gone = similar_lines(lines, edits).withColumn("similar", F.lit(True))
    return (
        lines.select("id", "doc_id", "no")
        .join(firsts.join(gone, "id", "left"), "id")
        .where("similar or first < struct(doc_id, no)")
        .select("doc_id", "no")
    )


def removed_lines(docs: DataFrame, edits: int = EDITS) -> DataFrame:
    """(doc_id, removed) of each document with repeated lines: their numbers, ascending."""
    return repeats(docs, edits).groupBy("doc_id").agg(F.array_sort(F.collect_set("no")).alias("removed"))


def rest(text: Column, removed: Column) -> Column:
    """The text without the lines of these numbers."""
    left = lambda lines: F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed)
    return tables.let(F.split(text, "\n", -1), lambda lines: F.array_join(F.transform(left(lines), lambda i: lines[i]), "\n"))


def drop_repeats(docs: DataFrame, edits: int = EDITS) -> DataFrame:
    """(doc_id, n_lines, removed, text) of every document: the lines removed, and the text of the others.

    Blank lines stay. A null text is empty; rows without a doc_id are left out. Repeated rows
    share their places, so none of them counts as the earlier one.
    """
    joined = tables.texts(docs).join(removed_lines(docs, edits), "doc_id", "left")
    return joined.select(
        "doc_id",
        F.size(F.split("text", "\n", -1)).alias("n_lines"),
        F.coalesce("removed", F.array().cast("array<int>")).alias("removed"),
        F.when(F.col("removed").isNull(), F.col("text")).otherwise(rest(F.col("text"), F.col("removed"))).alias("text"),
    )


def distinct_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each row of the documents table, line by line."""
    kept = drop_repeats(tables.read(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", F.size("removed").alias("n_removed"), "removed", F.sha2("text", 256).alias("kept_sha256"))
