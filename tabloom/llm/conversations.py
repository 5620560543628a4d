"""Repairing conversations whose turns were lost, repeated, cut off or given to the wrong speaker.

A sound conversation is empty, or alternates between user and assistant, after a system turn at
most. The cheapest way there is found by weighted interval parsing (CYK). The grammar's symbols
say how far a conversation has come before a span of turns and after it; each of its rules either
reads one turn, or joins two neighbouring spans: [x, z] -> [x, y] [y, z]. Turns may also be
inserted, before or after any other. Every cell keeps the cheapest edits, and of equally cheap
ones those whose initials come first. As two spans join in the same way wherever they are cut,
spans grow by whole blocks: turns form blocks, blocks form larger ones, until one covers the
conversation, however long it is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloom.llm import tables
from tabloom.operators.keys import dense_index

#: How far a conversation has come: nothing yet, a system turn, a user turn, an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: What each speaker's turn leads to.
STEPS = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
#: Costs of edits. A truncated turn that stays costs as much again as it would take to replace it.
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: Turns, or blocks, that are joined into the next larger block.
SPAN = 256
NOT_BLANK, UNFINISHED = r"[^\x20\x09-\x0D]", r"[^.!?\x20\x09-\x0D][\x20\x09-\x0D]*+\z"
#: Characters of a text that decide the order of turns with one number and role.
HEAD = 64

Cells = dict[tuple[int, int], tuple[int, str]]


def joined(left: Cells, right: Cells) -> Cells:
    """The cheapest way through two neighbouring spans, for every symbol of the grammar."""
    best: Cells = {}
    for (x, y), (cost, edits) in left.items():
        for z in range(4):
            if (y, z) in right:
                more, then = right[y, z]
                way = (cost + more, edits + then)
                if (x, z) not in best or way < best[x, z]:
                    best[x, z] = way
    return best


def with_insertions() -> Cells:
    """What inserted turns alone can do: the closure under any number of them."""
    stay = {(x, x): (0, "") for x in range(4)}
    one = {(x, z): (INSERT, "I") for steps in (STEPS["u"], STEPS["a"]) for x, z in steps.items()}
    every = stay | one
    for _ in range(2):
        every = joined(every, stay | one)
    return every


INSERTED = with_insertions()


@lru_cache(maxsize=1 << 16)
def parsed(turns: str) -> Cells:
    """The cells of a span. Each turn is its speaker's initial, in capitals if it is truncated, or x if it must go."""
    if len(turns) > 1:
        half = len(turns) // 2
        return joined(parsed(turns[:half]), parsed(turns[half:]))
    extra = TRUNCATED * turns.isupper()
    cells = {(x, x): (DELETE, "D") for x in range(4)}
    if turns != "x":
        ways = [(extra + REROLE, "R", STEPS["u"]), (extra + REROLE, "R", STEPS["a"]), (extra, "K", STEPS.get(turns.lower(), {}))]
        for cost, edit, steps in ways:
            cells |= {(x, z): (cost, edit) for x, z in steps.items()}
    return joined(joined(INSERTED, cells), INSERTED)


def turns_in_order(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, role, key, at, fault) of every turn: its place in the conversation, from 0, and what is wrong with it.

    ``key`` is a fingerprint of role and text. Many turns of one conversation are ranked in parts.
    """
    text = F.col("text")
    fault = F.when(~text.rlike(NOT_BLANK), "blank").when(text.rlike(UNFINISHED), "truncated")
    rows = turns.select("conv_id", "turn", "role", F.substring(text, 1, HEAD).alias("head"), F.xxhash64("role", "text").alias("key"), fault.alias("fault"))
    part = F.coalesce(F.floor(F.col("turn") / SPAN), F.lit(-(2**62))).cast("long")
    order = [F.asc_nulls_first("turn"), F.col("role"), F.col("head"), F.col("key")]
    placed = tables.written(dense_index(rows, part, order, index_col="at", group=["conv_id"]).drop("head"))
    firsts = placed.groupBy("conv_id", "key").agg(F.min("at").alias("at")).select("conv_id", "at", F.lit(True).alias("first"))
    seen = F.when(F.col("first").isNull() & ~F.col("fault").eqNullSafe("blank"), "duplicate").otherwise(F.col("fault"))
    return tables.written(placed.join(firsts, ["conv_id", "at"], "left").withColumn("fault", seen).drop("first"))


def symbol() -> Column:
    """How the parser sees a turn."""
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    return F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)


def cheapest_edits(turns: DataFrame) -> DataFrame:
    """(conv_id, cost, audit): the initials of the cheapest edits of each conversation, in order."""
    kind = "conv_id long, block long, size int, froms array<int>, tos array<int>, costs array<long>, edits array<string>"

    def rows(ids: list, blocks: list, cells: list[Cells]) -> pa.RecordBatch:
        columns = [
            pa.array(ids, pa.int64()), pa.array(blocks, pa.int64()), pa.array([1] * len(ids), pa.int32()),
            pa.array([[x for x, _ in c] for c in cells], pa.list_(pa.int32())), pa.array([[z for _, z in c] for c in cells], pa.list_(pa.int32())),
            pa.array([[w[0] for w in c.values()] for c in cells], pa.list_(pa.int64())), pa.array([[w[1] for w in c.values()] for c in cells], pa.list_(pa.string())),
        ]
        return pa.record_batch(columns, ["conv_id", "block", "size", "froms", "tos", "costs", "edits"])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, blocks, spans = (c.to_pylist() for c in batch.columns)
            yield rows(ids, blocks, [parsed(s) for s in spans])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for conv, block, parts in zip(*(c.to_pylist() for c in batch.columns)):
                whole = None
                for p in parts:
                    cells = {(x, z): (c, e) for x, z, c, e in zip(p["froms"], p["tos"], p["costs"], p["edits"])}
                    whole = joined(whole, cells) if whole else cells
                yield rows([conv], [block], [whole])

    above = F.floor(F.col("block") / SPAN).cast("long")
    each = F.sort_array(F.collect_list(F.struct("at", "symbol")))
    spans = turns.select("conv_id", "at", symbol().alias("symbol"), F.floor(F.col("at") / SPAN).cast("long").alias("block"))
    spans = spans.groupBy("conv_id", "block").agg(F.array_join(F.transform(each, lambda t: t["symbol"]), "").alias("turns"))
    cells = tables.written(spans.mapInArrow(parse, kind))
    while (cells.agg(F.max("block")).first()[0] or 0) > 0:
        parts = F.sort_array(F.collect_list(F.struct("block", "froms", "tos", "costs", "edits")))
        groups = cells.groupBy("conv_id", above.alias("above")).agg(parts.alias("parts"))
        cells = tables.written(groups.mapInArrow(join, kind))
    ways = F.arrays_zip("costs", "edits", "froms", "tos")
    sound = F.filter(ways, lambda w: (w["froms"] == START) & w["tos"].isin(START, ASSISTANT))
    best = F.array_min(F.transform(sound, lambda w: F.struct(w["costs"].alias("cost"), w["edits"].alias("audit"))))
    return cells.select("conv_id", best.alias("best")).select("conv_id", "best.*")


def kept_turns(edits: DataFrame) -> DataFrame:
    """(conv_id, place, at, role) of every turn after the edits. ``at`` is null for inserted ones, ``role`` for unchanged ones."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for conv, audit in zip(batch.column(0), batch.column(1)):
                edit = np.frombuffer(audit.as_buffer(), np.uint8) if len(audit.as_py()) else np.zeros(0, np.uint8)
                stays, new = edit != ord("D"), edit == ord("I")
                # speakers alternate up to the last turn, which is the assistant's
                role = np.where(np.cumsum(stays[::-1])[::-1] % 2 == 1, "assistant", "user")
                at = np.cumsum(~new) - 1
                yield pa.record_batch(
                    {
                        "conv_id": pa.array(np.full(int(stays.sum()), conv.as_py()), pa.int64()),
                        "place": pa.array(np.arange(int(stays.sum())), pa.int64()),
                        "at": pa.array(at[stays], pa.int64(), mask=new[stays]),
                        "role": pa.array(role[stays], pa.string(), mask=edit[stays] == ord("K")),
                    }
                )

    return edits.select("conv_id", "audit").mapInArrow(apply, "conv_id long, place long, at long, role string")


def repair(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Two tables: a report of each conversation, and the turns of the repaired ones.

    The report has ``conv_id``; ``gaps``, the turn numbers missing between the least and the
    greatest; ``blank``, ``duplicate`` and ``truncated``, the turns with each fault, where only a
    turn's first one counts; ``illegal``, the neighbouring turns that can't follow each other;
    ``cost`` and ``audit``, the price and the initials of the edits: Keep, Rerole, Delete, Insert. The
    turns are (conv_id, place, role, text), places from 0.

    Turns go by number, those without one first; equal numbers by role, text and its fingerprint.
    A null role or text is one space. Turns without a conv_id are left out. Repeated rows are
    duplicates. A conversation left without turns stays in the report with an empty audit.
    """
    null = lambda c: F.coalesce(F.col(c), F.lit(" ")).alias(c)
    turns = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), null("role"), null("text")).where("conv_id is not null")
    placed = turns_in_order(turns)
    edits = tables.written(cheapest_edits(placed))

    initial = F.substring("role", 1, 1)
    here = placed.select("conv_id", "at", initial.alias("now"))
    before = placed.select("conv_id", (F.col("at") + 1).alias("at"), initial.alias("last"))
    illegal = here.join(before, ["conv_id", "at"]).where(~F.concat("last", "now").isin("su", "ua", "au")).groupBy("conv_id").agg(F.count("*").alias("illegal"))
    many = lambda fault: F.count_if(F.col("fault") == fault).alias(fault)
    numbers = placed.groupBy("conv_id", "turn").agg(*(many(f) for f in ("blank", "duplicate", "truncated")))
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps")
    faults = numbers.groupBy("conv_id").agg(gaps, *(F.sum(f).alias(f) for f in ("blank", "duplicate", "truncated")))
    report = faults.join(illegal, "conv_id", "left").join(edits, "conv_id")
    report = report.select("conv_id", "gaps", "blank", "duplicate", "truncated", F.coalesce("illegal", F.lit(0)).cast("long").alias("illegal"), "cost", "audit")

    # a turn that stays is the first with its role and text, so these name it
    kept = kept_turns(edits).join(placed.select("conv_id", "at", F.col("role").alias("old"), "key"), ["conv_id", "at"], "left")
    kept = kept.select("conv_id", "place", F.coalesce("role", "old").alias("role"), "key")
    texts = turns.select("conv_id", F.xxhash64("role", "text").alias("key"), "text").dropDuplicates(["conv_id", "key"])
    found = texts.join(kept.where("key is not null"), ["conv_id", "key"])
    inserted = kept.where("key is null").select("conv_id", "place", "role", F.lit("").alias("text"))
    return report, found.select("conv_id", "place", "role", "text").union(inserted)


def digests(turns: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation's ``role:text`` lines in order.

    A checksum needs its input in one piece, so each conversation passes through one task, turn by turn.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state, done = None, None, []
        for batch in batches:
            for conv, line in zip(batch.column(0).to_pylist(), batch.column(1)):
                if conv != now:
                    done += [(now, state.hexdigest())] if state else []
                    now, state = conv, hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(line.as_buffer())
            if done:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*done), (pa.int64(), pa.string()))], ["conv_id", "sha256"])
                done = []
        if state:
            yield pa.record_batch([pa.array([now], pa.int64()), pa.array([state.hexdigest()], pa.string())], ["conv_id", "sha256"])

    lines = turns.repartition("conv_id").sortWithinPartitions("conv_id", "place").select("conv_id", F.concat("role", F.lit(":"), "text").alias("line"))
    return lines.mapInArrow(digest, "conv_id long, sha256 string")
