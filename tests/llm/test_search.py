"""Ranked search, against scores worked out one document at a time."""

import math
import random
import re
from collections import Counter

import pytest

from tabloom.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
CAPITALS = {c: c + 32 for c in range(65, 91)}


def terms(text):
    return TERM.findall((text or "").translate(CAPITALS))


def plain_ranking(docs, items):
    docs = [(i, terms(t)) for i, t in docs if i is not None]
    filled, length = sum(bool(t) for _, t in docs), sum(len(t) for _, t in docs)
    have = Counter(t for _, found in docs for t in set(found))
    asked = {}
    for i, text in items:
        if i is not None:
            asked.setdefault(i, set()).update(terms(text))
    out = set()
    for item, wanted in asked.items():
        scores = []
        for doc, found in docs:
            times = Counter(found)
            spread = 50 + (50 * len(found) * filled) // max(length, 1)
            score = sum(
                math.floor(1000 * math.log((2 * filled + 2) / (2 * have[t] + 1))) * ((10**9 * times[t]) // (1000 * times[t] + 20 * spread))
                for t in wanted if t in times
            )
            scores += [(-score, doc)] if score else []
        out |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:50], 1)}
    return out


@pytest.fixture
def items(spark):
    return lambda rows: spark.createDataFrame([(*r, 1) for r in rows], "item_id long, text string, doc_id int")


def test_ranking_equals_plain_scores(table, items, prose, odd_rows, monkeypatch):
    pick = random.Random(3)
    docs = [(1000 + i, prose(i % 300, pick.randrange(1, 80)) + pick.choice(["", " ÉTÉ 漢字", " Kaben-kaben_KABEN 2x"])) for i in range(900)]
    docs += [(3000 + i, prose(7, 50)) for i in range(120)] + odd_rows
    asked = [(i, prose(i, 25)) for i in range(12)] + [(50, "été 漢字 ÉTÉ"), (51, None), (52, ""), (53, "unheard"), (54, "KABEN 2X"), (54, "kaben lost"), (None, "kaben")]
    want = plain_ranking(docs, asked)
    assert len({r[0] for r in want}) == 14 and sum(r[0] == 7 for r in want) == 50
    assert {tuple(r) for r in search.best_documents(table(docs), items(asked)).collect()} == want
    # small shards, groups and passes change nothing
    for name, value in {"CELLS": 4000, "GROUP_TERMS": 60, "PASS_TERMS": 200, "BLOCK": 4, "FIRST_LOOK": 2}.items():
        monkeypatch.setattr(search, name, value)
    assert {tuple(r) for r in search.best_documents(table(docs), items(asked)).collect()} == want


def test_empty_tables(table, items):
    assert search.best_documents(table([]), items([(1, "some words")])).count() == 0
    assert search.best_documents(table([(1, "some words")]), items([])).count() == 0
    assert search.best_documents(table([(1, None)]), items([(1, "some words")])).count() == 0
