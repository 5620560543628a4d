"""The quality classifier, by its accuracy on documents whose labels it hasn't seen."""

import random

import pytest

from tabloom.llm import quality


@pytest.fixture
def labels(spark):
    return lambda rows: spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, good int, text string")


def junk(text, kind):
    words = text.split()
    return [" ".join(w + "###" for w in words), " | ".join(words), " ".join(words[:1] * len(words)), text.upper() + "!!"][kind % 4]


def test_unseen_documents_are_told_apart(table, labels, prose, odd_rows):
    pick = random.Random(4)
    docs = {i: prose(i, pick.randrange(15, 200)) for i in range(100, 900)}
    good = {i: int(pick.random() < 0.7) for i in docs}
    docs = {i: t if good[i] else junk(t, i) for i, t in docs.items()}
    known = [(i, g) for i, g in good.items() if i % 3] + [(100, None), (99_999, 1), (None, 1)]
    got = {r.doc_id: r for r in quality.score_documents(table([*docs.items(), *odd_rows]), labels(known)).collect()}
    assert set(got) == set(docs) | set(range(1, 10))
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in got.values())
    unseen = [i for i in docs if i % 3 == 0]
    assert sum(got[i].predicted == good[i] for i in unseen) >= 0.97 * len(unseen)
    assert got[6].score == got[7].score


def test_calibration_ascends():
    levels = quality.isotonic([(5, 10, 9), (1, 10, 1), (2, 10, 0), (7, 10, 8), (9, 1, 1)])
    assert [s for s, _ in levels] == sorted(s for s, _ in levels) and [p for _, p in levels] == sorted(p for _, p in levels)
    assert levels[0] == (1, 2 / 22)


def test_without_labels_or_documents(table, labels, prose):
    got = quality.score_documents(table([(1, prose(1, 20)), (2, None)]), labels([])).collect()
    assert {(r.doc_id, r.score, r.predicted) for r in got} == {(1, 0.5, 1), (2, 0.5, 1)}
    assert quality.score_documents(table([]), labels([(1, 1)])).count() == 0
