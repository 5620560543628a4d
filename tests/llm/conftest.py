import random

import pytest

#: Text that is made up for the tests: words without meaning.
WORDS = [a + b + c for a in ("ka", "lo", "mi", "tu", "re") for b in ("ben", "dor", "fis", "gal") for c in ("", "a", "on", "it", "um", "es")]


@pytest.fixture(scope="session")
def prose():
    def make(seed: int, words: int) -> str:
        pick = random.Random(seed)
        return " ".join(pick.choice(WORDS) for _ in range(words))

    return make


@pytest.fixture(scope="session")
def table(spark):
    """Documents from (doc_id, text) pairs, with the other columns and one that operators use inside."""

    def make(rows):
        full = [(i, t, None if i and i % 7 == 0 else "en", "web", len(t or ""), "x") for i, t in rows]
        return spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long, at string")

    return make


@pytest.fixture(scope="session")
def odd_rows(prose):
    """Null, empty, blank, short, repeated and long texts, a repeated row, and a row without an id."""
    long = prose(1, 30_000)
    return [(1, None), (2, ""), (3, " \n\t"), (4, "one"), (5, "Ünï 漢字 🙂"), (6, prose(2, 60)), (7, prose(2, 60)), (7, prose(2, 60)), (8, long), (9, long), (None, "lost")]
