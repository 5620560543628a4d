"""Operators on repeated text, against plain versions that compare everything."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tabloom.llm import graph, jaccard, lines, sketch, substrings, windows


@pytest.fixture(scope="module")
def rows(prose, odd_rows):
    shared = prose(50, 70)
    edited = prose(60, 120).split()
    out = [(i, t) for i, t in odd_rows if i not in (None, 7)] + [(7, prose(2, 60))]
    out += [(20 + i, f"{prose(100 + i, 40)} {shared} {prose(200 + i, 25)}") for i in range(4)]
    out += [(40 + i, " ".join(edited[: 10 * i] + ["changed"] + edited[10 * i + 1 :])) for i in range(6)]
    return out + [(60, "a b c " * 40)]


def test_windows_of_earlier_documents_go(table, rows):
    first, want = {}, {}
    split = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    for i in sorted(split):
        for j in range(len(split[i]) - 12):
            first.setdefault(tuple(split[i][j : j + 13]), i)
    for i, ws in split.items():
        gone = {k for j in range(len(ws) - 12) if first[tuple(ws[j : j + 13])] < i for k in range(j, j + 13)}
        want[i] = (len(ws), len(gone), " ".join(w for k, w in enumerate(ws) if k not in gone))
    got = windows.keep_first(table(rows + [(None, "lost")])).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in got} == want and len(got) == len(want)


def test_strings_found_twice_go(table, rows):
    data = {i: (t or "").encode() for i, t in rows}
    found = Counter(b[j : j + 200] for b in data.values() for j in range(len(b) - 199))
    want = {}
    for i, b in data.items():
        gone, upto = bytearray(len(b)), 0
        for j in range(len(b) - 199):
            if found[b[j : j + 200]] > 1:
                start = max(j, upto)
                gone[start : j + 200] = b"\1" * (j + 200 - start)
                upto = j + 200
        want[i] = (len(b), sum(gone), len(re.findall(b"\1+", bytes(gone))), bytes(c for c, g in zip(b, gone) if not g))
    got = substrings.drop_repeats(table(rows + [(None, "lost")])).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == want and len(got) == len(want)


@pytest.mark.parametrize("width, percent", [(4, 85), (5, 80)])
def test_near_copies_share_a_component(table, rows, width, percent):
    sets = {}
    for i, t in rows:
        ws = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(ws[j : j + width]) for j in range(max(1, len(ws) - width + 1))} if ws else set()
    name = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x & y and 100 * len(x & y) >= percent * len(x | y):
                    name[a] = name[b] = min(name[a], name[b])
    got = jaccard.near_copies(table(rows + [(None, "lost")]), width, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), name[i]) for i, s in sets.items()}


def test_rows_of_one_id_with_different_texts(table, prose):
    shared = prose(5, 60)
    rows = [(1, f"{prose(6, 30)} {shared}"), (1, prose(7, 5)), (1, None), (2, shared), (2, f"{prose(8, 9)} {shared} {prose(9, 200)}"), (2, "few words")]
    earlier = {(1, 90, 0), (1, 5, 0), (1, 0, 0), (2, 60, 60), (2, 269, 60), (2, 2, 0)}
    assert {(r.doc_id, r.n_words, r.n_removed) for r in windows.keep_first(table(rows)).collect()} == earlier
    got = {(r.doc_id, r.n_bytes): r.n_removed for r in substrings.drop_repeats(table(rows)).collect()}
    size = len(shared)
    assert size > 200 and len(got) == 6 and got[2, size] == size
    assert all(got[i, len(t or "")] == (0 if shared not in (t or "") else got[i, len(t)]) for i, t in rows)
    assert got[1, len(rows[0][1])] >= size and got[2, len(rows[4][1])] >= size


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 51), (7, 7), (None, 3)], "a long, b long")
    assert {r.node: r.component for r in graph.components(links).collect()} == {**dict.fromkeys(range(1, 41), 1), 50: 50, 51: 50}


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_lines_within_two_edits_of_an_earlier_one_go(table, prose):
    base = prose(3, 9)
    half = len(base) // 2
    edits = [base, base[1:], "xy" + base, base[:half] + "z" + base[half:], base[:-2], base[: half - 3] + base[half:], base[:3] + "q" + base[4:half] + "q" + base[half + 1 :]]
    texts = [(10 - i, f"{line}\n\n{prose(70 + i, 8)}\nab\n{line[:5]}") for i, line in enumerate(edits)] + [(11, None), (12, ""), (13, base)]
    each = [(i, n, line.strip()) for i, t in sorted(texts) for n, line in enumerate((t or "").split("\n")) if line.strip()]
    near = lambda a, b: a == b or (min(len(a), len(b)) >= 20 and distance(a, b) <= 2)
    firsts = {}
    for i, n, line in each:
        firsts.setdefault(line, (i, n))
    want = {(i, n) for i, n, line in each if any(at < (i, n) and near(line, other) and (other == line or at < firsts[line]) for other, at in firsts.items())}
    assert {tuple(r) for r in lines.repeats(table(texts)).collect()} == want
    kept = {r.doc_id: r.text for r in lines.drop_repeats(table(texts)).collect()}
    assert kept[11] == kept[12] == kept[13] == "" and len(kept) == len(texts)


@pytest.mark.parametrize("crowd", [0, 3])
def test_lines_that_share_their_beginning(table, monkeypatch, crowd):
    monkeypatch.setattr(lines, "CROWD", crowd)
    pick = random.Random(4)
    line = lambda: "2024-05-06 server replied to " + "".join(pick.choice("abcdefgh") for _ in range(pick.randint(3, 24)))
    def edited(text):
        for _ in range(pick.randint(1, 3)):
            at = pick.randrange(len(text))
            text = text[:at] + pick.choice(["", "x", text[at] + "y"]) + text[at + 1 :]
        return text
    texts = [line() for _ in range(120)]
    texts += [edited(pick.choice(texts)) for _ in range(120)]
    pick.shuffle(texts)
    want = {i for i, t in enumerate(texts) if any(distance(t, other) <= 2 for other in texts[:i])}
    assert {r.doc_id for r in lines.repeats(table(list(enumerate(texts)))).collect()} == want and 40 < len(want) < 200


@pytest.mark.parametrize("operator", [windows.keep_first, substrings.drop_repeats, jaccard.near_copies, lines.drop_repeats])
def test_empty_and_repeated_rows(table, odd_rows, operator):
    assert operator(table([])).count() == 0
    assert operator(table(odd_rows)).where("doc_id is not null").count() >= len(odd_rows) - 1


def test_partial_counts_keep_every_cell():
    offsets = np.unique(np.random.default_rng(4).integers(0, 1 << 16, 700)).astype(np.uint16)
    for some in (offsets, offsets[:0], np.array([0, 65535], np.uint16)):
        assert np.array_equal(sketch.unpacked(sketch.packed(some)), some)
    cells = np.repeat(np.arange(0, 1 << 20, 9, dtype=np.uint32), np.arange((1 << 20) // 9 + 1) % 3 + 1)
    parts = sketch.partial([cells])
    assert sum(len(x.as_py()) for name in ("once", "twice") for x in parts.column(name)) == 2 * len(np.unique(cells))
