"""Operators on what documents hold: licenses, personal data, benchmark items, quality, URLs and batches."""

import datetime as dt
from itertools import combinations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tabloom.llm import contamination, disclosure, licenses, outliers, packing, urls


def test_licenses_and_edited_notices(table, prose, odd_rows):
    notice = "This program is free software: you can change it and/or modify it under the terms of the GNU"
    rows = [(21, "Under the MIT License, MIT\nlicense!"), (22, f"{prose(1, 30)} {notice}"), (23, "general public"), (24, "K MIT License")]
    got = {r.doc_id: r for r in licenses.scan(table(rows + odd_rows)).collect()}
    assert (got[21].n_base, got[21].first_word, got[21].last_word, got[21].labels) == (2, 2, 4, "mit")
    assert (got[22].n_base, got[22].first_word, got[22].base_labels, got[22].labels) == (0, None, "", "gpl") and 0.8 <= got[22].score < 1
    assert (got[23].n_base, got[23].score, got[24].first_word, got[1].n_words) == (0, 0.0, 1, 0)
    assert licenses.scan(table([])).count() == 0


def test_notices_out_of_order_are_no_copies(table, prose):
    notice = "this source code form is subject to the terms of the mozilla public license".split()
    backwards = " ".join(f"{a} {b}" for a, b in reversed(list(zip(notice, notice[1:]))))
    loose = " ".join(f"{a} {b} {prose(i, 2)}" for i, (a, b) in enumerate(zip(notice, notice[1:])))
    edited = " ".join(notice[:6] + ["most", "of"] + notice[6:])
    got = {r.doc_id: r.labels for r in licenses.scan(table([(1, backwards), (2, loose), (3, edited), (4, " ".join(notice))])).collect()}
    assert got == {1: "", 2: "", 3: "mpl", 4: "mpl"}


def test_personal_data_and_the_words_that_reveal_it(table, prose, odd_rows):
    # addresses and numbers are made up for the test
    rows = [(100 + i, f"{prose(i, 12)} Zanzibarian mail ann@mail.example.com, 4111 1111 1111 1111 or 4111 1111 1111 1112. 1.2.3.256 1.2.3.4 +1 (555) 010-9999") for i in range(4)]
    rows += [(200 + i, prose(300 + i, 40) + " mail") for i in range(40)]
    got = {r.doc_id: r for r in disclosure.sanitise(table(rows + odd_rows)).collect()}
    one = got[100]
    assert [(e.kind, e.value) for e in one.entities] == [
        ("email", "ann@mail.example.com"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")
    ]
    text = dict(rows)[100]
    assert all(text[e.start : e.end] == e.value for e in one.entities)
    assert [text[t.start : t.end] for t in one.terms] == ["Zanzibarian"]
    assert "[REMOVED] mail [EMAIL], [CARD] or 4111" in one.clean and got[200].clean == dict(rows)[200] and got[1].clean == ""
    assert disclosure.sanitise(table([])).count() == 0


def test_words_that_reveal_rare_entities(table, prose):
    # names, addresses and numbers are made up for the test
    rows = [(1, f"{prose(1, 12)} Quandorian bob@one.example.org {prose(2, 12)}")]
    rows += [(10 + i, f"{prose(20 + i, 12)} Vexalith user{i}@two.example.org {prose(30 + i, 12)}") for i in range(5)]
    rows += [(200 + i, prose(300 + i, 60)) for i in range(100)]
    got = {r.doc_id: r.clean for r in disclosure.sanitise(table(rows)).collect()}
    assert got[1] == dict(rows)[1].replace("Quandorian bob@one.example.org", "[REMOVED] [EMAIL]")
    assert all(got[10 + i] == dict(rows)[10 + i].replace(f"Vexalith user{i}@two.example.org", "[REMOVED] [EMAIL]") for i in range(5))
    assert all(got[i] == text for i, text in rows if i >= 200)


def test_revealing_words_go_wherever_they_stand(table, prose):
    # names and addresses are made up for the test
    rows = [(i, f"Quandorian ann@one.example.org {prose(i, 40)} (QUANDORIAN) {prose(50 + i, 40)} Quandorian") for i in range(1, 9)]
    rows += [(9, f"ann@one.example.org {prose(4, 40)} quandorian, {prose(5, 9)}")] + [(200 + i, prose(300 + i, 60)) for i in range(100)]
    got = {r.doc_id: r for r in disclosure.sanitise(table(rows)).collect()}
    assert [len(got[i].terms) for i in (1, 8, 9, 200)] == [3, 3, 1, 0]
    assert not any("quandorian" in r.clean.lower() for r in got.values())


def test_long_runs_of_digits_and_letters(table):
    rows = [(1, "7" * 200_000), (2, "a" * 100_000), (3, "1." * 50_000)]
    assert [len(r.entities) > 0 for r in disclosure.entities(table(rows)).orderBy("doc_id").collect()] == [False, False, True]


def test_edited_benchmark_items(spark, table, prose, odd_rows):
    item = prose(5, 40)
    words = item.split()
    edited = words[:9] + ["other"] + words[10:20] + words[22:31] + ["more"] + words[31:]
    rows = [(21, f"{prose(6, 50)} {item.upper()}. {prose(7, 20)}"), (22, f"{prose(8, 33)} {' '.join(edited)}"), (23, prose(9, 200)), (24, " ".join(words[:12]))]
    items = spark.createDataFrame([(1, item), (2, "too short"), (3, None), (None, item)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in contamination.leaks(table(rows + odd_rows), items).collect()}
    assert set(got) == {(21, 1), (22, 1)}
    assert (got[21, 1].score, got[21, 1].first_word, got[21, 1].last_word) == (1.0, 50, 89)
    assert 0.7 < got[22, 1].score < 1 and got[22, 1].first_word == 33
    assert contamination.leaks(table(rows), items.where("item_id = 2")).count() == 0


def test_copies_with_many_edits(spark, table, prose):
    item = prose(5, 40)
    edited = " ".join("other" if i % 7 == 5 else w for i, w in enumerate(item.split()))
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    got = contamination.leaks(table([(1, f"{prose(6, 50)} {edited} {prose(7, 20)}"), (2, prose(8, 90))]), items).collect()
    assert [(r.doc_id, r.score > 0.75) for r in got] == [(1, True)]


def test_quality_limits_and_outliers(table, prose, odd_rows):
    good = [(100 + 7 * i + i % 6 + 1, prose(i, 60 + i)) for i in range(80)]
    noisy = [(50, " ".join(w + "###" for w in prose(500, 80).split())), (51, "again and again we say " * 10)]
    got = {r.doc_id: r for r in outliers.judge(table(good + noisy + odd_rows)).collect()}
    assert all(got[i].kept for i, _ in good)
    assert not got[50].kept and not got[50].base_failed and got[51].base_failed and not got[51].kept and got[1].base_failed
    assert outliers.judge(table([])).count() == 0


def test_moderate_junk_is_far(table, prose):
    # made up for the test: a symbol at every fourth word, and a text with the same word on every second line
    symbols = " ".join(w + " |" * (i % 4 == 0) for i, w in enumerate(prose(500, 80).split()))
    repeats = "\nagain\n".join(prose(510 + i, 9) for i in range(12))
    rows = [(100 + 7 * i + i % 6 + 1, prose(i, 60 + i)) for i in range(80)] + [(50, symbols), (51, repeats)]
    got = {r.doc_id: r for r in outliers.judge(table(rows)).collect()}
    assert {i for i, r in got.items() if not r.kept} == {50, 51} and not got[50].base_failed and not got[51].base_failed


def test_junk_in_numbers_is_still_junk(table, prose):
    junk = lambda seed: " ".join(w + "###" for w in prose(seed, 80).split())
    good = [(7 * i + 1, prose(i, 60 + i)) for i in range(60)]
    copies = [(7 * i + 2, junk(500)) for i in range(40)]
    varied = [(7 * i + 3, junk(600 + i) + " |" * i) for i in range(25)]
    for bad in (copies, varied):
        assert {r.doc_id for r in outliers.judge(table(good + bad)).where("kept").collect()} == {i for i, _ in good}


def test_small_groups_are_judged(table, prose):
    junk = " ".join(w + "###" for w in prose(500, 80).split())
    docs = table([(7 * i + 1, prose(i, 60 + i)) for i in range(60)])
    small = table([(1001, prose(900, 70)), (1002, junk), (1003, prose(901, 90))]).withColumn("source", F.lit("rare"))
    got = {r.doc_id: r.kept for r in outliers.judge(docs.union(small)).collect()}
    assert [i for i, kept in got.items() if not kept] == [1002]


def test_lists_apply_as_of_the_fetch(spark):
    day = lambda d: dt.datetime(2024, 1, d)
    changes = [("bad", "example.com", True, day(5)), ("bad", "example.com", False, day(10)), ("ads", "www.example.com/x", True, day(1)), (None, "example.org", True, day(1))]
    captures = [(1, "http://www.Example.com/x/y?q", day(d)) for d in (4, 5, 9, 10)] + [(2, "https://example.com", day(7)), (3, "http://badexample.com/", day(7)), (4, None, day(7)), (5, "http://example.com", None), (2, "https://example.com", day(7))]
    lists = urls.judge(
        spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp"),
        spark.createDataFrame(changes, "list string, entry string, listed boolean, changed_at timestamp"),
    )
    got = sorted((r.page_id, r.fetched_at.day if r.fetched_at else 0, ",".join(r.lists)) for r in lists.collect())
    assert got == [(1, 4, "ads"), (1, 5, "ads,bad"), (1, 9, "ads,bad"), (1, 10, "ads"), (2, 7, "bad"), (2, 7, "bad"), (3, 7, ""), (4, 7, ""), (5, 0, "")]


@pytest.mark.parametrize("buckets", [1, 2, 3, 7])
def test_boundaries_waste_least(buckets):
    counts = {0: 2, 3: 5, 4: 1, 9: 7, 10: 2, 30: 1}
    padding = lambda edges: sum(n * (min(e for e in edges if e >= x) - x) for x, n in counts.items())
    best = min(padding(edges) for k in range(1, buckets + 1) for edges in combinations(counts, min(k, 6)) if max(edges) == 30)
    got = packing.boundaries(counts, buckets)
    assert len(got) <= buckets and padding(got) == best


def test_batches_hold_every_token(table, prose, odd_rows):
    docs = table([(i, t) for i, t in odd_rows if i != 7] + [(100 + i, prose(i, 5 + i)) for i in range(60)])
    packed = packing.pack(packing.segments(docs, 100), buckets=4, batch_tokens=500, shard_rows=10).collect()
    sizes = {}
    for r in packed:
        sizes.setdefault((r.bucket_length, r.batch), []).append(r.place)
        assert r.n_tokens <= r.bucket_length
    assert all(sorted(p) == list(range(len(p))) and len(p) * length <= 500 for (length, _), p in sizes.items())
    assert sum(r.n_tokens for r in packed if r.doc_id == 8) == 30_000 and {r.doc_id for r in packed} >= {1, 2, 3, 4, 5, 6, 8, 9}
    assert packing.pack(packing.segments(table([]))).count() == 0


def test_benchmark_items_in_capitals(spark, table):
    item = "ñandú über straße élan çok señor ångström école größe niño"
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert [r.score for r in contamination.leaks(table([(1, f"a b {item.title()} c")]), items).collect()] == [1.0]


def test_stages_keep_columns_and_repeated_rows(spark, small_dir, table, prose, odd_rows):
    rows = odd_rows + [(20, f"{prose(90, 30)}\n{prose(91, 30)}"), (21, f"{prose(92, 30)}\n{prose(91, 30)}\n"), (21, f"{prose(92, 30)}\n{prose(91, 30)}\n"), (22, f"\n{prose(91, 30)}\n")]
    docs = table(rows)
    for name in ("removed", "rest", "doc", "gone", "kept", "copies", "component_id", "score"):
        docs = docs.withColumn(name, docs.lang)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, small_dir).columns == docs.columns
        assert stage(spark, docs.limit(0), small_dir).count() == 0
    lines_left = sorted((r.doc_id, r.text, r.n_chars) for r in corpus_pipeline.drop_repeated_lines(spark, docs.where("doc_id >= 20"), small_dir).collect())
    once = f"{prose(92, 30)}\n"
    assert lines_left == [(20, rows[-4][1], len(rows[-4][1])), (21, once, len(once)), (21, once, len(once))]
    left = [r.doc_id for r in corpus_pipeline.keep_one_of_each_group(spark, docs, small_dir).collect()]
    assert sorted(left) == [1, 2, 3, 4, 5, 6, 8, 20, 21, 22]


def test_batches_hold_the_cleaned_text(spark, small_dir, table, prose):
    rows = [(1, f"{prose(90, 30)}\n{prose(91, 30)}"), (2, f"{prose(92, 30)}\n{prose(91, 30)}\n"), (3, f" \n{prose(93, 9000)}, é!  \n"), (4, " \t")]
    left = corpus_pipeline.drop_repeated_lines(spark, table(rows), small_dir)
    parts = {}
    for r in corpus_pipeline.pack(spark, left, small_dir).orderBy("doc_id", "segment").collect():
        parts.setdefault(r.doc_id, []).append(r.text)
    assert {i: "".join(p) for i, p in parts.items()} == {r.doc_id: r.text for r in left.collect()}
    assert parts[2] == [f"{prose(92, 30)}\n"] and len(parts[3]) == 3


def test_pipeline(spark, small_dir):
    out = corpus_pipeline.run(spark, small_dir)
    assert 50 < out.select("doc_id").distinct().count() < 200


def test_one_text_with_very_many_findings(table):
    # addresses are made up for the test; some texts have none, or end with one
    many = [f"user{i}@mail{i % 7}.example.org" for i in range(5_000)]
    text = "Ünï " + " and ".join(many)
    got = disclosure.sanitise(table([(1, text), (2, "no data"), (3, "x 1.2.3.4")])).collect()
    one = next(r for r in got if r.doc_id == 1)
    assert [e.value for e in one.entities] == many
    assert all(text[e.start : e.end] == e.value for e in one.entities)
    assert one.clean == "Ünï " + " and ".join(["[EMAIL]"] * len(many))
