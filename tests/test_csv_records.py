"""CSV files that many tasks read together, cut anywhere. All texts are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabloom.sources import csv, records


@pytest.fixture()
def small_parts(monkeypatch):
    monkeypatch.setattr(records, "PART_BYTES", 50)


def test_ingested_file_is_shared_by_tasks(spark, tmp_path, small_parts):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "t.csv").write_text('n,text\n' + "".join(f'{i},"row\n{i}"\n' for i in range(100)))
    done = csv.ingest_directory(spark, str(tmp_path / "in"), str(tmp_path / "out")).first()
    assert (done.status, done.rows, done.columns) == ("ok", 100, 2)
    rows = csv.scan_csv(spark, str(tmp_path / "in" / "t.csv"))
    assert rows.rdd.getNumPartitions() > 10 and rows.dtypes == [("n", "int"), ("text", "string")]


def test_declared_schema_is_read_by_many_tasks(spark, tmp_path, small_parts):
    path = tmp_path / "t.csv"
    path.write_text("n,day\n" + "".join(f"{i},{'2025-01-05' if i % 2 else 'n/a'}\n" for i in range(100)))
    rows = csv.scan_csv(spark, str(path), T.StructType([T.StructField("n", T.LongType()), T.StructField("day", T.DateType())]))
    assert rows.rdd.getNumPartitions() > 10
    assert rows.agg(F.count("*"), F.sum("n"), F.count("day")).first() == (100, 4950, 50)


def test_sizes_count_every_file_of_a_shared_conversion(spark, tmp_path, small_parts):
    source, table = tmp_path / "t.csv", tmp_path / "out" / "t.parquet"
    source.write_text("n,text\n" + "".join(f'{i},"row\n{i}"\n' for i in range(100)))
    assert csv.convert_csv_file(spark, str(source), str(table)).rows == 100
    files = [f.stat().st_size for f in table.glob("*.parquet")]
    found = csv.size_reduction(spark, {"t": (str(source), str(table))}).first()
    assert len(files) > 1 and (found.csv_bytes, found.parquet_bytes) == (source.stat().st_size, sum(files))


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_texts_across_parts_come_back_whole(spark, tmp_path, small_parts, end):
    dice = random.Random(5)
    texts = ["x" + "".join(dice.choices(["a", '"', ",", "\n", "\r\n", " ", "é", '","'], k=dice.randrange(60))) for _ in range(150)]
    texts.append("\n" * 200)
    with open(tmp_path / "t.csv", "w", newline="", encoding="utf-8") as f:
        f.write(f"n,text{end}" + "".join('{},"{}"{}'.format(i, t.replace('"', '""'), end) for i, t in enumerate(texts)))
    rows = csv.scan_csv(spark, str(tmp_path / "t.csv"))
    assert rows.rdd.getNumPartitions() > 10
    assert [r.text for r in rows.orderBy("n").collect()] == texts


def test_stray_quotes_and_repeated_headers_are_data(spark, tmp_path, small_parts):
    (tmp_path / "t.csv").write_text('a,b\n5" pipe,"open\nmore"\na,b\n' + '6" pipe,7\n' * 20)
    rows = [tuple(r) for r in csv.scan_csv(spark, str(tmp_path / "t.csv")).collect()]
    assert sorted(rows) == sorted([('5" pipe', "open\nmore"), ("a", "b")] + [('6" pipe', "7")] * 20)
