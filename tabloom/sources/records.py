"""Records of one CSV file, read by many tasks although quoted fields may hold line breaks.

Whether a line break ends a record depends on the quotes before it. So a first pass finds how each
part of the file ends, both if it begins between records and if it begins within quotes. From these
few answers follows where each part really begins, and each task can then put its records together.
The pieces of a record that lies across parts meet in a small shuffle.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

from pyspark import RDD
from pyspark.sql import SparkSession

PART_BYTES = 64 << 20
#: Says of a part that the record open at its end began before it.
EARLIER = -1


def left_open(line: str, inside: bool) -> bool:
    """Whether a line ends within quotes, given whether it begins there. Only a quote at its start opens a field."""
    if '"' not in line:
        return inside
    at = 0
    while True:
        if inside:
            at = line.find('"', at) + 1
            if not at:
                return True
            if line.startswith('"', at):  # a doubled quote stands for itself
                at += 1
                continue
        elif line.startswith('"', at):
            inside, at = True, at + 1
            continue
        inside, at = False, line.find(",", at) + 1
        if not at:
            return False


def _open_record(part: int, lines: Iterable[tuple[int, str]]) -> Iterator[list[int | None]]:
    """Where the record open at the end of a part began, if any: for a part that begins between records, and within one."""
    ends: list[int | None] = [None, EARLIER]
    for _, line in lines:
        left = {inside: left_open(line, inside) for inside in {end is not None for end in ends}}
        ends = [(part if end is None else end) if left[end is not None] else None for end in ends]
    yield ends


def csv_records(spark: SparkSession, path: str, line_end: str) -> RDD[str]:
    """The records of a headered CSV file, without the header and without the line end."""
    conf = {"textinputformat.record.delimiter": "\n", "mapreduce.input.fileinputformat.split.maxsize": str(PART_BYTES)}
    text, hadoop = "org.apache.hadoop.io", "org.apache.hadoop.mapreduce.lib.input.TextInputFormat"
    lines = spark.sparkContext.newAPIHadoopFile(path, hadoop, f"{text}.LongWritable", f"{text}.Text", conf=conf)

    begun: list[int | None] = [None]  # by part: the part where the record open at its beginning began
    for between, within in lines.mapPartitionsWithIndex(_open_record).collect():
        end = between if begun[-1] is None else within
        begun.append(begun[-1] if end == EARLIER else end)

    def pieces(part: int, lines: Iterable[tuple[int, str]]) -> Iterator[tuple[int | None, str]]:
        """Text of each record in a part, with the part where it began if it lies across parts."""
        began, held = begun[part], []
        inside = began is not None
        for _, line in lines:
            held.append(line)
            inside = left_open(line, inside)
            if not inside:
                yield began, "\n".join(held)
                began, held = None, []
        if held:
            yield part if began is None else began, "\n".join(held)

    def tidy(record: str) -> str:
        record = record.removesuffix(line_end[:-1])
        return f'"{record}"' if record.isspace() else record  # a value of spaces, not an empty line

    def whole(part: int, lines: Iterable[tuple[int, str]]) -> Iterator[str]:
        found = filter(None, (tidy(record) for began, record in pieces(part, lines) if began is None))
        return itertools.islice(found, 0 if part else 1, None)

    def across(part: int, lines: Iterable[tuple[int, str]]) -> Iterator[tuple[int, tuple[int, str]]]:
        if begun[part] is None and begun[part + 1] is None:
            return iter(())
        return ((began, (part, piece)) for began, piece in pieces(part, lines) if began is not None)

    records = lines.mapPartitionsWithIndex(whole)
    crossing = len(set(begun) - {None})
    if not crossing:
        return records
    joined = lines.mapPartitionsWithIndex(across).groupByKey(crossing).values()
    return records.union(joined.map(lambda found: tidy("\n".join(piece for _, piece in sorted(found)))))
