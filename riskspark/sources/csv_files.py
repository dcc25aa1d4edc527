"""CSV files with quoted line breaks, each read by as many tasks as it has blocks.

Spark deals the lines of a large file to several tasks.  Whether a block starts
inside a quoted field depends on all text before it, so a first pass works out
where each block ends for both cases; a short chain over a file's blocks then
tells which one holds.  Files of a single block skip that pass.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Records handed back to Spark at a time.
ROWS = 10_000

_INSIDE = re.compile(r'[^"]*(?:""[^"]*)*')


class Block(NamedTuple):
    """What comes before a block of a file that has several."""

    quoted: bool     # it starts inside a quoted field
    line: int        # number of its first line
    record: int      # line on which the record starts that is open where it begins


class Cut(NamedTuple):
    """A file of several blocks: its column names and its blocks by their first byte."""

    header: list[str]
    blocks: dict[int, Block]


def fields(record: str) -> list[str]:
    """The fields of one record.  A quote opens a field only at its start; doubled
    ones inside stand for one, and text after the closing one is kept."""
    if '"' not in record:
        return record.split(",")
    out, at = [], 0
    while True:
        text = ""
        if record.startswith('"', at):
            end = _INSIDE.match(record, at + 1).end()
            text, at = record[at + 1:end].replace('""', '"'), end + 1
        end = record.find(",", at)
        out.append(text + (record[at:] if end < 0 else record[at:end]))
        if end < 0:
            return out
        at = end + 1


def stays_open(line: str, quoted: bool) -> bool:
    """Whether the end of a line is inside a quoted field."""
    if '"' not in line:
        return quoted
    at = 0
    while True:
        if quoted or line.startswith('"', at):
            at = _INSIDE.match(line, at if quoted else at + 1).end() + 1
            if at > len(line):
                return True
        quoted, at = False, line.find(",", at) + 1
        if not at:
            return False


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, int, Iterator[str]]]:
    """File, first byte and lines of every block; Spark gives them one after another."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for (name, start), some in groupby(rows, lambda row: row[:2]):
        yield name, start, (row[2] or "" for row in some)


def _records(lines: Iterable[str], number: int) -> Iterator[tuple[int, str, bool]]:
    """(line on which it starts, text, whether it is whole) of every record but blank ones."""
    held: list[str] = []
    quoted = False
    for line in lines:
        held.append(line)
        quoted = stays_open(line, quoted)
        if not quoted:
            if text := "\n".join(held).removesuffix("\r"):
                yield number, text, True
            number, held = number + len(held), []
    if held:
        yield number, "\n".join(held), False


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each block its number of lines and, whether it starts outside or inside
    a quoted field, if it ends inside one and on which of its lines that record starts."""
    for name, start, lines in _blocks(batches):
        states, opened, n, head = [False, True], [0, -1], 0, []
        header = None
        for line in lines:
            for i in range(2):
                was, states[i] = states[i], stays_open(line, states[i])
                if states[i] and not was:
                    opened[i] = n
            if start == 0 and header is None:
                head.append(line)
                if not states[0]:
                    header, head = fields(text) if (text := "\n".join(head).removesuffix("\r")) else None, []
            n += 1
        yield pa.RecordBatch.from_pylist([{"file": name, "start": start, "lines": n, "open": states, "opened": opened, "header": header}], pa.schema([
            ("file", pa.string()), ("start", pa.int64()), ("lines", pa.int64()), ("open", pa.list_(pa.bool_())),
            ("opened", pa.list_(pa.int64())), ("header", pa.list_(pa.string()))]))


def _chained(rows: list) -> dict[str, Cut]:
    cuts: dict[str, Cut] = {}
    for name, some in groupby(sorted(rows, key=lambda row: (row.file, row.start)), lambda row: row.file):
        quoted, line, record, cut = False, 1, 1, Cut([], {})
        for row in some:
            cut.header.extend(row.header or [])
            cut.blocks[row.start] = Block(quoted, line, record)
            opened = row.opened[quoted]
            record = line + opened if opened >= 0 else record
            quoted, line = row.open[quoted], line + row.lines
        cuts[name] = cut
    return cuts


def _parsed(cuts: Broadcast, shape, schema: pa.Schema):
    """The whole records of every block."""
    def rows(name: str, start: int, lines: Iterator[str]) -> Iterator[dict]:
        cut = cuts.value.get(name)
        if cut is None and start == 0:
            cut = Cut([], {0: Block(False, 1, 1)})
        if cut is None or start not in cut.blocks:
            raise RuntimeError(f"{name} was dealt to tasks differently than before; load it again")
        block = cut.blocks[start]
        skipped, quoted = 0, block.quoted
        while quoted and (line := next(lines, None)) is not None:
            skipped, quoted = skipped + 1, stays_open(line, quoted)
        records = _records(lines, block.line + skipped)
        header = cut.header
        if start == 0:
            header = fields(next(records, (1, "", True))[1])
        last = start == max(cut.blocks)
        yield from shape(name, header, ((line, fields(text)) for line, text, whole in records if whole or last), start == 0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, start, lines in _blocks(batches):
            found = rows(name, start, lines)
            while some := list(islice(found, ROWS)):
                yield pa.RecordBatch.from_pylist(some, schema)

    return run


def _pieces(cuts: Broadcast):
    """The parts of records that reach over the end of a block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, start, lines in _blocks(batches):
            if name not in cuts.value:
                continue
            blocks = cuts.value[name].blocks
            block, head, quoted = blocks[start], [], blocks[start].quoted
            while quoted and (line := next(lines, None)) is not None:
                head.append(line)
                quoted = stays_open(line, quoted)
            tail = [(line, text) for line, text, whole in _records(lines, block.line + len(head)) if not whole]
            found = [(block.record, "\n".join(head))] * bool(head) + tail * (start != max(blocks))
            for line, text in found:
                yield pa.RecordBatch.from_pylist([{"file": name, "line": line, "start": start, "text": text}], pa.schema(
                    [("file", pa.string()), ("line", pa.int64()), ("start", pa.int64()), ("text", pa.string())]))

    return run


def _rejoined(cuts: Broadcast, shape, schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            record = [(row["line"], fields("\n".join(row["texts"]).removesuffix("\r")))]
            if some := list(shape(row["file"], cuts.value[row["file"]].header, iter(record), False)):
                yield pa.RecordBatch.from_pylist(some, schema)

    return run


def read_records(lines: DataFrame, shape, schema: pa.Schema, ddl: str) -> DataFrame:
    """The records of CSV files as ``shape`` makes rows of them.

    ``lines`` comes from Spark's text reader with ``lineSep`` a line feed, has the
    column ``file`` and is otherwise as read.  ``shape(file, header, records,
    first)`` gets the records of a block as (line number, fields), and whether
    the block is the file's first; it yields dictionaries of ``schema``.

    Lines end in LF or CRLF; any other carriage return is text.  Blank lines
    are no records but count.  What travels to all tasks is a few numbers for
    each block of the files that have several.
    """
    spark = lines.sparkSession
    numbered = lines.select("file", F.col("_metadata.file_block_start").alias("start"), "value")
    several = lines.where("_metadata.file_block_length < _metadata.file_size").select("file", F.col("_metadata.file_block_start").alias("start"), "value")
    ends = several.mapInArrow(_ends, "file string, start long, lines long, open array<boolean>, opened array<long>, header array<string>")
    cuts = _chained(ends.collect())
    known = spark.sparkContext.broadcast(cuts)
    found = numbered.mapInArrow(_parsed(known, shape, schema), ddl)
    if any(block.quoted for cut in cuts.values() for block in cut.blocks.values()):
        pieces = numbered.mapInArrow(_pieces(known), "file string, line long, start long, text string").groupBy("file", "line").agg(
            F.transform(F.array_sort(F.collect_list(F.struct("start", "text"))), lambda piece: piece["text"]).alias("texts"))
        found = found.unionByName(pieces.mapInArrow(_rejoined(known, shape, schema), ddl))
    return found
