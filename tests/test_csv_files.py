"""CSV files read in many pieces against a serial parse, and the load of whole files."""

from __future__ import annotations

import csv
import io
import random

import pytest
from pyspark.sql import functions as F

from riskspark.plans import ingest
from riskspark.sources import landing
from riskspark.sources.csv_files import fields

HEADER = ["amount", "description", "customer_id", "transaction_start_time", "note"]


def made_up_file(seed: int, rows: int) -> str:
    """Made-up CSV text: quotes, line breaks and blank lines in all places, short and long records."""
    pick = random.Random(seed)
    out = io.StringIO()
    writer = csv.writer(out, lineterminator="\r\n" if seed % 2 else "\n", quoting=csv.QUOTE_ALL if seed % 3 == 0 else csv.QUOTE_MINIMAL)
    writer.writerow(HEADER)
    for i in range(rows):
        text = "".join(pick.choices(['"', ",", "\n", "\r\n", "a", "b c", "\\", '",\n"', ""], k=pick.randint(0, 12)))
        if i == 7:
            text = "a long field\n" * 60  # over several pieces
        writer.writerow([str(i), text, f"C{i}", "2026-01-01", "x", "one too many"][:5 + (i % 11 == 0) - (i % 7 == 0)])
        if i % 9 == 0:
            out.write("\n" * pick.randint(1, 3))
    return out.getvalue()


def serial(content: str) -> list[tuple]:
    reader = csv.reader(io.StringIO(content, newline=""))
    out, start, header = [], 1, None
    for row in reader:
        if row and header is None:
            header = row
        elif row:
            found = dict(zip(header, row))
            out.append((start, *(found.get(c) for c in HEADER), "too many fields" if len(row) > len(header) else None))
        start = reader.line_num + 1
    return out


@pytest.fixture
def small_pieces(spark):
    names = {"spark.sql.files.maxPartitionBytes": "150", "spark.sql.files.openCostInBytes": "1"}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name in names:
        spark.conf.unset(name)


def test_a_file_in_many_pieces_reads_as_in_one(spark, small_pieces, tmp_path):
    files = {f"drop/a {i}+b.csv": made_up_file(i, 60) for i in range(6)}
    frame = spark.createDataFrame(list(files.items()), "source_file string, content string")
    lines = landing.written_csv_files(frame, str(tmp_path / "files"))
    assert lines.rdd.getNumPartitions() > 60
    got = landing.parse_csv_files(lines).select(
        "source_file", "line_number", "amount", "description", "customer_id", "transaction_start_time", F.col("others")["note"].alias("note"), "fault").collect()
    assert sorted(map(tuple, got), key=lambda r: r[:2]) == [(name, *row) for name, content in sorted(files.items()) for row in serial(content)]


def test_fields_of_a_record():
    for record in ['a,b', '', ',', '"a,""b""",c', '"a"b"c,d', 'a"b,"c"', '"",""', 'x,"y\nz",']:
        assert fields(record) == (next(csv.reader(io.StringIO(record, newline=""))) if record else [""])
    assert fields("a\rb,c") == ["a\rb", "c"]


def test_load_of_whole_files(spark, tmp_path, monkeypatch):
    # Made-up files: a lone carriage return, values that end in a line break, a missing column.
    head = "customer_id,amount,transaction_start_time,extra\n"
    drops = [("a.csv", head + 'C1,5,2026-01-01,k\nC\r2,6,2026-01-02,k\nC3,"7\n",2026-01-03,k\nC4,8,"2026-01-04\n",k\nC5,9\n,,,\n1,2,3,4,5\nlast,1,NA'),
             ("a.csv", head), ("b.csv", "Customer_id,amount\r\nx,1\r\n")]
    spark.createDataFrame(drops[:1] + drops[:1] + drops[2:], "source_file string, content string").write.parquet(str(tmp_path / "csv_drops.parquet"))
    got = ingest.load_csv_drops(spark, str(tmp_path), str(tmp_path / "out")).orderBy("line_number").collect()
    assert [(r.line_number, r.customer_id, r.amount) for r in got] == [
        (2, "C1", 5.0), (3, "C\r2", 6.0), (8, "C5", 9.0), (9, None, None), (11, "last", 1.0)]
    stored = spark.read.parquet(str(tmp_path / "out" / "csv_load"))
    assert {(r.source_file, r.line_number, r.reason) for r in stored.where("status = 'rejected'").collect()} == {
        ("a.csv", 4, "bad_amount"), ("a.csv", 6, "bad_time"), ("a.csv", 10, "too many fields"),
        ("b.csv", 1, "missing columns: customer_id, transaction_start_time")}
    assert stored.where("line_number = 2").first().others == {"extra": "k"}


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_pieces_do_not_change_the_load(spark, request, which, tmp_path):
    folder = request.getfixturevalue(which)
    whole = ingest.load_csv_drops(spark, folder, str(tmp_path / "whole"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        cut = ingest.load_csv_drops(spark, folder, str(tmp_path / "cut"))
        assert cut.count() == whole.count() > 0 and cut.exceptAll(whole).count() == 0
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
