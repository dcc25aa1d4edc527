"""Landing-line load against the SQL stating its result, and the load's input checks."""

from __future__ import annotations

import pytest

from riskspark.plans import ingest
from riskspark.sources import landing

JOBS = {
    "load_transactions": (ingest.load_transactions, ["source_file", "line_number"]),
    "landing_rejects": (ingest.landing_rejects, ["source_file", "line_number"]),
    "customer_features_from_csv": (ingest.customer_features_from_csv, ["customer_id"]),
}


def test_accepted_and_rejected_cover_all_lines(spark, odd_dir, tmp_path):
    path = ingest.run_landing_load(spark, odd_dir, str(tmp_path))
    typed = landing.read_typed(spark, path)
    rejected = landing.read_quarantine(spark, path)
    lines = landing.read_landing(spark, f"{odd_dir}/txn_landing.parquet")
    distinct = lines.select(*landing.KEY).distinct().count()
    assert typed.count() + rejected.count() == distinct
    assert typed.join(rejected, landing.KEY).count() == 0


def test_strict_time_fails_on_a_bad_time(spark, odd_dir, tmp_path):
    with pytest.raises(ValueError, match="transaction_start_time"):
        ingest.run_landing_load(spark, odd_dir, str(tmp_path), strict_time=True)


def _lines(spark, rows):
    cols = ", ".join(f"{c} string" for c in landing.TEXT_FIELDS)
    return spark.createDataFrame(rows, f"source_file string, line_number bigint, {cols}")


def _row(line, time="2026-01-01T10:00:00Z", amount="100", **kw):
    # A made-up landing line; tests pass deliberately malformed field texts.
    fields = {c: "x" for c in landing.TEXT_FIELDS}
    fields.update(country_code="834", pricing_strategy="1", fraud_result="0", value="100",
                  amount=amount, transaction_start_time=time)
    fields.update(kw)
    return ("f.csv", line, *[fields[c] for c in landing.TEXT_FIELDS])


def test_time_forms_and_reasons(spark):
    rows = [
        _row(2, "2026-01-01"), _row(3, " 2026-01-01 10:00:00 "), _row(4, "2026-01-01T10:00:00.5Z"),
        _row(5, "2026-01-01T10:00:00+00:00"), _row(6, "2026-02-31"), _row(7, "2026-01-01T24:00:00Z"),
        _row(8, "NA"), _row(9, "  "), _row(10, amount="12,500"), _row(11, amount=" -1.5e3"),
        _row(12, value="abc"), _row(13, fraud_result="1.0"), _row(14, amount="$3", time="junk"),
        _row(15, amount="12.5\n"), _row(16, fraud_result="1\n"), _row(17, "2026-01-01\n"),
    ]
    parsed = {r["line_number"]: r for r in landing.parse_landing(_lines(spark, rows)).collect()}
    assert parsed[2]["transaction_start_time"].isoformat() == "2026-01-01T00:00:00"
    assert parsed[3]["transaction_start_time"].isoformat() == "2026-01-01T10:00:00"
    assert parsed[4]["transaction_start_time"].microsecond == 500000
    assert parsed[5]["reason"] is None
    assert parsed[6]["reason"] == "bad_time" and parsed[7]["reason"] == "bad_time"
    assert parsed[8]["reason"] is None and parsed[8]["transaction_start_time"] is None
    assert parsed[9]["reason"] is None
    assert parsed[10]["reason"] == "bad_amount" and parsed[10]["raw_value"] == "12,500"
    assert parsed[11]["amount"] == -1500.0
    assert parsed[12]["reason"] == "bad_value"
    assert parsed[13]["reason"] == "bad_integer"
    assert parsed[14]["reason"] == "bad_time" and parsed[14]["raw_value"] == "junk"
    assert [parsed[i]["reason"] for i in (15, 16, 17)] == ["bad_amount", "bad_integer", "bad_time"]


def test_missing_required_column_and_empty_input(spark):
    lines = _lines(spark, [_row(2)]).drop("amount")
    with pytest.raises(ValueError, match="amount"):
        landing.check_landing(lines)
    with pytest.raises(ValueError, match="empty"):
        landing.check_landing(_lines(spark, []))


def _write_csv(path, header, rows):
    import csv
    path.parent.mkdir(parents=True, exist_ok=True)
    with open(path, "w", newline="") as f:
        writer = csv.writer(f)
        writer.writerow(header)
        writer.writerows(rows)


def test_csv_drops_keep_line_numbers(spark, tmp_path):
    # Made-up drop files: quoted commas, blanks, empty fields, reordered header.
    first = ["TX1", "B", "A", "S", "CU1", "TZS", "834", "p", "PD1", "airtime", "app", "12,500",
             "1", "2026-01-01T00:00:00Z", "1", "0"]
    second = ["TX2", "B", "A", "S", "", "TZS", "834", "p", "PD1", "air time, x", "app", " -3",
              "3", "2026-01-02", "1", "0"]
    _write_csv(tmp_path / "drop/2026-01-01/txn-1.csv", landing.TEXT_FIELDS, [first, second])
    _write_csv(tmp_path / "drop/2026-01-02/txn-2.csv", list(reversed(landing.TEXT_FIELDS)),
               [list(reversed(first))])
    got = {(r.source_file, r.line_number): r
           for r in landing.read_csv_drops(spark, str(tmp_path)).collect()}
    assert set(got) == {("drop/2026-01-01/txn-1.csv", 2), ("drop/2026-01-01/txn-1.csv", 3),
                        ("drop/2026-01-02/txn-2.csv", 2)}
    assert got[("drop/2026-01-01/txn-1.csv", 2)].amount == "12,500"
    assert got[("drop/2026-01-01/txn-1.csv", 3)].product_category == "air time, x"
    assert got[("drop/2026-01-01/txn-1.csv", 3)].amount == " -3"
    assert got[("drop/2026-01-02/txn-2.csv", 2)].transaction_id == "TX1"
    parsed = {r.line_number: r for r in landing.parse_landing(
        landing.read_csv_drops(spark, str(tmp_path))).where("source_file like '%txn-1%'").collect()}
    assert parsed[2].reason == "bad_amount" and parsed[3].amount == -3.0


def test_csv_drop_without_required_column_fails(spark, tmp_path):
    header = [c for c in landing.TEXT_FIELDS if c != "amount"]
    _write_csv(tmp_path / "drop/d/txn.csv", header, [["x"] * len(header)])
    with pytest.raises(Exception, match="required column"):
        landing.read_csv_drops(spark, str(tmp_path)).collect()
