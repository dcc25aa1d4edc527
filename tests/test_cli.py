"""The command-line runner and the CSV drop load job."""

from __future__ import annotations

import csv

from riskspark.__main__ import jobs, main
from riskspark.plans import ingest
from riskspark.sources import landing


def test_runner_lists_jobs_and_writes_result(spark, sf_small, tmp_path):
    names = jobs()
    assert {"rfm_features", "behaviour_label", "score_batch", "profile_report"} <= set(names)
    assert "build_split" not in names
    out = str(tmp_path / "rfm")
    assert main(["rfm_features", sf_small, out]) == 0
    assert spark.read.parquet(out).count() == names["rfm_features"](spark, sf_small).count()


def test_csv_drop_load_job(spark, tmp_path):
    # Made-up drop file with one good line and one line whose amount is not a number.
    drop = tmp_path / "drops" / "drop" / "2026-03-01" / "txn-0.csv"
    drop.parent.mkdir(parents=True)
    good = ["TX9", "B", "A", "S", "CU9", "TZS", "834", "p", "PD1", "airtime", "app", "250.5",
            "250.5", "2026-03-01 08:00:00", "2", "0"]
    bad = list(good)
    bad[0], bad[11] = "TX10", "$300"
    with open(drop, "w", newline="") as f:
        writer = csv.writer(f)
        writer.writerow(landing.TEXT_FIELDS)
        writer.writerows([good, bad])
    path = ingest.load_csv_folder(spark, str(tmp_path / "drops"), str(tmp_path / "out"))
    typed = landing.read_typed(spark, path).collect()
    rejected = landing.read_quarantine(spark, path).collect()
    assert [(r.transaction_id, r.line_number, r.amount) for r in typed] == [("TX9", 2, 250.5)]
    assert [(r.line_number, r.reason, r.raw_value) for r in rejected] == [(3, "bad_amount", "$300")]
