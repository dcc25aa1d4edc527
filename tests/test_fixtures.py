"""Small hand-built cases with known answers, including odd rows."""

from __future__ import annotations

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from riskspark.functions.stats import exact_quantiles
from riskspark.operators import customer as cust
from riskspark.operators.scoring import RegistryLogisticModel, with_flags
from riskspark.sources import landing

TX = "customer_id {key}, amount {amount}, transaction_start_time timestamp"


def _tx(spark, rows, key="string", amount="double"):
    return spark.createDataFrame(rows, TX.format(key=key, amount=amount))


def test_customer_features_string_keys(spark):
    # K: 3, 4 and 8, mean 5, squared deviations 4 + 1 + 9; M: one credit.
    rows = [("K", 3, datetime(2025, 6, 10)), ("K", 4, datetime(2025, 6, 12)),
            ("K", 8, datetime(2025, 6, 11)), ("M", -75, datetime(2025, 6, 19))]
    got = {r.customer_id: r for r in cust.customer_features(_tx(spark, rows, amount="bigint")).collect()}
    assert len(got) == 2
    assert (got["K"].total_amount, got["K"].avg_amount, got["K"].frequency, got["K"].recency) == (15, 5, 3, 7)
    assert got["K"].std_amount == pytest.approx(math.sqrt(7))
    assert (got["M"].std_amount, got["M"].recency) == (0, 0)
    rfm = {r.customer_id: r for r in cust.rfm_features(_tx(spark, rows, amount="bigint")).collect()}
    assert rfm["M"].monetary_total == 75


def test_customer_features_integer_keys(spark):
    rows = [(70, 9, datetime(2025, 2, 27)), (81, 6, datetime(2025, 3, 2)), (81, 12, datetime(2025, 3, 4))]
    got = {r.customer_id: r for r in
           cust.customer_features(_tx(spark, rows, key="bigint", amount="bigint")).collect()}
    assert got[81].std_amount == pytest.approx(math.sqrt(18)) and got[81].recency == 0
    assert got[70].std_amount == 0 and got[70].recency == 5


def test_recency_counts_elapsed_hours_across_a_clock_change(spark):
    # 8 days 23 hours 30 minutes apart; New York's clocks moved on in between.
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        tx = spark.sql("""select * from values ('A', 1.0D, timestamp'2026-03-05T12:00:00Z'),
            ('B', 1.0D, timestamp'2026-03-14T11:30:00Z') t(customer_id, amount, transaction_start_time)""")
        got = {r.customer_id: r.recency for r in cust.rfm_features(tx).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == {"A": 8, "B": 0}


def test_histogram_counts_edge_values_in_the_bin_they_open(spark):
    from riskspark.operators.profiling import histogram
    rows = histogram(spark.createDataFrame([(0.0,), (46.0,), (92.0,)], "x double")).collect()
    assert sum(r.bin_count for r in rows) == 3
    assert [r.lower for r in rows if r.bin_count and r.upper < 92] == [0.0, 46.0]


def test_bodies_must_be_exactly_one_object(spark):
    from riskspark.sources.requests import validate_requests
    # Made-up bodies: whole, followed by text, by a second object, and too large.
    good = '{"recency": 1, "frequency": 2, "monetary_total": 3}'
    bodies = [good, good + " trailing", good + good, good + ',"x":1', good.replace("3", '"1e999"')]
    got = validate_requests(spark.createDataFrame(list(enumerate(bodies)), "request_id long, body string"))
    assert [r.error for r in got.orderBy("request_id").collect()] == [
        None, "invalid_json", "invalid_json", "invalid_json", "not_a_number"]


def test_csv_records_may_span_lines_and_be_wide(spark, tmp_path):
    # Made-up files: a quoted line break, 90 further columns, and a refused file.
    extra = ",".join(f"attr_{i}" for i in range(90))
    wide = f'{extra},description,amount,customer_id,transaction_start_time\r\n\r\n{"," * 90}"a\nb ""c"", \\",5,C1,2026-01-01\r\n{"," * 90}x,6,C2,2026-01-02'
    files = spark.createDataFrame([("a.csv", wide), ("b.csv", "amount\n1\n")], "source_file string, content string")
    lines = landing.written_csv_files(files, str(tmp_path / "files"))
    got = {(r.source_file, r.line_number): r for r in landing.parse_csv_files(lines).collect()}
    assert set(got) == {("a.csv", 3), ("a.csv", 5), ("b.csv", 1)}
    assert got["a.csv", 3].description == 'a\nb "c", \\' and got["a.csv", 5].amount == "6"
    assert got["b.csv", 1].fault == "missing columns: customer_id, transaction_start_time"


def test_empty_and_missing_columns_raise(spark):
    with pytest.raises(ValueError):
        cust.customer_features(spark.createDataFrame([], "x int"))
    with pytest.raises(ValueError):
        cust.customer_features(_tx(spark, []))
    with pytest.raises(ValueError, match="amount"):
        cust.customer_features(_tx(spark, [("C", 1.0, datetime(2024, 1, 1))]).drop("amount"))


def test_behaviour_label_fixture(spark):
    rows = [("A", 100, datetime(2024, 1, 1, 12), "P1", "Web", 0),
            ("A", -40, datetime(2024, 1, 2, 12), "P2", "App", 0),
            ("B", 500, datetime(2024, 1, 1, 0), "P1", "Web", 1),
            ("B", 20, datetime(2024, 1, 3, 6), "P1", "Web", 0),
            ("C", -30, datetime(2024, 1, 3, 18), "P1", "App", 0),
            ("D", 10, datetime(2024, 1, 4, 6), "P2", "Web", 0)]
    tx = spark.createDataFrame(rows, "customer_id string, amount bigint, "
                                     "transaction_start_time timestamp, product_id string, "
                                     "channel_id string, fraud_result int")
    got = {r.customer_id: r for r in cust.labelled_dataset(tx).collect()}
    assert [got[c].recency for c in "ABCD"] == [1, 1, 0, 0]
    assert [got[c].monetary_total for c in "ABCD"] == [60, 520, 30, 10]
    assert [got[c].is_high_risk for c in "ABCD"] == [0, 1, 0, 0]
    scores = {r.customer_id: r.risk_score for r in cust.behaviour_label(tx).collect()}
    assert scores == pytest.approx({"A": 0.5, "B": 6.75, "C": 1.5, "D": 1.5})
    without_b = {r.customer_id: r.is_high_risk
                 for r in cust.behaviour_label(tx.where("customer_id != 'B'")).collect()}
    assert without_b == {"A": 0, "C": 1, "D": 1}


def test_snapshot_edges(spark):
    rows = [("A", 1.0, datetime(2024, 1, 1, 12)), (None, 1.0, datetime(2024, 1, 5, 0)),
            ("B", None, datetime(2024, 1, 2)), ("B", None, datetime(2024, 1, 3)),
            ("C", float("nan"), datetime(2024, 1, 4, 23))]
    got = {r.customer_id: r for r in cust.customer_features(_tx(spark, rows)).collect()}
    assert None not in got
    assert got["A"].recency == 3  # the null customer's time sets the snapshot
    b = got["B"]
    assert (b.total_amount, b.avg_amount, b.std_amount, b.transaction_count, b.frequency) == \
        (0.0, None, 0.0, 0, 2)
    assert got["C"].transaction_count == 0
    early = cust.rfm_features(_tx(spark, [("A", 1.0, datetime(2024, 1, 1, 2))]),
                              snapshot="2024-01-01T00:00:00Z").first()
    assert early.recency == -1


def test_quantiles_and_weekday(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    q = {r.p: r.quantile for r in exact_quantiles(df, "x", [0.5, 0.7]).collect()}
    assert q[0.5] == pytest.approx(2.5) and q[0.7] == pytest.approx(3.7)
    sat = _tx(spark, [("A", 1.0, datetime(2024, 1, 6, 10))]).withColumn("transaction_id", F.lit("t"))
    row = cust.time_features(sat).first()
    assert (row.transaction_dayofweek, row.transaction_weekend) == (5, 1)


def test_probability_rounding_and_flag(spark):
    df = spark.createDataFrame([(0.49996,), (0.5,), (0.03125,)], "risk_probability double")
    got = [(r.risk_probability, r.is_high_risk) for r in with_flags(df).collect()]
    assert got == [(0.5, 0), (0.5, 1), (0.0312, 0)]


def test_score_request_fixture(spark):
    model = RegistryLogisticModel(featureNames=["recency", "frequency", "monetary_total"],
                                  coefficients=[0.0128, -0.0035, -1.4e-08], intercept=-1.32,
                                  version="run-x")
    req = spark.createDataFrame([("TEST_CUSTOMER_001", 30.0, 5.0, 10000.0)],
                                "customer_id string, recency double, frequency double, "
                                "monetary_total double")
    row = model.transform(req).first()
    margin = -1.32 + 0.0128 * 30 - 0.0035 * 5 - 1.4e-8 * 10000
    assert row.risk_probability == pytest.approx(1 / (1 + math.exp(-margin)))
    assert row.model_version == "run-x"


def test_strict_time_load_raises(spark, tmp_path):
    # A made-up landing line whose time text is deliberately malformed.
    fields = {c: "x" for c in landing.TEXT_FIELDS}
    fields.update(amount="1", value="1", country_code="1", pricing_strategy="1", fraud_result="0",
                  transaction_start_time="junk")
    cols = ", ".join(f"{c} string" for c in landing.TEXT_FIELDS)
    lines = spark.createDataFrame([("f.csv", 2, *[fields[c] for c in landing.TEXT_FIELDS])],
                                  f"source_file string, line_number bigint, {cols}")
    with pytest.raises(ValueError, match="junk"):
        landing.load_landing(lines, str(tmp_path), strict_time=True)


def test_calendar_fields_are_utc_in_any_session_zone(spark, sf_small):
    tx = spark.read.parquet(f"{sf_small}/transactions.parquet")
    zone = spark.conf.get("spark.sql.session.timeZone")
    utc = cust.time_features(tx).collect()
    utc_hours = {r.customer_id: r.avg_transaction_hour for r in cust.behaviour_features(tx).collect()}
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        shifted = cust.time_features(tx).collect()
        shifted_hours = {r.customer_id: r.avg_transaction_hour
                         for r in cust.behaviour_features(tx).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert sorted(map(tuple, utc), key=str) == sorted(map(tuple, shifted), key=str)
    assert utc_hours == shifted_hours
