"""Jobs that watch the risk model, against the SQL stating their result, and the
rules that the stored tables do not show: ties, quiet months and unknown customers."""

from __future__ import annotations

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from riskspark.operators import as_of, oversight
from riskspark.operators.customer import label_outcomes
from riskspark.operators.scoring import RegistryLogisticModel
from riskspark.plans import oversight as jobs
from riskspark.plans import result_sql
from tests.compare import assert_same, duck

JOBS = {
    "score_requests_from_history": (jobs.score_requests_from_history, ["request_id"]),
    "risk_migration": (jobs.risk_migration, ["month", "previous_level", "level"]),
    "proxy_label_backtest": (jobs.proxy_label_backtest, ["is_high_risk"]),
    "explain_scores": (jobs.explain_scores, ["customer_id", "feature"]),
    "approval_cutoffs": (jobs.approval_cutoffs, ["cutoff"]),
    "error_rates_by_group": (jobs.error_rates_by_group, ["attribute", "group_value"]),
    "request_drift": (jobs.request_drift, ["feature", "bin"]),
}

TX = "customer_id string, transaction_start_time timestamp, amount double, loaded_at timestamp"


def at(day: int, hour: int = 0, month: int = 1) -> datetime:
    return datetime(2026, month, day, hour, tzinfo=timezone.utc)


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_result_sql(spark, request, name, which):
    data_dir = request.getfixturevalue(which)
    job, key = JOBS[name]
    assert assert_same(job(spark, data_dir), duck(data_dir), result_sql(name), rel=1e-9, abs_tol=1e-9, key=key) > 0


def test_request_sees_only_what_was_loaded(spark):
    tx = spark.createDataFrame([
        ("a", at(1), 5.0, at(2)), ("a", at(1), 5.0, at(2)),     # a repeat counts
        ("a", at(3), -20.0, at(9)),                              # late: loaded after the first request
        ("a", None, float("nan"), at(10, 5)), (None, at(1), 9.0, at(1))], TX)
    asked = spark.createDataFrame([
        (1, "a", at(5)), (2, "a", at(10, 5)), (3, "a", at(1)), (4, "b", at(5)), (5, "a", at(2))],
        "request_id long, customer_id string, received_at timestamp")
    got = {r.request_id: (r.recency, r.frequency, r.monetary_total) for r in as_of.features_on_arrival(asked, tx).collect()}
    assert got == {1: (4, 2, 10.0), 2: (7, 4, 10.0), 3: (None, 0, 0.0), 4: (None, 0, 0.0), 5: (1, 2, 10.0)}


def test_long_histories_are_dealt_to_as_many_tasks_as_they_need(spark):
    tx = spark.range(2000).select(F.concat(F.lit("c"), F.col("id") % 50).alias("customer_id"), F.lit(at(1)).alias("transaction_start_time"),
                                  F.lit(1.0).alias("amount"), F.timestamp_add("MINUTE", F.col("id").cast("int"), F.lit(at(1))).alias("loaded_at"))
    asked = spark.range(50).select(F.col("id").alias("request_id"), F.concat(F.lit("c"), "id").alias("customer_id"), F.lit(at(5)).alias("received_at"))
    known = as_of.features_on_arrival(asked, tx, rows_per_task=100)
    assert {(r.recency, r.frequency, r.monetary_total) for r in known.collect()} == {(4, 40, 40.0)}
    assert "REPARTITION_BY_NUM" in (plan := known._jdf.queryExecution().toString()) and ", 21)" in plan


def test_quiet_customers_stay_in_later_months(spark):
    # High risk from 50 days without a transaction on.
    model = RegistryLogisticModel(featureNames=["recency"], coefficients=[1.0], intercept=-50.0, version="m")
    tx = spark.createDataFrame([
        ("a", at(20), 1.0, at(20)), ("b", at(20), 1.0, at(20)), ("b", at(5, month=4), 1.0, at(5, month=4)),
        ("c", at(27, month=2), 1.0, at(1))], TX)
    got = {(r.month, r.previous_level, r.level): r.customers for r in as_of.level_changes(tx, model).collect()}
    assert got == {(date(2026, 1, 1), "new", "low"): 2,
                   (date(2026, 2, 1), "low", "low"): 2, (date(2026, 2, 1), "new", "low"): 1,
                   (date(2026, 4, 1), "low", "high"): 2, (date(2026, 4, 1), "low", "low"): 1}


def test_outcome_never_changes_a_label(spark):
    schema = "customer_id string, transaction_start_time timestamp, fraud_result int, product_id string"
    early = [(f"c{i}", at(1, 12), int(i == 0), "p") for i in range(10)]
    later = [("c1", at(1, month=5), 1, "p"), ("c1", at(2, month=5), 1, "q"), ("new", at(1, month=5), 1, "p")]
    rows = {r.is_high_risk: r for r in label_outcomes(spark.createDataFrame(early + later, schema), at(1, month=4)).collect()}
    assert sum(r.customers for r in rows.values()) == 10
    assert sum(r.later_fraud_customers for r in rows.values()) == 1
    assert sum(r.lapsed_customers for r in rows.values()) == 9
    alone = {r.is_high_risk: r.customers for r in label_outcomes(spark.createDataFrame(early, schema), at(1, month=4)).collect()}
    assert alone == {k: r.customers for k, r in rows.items()}


def test_equal_reasons_rank_by_name(spark):
    model = RegistryLogisticModel(featureNames=["recency", "frequency"], coefficients=[1.0, 1.0], intercept=0.0, version="m")
    rows = spark.createDataFrame([("a", 1, 1), ("b", 3, 3), ("c", None, 9)], "customer_id string, recency long, frequency long")
    got = {(r.customer_id, r.feature): (r.contribution, r.reason_rank) for r in oversight.contributions(rows, model).collect()}
    assert got == {("a", "frequency"): (-1.0, 1), ("a", "recency"): (-1.0, 2),
                   ("b", "frequency"): (1.0, 1), ("b", "recency"): (1.0, 2)}


def test_main_value_ties_and_spellings(spark):
    rows = [("a", "Pay\u00a0Later "), ("a", "pay_later"), ("a", "bills"), ("b", "x"), ("b", "b"), ("c", None)]
    tx = spark.createDataFrame(rows, "customer_id string, kind string")
    got = {r.customer_id: r.kind for r in oversight.main_values(tx, ["kind"]).collect()}
    assert got == {"a": "pay_later", "b": "b", "c": None}


def test_same_customers_do_not_drift(spark):
    rows = spark.range(1000).selectExpr("cast(id as double) as x", "1.0D as same")
    got = oversight.feature_drift(rows, rows, ["x", "same"]).collect()
    assert len([r for r in got if r.feature == "x"]) == 10
    assert [(r.bin, r.customer_share) for r in sorted(got, key=lambda r: r.bin) if r.feature == "same"] == [(1, 1.0), (2, 0.0)]
    assert all(r.drift == 0 and r.feature_drift == 0 for r in got)
