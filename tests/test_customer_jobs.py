"""Customer-level jobs against the SQL stating their result, on the mid-size tables and
on the odd copy (nulls, NaN, repeated rows, stray spellings)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskspark.operators import customer, quality
from riskspark.plans import customers

JOBS = {
    "customer_features": (customers.customer_features, ["customer_id"]),
    "rfm_features": (customers.rfm_features, ["customer_id"]),
    "rfm_at_snapshot": (customers.rfm_at_snapshot, ["customer_id"]),
    "time_features": (customers.time_features, None),
    "behaviour_features": (customers.behaviour_features, ["customer_id"]),
    "behaviour_score": (customers.behaviour_score, ["customer_id"]),
    "behaviour_label": (customers.behaviour_label, ["customer_id"]),
    "label_distribution": (customers.label_distribution, ["is_high_risk"]),
    "labelled_dataset": (customers.labelled_dataset, ["customer_id"]),
    "transaction_feature_rows": (customers.transaction_feature_rows, None),
    "dedup_transactions": (customers.dedup_transactions, ["transaction_id"]),
    "amount_value_consistency": (customers.amount_value_consistency, ["transaction_id"]),
    "outlier_rows": (customers.outlier_rows, None),
}


def test_approx_behaviour_features_close(spark, odd_dir):
    exact = {r.customer_id: r for r in customers.behaviour_features(spark, odd_dir).collect()}
    approx = customers.approx_behaviour_features(spark, odd_dir).collect()
    assert len(approx) == len(exact)
    close = 0
    for r in approx:
        e = exact[r.customer_id]
        assert (r.fraud_count, r.total_transactions) == (e.fraud_count, e.total_transactions)
        assert (r.unique_products == 0) == (e.unique_products == 0)
        close += all(abs(a - b) <= 0.05 * b for a, b in ((r.unique_products, e.unique_products),
                                                         (r.unique_channels, e.unique_channels)))
    assert close >= 0.95 * len(approx)


def test_approx_behaviour_label_threshold(spark, odd_dir):
    rows = customers.approx_behaviour_label(spark, odd_dir).collect()
    scores = sorted(r.risk_score for r in rows if r.risk_score is not None)
    thr = rows[0].threshold
    assert all(r.threshold == thr for r in rows) and thr in scores
    n = len(scores)
    below = sum(s < thr for s in scores)
    upto = sum(s <= thr for s in scores)
    assert below - 0.01 * n <= 0.7 * n <= upto + 0.01 * n
    for r in rows:
        want = 1 if (r.risk_score is not None and r.risk_score >= thr) else None
        if want:
            assert r.is_high_risk == 1


def test_salted_join_back_matches(spark, odd_dir):
    # A tiny per-task budget makes many customers hot, so rows are salted.
    from riskspark.operators import customer as cust
    tx = spark.read.parquet(f"{odd_dir}/transactions.parquet")
    plain = cust.transaction_feature_rows(tx)
    salted = cust.transaction_feature_rows(tx, rows_per_salt=50)
    assert salted.count() == plain.count()
    assert salted.exceptAll(plain).count() == 0 and plain.exceptAll(salted).count() == 0


def test_deduplication_deals_rows_to_as_many_tasks_as_they_need(spark):
    rows = spark.range(3000).select((F.col("id") % 2000).cast("string").alias("transaction_id"), F.lit(float("nan")).alias("amount"))
    once = quality.dedup_transactions(rows, rows_per_task=100)
    assert once.count() == 2000 and once.select("transaction_id").distinct().count() == 2000
    assert once.rdd.getNumPartitions() == 31


def test_approximate_counts_of_many_customers_fit_one_task(spark):
    """Every customer has two products, the empty text among them, and no channel."""
    rows = spark.range(20000).selectExpr(
        "concat('C', id div 2) customer_id", "if(id % 2 = 0, '', 'P') product_id", "cast(null as string) channel_id",
        "0 fraud_result", "timestamp'2026-01-01 10:00:00' transaction_start_time", "1.0D amount")
    found = customer.approx_behaviour_features(rows)
    assert "approx_count_distinct" not in found._jdf.queryExecution().toString()
    assert [tuple(r) for r in found.select("unique_products", "unique_channels").distinct().collect()] == [(2, 0)]
