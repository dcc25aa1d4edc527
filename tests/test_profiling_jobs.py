"""Profiling jobs against the SQL stating their result; sketch-based variants against exact
Spark results within their stated error."""

from __future__ import annotations

import random
import statistics

import pytest
from pyspark.sql import functions as F

from riskspark.operators import profiling as prof
from riskspark.plans import profiling

JOBS = {
    "profile_overview": (profiling.profile_overview, ["column_name"]),
    "profile_numeric": (profiling.profile_numeric, ["column_name"]),
    "profile_categorical": (profiling.profile_categorical, ["column_name", "value"]),
    "profile_histogram": (profiling.profile_histogram, ["column_name", "bin"]),
    "profile_shape": (profiling.profile_shape, ["column_name"]),
    "profile_top_categories": (profiling.profile_top_categories, ["column_name", "rank"]),
    "profile_correlation": (profiling.profile_correlation, ["col_a", "col_b"]),
    "profile_strong_pairs": (profiling.profile_strong_pairs, ["rank"]),
    "profile_missing": (profiling.profile_missing, ["column_name"]),
    "profile_outliers": (profiling.profile_outliers, ["column_name"]),
    "profile_box": (profiling.profile_box, ["column_name"]),
    "profile_kpis": (profiling.profile_kpis, None),
    "rfm_profile": (profiling.rfm_profile, ["feature"]),
}


def _ranks_ok(spark, df, column, q, p, n):
    """q is a value of the column whose rank is within 1% of p * n."""
    below = df.where(F.col(column) < q).count()
    at_most = df.where(F.col(column) <= q).count()
    target = p * n
    return df.where(F.col(column) == q).count() > 0 and below - 0.01 * n <= target <= at_most + 0.01 * n


def test_approx_numeric_ranks(spark, sf_mid):
    tx = spark.read.parquet(f"{sf_mid}/transactions.parquet")
    approx = {r.column_name: r for r in profiling.approx_profile_numeric(spark, sf_mid).collect()}
    exact = {r.column_name: r for r in profiling.profile_numeric(spark, sf_mid).collect()}
    for name, row in approx.items():
        col = tx.select(F.when(~F.isnan(F.col(name).cast("double")), F.col(name).cast("double"))
                        .alias("x")).where("x is not null")
        n = col.count()
        for p, q in ((0.25, row.q25), (0.5, row.median), (0.75, row.q75)):
            assert _ranks_ok(spark, col, "x", q, p, n), (name, p, q)
        assert row.min <= row.q25 <= row.median <= row.q75 <= row.max
        assert row["count"] == exact[name]["count"] and row.mean == pytest.approx(exact[name].mean)


def test_approx_outlier_counts_match_reported_quartiles(spark, sf_mid):
    tx = spark.read.parquet(f"{sf_mid}/transactions.parquet")
    for row in profiling.approx_outlier_summary(spark, sf_mid).collect():
        x = F.col(row.column_name).cast("double")
        iqr = row.q3 - row.q1
        expected = tx.where(~F.isnan(x) & ((x < row.q1 - 1.5 * iqr) | (x > row.q3 + 1.5 * iqr))).count()
        assert row.outlier_count == expected


def test_approx_customer_count_close(spark, sf_mid):
    tx = spark.read.parquet(f"{sf_mid}/transactions.parquet")
    got = profiling.approx_customer_count(spark, sf_mid)
    exact = (tx.select("customer_id", *[F.col(c).alias(c) for c in
                                        ("provider_id", "channel_id", "product_category")])
             .unpivot(["customer_id"], ["provider_id", "channel_id", "product_category"],
                      "dimension", "value").where("value is not null")
             .groupBy("dimension", "value")
             .agg(F.count(F.lit(1)).alias("t"), F.count_distinct("customer_id").alias("c")))
    rows = got.join(exact, ["dimension", "value"], "full").collect()
    assert all(r.transactions == r.t for r in rows)
    close = [abs(r.customers - r.c) <= 0.05 * r.c for r in rows]
    assert sum(close) >= 0.95 * len(rows)


def test_constant_and_tiny_columns(spark):
    df = spark.createDataFrame([(1.0, 1, 10.0), (1.0, 2, float("nan")), (1.0, 3, 50.0)],
                               "c double, i int, y double")
    shape = {r.column_name: r for r in prof.shape(df).collect()}
    assert shape["c"].skewness == 0.0 and shape["y"].skewness is None
    corr = {(r.col_a, r.col_b): r.r for r in prof.correlation(df).collect()}
    assert corr[("c", "i")] is None and corr[("c", "c")] is None and corr[("i", "i")] == 1.0
    hist = [r for r in prof.histogram(df).collect() if r.column_name == "c"]
    assert len(hist) == 30 and hist[0].lower == 0.5 and hist[-1].upper == pytest.approx(1.5)
    assert sum(r.bin_count for r in hist) == 3


def test_skewness_and_quantile_fixtures(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (50.0,)], "x double")
    assert prof.shape(df).first().skewness == pytest.approx(2.085556, abs=1e-6)
    four = df.where("x < 50")
    row = prof.numeric_summary(four).first()
    assert row.median == pytest.approx(2.5)


def test_category_profiles_at_their_limits(spark):
    """Columns with exactly as many values as allowed, with one more, with many and with none."""
    rows = [(f"a{i % 10}", f"b{i % 11}", f"c{i % 20}", f"d{i % 21}", f"e{i}", None)
            for i in range(2000)]
    df = spark.createDataFrame(rows, "ten string, eleven string, twenty string, more string, "
                                     "id string, nothing string")
    got = prof.categorical_summary(df).collect()
    assert sorted((r.value, r.value_count) for r in got if r.column_name == "ten") == [
        (f"a{i}", 200) for i in range(10)]
    assert sorted((r.column_name, r.n_distinct, r.value, r.value_count) for r in got
                  if r.column_name != "ten") == [
        ("eleven", 11, None, None), ("id", 2000, None, None), ("more", 21, None, None),
        ("twenty", 20, None, None)]
    top = prof.top_categories(df).collect()
    assert {r.column_name for r in top} == {"ten", "eleven", "twenty"} and len(top) == 30


def test_identifiers_are_not_shuffled_for_top_categories(spark, sf_mid):
    plan = profiling.profile_top_categories(spark, sf_mid)._jdf.queryExecution().toString()
    scans = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert scans and not any("transaction_id" in line for line in scans)


def test_strong_pairs_skip_perfect_and_weak_ones(spark):
    rng = random.Random(4)
    rows = []
    for _ in range(500):
        x = rng.gauss(0, 1)
        rows.append((x, 2 * x + 1, x + rng.gauss(0, 0.5), -x, rng.gauss(0, 1)))
    df = spark.createDataFrame(rows, "x double, scaled double, near double, opposite double, other double")
    got = [(r.rank, r.col_a, r.col_b, r.r) for r in prof.strong_pairs(prof.correlation(df)).collect()]
    pairs = {(a, b) for _, a, b, _ in got}
    near = {("near", "x"), ("x", "near"), ("near", "scaled"), ("scaled", "near")}
    assert near <= pairs and ("x", "scaled") not in pairs
    assert not any("other" in p for p in pairs)
    # The strongest positive ones come first; a perfect negative pair counts as strong.
    assert {(a, b) for rank, a, b, _ in got if rank <= 4} == near
    assert ("opposite", "x") in pairs and [r for *_, r in got] == sorted((r for *_, r in got), reverse=True)
    x, near_x = ([row[i] for row in rows] for i in (0, 2))
    assert dict(((a, b), r) for _, a, b, r in got)[("x", "near")] == pytest.approx(
        statistics.correlation(x, near_x), rel=1e-9)
