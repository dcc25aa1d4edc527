"""Deterministic results do not depend on how the input is partitioned or
ordered."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskspark.operators import customer as cust
from riskspark.operators import profiling as prof
from riskspark.operators import quality

OPERATORS = {
    "customer_features": cust.customer_features,
    "rfm_features": cust.rfm_features,
    "behaviour_label": cust.behaviour_label,
    "labelled_dataset": cust.labelled_dataset,
    "dedup_transactions": quality.dedup_transactions,
    "outlier_rows": quality.outlier_rows,
    "profile_numeric": prof.numeric_summary,
    "profile_histogram": prof.histogram,
    "profile_kpis": prof.kpis,
}


def _rounded(df):
    return df.select([F.round(c, 6).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes])


@pytest.mark.parametrize("name", sorted(OPERATORS))
def test_same_result_after_reshuffling(spark, odd_dir, name):
    tx = spark.read.parquet(f"{odd_dir}/transactions.parquet")
    shuffled = tx.repartition(7, F.rand(11)).sortWithinPartitions(F.rand(5))
    a = _rounded(OPERATORS[name](tx))
    b = _rounded(OPERATORS[name](shuffled))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
