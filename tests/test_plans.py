"""Plan checks: no Python UDF in any job, and no window without partition
keys over transaction- or customer-sized data."""

from __future__ import annotations

import json

import pytest

from riskspark.operators import customer as cust
from riskspark.operators import evaluation as ev
from riskspark.operators.scoring import RegistryLogisticModel, score_customers
from riskspark.plans import customers, features, scoring
from riskspark.sources import landing
from riskspark.sources import registry as reg

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF", "MapInArrow")

def _tx(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/transactions.parquet")


def _model(spark, data_dir):
    registry = spark.read.parquet(f"{data_dir}/model_registry.parquet")
    return RegistryLogisticModel.from_spec(reg.current_model(registry))


# Jobs that store their result are checked on the operator that computes it
# (the stored copy reads back as a plain scan).
LARGE_INPUT_JOBS = {
    "customer_features": customers.customer_features,
    "rfm_features": customers.rfm_features,
    "time_features": customers.time_features,
    "behaviour_features": customers.behaviour_features,
    "behaviour_label": customers.behaviour_label,
    "labelled_dataset": lambda spark, d: cust.labelled_dataset(_tx(spark, d)),
    "transaction_feature_rows": customers.transaction_feature_rows,
    "amount_value_consistency": customers.amount_value_consistency,
    "outlier_rows": customers.outlier_rows,
    "load_transactions": lambda spark, d: landing.parse_landing(landing.distinct_lines(
        landing.read_landing(spark, f"{d}/txn_landing.parquet"))),
    "score_batch": scoring.score_batch,
    "score_all_customers": lambda spark, d: score_customers(cust.rfm_features(_tx(spark, d)),
                                                            _model(spark, d)),
    "impute_median": features.impute_median,
    "impute_mode": features.impute_mode,
    "one_hot": features.one_hot,
    "stratified_split": lambda spark, d: ev.stratified_split(cust.labelled_dataset(_tx(spark, d))),
}


def _nodes(df):
    plan = json.loads(df._jdf.queryExecution().optimizedPlan().toJSON())
    return plan


def _walk(plan):
    """Yield every node, subqueries included (nested plans are lists of nodes)."""
    stack = [plan]
    while stack:
        item = stack.pop()
        if isinstance(item, list):
            stack.extend(item)
        elif isinstance(item, dict):
            yield item
            stack.extend(v for v in item.values() if isinstance(v, (list, dict)))


@pytest.mark.parametrize("name", sorted(LARGE_INPUT_JOBS))
def test_large_input_jobs_stay_in_the_jvm_and_partition_windows(spark, sf_small, name):
    df = LARGE_INPUT_JOBS[name](spark, sf_small)
    nodes = list(_walk(_nodes(df)))
    classes = [n.get("class", "") for n in nodes]
    assert not any(any(p in c for p in PYTHON_NODES) for c in classes)
    windows = [n for n in nodes if n.get("class", "").endswith("logical.Window")]
    assert all(w.get("partitionSpec") for w in windows), name
