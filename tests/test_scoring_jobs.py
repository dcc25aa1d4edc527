"""Scoring and evaluation jobs against the SQL stating their result, plus the rules
that SQL cannot state (failure without a model, save and load)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskspark.operators.evaluation import roc_auc
from riskspark.operators.scoring import RegistryLogisticModel
from riskspark.plans import scoring
from riskspark.sources import registry as reg
from riskspark.sources.requests import validate_requests

JOBS = {
    "current_model": (scoring.current_model, ["run_id"]),
    "score_validation": (scoring.score_validation, ["request_id"]),
    "score_batch": (scoring.score_batch, ["request_id"]),
    "score_all_customers": (scoring.score_all_customers, ["customer_id"]),
    "score_saved_model": (scoring.score_saved_model, ["customer_id"]),
    "classification_metrics": (scoring.classification_metrics, None),
    "roc_auc": (scoring.roc_auc, None),
    "model_comparison": (scoring.model_comparison, ["run_id"]),
}


def test_no_promoted_model_fails(spark, sf_small):
    registry = spark.read.parquet(f"{sf_small}/model_registry.parquet")
    with pytest.raises(reg.NoScorableModel):
        reg.current_model(registry.where(F.col("status") != "promoted"))


def test_saved_model_scores_equal(spark, tmp_path):
    model = RegistryLogisticModel(featureNames=["recency", "frequency", "monetary_total"],
                                  coefficients=[0.01, -0.003, -1e-8], intercept=-1.2, version="r1")
    rows = spark.createDataFrame([(1.0, 2.0, 3.0), (100.0, 1.0, 1e6), (None, 1.0, 1.0)],
                                 "recency double, frequency double, monetary_total double")
    model.write().overwrite().save(str(tmp_path / "m"))
    loaded = RegistryLogisticModel.load(str(tmp_path / "m"))
    before = [r.risk_probability for r in model.transform(rows).collect()]
    after = [r.risk_probability for r in loaded.transform(rows).collect()]
    assert before == after and before[2] is None


def test_validation_rules(spark):
    # Request bodies below are made up for the test.
    bodies = [
        (1, '{"customer_id": "C9", "recency": 30, "frequency": "5", "monetary_total": 10000.0}'),
        (2, '{"recency": " 7 ", "frequency": 1, "monetary_total": 2, "note": "x"}'),
        (3, '{"customer_id": null, "recency": 1, "frequency": 2}'),
        (4, '{"customer_id": 12, "recency": 1, "frequency": 2, "monetary_total": 3}'),
        (5, '{"recency": "NaN", "frequency": 2, "monetary_total": 3}'),
        (6, '{"recency": 1, "frequency": null, "monetary_to'),
        (7, '[1, 2]'),
        (8, '{"recency": "12\\n", "frequency": 2, "monetary_total": 3}'),
        (1, '{"customer_id": "C9", "recency": 30, "frequency": "5", "monetary_total": 10000.0}'),
    ]
    df = spark.createDataFrame(bodies, "request_id long, body string")
    got = {r.request_id: r for r in validate_requests(df).collect()}
    assert len(got) == 8
    assert got[1].customer_id == "C9" and got[1].frequency == 5.0 and got[1].error is None
    assert got[2].customer_id == "CUSTOMER_001" and got[2].recency == 7.0
    assert (got[3].error, got[3].field) == ("missing_field", "monetary_total")
    assert got[4].error == "bad_customer_id"
    assert (got[5].error, got[5].field) == ("not_a_number", "recency")
    assert got[6].error == "invalid_json" and got[7].error == "invalid_json"
    assert (got[8].error, got[8].field) == ("not_a_number", "recency")
    plan = validate_requests(df)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lower().count("parse_json") + plan.count("parseJson") <= 2, "the body is parsed once"


def test_auc_ties_count_half(spark):
    df = spark.createDataFrame([(0.5, 1), (0.5, 0), (0.9, 1), (0.1, 0)],
                               "probability double, is_high_risk int")
    row = roc_auc(df).first()
    assert (row.positives, row.negatives) == (2, 2)
    assert row.roc_auc == pytest.approx((1 + 0.5 + 1 + 1) / 4)
    one_class = roc_auc(df.where("is_high_risk = 1")).first()
    assert one_class.roc_auc is None


def test_score_batch_side_table(spark, odd_dir, tmp_path):
    scored = scoring.score_batch(spark, odd_dir, str(tmp_path))
    invalid = scoring.invalid_requests(spark, str(tmp_path))
    checked = scoring.score_validation(spark, odd_dir)
    assert invalid.count() == checked.where("error is not null").count() > 0
    assert scored.count() + invalid.count() == checked.count()
    assert scored.join(invalid, "request_id").count() == 0
