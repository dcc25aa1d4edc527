"""Jobs whose results are not fixed by a formula: their written outputs are
checked for consistency and by round trips through what they store."""

from __future__ import annotations

import json
import math

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from riskspark.operators import evaluation as ev
from riskspark.operators import training as tr
from riskspark.plans import modeling, profiling
from riskspark.session import join_path


def test_profile_report_sections(spark, sf_small, tmp_path):
    index = {r.section: r for r in profiling.profile_report(spark, sf_small, str(tmp_path)).collect()}
    assert set(index) == set(profiling.REPORT_SECTIONS) | {"strong_pairs"}
    numeric = spark.read.parquet(index["numeric"].path)
    assert numeric.count() == profiling.profile_numeric(spark, sf_small).count()
    hist = spark.read.parquet(index["histogram"].path)
    assert hist.groupBy("column_name").count().where("count != 30").count() == 0


def test_training_job_round_trip(spark, sf_small, tmp_path):
    out = str(tmp_path)
    result = {r.model_type: r for r in modeling.train_and_compare(spark, sf_small, out).collect()}
    assert set(result) == {"logistic_regression", "random_forest"}
    assert sum(r.is_best for r in result.values()) == 1
    split = spark.read.parquet(join_path(out, "split"))
    test = split.where(F.col("split") == "test")
    for name, row in result.items():
        model = PipelineModel.load(join_path(out, "models", name))
        scored = tr.probability_of_one(model, test)
        conf = ev.confusion(scored).first()
        auc = ev.roc_auc(scored).first().roc_auc
        assert conf.accuracy == pytest.approx(row.accuracy) and auc == pytest.approx(row.roc_auc)
    best = max(result.values(), key=lambda r: (r.roc_auc, r.model_type == "random_forest"))
    assert best.is_best
    grid = spark.read.parquet(join_path(out, "tuning", "grid")).collect()
    assert len(grid) == 24 and sum(g.is_best for g in grid) == 1
    top = max(grid, key=lambda g: g.mean_auc)
    assert [g for g in grid if g.is_best][0].mean_auc == top.mean_auc
    winner = spark.read.json(join_path(out, "current_model")).first()
    assert winner.model_type == best.model_type
    scores = modeling.score_with_winner(spark, sf_small, out)
    assert scores.count() == scores.select("customer_id").distinct().count() > 0
    assert scores.where("model_version != '%s'" % winner.run_id).count() == 0


def test_woe_tables_consistent(spark, sf_mid, tmp_path):
    table = modeling.woe_table(spark, sf_mid, str(tmp_path / "t")).collect()
    ivs = {r.feature: r for r in modeling.information_value(spark, sf_mid, str(tmp_path / "i")).collect()}
    for feature in ("recency", "frequency", "monetary_total"):
        rows = [r for r in table if r.feature == feature]
        assert sum(r.event_share for r in rows) == pytest.approx(1.0)
        assert sum(r.non_event_share for r in rows) == pytest.approx(1.0)
        for r in rows:
            want = (math.log(r.event_share / r.non_event_share)
                    if r.event_share > 0 and r.non_event_share > 0 else 0.0)
            assert r.woe == pytest.approx(want)
        assert ivs[feature].iv == pytest.approx(sum(r.iv_part for r in rows))
        assert ivs[feature].bins == len(rows) and ivs[feature].iv >= 0


def test_woe_features_use_bin_woe(spark, sf_mid, tmp_path):
    out = str(tmp_path)
    feats = modeling.woe_features(spark, sf_mid, out).toPandas()
    bins = modeling.monotonic_bins(spark, sf_mid, str(tmp_path / "b")).toPandas()
    table = modeling.woe_table(spark, sf_mid, str(tmp_path / "w")).toPandas()
    for feature in ("recency", "frequency", "monetary_total"):
        b = bins[bins.feature == feature].sort_values("bin")
        w = dict(zip(table[table.feature == feature].bin, table[table.feature == feature].woe))
        for _, row in feats.sample(50, random_state=1).iterrows():
            x = row[feature]
            if x != x:
                expected = w.get(0, 0.0)
            else:
                hit = b[(b.bin > 0) & ((b.lower.isna()) | (b.lower < x)) & ((b.upper.isna()) | (x <= b.upper))]
                expected = w[int(hit.bin.iloc[0])]
            assert row[f"{feature}_woe"] == pytest.approx(expected)


def test_woe_scorecard_scores_held_out_rows(spark, sf_mid, tmp_path):
    out = str(tmp_path)
    scored = modeling.woe_scorecard(spark, sf_mid, out)
    split = spark.read.parquet(join_path(out, "split"))
    test_ids = {r.customer_id for r in split.where("split = 'test'").collect()}
    rows = scored.collect()
    assert {r.customer_id for r in rows} == test_ids
    assert all(0.0 <= r.probability <= 1.0 and r.prediction == int(r.probability > 0.5)
               for r in rows)
    metrics = spark.read.json(join_path(out, "metrics")).first()
    assert metrics.model_type == "woe_scorecard" and metrics.roc_auc > 0.5
    assert json.loads(json.dumps(metrics.asDict()))
