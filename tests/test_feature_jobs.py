"""Feature transformers against the SQL stating their result, fixture cases, and the
behaviour of fitted models on other tables."""

from __future__ import annotations

import random

import pytest

from riskspark.operators import preprocessing as pre
from riskspark.plans import features, result_sql
from tests.compare import assert_same, duck

JOBS = {
    "impute_median": (features.impute_median, None),
    "impute_mode": (features.impute_mode, None),
    "standard_scale": (features.standard_scale, ["customer_id"]),
    "one_hot": (features.one_hot, None),
    "feature_matrix": (features.feature_matrix, None),
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_result_sql(spark, request, name, which):
    data_dir = request.getfixturevalue(which)
    job, key = JOBS[name]
    got = job(spark, data_dir)
    assert assert_same(got, duck(data_dir), result_sql(name), rel=1e-9, abs_tol=1e-9,
                       key=key) > 0


def test_fixture_values(spark, tmp_path):
    df = spark.createDataFrame([(1.0, "b"), (2.0, "a"), (3.0, "b"), (10.0, "a"), (None, None)],
                               "x double, c string")
    med = pre.MedianImputer(inputCols=["x"]).fit(df)
    assert med.fitted()["x"] == 2.5
    mode = pre.ModeImputer(inputCols=["c"]).fit(df)
    assert mode.fitted()["c"] == "a"
    scaler = pre.PopulationScaler(inputCols=["x"]).fit(df)
    assert scaler.fitted()["x"][1] == pytest.approx(3.5355339, rel=1e-6)
    onehot = pre.OneHot(inputCols=["c"]).fit(df)
    onehot.write().overwrite().save(str(tmp_path / "oh"))
    loaded = pre.OneHotModel.load(str(tmp_path / "oh"))
    other = spark.createDataFrame([("z",), ("b",), (None,)], "c string")
    vecs = [r.c_vec for r in loaded.transform(other).collect()]
    assert vecs == [[0.0, 0.0], [0.0, 1.0], [0.0, 0.0]]


def test_combined_fit_equals_the_stages_fitted_in_turn(spark):
    rng = random.Random(5)
    rows = [(rng.choice([None, float("nan"), rng.lognormvariate(3, 2)]), rng.choice([None, 0.1]), None,
             rng.choice(["b", "a", "\u00e9", "", None]), None) for _ in range(400)]
    df = spark.createDataFrame(rows, "x double, constant double, nothing double, c string, none string")
    columns = (["x", "constant", "nothing"], ["c", "none"])
    together = pre.fit_feature_pipeline(df, *columns)
    in_turn = pre.feature_pipeline(*columns).fit(df)
    for one, other in zip(together.stages[:4], in_turn.stages[:4]):
        assert one.getInputCols() == other.getInputCols() and one.getOutputCols() == other.getOutputCols()
        got, want = one.fitted(), other.fitted()
        if isinstance(one, pre.PopulationScalerModel):
            got, want = ({k: pytest.approx(v, rel=1e-9) if v[0] is not None else v
                          for k, v in got.items()}, want)
        assert got == want
    assert [len(r.features) for r in together.transform(df).select("features").collect()] == [7] * 400
