"""Fitted-model jobs checked without SQL: split invariants, logistic
regression against a NumPy Newton solve, forest better than chance, binning
and weight of evidence against a brute-force version, and segmentation at a
fixed point."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskspark.operators import evaluation as ev
from riskspark.operators import segments as seg
from riskspark.operators import training as tr
from riskspark.operators import woe
from riskspark.plans import customers, modeling, segments
from riskspark.plans.customers import build_labelled_table


@pytest.fixture(scope="module")
def split_mid(spark, sf_mid, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("split"))
    return modeling.build_split(spark, sf_mid, out).toPandas()


def test_split_is_exact_and_stratified(split_mid):
    for label, grp in split_mid.groupby("is_high_risk"):
        n = len(grp)
        n_test = int(math.floor((2 * n + 5) / 10))
        assert (grp["split"] == "test").sum() == n_test
        train = grp[grp["split"] == "train"]
        sizes = train["fold"].value_counts()
        assert set(sizes.index) <= {0, 1, 2} and sizes.max() - sizes.min() <= 1
        assert grp[grp["split"] == "test"]["fold"].isna().all()


def test_split_ignores_partitioning(spark, sf_mid, tmp_path):
    labelled = build_labelled_table(spark, sf_mid, str(tmp_path))
    a = ev.stratified_split(labelled.repartition(7)).select("customer_id", "split", "fold")
    b = ev.stratified_split(labelled.orderBy(F.desc("customer_id")).coalesce(1)).select(
        "customer_id", "split", "fold")
    assert a.exceptAll(b).count() == 0


def _newton(X, y, c=1.0, iters=100):
    Xb = np.hstack([np.ones((len(X), 1)), X])
    w = np.zeros(Xb.shape[1])
    reg = np.eye(Xb.shape[1]) / c
    reg[0, 0] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-Xb @ w))
        grad = Xb.T @ (p - y) + reg @ w
        hess = Xb.T @ (Xb * (p * (1 - p))[:, None]) + reg
        step = np.linalg.solve(hess, grad)
        w -= step
        if np.abs(step).max() < 1e-14:
            break
    return w


def _objective(w, X, y, c=1.0):
    z = w[0] + X @ w[1:]
    loss = np.sum(np.logaddexp(0, z) - y * z)
    return 0.5 * np.sum(w[1:] ** 2) + c * loss


def test_logistic_reaches_the_minimum(spark, split_mid):
    train = split_mid[(split_mid["split"] == "train")].dropna(subset=tr.FEATURES)
    X = train[tr.FEATURES].to_numpy(dtype=float)
    y = train["is_high_risk"].to_numpy(dtype=float)
    model = tr.fit_logistic(spark.createDataFrame(train))
    lr = model.stages[-1]
    w_spark = np.concatenate([[lr.intercept], lr.coefficients.toArray()])
    w_best = _newton(X, y)
    best = _objective(w_best, X, y)
    assert _objective(w_spark, X, y) <= best * (1 + 1e-6)


def test_forest_beats_chance_on_separable_data(spark):
    rng = np.random.default_rng(7)
    rows = []
    for i in range(400):
        y = i % 2
        rows.append((f"C{i}", float(rng.normal(50 if y else 10, 5)), float(rng.integers(1, 30)),
                     float(rng.normal(1000, 100)), y))
    df = spark.createDataFrame(rows, "customer_id string, recency double, frequency double, "
                                     "monetary_total double, is_high_risk int")
    setting = {"max_depth": 10, "min_samples_leaf": 1, "min_samples_split": 2, "n_estimators": 20}
    model = tr.fit_forest(df, setting)
    scored = tr.probability_of_one(model, df)
    assert ev.roc_auc(scored).first().roc_auc > 0.95


def test_small_nodes_lose_their_splits(spark, tmp_path):
    """Five rows may split one to four; the four may not split again."""
    rows = [(float(x), int(y)) for x, y in zip(range(1, 6), (1, 0, 0, 0, 1))]
    df = tr.VectorAssembler(inputCols=["x"], outputCol="_features").transform(spark.createDataFrame(rows, "x double, is_high_risk int"))
    grown = tr.forest(["x"]).setBootstrap(False).setNumTrees(1).setMaxDepth(5).fit(df)
    assert grown.trees[0].depth == 2
    shallow = tr.without_small_splits(grown, 5, str(tmp_path / "five"))
    assert len({tuple(r.probability) for r in shallow.transform(df).collect()}) == 2
    assert len({tuple(r.probability) for r in tr.without_small_splits(grown, 6, str(tmp_path / "six")).transform(df).collect()}) == 1
    same = tr.without_small_splits(grown, 2, str(tmp_path / "two"))
    assert same.transform(df).select("x", "probability").exceptAll(grown.transform(df).select("x", "probability")).count() == 0


def test_grid_shares_fits_and_keeps_every_setting(spark, split_mid, tmp_path):
    grid = {"max_depth": [3, None], "min_samples_leaf": [1], "min_samples_split": [2, 40], "n_estimators": [5]}
    train = spark.createDataFrame(split_mid[split_mid["split"] == "train"])
    found = tr.grid_search(train, grid, folder=str(tmp_path / "grid"))
    assert [{k: r[k] for k in grid} for r in found] == tr.grid_settings(grid)
    assert sum(r["is_best"] for r in found) == 1 and all(0 <= r["mean_auc"] <= 1 for r in found)
    assert found[2]["mean_auc"] != found[3]["mean_auc"]


def test_smaller_forests_are_cut_from_a_grown_one(spark, tmp_path):
    rows = [(float(i % 97), float(i % 31), int(i % 97 > 40) ^ int(i % 7 == 0)) for i in range(600)]
    df = tr.VectorAssembler(inputCols=["x", "y"], outputCol="_features").transform(spark.createDataFrame(rows, "x double, y double, is_high_risk int"))
    forest = tr.forest(["x", "y"]).setBootstrap(False).setFeatureSubsetStrategy("all").setNumTrees(4)
    forest.setMaxDepth(12).fit(df).write().save(str(tmp_path / "grown"))
    cut = tr.cut_forest(str(tmp_path / "grown"), str(tmp_path / "cut"), max_depth=3, trees=2)
    grown = forest.setMaxDepth(3).setNumTrees(2).fit(df)
    assert cut.getNumTrees == 2 and [t.toDebugString.split("\n", 1)[1] for t in cut.trees] == [
        t.toDebugString.split("\n", 1)[1] for t in grown.trees]


def test_grid_grows_one_forest_for_each_fold_and_leaf_size(spark, split_mid, tmp_path, monkeypatch):
    fits, fitted = [], tr._fitted
    monkeypatch.setattr(tr, "_fitted", lambda rf, setting, train: fits.append(setting) or fitted(rf, setting, train))
    grid = {"max_depth": [2, 4], "min_samples_leaf": [1, 2], "min_samples_split": [2], "n_estimators": [2, 4]}
    train = spark.createDataFrame(split_mid[split_mid["split"] == "train"])
    assert len(tr.grid_search(train, grid, folder=str(tmp_path / "grid"))) == 8
    assert len(fits) == 6 and {(s["max_depth"], s["n_estimators"]) for s in fits} == {(4, 4)}


def _few_values(spark, copies=1):
    rows = [(float(i % 9), float(i % 7), 1.0 + i % 5, int(i % 9 > 4) ^ int(i % 4 == 0), i // 315) for i in range(945)]
    return spark.createDataFrame(rows * copies, "recency double, frequency double, monetary_total double, is_high_risk int, fold int")


def test_grid_scores_are_those_of_the_fitted_forests(spark, tmp_path):
    rows = _few_values(spark)
    grid = {"max_depth": [4], "min_samples_leaf": [2], "min_samples_split": [30], "n_estimators": [3, 6]}
    for i, found in enumerate(tr.grid_search(rows, grid, folder=str(tmp_path / "grid"))):
        aucs = []
        for fold in range(3):
            model = tr.fit_forest(rows.where(F.col("fold") != fold), {k: found[k] for k in grid}, folder=str(tmp_path / f"{i}-{fold}"))
            aucs.append(ev.roc_auc(tr.probability_of_one(model, rows.where(F.col("fold") == fold))).first().roc_auc)
        assert found["mean_auc"] == pytest.approx(np.mean(aucs)) and found["std_auc"] == pytest.approx(np.std(aucs))


def test_forest_grows_from_counts_of_all_rows(spark, tmp_path):
    """A hundred times the rows with the same values are as many cells, but every row counts."""
    few, many = _few_values(spark), _few_values(spark, copies=100)
    cells = [tr._cells(rows, tr.FEATURES, "is_high_risk") for rows in (few, many)]
    assert cells[0].count() == cells[1].count() == 9 * 7 * 5
    assert cells[1].agg(F.sum(F.col("rows_0") + F.col("rows_1"))).first()[0] == many.count()
    setting = {"max_depth": 5, "min_samples_leaf": 1, "min_samples_split": 2, "n_estimators": 4}
    tr.fit_forest(many, setting, folder=str(tmp_path))
    roots = spark.read.parquet(str(tmp_path / "forest" / "data")).where("nodeData.id = 0").select("nodeData.rawCount").collect()
    assert len({r.rawCount for r in roots}) == 4 and all(r.rawCount == pytest.approx(94_500, rel=0.02) for r in roots)


def test_latest_winner_scores_every_customer(spark, odd_dir, sf_small, tmp_path):
    """The newest run over the same transactions is used; customers without a time stay, unscored."""
    train = build_labelled_table(spark, odd_dir, str(tmp_path / "t"))
    for name in ("old", "new"):
        tr.fit_logistic(train).write().save(str(tmp_path / name))
        modeling.record_run(spark, odd_dir, name, "logistic_regression", str(tmp_path / name))
    modeling.record_run(spark, sf_small, "other", "logistic_regression", str(tmp_path / "absent"))
    scores = modeling.score_with_winner(spark, odd_dir, out_dir=str(tmp_path / "out")).toPandas()
    rfm = customers.rfm_features(spark, odd_dir).toPandas()
    assert sorted(scores["customer_id"]) == sorted(rfm["customer_id"]) and set(scores["model_version"]) == {"new"}
    without = scores[scores["recency"].isna()]
    assert len(without) == rfm["recency"].isna().sum() > 0
    assert without[["risk_probability", "is_high_risk", "risk_level"]].isna().all(axis=None)
    assert scores[scores["recency"].notna()]["risk_level"].isin(["high", "low"]).all()
    assert spark.read.parquet(str(tmp_path / "out" / "customer_scores")).count() == len(scores)
    with pytest.raises(Exception, match="absent"):
        modeling.score_with_winner(spark, sf_small)


def test_winner_of_new_training_is_used_without_looking_it_up(spark, sf_small, tmp_path, monkeypatch):
    """The transactions are hashed once to look for a run and once to register the new one."""
    own, hashed, key = str(tmp_path / "own"), [], modeling._history_key
    tx = spark.read.parquet(f"{sf_small}/transactions.parquet")
    tx.withColumn("customer_id", F.concat(F.lit("W"), "customer_id")).write.parquet(f"{own}/transactions.parquet")
    monkeypatch.setattr(modeling, "_history_key", lambda *a: hashed.append(a) or key(*a))
    monkeypatch.setattr(tr, "grid_search", lambda *a, **k: [{"max_depth": 3, "min_samples_leaf": 1, "min_samples_split": 2, "n_estimators": 2,
                                                             "mean_auc": 0.5, "std_auc": 0.0, "is_best": True}])
    first = modeling.score_with_winner(spark, own)
    assert len(hashed) == 2
    assert modeling.score_with_winner(spark, own).exceptAll(first).count() == 0


def _brute_bins(values, labels, max_bins=20):
    vals = np.array([v for v in values if v is not None], dtype=float)
    labs = np.array([l for v, l in zip(values, labels) if v is not None])
    for q in range(max_bins, 1, -1):
        edges = sorted(set(np.quantile(vals, [i / q for i in range(1, q)])))
        idx = np.searchsorted(edges, vals, side="left")
        counts = [(idx == b).sum() for b in range(len(edges) + 1)]
        if min(counts) == 0:
            continue
        rates = [labs[idx == b].mean() for b in range(len(edges) + 1)]
        d = np.diff(rates)
        if (d > 0).all() or (d < 0).all():
            return edges
    return []


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_woe_bins_match_brute_force(spark, request, which, tmp_path):
    labelled = build_labelled_table(spark, request.getfixturevalue(which), str(tmp_path))
    model = woe.WoeEncoder(inputCols=tr.FEATURES).fit(labelled)
    pdf = labelled.toPandas()
    for feature in tr.FEATURES:
        values = [None if v != v else v for v in pdf[feature]]
        want = _brute_bins(values, pdf["is_high_risk"].tolist())
        assert model.edges(feature) == pytest.approx(want, rel=1e-12)
    ivs = {r.feature: r.iv for r in woe.information_value(model, spark).collect()}
    assert all(v >= 0 for v in ivs.values())


def test_woe_zero_for_unseen_bin(spark):
    df = spark.createDataFrame([(float(i), i % 3 == 0) for i in range(60)], "x double, y boolean")
    df = df.withColumn("y", F.col("y").cast("int"))
    model = woe.WoeEncoder(inputCols=["x"], labelCol="y").fit(df)
    other = spark.createDataFrame([(None,)], "x double")
    assert model.transform(other).first().x_woe == 0.0


def test_segments_fixed_point(spark, sf_mid, tmp_path):
    assigned = segments.rfm_segments(spark, sf_mid, str(tmp_path)).toPandas()
    cols = ["recency_scaled", "frequency_scaled", "monetary_total_scaled"]
    X = assigned[cols].to_numpy()
    labels = assigned["cluster"].to_numpy()
    centres = np.array([X[labels == k].mean(axis=0) for k in sorted(set(labels))])
    d = ((X[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    nearest = d.argmin(axis=1)
    assert (nearest == labels).mean() > 0.999
    profile = segments.cluster_profile(spark, sf_mid, str(tmp_path / "p")).toPandas()
    assert profile["is_riskiest"].sum() == 1
    assert profile.sort_values("risk_score", ascending=False)["cluster"].iloc[0] == 0


def test_planted_clusters_recovered(spark):
    rng = np.random.default_rng(3)
    rows = []
    for k, (r, f, m) in enumerate([(10, 5, 1000), (200, 50, 50000), (100, 300, 900000)]):
        for i in range(50):
            rows.append((f"C{k}_{i}", int(r + rng.integers(0, 3)), int(f + rng.integers(0, 3)),
                         float(m + rng.normal(0, 10))))
    rfm = spark.createDataFrame(rows, "customer_id string, recency bigint, frequency bigint, "
                                      "monetary_total double")
    fitted = seg.fit_segmentation(rfm)
    got = fitted.assign(rfm).toPandas()
    got["planted"] = got["customer_id"].str.slice(1, 2)
    assert got.groupby("planted")["cluster"].nunique().max() == 1
    assert got["cluster"].nunique() == 3


def test_forest_scores_each_combination_of_ranges_once(spark, tmp_path, monkeypatch):
    """Values on, just above and between the forest's limits get the same scores as row by row."""
    rows = _few_values(spark)
    setting = {"max_depth": 8, "min_samples_leaf": 1, "min_samples_split": 2, "n_estimators": 5}
    model = tr.fit_forest(rows, setting, folder=str(tmp_path / "fit"))
    model.write().save(str(tmp_path / "model"))
    model = tr.PipelineModel.load(str(tmp_path / "model"))
    steps = [i / 4 for i in range(-2, 40)] + [float(np.nextafter(i / 2, 99)) for i in range(18)]
    other = spark.createDataFrame([(r, f, m) for r in steps for f in steps[::3] for m in (0.5, 3.5, 9.0)],
                                  "recency double, frequency double, monetary_total double")
    by_row = model.transform(other).select(*tr.FEATURES, tr.vector_to_array("probability")[1].alias("probability"))
    seen, transform = [], tr.PipelineModel.transform
    monkeypatch.setattr(tr.PipelineModel, "transform", lambda self, df, *a: seen.append(df.count()) or transform(self, df, *a))
    scored = tr.probability_of_one(model, other)
    assert scored.select(*by_row.columns).exceptAll(by_row).count() == 0 and scored.count() == other.count()
    assert seen[0] <= 9 * 7 * 5 < other.count()
