"""Training, tuning and scorecard jobs on the labelled customer table."""

from __future__ import annotations

import json
import uuid
from datetime import datetime, timezone

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from riskspark.operators import customer as cust
from riskspark.operators import evaluation as ev
from riskspark.operators import training as tr
from riskspark.operators import woe
from riskspark.operators.scoring import with_flags
from riskspark.plans.customers import build_labelled_table
from riskspark.session import checkpoint_root, checkpointed, join_path, run_dir
from riskspark.sources.tables import TRANSACTIONS, read_table

RFM = tr.FEATURES


def build_split(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """The labelled table with its stored split and folds."""
    labelled = build_labelled_table(spark, data_dir, out_dir)
    path = join_path(out_dir, "split")
    ev.stratified_split(labelled).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def stratified_split(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    split = build_split(spark, data_dir, out_dir or run_dir(spark, "stratified_split"))
    return split.select("customer_id", "is_high_risk", "split", "fold")


def _metrics(scored: DataFrame) -> dict:
    conf = ev.confusion(scored).first().asDict()
    auc = ev.roc_auc(scored).first()["roc_auc"]
    return {**{k: conf[k] for k in ("accuracy", "precision", "recall", "f1")}, "roc_auc": auc}


def _save_metrics(spark: SparkSession, path: str, rows: list[dict]) -> None:
    schema = "model_type string, settings string, accuracy double, precision double, recall double, f1 double, roc_auc double"
    spark.createDataFrame(rows, schema).write.mode("append").json(path)


def logistic_regression(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit on train rows, save the model and its test metrics, and predict
    the held-out customers."""
    out = out_dir or run_dir(spark, "logistic_regression")
    split = build_split(spark, data_dir, out)
    model = tr.fit_logistic(split.where(F.col("split") == "train"))
    model.write().save(join_path(out, "model"))
    scored = tr.probability_of_one(model, split.where(F.col("split") == "test"))
    scored = checkpointed(scored)
    _save_metrics(spark, join_path(out, "metrics"),
                  [{"model_type": "logistic_regression", **_metrics(scored)}])
    return scored.select("customer_id", "probability", "prediction")


def _grid_rows(spark: SparkSession, results: list[dict]) -> DataFrame:
    rows = [(r["max_depth"], r["min_samples_leaf"], r["min_samples_split"], r["n_estimators"],
             float(r["mean_auc"]), float(r["std_auc"]), bool(r["is_best"])) for r in results]
    return spark.createDataFrame(rows, "max_depth int, min_samples_leaf int, "
                                       "min_samples_split int, n_estimators int, mean_auc double, "
                                       "std_auc double, is_best boolean")


def tune_forest(spark: SparkSession, split: DataFrame, out: str) -> tuple[PipelineModel, dict]:
    """Grid search on the stored folds, then refit the best setting on all
    train rows; the grid results and the refitted model are saved."""
    train = split.where(F.col("split") == "train")
    cells = tr.stored_cells(train, join_path(out, "cells"), keys=["fold"])
    results = tr.grid_search(train, cells=cells)
    _grid_rows(spark, results).write.mode("errorifexists").parquet(join_path(out, "grid"))
    best = next(r for r in results if r["is_best"])
    setting = {k: best[k] for k in tr.GRID}
    model = tr.fit_forest(train, setting, folder=join_path(out, "best_fit"), cells=cells)
    model.write().save(join_path(out, "forest"))
    return model, setting


def grid_search(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or run_dir(spark, "grid_search")
    tune_forest(spark, build_split(spark, data_dir, out), out)
    return spark.read.parquet(join_path(out, "grid"))


def random_forest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or run_dir(spark, "random_forest")
    split = build_split(spark, data_dir, out)
    model, setting = tune_forest(spark, split, out)
    scored = tr.probability_of_one(model, split.where(F.col("split") == "test"))
    scored = checkpointed(scored)
    _save_metrics(spark, join_path(out, "metrics"),
                  [{"model_type": "random_forest", "settings": json.dumps(setting, sort_keys=True), **_metrics(scored)}])
    return scored.select("customer_id", "probability", "prediction")


def train_and_compare(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The training job: labelled table, split, logistic regression, tuned
    forest, comparison on the test rows, and the winner recorded as the
    model to score with (ties go to the forest)."""
    out = out_dir or run_dir(spark, "train_and_compare")
    split = build_split(spark, data_dir, out)
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    logit = tr.fit_logistic(train)
    logit.write().save(join_path(out, "models", "logistic_regression"))
    forest, setting = tune_forest(spark, split, join_path(out, "tuning"))
    forest.write().save(join_path(out, "models", "random_forest"))
    params = {"logistic_regression": {"C": 1.0, "max_iter": 1000},
              "random_forest": setting}
    rows = []
    for name, model in (("logistic_regression", logit), ("random_forest", forest)):
        scored = checkpointed(tr.probability_of_one(model, test))
        rows.append({"model_type": name, **_metrics(scored)})
    lr_auc, rf_auc = rows[0]["roc_auc"], rows[1]["roc_auc"]
    winner = "random_forest" if (rf_auc or 0.0) >= (lr_auc or 0.0) else "logistic_regression"
    for r in rows:
        r["is_best"] = r["model_type"] == winner
    result = spark.createDataFrame(
        [(r["model_type"], r["accuracy"], r["precision"], r["recall"], r["f1"], r["roc_auc"],
          r["is_best"]) for r in rows],
        "model_type string, accuracy double, precision double, recall double, f1 double, "
        "roc_auc double, is_best boolean")
    run_id = f"{uuid.uuid4()}"
    results_path = join_path(out, "run_results")
    param_text = F.create_map(*[x for k, v in params.items()
                                for x in (F.lit(k), F.lit(json.dumps(v, sort_keys=True)))])
    result.withColumn("run_id", F.lit(run_id)).withColumn("trained_at", F.current_timestamp()) \
        .withColumn("params", param_text[F.col("model_type")]) \
        .write.mode("append").parquet(results_path)
    record_run(spark, data_dir, run_id, winner, join_path(out, "models", winner)).write.mode("errorifexists").json(
        join_path(out, "current_model"))
    return spark.read.parquet(results_path).drop("run_id", "trained_at", "params")


def _fit_woe(train: DataFrame) -> woe.WoeModel:
    return woe.WoeEncoder(inputCols=RFM, labelCol="is_high_risk").fit(train)


def _woe_on_labelled(spark: SparkSession, data_dir: str, out_dir: str | None, job: str):
    out = out_dir or run_dir(spark, job)
    labelled = build_labelled_table(spark, data_dir, out)
    model = _fit_woe(labelled)
    model.write().save(join_path(out, "woe"))
    return woe.WoeModel.load(join_path(out, "woe")), labelled


def monotonic_bins(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    model, _ = _woe_on_labelled(spark, data_dir, out_dir, "monotonic_bins")
    return woe.monotonic_bins(model, spark)


def woe_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    model, _ = _woe_on_labelled(spark, data_dir, out_dir, "woe_table")
    return woe.woe_table(model, spark)


def information_value(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    model, _ = _woe_on_labelled(spark, data_dir, out_dir, "information_value")
    return woe.information_value(model, spark)


def woe_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    model, labelled = _woe_on_labelled(spark, data_dir, out_dir, "woe_features")
    return model.transform(labelled).select(
        "customer_id", "recency", "frequency", "monetary_total", "is_high_risk",
        "recency_woe", "frequency_woe", "monetary_total_woe")


WOE_FEATURES = [f"{c}_woe" for c in RFM]


def woe_scorecard(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bins and WoE fitted on train rows only, logistic regression on the
    WoE features; bins, WoE and coefficients are saved together as one
    pipeline, and the test AUC is recorded."""
    out = out_dir or run_dir(spark, "woe_scorecard")
    split = build_split(spark, data_dir, out)
    train = split.where(F.col("split") == "train")
    encoder = _fit_woe(train)
    logit = tr.fit_logistic(encoder.transform(train), features=WOE_FEATURES)
    card = PipelineModel(stages=[encoder, *logit.stages])
    card.write().save(join_path(out, "scorecard"))
    card = PipelineModel.load(join_path(out, "scorecard"))
    test = split.where(F.col("split") == "test")
    scored = card.transform(test)
    scored = checkpointed(scored.withColumn("probability", vector_to_array("probability")[1]).withColumn(
        "prediction", (F.col("probability") > 0.5).cast("int")))
    _save_metrics(spark, join_path(out, "metrics"),
                  [{"model_type": "woe_scorecard",
                    "roc_auc": ev.roc_auc(scored).first()["roc_auc"]}])
    return scored.select("customer_id", "probability", "prediction")


def _runs_path(spark: SparkSession) -> str:
    """The register of training runs, shared by all jobs of the cluster."""
    return join_path(checkpoint_root(spark), "riskspark", "training_runs")


def _history_key(spark: SparkSession, data_dir: str) -> str:
    """Tells transaction tables apart by their rows, in any order."""
    table = read_table(spark, data_dir, TRANSACTIONS)
    row = F.xxhash64(*table.columns)
    found = table.agg(F.count("*"), F.bit_xor(row), F.sum(F.shiftright(row, 32))).first()
    return "-".join(map(str, found))


def record_run(spark: SparkSession, data_dir: str, run_id: str, model_type: str, model_path: str) -> DataFrame:
    """Add a training run's winner to the register, as the model to score the same transactions with."""
    record = spark.createDataFrame([(run_id, model_type, model_path, _history_key(spark, data_dir), datetime.now(timezone.utc))],
                                   "run_id string, model_type string, model_path string, history string, trained_at timestamp")
    record.write.mode("append").parquet(_runs_path(spark))
    return record


def latest_run(spark: SparkSession, data_dir: str) -> Row | None:
    """The newest training run over the same transactions, if there is one."""
    try:
        runs = spark.read.parquet(_runs_path(spark))
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return runs.where(F.col("history") == _history_key(spark, data_dir)).orderBy(F.desc("trained_at"), "run_id").first()


def score_with_winner(spark: SparkSession, data_dir: str, train_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Score every customer's RFM with the model that training recorded as its winner.

    That is the winner of the latest run over the same transactions, or of the
    run in ``train_dir``; if no run is stored, the training job runs first.  A
    winner that cannot be loaded fails the job.  The flag is set on the unrounded
    probability (>= 0.5), which is then rounded half-to-even to 4 decimals.
    Customers without a time have no recency and no score, but stay in the table,
    which is written to ``out_dir``.
    """
    run = None if train_dir else latest_run(spark, data_dir)
    if run is None:
        if not train_dir:
            train_dir = run_dir(spark, "train_and_compare")
            train_and_compare(spark, data_dir, train_dir)
        run = spark.read.json(join_path(train_dir, "current_model")).first()
    model = PipelineModel.load(run["model_path"])
    rfm = checkpointed(cust.rfm_features(read_table(spark, data_dir, TRANSACTIONS)))
    scored = tr.probability_of_one(model, rfm).withColumnRenamed("probability", "risk_probability")
    unscored = rfm.where("recency is null").withColumn("risk_probability", F.lit(None).cast("double"))
    scored = with_flags(scored.select(*unscored.columns).unionByName(unscored))
    path = join_path(out_dir or run_dir(spark, "score_with_winner"), "customer_scores")
    scored.select("customer_id", "recency", "frequency", "monetary_total", "risk_probability", "is_high_risk", "risk_level",
                  F.lit(run["model_type"]).alias("model_type"), F.lit(run["run_id"]).alias("model_version")).write.parquet(path)
    return spark.read.parquet(path)
