"""Scoring and model-evaluation jobs driven by the model registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskspark.operators import customer as cust
from riskspark.operators import evaluation as ev
from riskspark.operators.scoring import RegistryLogisticModel, score_customers, score_requests
from riskspark.plans.customers import build_labelled_table
from riskspark.session import join_path, run_dir
from riskspark.sources import registry as reg
from riskspark.sources.requests import validate_requests
from riskspark.sources.tables import REGISTRY, REQUESTS, TRANSACTIONS, read_table


def _registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, REGISTRY)


def _model(spark: SparkSession, data_dir: str) -> RegistryLogisticModel:
    return RegistryLogisticModel.from_spec(reg.current_model(_registry(spark, data_dir)))


def current_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run scoring must use; fails when there is none."""
    registry = _registry(spark, data_dir)
    reg.current_model(registry)
    return reg.current_model_row(registry)


def score_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    checked = validate_requests(read_table(spark, data_dir, REQUESTS))
    return checked.select("request_id", "customer_id", "recency", "frequency", "monetary_total",
                          "error", "field")


def score_batch(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate and score the request table with the current model.

    Requests that fail validation go to a side table with their error; the
    scored rows are returned.  Fails when no scorable model exists.
    """
    model = _model(spark, data_dir)
    out = out_dir or run_dir(spark, "score_batch")
    checked = validate_requests(read_table(spark, data_dir, REQUESTS))
    # Bodies are parsed once: every request is stored with its status, the
    # invalid ones (with their error) form the side table and the valid ones
    # are scored from the stored copy.
    path = join_path(out, "requests")
    status = F.when(F.col("error").isNull(), "valid").otherwise("invalid")
    checked.withColumn("status", status).write.mode("errorifexists").partitionBy("status").parquet(path)
    stored = spark.read.parquet(path)
    return score_requests(stored.where(F.col("status") == "valid"), model)


def invalid_requests(spark: SparkSession, batch_out: str) -> DataFrame:
    """The side table of a ``score_batch`` run: invalid requests and errors."""
    stored = spark.read.parquet(join_path(batch_out, "requests"))
    return stored.where(F.col("status") == "invalid").select("request_id", "error", "field")


def score_all_customers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score every customer of the history from their RFM; writes the table."""
    model = _model(spark, data_dir)
    rfm = cust.rfm_features(read_table(spark, data_dir, TRANSACTIONS))
    path = join_path(out_dir or run_dir(spark, "score_all_customers"), "customer_scores")
    score_customers(rfm, model).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _labelled(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return build_labelled_table(spark, data_dir, out_dir)


def score_saved_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the current model under its version, load it back and score
    every labelled customer with the loaded copy."""
    out = out_dir or run_dir(spark, "score_saved_model")
    model = _model(spark, data_dir)
    path = join_path(out, "models", model.getOrDefault(model.version))
    model.write().save(path)
    loaded = RegistryLogisticModel.load(path)
    scored = loaded.transform(_labelled(spark, data_dir, out))
    p = F.col("risk_probability")
    return scored.select("customer_id", "risk_probability",
                         F.when(p.isNotNull(), (p >= 0.5).cast("int")).alias("is_high_risk"),
                         "model_version")


def _scored_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    model = _model(spark, data_dir)
    labelled = _labelled(spark, data_dir).where(F.col("recency").isNotNull())
    scored = model.transform(labelled)
    return scored.withColumn("prediction", ev.predicted(F.col("risk_probability")))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = _scored_labelled(spark, data_dir)
    return ev.confusion(scored).select("tp", "fp", "tn", "fn", "accuracy", "precision",
                                       "recall", "f1")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.roc_auc(_scored_labelled(spark, data_dir), score="risk_probability")


def model_comparison(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every scorable registry run side by side on the labelled customers.

    All runs are scored in one pass over the labelled table (one probability
    column per run, then stacked), metrics are grouped by run, and the
    comparison is appended to the run results table.
    """
    registry = _registry(spark, data_dir)
    specs = reg.scorable_models(registry)
    if not specs:
        raise reg.NoScorableModel("no registry run carries coefficients")
    labelled = _labelled(spark, data_dir).where(F.col("recency").isNotNull())
    entries = [F.struct(F.lit(s.run_id).alias("run_id"),
                        RegistryLogisticModel.from_spec(s).probability().alias("p"))
               for s in specs]
    stacked = labelled.select("is_high_risk", F.explode(F.array(*entries)).alias("_m"))
    stacked = stacked.select("is_high_risk", "_m.run_id", F.col("_m.p").alias("probability"))
    stacked = stacked.withColumn("prediction", ev.predicted(F.col("probability")))
    metrics = ev.confusion(stacked, group_cols=["run_id"])
    aucs = ev.roc_auc(stacked, group_cols=["run_id"])
    runs = registry.select("run_id", "model_type", "trained_at")
    table = metrics.join(aucs, "run_id").join(runs, "run_id")
    # One row per registry run: a tiny window picks the best.
    best = Window.orderBy(F.col("roc_auc").desc_nulls_last(), F.col("trained_at").desc(),
                          F.col("run_id").desc())
    table = table.withColumn("is_best", F.row_number().over(best) == 1)
    result = table.select("run_id", "model_type", "accuracy", "precision", "recall", "f1",
                          "roc_auc", "is_best")
    path = join_path(out_dir or run_dir(spark, "model_comparison"), "run_results")
    result.withColumn("compared_at", F.current_timestamp()).write.mode("append").parquet(path)
    return spark.read.parquet(path).drop("compared_at")
