"""Jobs that watch the risk model: scores from the known history, explanations,
cut-offs, error rates, label tests and drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.operators import as_of, oversight
from riskspark.operators import customer as cust
from riskspark.operators.scoring import FLAG_THRESHOLD, RegistryLogisticModel, with_flags
from riskspark.sources.registry import current_model
from riskspark.sources.requests import FEATURES, named_requests, validate_requests
from riskspark.sources.tables import REGISTRY, REQUESTS, TRANSACTIONS, read_table

DEFAULT_CUTOFF = "2026-04-01T00:00:00Z"


def _model(spark: SparkSession, data_dir: str) -> RegistryLogisticModel:
    return RegistryLogisticModel.from_spec(current_model(read_table(spark, data_dir, REGISTRY)))


def _scored_with_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with a recency, their proxy label and the current model's probability."""
    labelled = cust.labelled_dataset(read_table(spark, data_dir, TRANSACTIONS), decimals=cust.SCORE_DECIMALS)
    return _model(spark, data_dir).transform(labelled.where(F.col("recency").isNotNull()))


def score_requests_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each request from what was known of its customer when it arrived,
    instead of the figures that the caller sent."""
    known = as_of.features_on_arrival(named_requests(read_table(spark, data_dir, REQUESTS)),
                                      read_table(spark, data_dir, TRANSACTIONS))
    scored = _model(spark, data_dir).transform(known)
    # A model may not use recency, but without one there is no history to score.
    scored = scored.withColumn("risk_probability", F.when(F.col("recency").isNotNull(), F.col("risk_probability")))
    return with_flags(scored).select("request_id", "customer_id", "recency", "frequency", "monetary_total",
                                     "risk_probability", "is_high_risk", "model_version")


def risk_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers moved between risk levels in each month."""
    return as_of.level_changes(read_table(spark, data_dir, TRANSACTIONS), _model(spark, data_dir))


def proxy_label_backtest(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Later fraud and lapse of the customers, by the label of their earlier history."""
    return cust.label_outcomes(read_table(spark, data_dir, TRANSACTIONS), cutoff)


def explain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """What raises or lowers each customer's risk against the average customer."""
    return oversight.contributions(cust.rfm_features(read_table(spark, data_dir, TRANSACTIONS)), _model(spark, data_dir))


def approval_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approved and refused customers for every possible cut-off."""
    return oversight.cutoffs(_scored_with_truth(spark, data_dir))


def error_rates_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """False alarms and misses by main product category, channel and provider."""
    scored = _scored_with_truth(spark, data_dir).withColumn("flagged", F.col("risk_probability") >= FLAG_THRESHOLD)
    return oversight.group_errors(scored, read_table(spark, data_dir, TRANSACTIONS))


def request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether valid requests still resemble the customers, feature by feature."""
    valid = validate_requests(read_table(spark, data_dir, REQUESTS)).where(F.col("error").isNull())
    return oversight.feature_drift(cust.rfm_features(read_table(spark, data_dir, TRANSACTIONS)), valid, FEATURES)
