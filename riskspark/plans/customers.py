"""Customer-level jobs over the transaction table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskspark.operators import customer as cust
from riskspark.operators import quality
from riskspark.session import join_path, run_dir
from riskspark.sources.tables import TRANSACTIONS, read_table

DEFAULT_SNAPSHOT = "2026-04-01T00:00:00Z"


def _tx(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TRANSACTIONS)


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return cust.customer_features(_tx(spark, data_dir))


def rfm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return cust.rfm_features(_tx(spark, data_dir))


def rfm_at_snapshot(spark: SparkSession, data_dir: str,
                    snapshot: str = DEFAULT_SNAPSHOT) -> DataFrame:
    return cust.rfm_features(_tx(spark, data_dir), snapshot=snapshot)


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return cust.time_features(_tx(spark, data_dir))


def behaviour_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return cust.behaviour_features(_tx(spark, data_dir))


def behaviour_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return cust.behaviour_score(_tx(spark, data_dir))


def behaviour_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return cust.behaviour_label(_tx(spark, data_dir))


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return cust.label_distribution(cust.behaviour_label(_tx(spark, data_dir)))


def build_labelled_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the training table and persist it as Parquet; returns the
    stored copy, so later stages start from it instead of the history."""
    out = out_dir or run_dir(spark, "labelled_dataset")
    path = join_path(out, "labelled")
    cust.labelled_dataset(_tx(spark, data_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def labelled_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_labelled_table(spark, data_dir)


def transaction_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return cust.transaction_feature_rows(_tx(spark, data_dir))


def dedup_transactions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the de-duplicated transaction table and return the stored copy."""
    out = out_dir or run_dir(spark, "dedup_transactions")
    path = join_path(out, "transactions")
    quality.dedup_transactions(_tx(spark, data_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def amount_value_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.amount_value_consistency(_tx(spark, data_dir))


def outlier_rows(spark: SparkSession, data_dir: str, column: str = "amount") -> DataFrame:
    return quality.outlier_rows(_tx(spark, data_dir), column)


def approx_behaviour_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return cust.approx_behaviour_features(_tx(spark, data_dir))


def approx_behaviour_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return cust.approx_behaviour_label(_tx(spark, data_dir))
