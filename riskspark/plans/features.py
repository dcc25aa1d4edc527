"""Feature-preparation jobs: each fits its transformer on the table, saves
the fitted model and applies it."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.operators import customer as cust
from riskspark.operators import preprocessing as pre
from riskspark.session import checkpointed, join_path, run_dir
from riskspark.sources.tables import TRANSACTIONS, read_table

MEDIAN_COLUMNS = ["amount", "value", "pricing_strategy"]
RFM = ["recency", "frequency", "monetary_total"]


def _tx(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TRANSACTIONS)


def _fit_save(spark, estimator, df: DataFrame, job: str, out_dir: str | None):
    model = estimator.fit(df)
    path = join_path(out_dir or run_dir(spark, job), "model")
    model.write().save(path)
    return type(model).load(path)


def impute_median(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    tx = _tx(spark, data_dir)
    model = _fit_save(spark, pre.MedianImputer(inputCols=MEDIAN_COLUMNS), tx, "impute_median",
                      out_dir)
    return model.transform(tx).select("transaction_id", *MEDIAN_COLUMNS)


def impute_mode(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    tx = _tx(spark, data_dir)
    model = _fit_save(spark, pre.ModeImputer(inputCols=pre.CATEGORICAL_FEATURES), tx,
                      "impute_mode", out_dir)
    return model.transform(tx).select("transaction_id", *pre.CATEGORICAL_FEATURES)


def standard_scale(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    rfm = checkpointed(cust.rfm_features(_tx(spark, data_dir)))
    model = _fit_save(spark, pre.PopulationScaler(inputCols=RFM), rfm, "standard_scale", out_dir)
    return model.transform(rfm).select("customer_id", *[f"{c}_scaled" for c in RFM])


def one_hot(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    tx = _tx(spark, data_dir)
    model = _fit_save(spark, pre.OneHot(inputCols=pre.CATEGORICAL_FEATURES), tx, "one_hot",
                      out_dir)
    return model.transform(tx).select("transaction_id",
                                      *[f"{c}_vec" for c in pre.CATEGORICAL_FEATURES])


def feature_matrix(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the preprocessing pipeline on the per-transaction feature rows,
    save it, and apply the saved copy."""
    out = out_dir or run_dir(spark, "feature_matrix")
    rows = cust.transaction_feature_rows(_tx(spark, data_dir))
    rows_path = join_path(out, "feature_rows")
    rows.write.mode("errorifexists").parquet(rows_path)
    rows = spark.read.parquet(rows_path)
    fitted = pre.fit_feature_pipeline(rows)
    path = join_path(out, "model")
    fitted.write().save(path)
    return PipelineModel.load(path).transform(rows).select("transaction_id", "customer_id",
                                                           F.col("features"))
