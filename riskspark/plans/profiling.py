"""Profiling jobs over the transaction table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.operators import customer as cust
from riskspark.operators import profiling as prof
from riskspark.operators.customer import CUSTOMER_FEATURE_COLUMNS
from riskspark.session import checkpointed, join_path, run_dir
from riskspark.sources.tables import TRANSACTIONS, read_table

CUSTOMER_FEATURES = [c for c in CUSTOMER_FEATURE_COLUMNS if c != "customer_id"]


def _tx(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TRANSACTIONS)


def profile_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.overview(_tx(spark, data_dir))


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.numeric_summary(_tx(spark, data_dir))


def approx_profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.numeric_summary(_tx(spark, data_dir), approx=True)


def profile_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.categorical_summary(_tx(spark, data_dir))


def profile_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.histogram(_tx(spark, data_dir))


def profile_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.shape(_tx(spark, data_dir))


def profile_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.top_categories(_tx(spark, data_dir))


def profile_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.correlation(_tx(spark, data_dir))


def profile_strong_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.strong_pairs(prof.correlation(_tx(spark, data_dir)))


def profile_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.missing(_tx(spark, data_dir))


def profile_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.outlier_summary(_tx(spark, data_dir))


def approx_outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.outlier_summary(_tx(spark, data_dir), approx=True)


def profile_box(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.box_stats(_tx(spark, data_dir))


def profile_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.kpis(_tx(spark, data_dir))


def rfm_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of the per-customer features.  The customer table is
    checkpointed once: it is read by several passes."""
    feats = checkpointed(cust.customer_features(_tx(spark, data_dir)))
    return prof.feature_profile(feats, CUSTOMER_FEATURES)


def approx_customer_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.approx_customer_count(_tx(spark, data_dir))


REPORT_SECTIONS = {
    "overview": prof.overview,
    "numeric": prof.numeric_summary,
    "categorical": prof.categorical_summary,
    "top_categories": prof.top_categories,
    "histogram": prof.histogram,
    "shape": prof.shape,
    "correlation": prof.correlation,
    "missing": prof.missing,
    "outliers": prof.outlier_summary,
    "box": prof.box_stats,
    "kpis": prof.kpis,
}


def profile_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The profiling job: every profile of the transaction table written as
    a result table under one folder.  Returns an index of the tables written
    (section, rows, path); strong pairs are derived from the stored
    correlation table rather than recomputed."""
    out = out_dir or run_dir(spark, "profile_report")
    tx = _tx(spark, data_dir)
    index = []
    for name, build in REPORT_SECTIONS.items():
        path = join_path(out, name)
        build(tx).write.mode("errorifexists").parquet(path)
        index.append((name, path))
    corr = spark.read.parquet(join_path(out, "correlation"))
    path = join_path(out, "strong_pairs")
    prof.strong_pairs(corr).write.mode("errorifexists").parquet(path)
    index.append(("strong_pairs", path))
    parts = [spark.read.parquet(p).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(n).alias("section"), "rows", F.lit(p).alias("path")) for n, p in index]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
