"""Segmentation jobs: RFM clusters, their risk profile and the cluster label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.operators import customer as cust
from riskspark.operators import segments as seg
from riskspark.session import checkpointed, join_path, run_dir
from riskspark.sources.tables import TRANSACTIONS, read_table


def _segmented(spark: SparkSession, data_dir: str, out_dir: str | None, job: str) -> DataFrame:
    """Fit, save and reload the segmentation, then assign every customer
    with complete RFM.  The assignment is stored and read back."""
    out = out_dir or run_dir(spark, job)
    rfm = checkpointed(cust.rfm_features(read_table(spark, data_dir, TRANSACTIONS)))
    fitted = seg.fit_segmentation(rfm)
    fitted.save(spark, join_path(out, "segmentation"))
    loaded = seg.Segmentation.load(spark, join_path(out, "segmentation"))
    path = join_path(out, "segments")
    loaded.assign(rfm).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def rfm_segments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    assigned = _segmented(spark, data_dir, out_dir, "rfm_segments")
    return assigned.select("customer_id", "recency_scaled", "frequency_scaled",
                           "monetary_total_scaled", "cluster")


def cluster_profile(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return seg.profile(_segmented(spark, data_dir, out_dir, "cluster_profile"))


def cluster_label(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Members of the riskiest segment are high risk."""
    assigned = _segmented(spark, data_dir, out_dir, "cluster_label")
    riskiest = seg.profile(assigned).where("is_riskiest").select("cluster").scalar()
    return assigned.select("customer_id", "cluster",
                           (F.col("cluster") == riskiest).cast("int").alias("is_high_risk"))
