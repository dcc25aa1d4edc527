"""Intermediate tables of the corpus operators, kept in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskspark.session import run_dir


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    It cuts the lineage at a table that every executor can read again, so a
    lost executor costs a re-read, not a recomputation.
    """
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
