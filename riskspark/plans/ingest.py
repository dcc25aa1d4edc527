"""Jobs over the raw CSV landing lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.operators import customer as cust
from riskspark.session import join_path, run_dir
from riskspark.sources import landing
from riskspark.sources.tables import CSV_DROPS, LANDING, read_table, table_path


def run_landing_load(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     strict_time: bool = False) -> str:
    """Validate and type the landing lines; writes the typed table and the
    quarantine in one pass and returns their folder."""
    lines = landing.read_landing(spark, table_path(data_dir, LANDING))
    return landing.load_landing(lines, out_dir or run_dir(spark, "load_transactions"),
                                strict_time=strict_time)


def load_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.read_typed(spark, run_landing_load(spark, data_dir))


def landing_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.read_quarantine(spark, run_landing_load(spark, data_dir))


def customer_features_from_csv(spark: SparkSession, data_dir: str,
                               out_dir: str | None = None) -> DataFrame:
    """Landing lines to the customer feature table in one job: validate and
    quarantine, then roll the accepted rows up per customer and store it."""
    out = out_dir or run_dir(spark, "customer_features_from_csv")
    typed = landing.read_typed(spark, run_landing_load(spark, data_dir, out))
    path = join_path(out, "customer_features")
    cust.customer_features(typed).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def load_csv_folder(spark: SparkSession, drops_root: str, out_dir: str | None = None,
                   strict_time: bool = False) -> str:
    """Validate and type raw CSV drop files under ``drops_root`` (each line
    keeps its file and line number); returns the folder holding the typed
    table and the quarantine (read them with ``landing.read_typed`` and
    ``landing.read_quarantine``)."""
    lines = landing.read_csv_drops(spark, drops_root)
    return landing.load_landing(lines, out_dir or run_dir(spark, "load_csv_drops"),
                                strict_time=strict_time)


def load_csv_drops(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load whole CSV files, delivered as rows of (source_file, content), into
    the typed transaction table.

    The contents are written out as files, and many tasks read a large one.  A file delivered twice loads once.  Records with a good time and amount are
    accepted; refused files and rejected records are set aside with the reason.
    All are written in one pass, with the files' further columns.
    """
    out = out_dir or run_dir(spark, "load_csv_drops")
    files = read_table(spark, data_dir, CSV_DROPS).dropDuplicates(["source_file"])
    lines = landing.written_csv_files(files, join_path(out, "csv_files"))
    parsed = landing.parse_landing(landing.parse_csv_files(lines), keep=("fault", "description", "others"))
    bad = F.coalesce("fault", F.when(F.col("reason").isin("bad_time", "bad_amount"), F.col("reason")))
    path = join_path(out, "csv_load")
    (parsed.withColumns({"description": landing.cleaned("description"), "reason": F.coalesce(bad, "reason"),
                         "status": F.when(bad.isNull(), "accepted").otherwise("rejected")})
     .drop("fault").write.partitionBy("status").parquet(path))
    return spark.read.parquet(path).where("status = 'accepted'").select(
        "source_file", "line_number", "transaction_id", "customer_id", "amount", "transaction_start_time", "description")
