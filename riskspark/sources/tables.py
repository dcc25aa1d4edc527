"""Reading the stored tables and checking the columns a job needs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

TRANSACTIONS = "transactions"
LANDING = "txn_landing"
CSV_DROPS = "csv_drops"
REQUESTS = "score_requests"
REGISTRY = "model_registry"

# Columns every transaction-level job needs.
REQUIRED_TRANSACTION_COLUMNS = ("customer_id", "amount", "transaction_start_time")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored Parquet table; filters and projections applied later
    are pushed into the scan by Catalyst.  Times stored without a zone are UTC."""
    table = spark.read.parquet(table_path(data_dir, name))
    wall = [f.name for f in table.schema if f.dataType.typeName() == "timestamp_ntz"]
    return table.withColumns({c: F.timestamp_micros(F.timestamp_diff(
        "MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(c))) for c in wall}) if wall else table


def stored_or_none(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame | None:
    """A table that a job may not have written yet; any other failure is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def require_columns(df: DataFrame, columns: Iterable[str], what: str = "table") -> None:
    """Raise ``ValueError`` naming every required column that is missing."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required columns: {missing}")


def require_rows(df: DataFrame, what: str = "table") -> None:
    """Raise ``ValueError`` for an empty table (a one-row probe, not a count)."""
    if not df.columns or df.isEmpty():
        raise ValueError(f"{what} is empty")


def require_timestamp(df: DataFrame, column: str) -> None:
    kind = df.schema[column].dataType.typeName()
    if kind not in ("timestamp", "timestamp_ntz"):
        raise ValueError(f"column {column} must be a timestamp, found {kind}")


def check_transactions(df: DataFrame, columns: Iterable[str] = REQUIRED_TRANSACTION_COLUMNS,
                       what: str = "transactions") -> DataFrame:
    """What every transaction job needs: named columns present, a
    timestamp time column and at least one row."""
    if not df.columns:
        raise ValueError(f"{what} is empty")
    require_columns(df, columns, what)
    if "transaction_start_time" in columns:
        require_timestamp(df, "transaction_start_time")
    require_rows(df, what)
    return df
