"""Data checks and clean-up of the transaction table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.session import checkpointed
from riskspark.functions.columns import nan_to_null
from riskspark.functions.stats import exact_quantiles


# Rows that one de-duplicating task should hold at most.
ROWS_PER_TASK = 250_000


def dedup_transactions(tx: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """One row per transaction_id.  Resent copies are identical rows, so
    de-duplicating whole rows keeps exactly one per id; it runs as a hash
    aggregate (de-duplicating on the id alone would need a sort-based
    ``first()`` of every string column).  NaN amounts are kept as they are
    (Spark groups NaN with NaN).  Rows are dealt by their id first, to as many
    tasks as the table needs, so no task's table of rows grows with the input;
    the key is near-unique, so there are no hot partitions."""
    tasks = max(tx.count() // rows_per_task + 1, tx.sparkSession.sparkContext.defaultParallelism)
    return tx.repartition(tasks, "transaction_id").dropDuplicates()


def amount_value_consistency(tx: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Transactions whose reported value differs from |amount| by more than
    ``tolerance``.  The filter runs before the de-duplicating shuffle, so
    only the few inconsistent rows move."""
    amount, value = nan_to_null("amount"), nan_to_null("value")
    bad = tx.where(amount.isNotNull() & value.isNotNull()
                   & (F.abs(F.abs(amount) - value) > F.lit(tolerance)))
    bad = bad.select("transaction_id", "customer_id", "amount", "value",
                     (F.col("value") - F.abs("amount")).alias("difference"))
    return bad.dropDuplicates(["transaction_id"])


def iqr_fences(df: DataFrame, column: str, k: float = 1.5):
    """(lower, upper) fence columns, as scalar subqueries over exact quartiles."""
    q = exact_quantiles(df.select(column), column, [0.25, 0.75])
    q1 = F.max(F.when(F.col("p") == 0.25, F.col("quantile")))
    q3 = F.max(F.when(F.col("p") == 0.75, F.col("quantile")))
    bounds = q.agg((q1 - F.lit(k) * (q3 - q1)).alias("lo"), (q3 + F.lit(k) * (q3 - q1)).alias("hi"))
    bounds = checkpointed(bounds)
    return bounds.select("lo").scalar(), bounds.select("hi").scalar()


def outlier_rows(tx: DataFrame, column: str = "amount", k: float = 1.5) -> DataFrame:
    """Rows whose ``column`` lies strictly outside the 1.5 IQR fences of its
    non-null, non-NaN values.  Null and NaN never qualify."""
    lo, hi = iqr_fences(tx, column, k)
    x = nan_to_null(F.col(column).cast("double"))
    return tx.where((x < lo) | (x > hi))
