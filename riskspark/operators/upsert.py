"""Incremental maintenance of the customer feature table.

The stored table keeps mergeable statistics per customer (row count,
non-null amount count, sum, mean and sum of squared deviations M2, latest
time), so new rows are folded in with Chan's parallel update instead of
re-reading the history.  Recency is derived at read time from the latest
time over all rows, so every customer's recency follows the new snapshot.

Each merge writes a new version to a folder of its own and records in a ledger
the load time it reached.  The next merge takes the rows loaded later, and those
of that very load time that were not there yet, so merging the same rows again
leaves the table unchanged.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.functions.columns import elapsed_whole_days, nan_to_null
from riskspark.session import join_path
from riskspark.sources.tables import stored_or_none

STATS = ("customer_id string, rows bigint, n bigint, amount_sum double, mean double, m2 double, "
         "last_time timestamp")
LEDGER = "version bigint, reached bigint, folder string"
ROWS = ["transaction_id", "customer_id", "amount", "transaction_start_time", "loaded_at"]


def customer_stats(tx: DataFrame) -> DataFrame:
    """Mergeable per-customer statistics (the null customer is a group too)."""
    amt = nan_to_null(F.col("amount").cast("double"))
    return tx.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count(amt).alias("n"),
        F.coalesce(F.sum(amt), F.lit(0.0)).alias("amount_sum"),
        F.avg(amt).alias("mean"),
        F.coalesce(F.var_pop(amt) * F.count(amt), F.lit(0.0)).alias("m2"),
        F.max("transaction_start_time").alias("last_time"))


def merge_stats(stored: DataFrame, delta: DataFrame) -> DataFrame:
    """Full outer merge on customer_id (null-safe), combining the moments."""
    a = stored.alias("a")
    b = delta.alias("b")
    joined = a.join(b, F.col("a.customer_id").eqNullSafe(F.col("b.customer_id")), "full")

    def z(c):
        return F.coalesce(c, F.lit(0))

    na, nb = z(F.col("a.n")), z(F.col("b.n"))
    n = na + nb
    ma, mb = F.col("a.mean"), F.col("b.mean")
    delta_mean = mb - ma
    mean = (F.when(na == 0, mb).when(nb == 0, ma)
            .otherwise(ma + delta_mean * nb / n))
    m2 = (F.when(na == 0, z(F.col("b.m2"))).when(nb == 0, z(F.col("a.m2")))
          .otherwise(F.col("a.m2") + F.col("b.m2") + delta_mean * delta_mean * na * nb / n))
    return joined.select(
        F.coalesce(F.col("a.customer_id"), F.col("b.customer_id")).alias("customer_id"),
        (z(F.col("a.rows")) + z(F.col("b.rows"))).alias("rows"), n.alias("n"),
        (z(F.col("a.amount_sum")) + z(F.col("b.amount_sum"))).alias("amount_sum"),
        mean.alias("mean"), m2.alias("m2"),
        F.greatest(F.col("a.last_time"), F.col("b.last_time")).alias("last_time"))


def features_view(stats: DataFrame) -> DataFrame:
    """The customer feature table over the stored statistics."""
    snapshot = stats.select(F.max("last_time")).scalar()
    std = F.when(F.col("n") >= 2, F.sqrt(F.col("m2") / (F.col("n") - 1))).otherwise(F.lit(0.0))
    return stats.where(F.col("customer_id").isNotNull()).select(
        "customer_id", F.col("amount_sum").alias("total_amount"),
        F.col("mean").alias("avg_amount"), std.alias("std_amount"),
        F.col("n").cast("bigint").alias("transaction_count"),
        F.col("rows").cast("bigint").alias("frequency"),
        elapsed_whole_days(snapshot, F.col("last_time")).alias("recency"))


class FeatureStore:
    """A versioned customer statistics table with a ledger of merges."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _ledger(self) -> list[dict]:
        rows = stored_or_none(self.spark, join_path(self.path, "ledger"), LEDGER)
        return sorted((r.asDict() for r in rows.collect()), key=lambda r: r["version"]) if rows is not None else []

    def is_empty(self) -> bool:
        return not self._ledger()

    def current(self) -> DataFrame:
        ledger = self._ledger()
        if not ledger:
            raise ValueError(f"no stored customer table at {self.path}")
        return self.spark.read.schema(STATS).parquet(join_path(self.path, ledger[-1]["folder"], "stats"))

    def merge(self, tx: DataFrame) -> bool:
        """Fold in the rows of ``tx`` that no earlier merge has seen: existing
        customers updated, new ones inserted.  Returns False, and changes
        nothing, if there are none.

        The new version and the rows of its last load time go to a folder of
        their own, then the ledger names it.  A run that stops in between
        leaves a folder that is never read; nothing is overwritten.
        """
        ledger = self._ledger()
        tx = tx.select(*ROWS)
        if ledger:
            reached = F.timestamp_micros(F.lit(ledger[-1]["reached"]))
            edge = self.spark.read.schema(tx.schema).parquet(join_path(self.path, ledger[-1]["folder"], "edge"))
            tx = tx.where(F.col("loaded_at") > reached).unionByName(tx.where(F.col("loaded_at") == reached).exceptAll(edge))
        last = tx.agg(F.max(F.unix_micros("loaded_at"))).first()[0]
        if last is None:
            return False
        stats, edge_rows = customer_stats(tx), tx.where(F.unix_micros("loaded_at") == last)
        if ledger:
            stats = merge_stats(self.current(), stats)
            if last == ledger[-1]["reached"]:
                edge_rows = edge_rows.unionByName(edge)
        version = ledger[-1]["version"] + 1 if ledger else 1
        folder = f"v{version}-{uuid.uuid4().hex[:12]}"
        stats.write.parquet(join_path(self.path, folder, "stats"))
        edge_rows.write.parquet(join_path(self.path, folder, "edge"))
        self.spark.createDataFrame([(version, last, folder)], LEDGER).write.mode("append").parquet(join_path(self.path, "ledger"))
        return True
