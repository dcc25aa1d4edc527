"""Structured Streaming jobs.

* Scoring requests: validated and scored as they arrive, however late.
  Client retries are identical rows, so a repeat is found among the stored
  requests of the same arrival times, and no state is kept.
* Landing lines: typed and split into accepted rows and quarantine per
  micro-batch.  A line landed twice has the same file, so the repeat check
  reads only the drop-date partitions the batch touches instead of keeping
  every line key in streaming state forever.
* Per-customer RFM: a stateful streaming aggregation whose updated rows are
  merged into a keyed table, one version per micro-batch.

Every job keeps its progress in a checkpoint folder and writes each
micro-batch idempotently: a batch replayed after a failure rewrites the
folder named after its own batch id, which only that batch ever writes, so
stops, restarts and lost executors neither lose nor repeat rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from riskspark.functions.columns import elapsed_whole_days, nan_to_null
from riskspark.operators.scoring import RegistryLogisticModel, score_requests
from riskspark.session import join_path
from riskspark.sources import landing
from riskspark.sources.requests import validate_requests
from riskspark.sources.tables import stored_or_none

REQUEST_SCHEMA = StructType([StructField("request_id", LongType()),
                             StructField("received_at", TimestampType()),
                             StructField("body", StringType())])
SCORED = ("request_id bigint, customer_id string, is_high_risk int, risk_probability double, "
          "risk_level string, model_version string, received_at timestamp, batch int")
INVALID = "request_id bigint, error string, field string, received_at timestamp, batch int"


def stream_source(reader, path: str) -> DataFrame:
    """Stream a table stored as a folder of Parquet files, or a single
    Parquet file (its folder is watched with a file-name filter)."""
    local = path[5:] if path.startswith("file:") else path
    if local.startswith("/") and os.path.isfile(local):
        folder, name = os.path.split(local)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _run(query_writer, checkpoint: str, available_now: bool = True, name: str | None = None):
    writer = query_writer.option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# --- scoring requests -------------------------------------------------------

def request_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return stream_source(reader, source)


def start_scoring(requests: DataFrame, model: RegistryLogisticModel, out_dir: str,
                  available_now: bool = True):
    """Start the scoring stream; scored rows go to ``<out>/scored`` and
    invalid requests with their error to ``<out>/invalid``."""
    spark = requests.sparkSession

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        first, last = batch.agg(F.min("received_at"), F.max("received_at")).first()
        for kind, schema in (("scored", SCORED), ("invalid", INVALID)):
            known = stored_or_none(spark, join_path(out_dir, kind), schema)
            if known is not None:
                known = known.where((F.col("batch") < batch_id) & F.col("received_at").between(first, last))
                batch = batch.join(known.select("request_id", "received_at"), ["request_id", "received_at"], "left_anti")
        checked = validate_requests(batch).persist()
        try:
            times = checked.select("request_id", "received_at")
            scored = score_requests(checked.where(F.col("error").isNull()), model).join(times, "request_id")
            scored.write.mode("overwrite").parquet(join_path(out_dir, "scored", f"batch={batch_id}"))
            checked.where(F.col("error").isNotNull()).select("request_id", "error", "field", "received_at") \
                .write.mode("overwrite").parquet(join_path(out_dir, "invalid", f"batch={batch_id}"))
        finally:
            checked.unpersist()

    return _run(requests.writeStream.foreachBatch(write_batch),
                join_path(out_dir, "_checkpoint"), available_now)


def read_or_empty(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """A stream's output table, or an empty one when no batch wrote rows."""
    found = stored_or_none(spark, path, schema)
    return spark.createDataFrame([], schema) if found is None else found


def read_scored(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_or_empty(spark, join_path(out_dir, "scored"), SCORED).drop("batch", "received_at")


def read_invalid(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_or_empty(spark, join_path(out_dir, "invalid"), INVALID).drop("batch", "received_at")


# --- landing lines ----------------------------------------------------------

def drop_date(source_file) -> F.Column:
    """The drop folder's date (``drop/<date>/...``), the table's partition."""
    found = F.regexp_extract(source_file, r"(?:^|/)drop/([^/]+)/", 1)
    return F.when(found != "", found).otherwise(F.lit("unknown"))


def landing_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(landing.LANDING_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return stream_source(reader, source)


def _existing_keys(spark: SparkSession, path: str, dates: list[str],
                   batch_keys: DataFrame) -> DataFrame | None:
    """Keys of this batch already stored.  Only the batch's drop-date
    partitions are scanned, and they are semi-joined with the batch's own
    keys (the small side), so a hot drop date is read but never shuffled."""
    table = stored_or_none(spark, path, "source_file string, line_number bigint, drop_date string")
    if table is None:
        return None
    stored = table.where(F.col("drop_date").isin(dates)).select(*landing.KEY)
    return stored.join(batch_keys, landing.KEY, "left_semi")


def start_ingest(lines: DataFrame, out_dir: str, available_now: bool = True):
    """Start the landing stream: accepted rows to ``<out>/transactions`` and
    rejected lines to ``<out>/quarantine``, both partitioned by drop date."""
    spark = lines.sparkSession
    typed_path = join_path(out_dir, "transactions")
    rejects_path = join_path(out_dir, "quarantine")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = landing.parse_landing(landing.distinct_lines(batch)) \
            .withColumn("drop_date", drop_date(F.col("source_file"))).persist()
        try:
            dates = [r[0] for r in parsed.select("drop_date").distinct().collect()]
            keys = parsed.select(*landing.KEY)
            for path, rows in ((typed_path, parsed.where(F.col("reason").isNull())),
                               (rejects_path, parsed.where(F.col("reason").isNotNull()))):
                seen = _existing_keys(spark, path, dates, keys)
                if seen is not None:
                    rows = rows.join(seen, landing.KEY, "left_anti")
                cols = landing.TYPED_COLUMNS if path == typed_path else [
                    *landing.KEY, "reason", "raw_value"]
                rows.select(*cols, "drop_date").write.mode("append") \
                    .partitionBy("drop_date").parquet(path)
        finally:
            parsed.unpersist()

    return _run(lines.writeStream.foreachBatch(write_batch),
                join_path(out_dir, "_checkpoint"), available_now)


# --- per-customer RFM ---------------------------------------------------------

RFM_STATE = ("customer_id string, last_time timestamp, frequency bigint, amount_sum double, "
             "version bigint")


def start_rfm(transactions: DataFrame, out_dir: str, available_now: bool = True):
    """Running per-customer latest time, row count and amount sum (the null
    customer is kept as a group: its latest time sets the snapshot)."""
    spark = transactions.sparkSession
    table = join_path(out_dir, "customer_rfm")
    rolled = transactions.groupBy("customer_id").agg(
        F.max("transaction_start_time").alias("last_time"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum(nan_to_null(F.col("amount").cast("double"))).alias("amount_sum"))

    def merge_batch(updates: DataFrame, batch_id: int) -> None:
        current = latest_version(spark, table, before=batch_id)
        fresh = updates.select("customer_id", "last_time", "frequency", "amount_sum")
        if current is not None:
            kept = current.join(fresh.select("customer_id"),
                                current["customer_id"].eqNullSafe(fresh["customer_id"]),
                                "left_anti")
            fresh = kept.unionByName(fresh)
        fresh.write.mode("overwrite").parquet(join_path(table, f"version={batch_id}"))

    return _run(rolled.writeStream.outputMode("update").foreachBatch(merge_batch),
                join_path(out_dir, "_checkpoint"), available_now)


def latest_version(spark: SparkSession, table: str, before: int | None = None) -> DataFrame | None:
    """The newest complete version of the keyed table (older than ``before``)."""
    versions = read_or_empty(spark, table, RFM_STATE)
    if before is not None:
        versions = versions.where(F.col("version") < before)
    newest = versions.agg(F.max("version")).first()[0]
    if newest is None:
        return None
    return versions.where(F.col("version") == newest).drop("version")


def rfm_view(state: DataFrame) -> DataFrame:
    """Recency against the latest time over all rows (null customers
    included), frequency and |sum of amounts|, per non-null customer."""
    snapshot = state.select(F.max("last_time")).scalar()
    return state.where(F.col("customer_id").isNotNull()).select(
        "customer_id", elapsed_whole_days(snapshot, F.col("last_time")).alias("recency"),
        F.col("frequency").cast("bigint"),
        F.abs(F.coalesce(F.col("amount_sum"), F.lit(0.0))).alias("monetary_total"))

