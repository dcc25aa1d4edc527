"""Continuous jobs run to completion over what has arrived (``availableNow``)
and the incremental customer table refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from riskspark.operators import upsert
from riskspark.operators.customer import parse_instant
from riskspark.operators.scoring import RegistryLogisticModel
from riskspark.session import join_path, run_dir
from riskspark.sources import registry as reg
from riskspark.sources.tables import LANDING, REGISTRY, REQUESTS, TRANSACTIONS, read_table, table_path
from riskspark.sources import landing
from riskspark.streaming import jobs

DEFAULT_CUTOFF = "2026-06-01T00:00:00Z"
TX_SCHEMA = ("transaction_id string, batch_id string, account_id string, subscription_id string, "
             "customer_id string, currency_code string, country_code int, provider_id string, "
             "product_id string, product_category string, channel_id string, amount double, "
             "value double, transaction_start_time timestamp, pricing_strategy int, "
             "fraud_result int, loaded_at timestamp")


def _scored(spark: SparkSession, data_dir: str, out_dir: str | None, source: str | None) -> str:
    out = out_dir or run_dir(spark, "score_stream")
    model = RegistryLogisticModel.from_spec(reg.current_model(read_table(spark, data_dir, REGISTRY)))
    stream = jobs.request_stream(spark, source or table_path(data_dir, REQUESTS))
    jobs.start_scoring(stream, model, out).awaitTermination()
    return out


def score_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                 source: str | None = None) -> DataFrame:
    """Score the request stream with the model chosen once at start; runs
    until everything available is processed and returns the scored rows."""
    return jobs.read_scored(spark, _scored(spark, data_dir, out_dir, source))


def score_stream_errors(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        source: str | None = None) -> DataFrame:
    """The requests that the scoring stream could not score, with the first fault found."""
    return jobs.read_invalid(spark, _scored(spark, data_dir, out_dir, source))


def _ingested(spark: SparkSession, data_dir: str, out_dir: str | None, source: str | None) -> str:
    out = out_dir or run_dir(spark, "ingest_stream")
    jobs.start_ingest(jobs.landing_stream(spark, source or table_path(data_dir, LANDING)),
                      out).awaitTermination()
    return out


def ingest_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                  source: str | None = None) -> DataFrame:
    """Type and validate the landing stream into the transaction table and
    the quarantine; returns the typed rows."""
    out = _ingested(spark, data_dir, out_dir, source)
    schema = StructType(landing.TYPED_SCHEMA.fields + [StructField("drop_date", StringType())])
    typed = jobs.read_or_empty(spark, join_path(out, "transactions"), schema)
    return typed.select("source_file", "line_number", "transaction_id", "customer_id", "amount",
                        "value", "transaction_start_time", "fraud_result")


def ingest_stream_rejects(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          source: str | None = None) -> DataFrame:
    """The landing lines that the continuous load rejected, with the reason."""
    out = _ingested(spark, data_dir, out_dir, source)
    schema = "source_file string, line_number bigint, reason string, raw_value string, drop_date string"
    return jobs.read_or_empty(spark, join_path(out, "quarantine"), schema).drop("drop_date")


def rfm_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
               source: str | None = None) -> DataFrame:
    """Keep per-customer RFM current over the transaction stream; returns
    the table after everything available is processed."""
    out = out_dir or run_dir(spark, "rfm_stream")
    stream = jobs.stream_source(spark.readStream.schema(TX_SCHEMA),
                                source or table_path(data_dir, TRANSACTIONS))
    jobs.start_rfm(stream, out).awaitTermination()
    state = jobs.latest_version(spark, join_path(out, "customer_rfm"))
    if state is None:
        raise ValueError("the transaction stream delivered no rows")
    return jobs.rfm_view(state)


def customer_features_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Build the stored table from rows loaded before ``cutoff``, merge the
    rows loaded since, and return the refreshed customer features.  Run again
    on the same store, it merges what has been loaded in the meantime."""
    store = upsert.FeatureStore(spark, join_path(out_dir or run_dir(spark, "customer_upsert"),
                                                 "customer_stats"))
    tx = read_table(spark, data_dir, TRANSACTIONS)
    if store.is_empty():
        store.merge(tx.where(F.col("loaded_at") < F.lit(parse_instant(cutoff))))
    store.merge(tx)
    return upsert.features_view(store.current())
