"""Streaming jobs: final output equals the batch definition, also across a
stop and restart with input arriving in several files."""

from __future__ import annotations

import glob
import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from riskspark.plans import result_sql, scoring, streams
from riskspark.operators.scoring import RegistryLogisticModel
from riskspark.sources import registry as reg
from riskspark.streaming import jobs
from tests.compare import assert_same, duck

JOBS = {
    "score_stream": (streams.score_stream, ["request_id"]),
    "ingest_stream": (streams.ingest_stream, ["source_file", "line_number"]),
    "rfm_stream": (streams.rfm_stream, ["customer_id"]),
    "customer_features_upsert": (streams.customer_features_upsert, ["customer_id"]),
}


def _split_files(spark, src, dest, parts, order):
    """Write the table as ``parts`` files in arrival order (a fresh folder)."""
    df = spark.read.parquet(src)
    bucket = F.ntile(parts).over(Window.orderBy(*order))
    staged = df.withColumn("_part", bucket).cache()
    for i in range(1, parts + 1):
        staged.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{dest}/p{i}")
    staged.unpersist()
    return [f"{dest}/p{i}" for i in range(1, parts + 1)]


def test_score_stream_restart(spark, odd_dir, tmp_path):
    parts = _split_files(spark, f"{odd_dir}/score_requests.parquet", str(tmp_path / "src"), 3,
                         ["received_at", "request_id"])
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    out = str(tmp_path / "out")
    model = RegistryLogisticModel.from_spec(
        reg.current_model(spark.read.parquet(f"{odd_dir}/model_registry.parquet")))
    for i, part in enumerate(parts):
        # Files arrive one by one; each run stops after what has arrived.
        for f in glob.glob(f"{part}/*.parquet"):
            shutil.copy(f, landing_dir / f"req-{i}.parquet")
        stream = jobs.request_stream(spark, str(landing_dir))
        jobs.start_scoring(stream, model, out).awaitTermination()
    got = jobs.read_scored(spark, out)
    assert got.count() == got.select("request_id").distinct().count()
    batch = scoring.score_batch(spark, odd_dir, str(tmp_path / "batch"))
    assert got.exceptAll(batch).count() == 0 and batch.exceptAll(got).count() == 0


def test_rfm_stream_restart(spark, odd_dir, tmp_path):
    parts = _split_files(spark, f"{odd_dir}/transactions.parquet", str(tmp_path / "src"), 3,
                         ["loaded_at", "transaction_id"])
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    out = str(tmp_path / "out")
    for i, part in enumerate(parts):
        for f in glob.glob(f"{part}/*.parquet"):
            shutil.copy(f, landing_dir / f"tx-{i}.parquet")
        got = streams.rfm_stream(spark, odd_dir, out, source=str(landing_dir))
    assert_same(got, duck(odd_dir), result_sql("rfm_features"), abs_tol=1e-6,
                key=["customer_id"])


def test_score_stream_keeps_late_requests_and_drops_late_repeats(spark, odd_dir, tmp_path):
    # Made-up requests; the second and third files arrive after newer ones.
    body = '{"recency": 1, "frequency": 2, "monetary_total": 3}'
    source, out = tmp_path / "src", str(tmp_path / "out")
    for part, rows in enumerate(([(1, 12, body), (2, 12, "{")], [(3, 9, body)], [(1, 12, body), (2, 12, "{"), (4, 2, "[]")])):
        (spark.createDataFrame(rows, "request_id long, hour int, body string")
         .selectExpr("request_id", "make_timestamp(2026, 6, 1, hour, 0, 0) as received_at", "body")
         .write.mode("append").parquet(str(source)))
        scored = streams.score_stream(spark, odd_dir, out, source=str(source))
    assert sorted(r.request_id for r in scored.collect()) == [1, 3]
    assert sorted(r.request_id for r in jobs.read_invalid(spark, out).collect()) == [2, 4]


def test_ingest_stream_reads_files_outside_dated_folders(spark, odd_dir, tmp_path):
    lines = spark.read.parquet(f"{odd_dir}/txn_landing.parquet").limit(20)
    source, out = str(tmp_path / "src"), str(tmp_path / "out")
    for name in ("drop/2026-06-01/a.csv", "elsewhere/b.csv"):
        lines.withColumn("source_file", F.lit(name)).write.mode("append").parquet(source)
        got = streams.ingest_stream(spark, odd_dir, out, source=source)
    assert got.groupBy("source_file").count().count() == 2


def test_score_stream_with_only_invalid_requests(spark, odd_dir, tmp_path):
    # Made-up request bodies that are all invalid JSON.
    src = tmp_path / "src"
    bad = spark.createDataFrame([(1, "2026-06-01 00:00:00", "{not json"),
                                 (2, "2026-06-01 00:00:01", "[1]")],
                                "request_id long, received_at string, body string")
    bad.withColumn("received_at", F.col("received_at").cast("timestamp")).write.parquet(str(src))
    got = streams.score_stream(spark, odd_dir, str(tmp_path / "out"), source=str(src))
    assert got.count() == 0 and "risk_probability" in got.columns
