"""The corpus pipeline keeps clean documents and applies every decision."""

from __future__ import annotations

import random
import string

import corpus_pipeline
from pyspark.sql import functions as F

from tests.llm.test_corpus import sentence


def test_pipeline_on_made_up_documents(spark, tmp_path):
    item = sentence(50, 30)
    rows = [(1, sentence(1, 200), "a", "s", 1, 0), (2, sentence(1, 200), "a", "s", 1, 0), (3, sentence(3, 90) + " " + item, "a", "s", 1, 0),
            (4, sentence(4, 90) + " x@y.org", None, None, None, 0), (5, None, "a", "s", 1, 0), (6, "12 34", "a", "s", 1, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, component int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(got) == {1, 4} and all(r.decodes for r in got.values())
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns, name
        assert stage(spark, docs.where(F.lit(False)), str(tmp_path)).count() == 0, name


def test_labelled_noise_does_not_vouch_for_itself(spark):
    # Made-up prose, and texts of random letters that carry its label.
    noise = lambda seed: " ".join("".join(random.Random(seed * 999 + i).choices(string.ascii_lowercase, k=6)) for i in range(200))
    rows = [(i, sentence(i, 150)) for i in range(200)] + [(i, noise(i)) for i in range(1000, 1004)] + [(2000, noise(1000))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("lang", F.lit("a"))
    kept = {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()}
    assert kept == set(range(200))


def test_rows_delivered_twice_are_kept_once(spark):
    rows = [(1, sentence(1, 50)), (1, sentence(1, 50)), (2, sentence(2, 50)), (3, None), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.one_of_each(spark, docs, "").collect()) == [1, 2, 3]
