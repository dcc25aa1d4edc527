"""Raw documents to training tokens, one stage after another.

Each stage takes (spark, docs, folder of tables) and returns the documents it
keeps.  Its result is written and read again before the next stage, so a lost
executor never costs more than one stage.  ``docs`` has the columns doc_id,
text, lang, source and n_chars; others pass through all stages but the last.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.llm import bpe
from riskspark.llm.decontamination import items_found
from riskspark.llm.language import fit_languages
from riskspark.llm.neardup import near_duplicates
from riskspark.llm.personal_data import redacted, with_personal_data
from riskspark.llm.storage import stored

#: Parts of the documents; each is judged by language models that learned from the others.
FOLDS = 3


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose letters fit no language that the labels of others teach."""
    return docs.where(fit_languages(spark, docs, folds=FOLDS)("text")["accepted"])


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, and one row of those that
    repeat with id and text; documents without words stay."""
    copies = near_duplicates(spark, docs).where("not kept").select("doc_id")
    again = stored(spark, docs.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id"), "repeated-ids")
    once = docs.join(again, "doc_id", "left_anti").unionByName(
        docs.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]))
    return once.join(copies, "doc_id", "left_anti").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return docs.where(F.size(items_found(spark, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))) == 0)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind; every document stays."""
    found = with_personal_data(docs, spans_col="_spans").withColumn("text", redacted(F.col("text"), F.col("_spans")))
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.when(F.size("_spans") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return found.select(docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Byte-level BPE ids of each text, and whether they decode to it."""
    ranks = bpe.vocabulary(spark, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken")
    both = docs.select("doc_id", "lang", "source", "text", bpe.round_trip(ranks, "text").alias("both"))
    whole = F.col("both.data") == F.coalesce("text", F.lit("")).cast("binary")
    return both.select("doc_id", "lang", "source", "both.ids", F.size("both.ids").alias("n_tokens"), whole.alias("decodes"))


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("decontamination", without_benchmarks),
    ("personal data", without_personal_data),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of the folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
