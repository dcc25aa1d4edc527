"""The corpus operators applied to whole tables, with digests of their results.

Every function takes the session and the folder of tables.  ``documents`` has
doc_id, text and lang; ``embeddings`` vec_id and embedding; ``labels`` doc_id
and toxic; ``benchmark`` item_id and text.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import bpe, word_table
from .decontamination import items_found
from .language import UNKNOWN, fit_languages
from .lexical import search
from .neardup import near_duplicates
from .nearest import nearest
from .personal_data import KINDS, with_personal_data
from .repeats import without_repeats
from .sharding import kd_shards
from .token_files import read_token_files, write_token_files
from .toxicity import fit_toxicity

SHARDS = 24
END_ID = 2


def _read(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{table}.parquet")


def _fold(parts: int):
    """A stable fold of each document, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    return nearest(spark, _read(spark, sf_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document; fold 1 of 3 is held out of training."""
    docs = _read(spark, sf_dir, "documents").select("doc_id", "text", "lang").withColumn("held_out", _fold(3) == 1)
    found = fit_languages(spark, docs.where("not held_out"))
    return docs.select("doc_id", "held_out", found("text").alias("found")).select(
        "doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score", "found.cross_entropy", "found.accepted")


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, on shingles of four words."""
    return near_duplicates(spark, _read(spark, sf_dir, "documents"), size=4)


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts, positions and scores.  Numbers
    found inside longer runs are among the positions only."""
    spans = with_personal_data(_read(spark, sf_dir, "documents").select("doc_id", "text"))
    named = lambda some: F.array_join(F.transform(some, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: (s["kind"] == kind) & ~s["added"])).cast("long").alias(f"n_{kind}")
    return spans.select(
        "doc_id", *map(count, KINDS), F.sha2(named(F.filter("spans", lambda s: (s["kind"] != "iban") & ~s["added"])), 256).alias("base_sha256"),
        named(F.col("spans")).alias("spans"), F.transform("spans", lambda s: F.round(s["score"], 2)).alias("scores"))


def shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in shards of near-equal bytes, equal texts side by side."""
    text = F.coalesce("text", F.lit(""))
    docs = _read(spark, sf_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    # Size first, then checksum: only equal texts tie.
    docs = docs.withColumn("by_size", F.shiftleft("size", 31) + F.shiftright("text_crc32", 1))
    dealt = kd_shards(spark, docs, SHARDS, ["by_size", "text_crc32"], "size", "doc_id")
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int").alias("shard"),
                        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def token_round_trip(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Every document as byte-level BPE ids, and decoded again."""
    ranks = bpe.vocabulary(spark, f"{tokenizers or os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken")
    both = _read(spark, sf_dir, "documents").select("doc_id", bpe.round_trip(ranks, "text").alias("both"))
    return both.select("doc_id", F.size("both.ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("both.ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                       F.sha2("both.data", 256).alias("decoded_sha256"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the share of it found."""
    found = items_found(spark, _read(spark, sf_dir, "benchmark"))
    return _read(spark, sf_dir, "documents").select("doc_id", F.explode(found).alias("item")).select("doc_id", "item.*")


def toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document; fold 0 of 5 is held out of training."""
    docs = _read(spark, sf_dir, "documents").select("doc_id", "text")
    found = fit_toxicity(spark, docs, _read(spark, sf_dir, "labels").where(_fold(5) != 0))
    return docs.select("doc_id", (_fold(5) == 0).alias("held_out"), found("text").alias("found")).select(
        "doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"),
        "found.weight", "found.clauses")


def token_files(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's ids, written as binary token files and read back."""
    docs = _read(spark, sf_dir, "documents").select("doc_id", "text")
    folder, files = write_token_files(spark, docs, f"{tokenizers or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", END_ID)
    return read_token_files(folder, files).select(
        F.col("key").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the passages of 100 bytes or more that occur earlier."""
    cut = without_repeats(spark, _read(spark, sf_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def word_table_tokens(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's ids through the table of distinct words, and its text from them."""
    tokenizer = word_table.tokenizer_file(spark, f"{tokenizers or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    ids = word_table.encode(spark, _read(spark, sf_dir, "documents"), tokenizer)
    return ids.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                      F.sha2(word_table.decode(tokenizer, "ids").cast("binary"), 256).alias("decoded_sha256"))


def ranked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The fifty documents that match each benchmark item's words best."""
    return search(spark, _read(spark, sf_dir, "documents"), _read(spark, sf_dir, "benchmark"))
