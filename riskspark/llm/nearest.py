"""Nearest neighbours of vectors by randomly rotated one-bit codes."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .storage import stored

#: Vectors in a block of the index, queries compared with it at a time, and such groups in one task's hands.
BLOCK = 4096
QUERIES = 512
GROUPS = 64
#: One-bit codes of each vector; each holds the signs of what those before it leave over.
CODES = 4
#: Deviations of the estimated inner product that its error bound allows for.
BOUND = 3.0


@functools.lru_cache(maxsize=4)
def _rotation(dimension: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(7).standard_normal((dimension, dimension)))[0]


def _encode(block: pa.Table) -> pa.Table:
    """One index row: ids, original vectors, centre, and of each rotated offset
    from the centre its length, codes, their weights, and the length they leave over."""
    ids = block.column("id").to_numpy()
    vectors = block.column("vector").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    centre = vectors.mean(axis=0)
    left = (vectors - centre) @ _rotation(vectors.shape[1])
    parts = {"ids": ids, "vectors": vectors, "centre": centre, "norms": np.linalg.norm(left, axis=1)}
    codes, weights = [], []
    for _ in range(CODES):
        codes.append(np.packbits(left > 0, axis=1))
        weights.append(np.abs(left).mean(axis=1))
        left = left - np.where(left > 0, 1, -1) * weights[-1][:, None]
    parts |= {"codes": np.stack(codes), "weights": np.stack(weights), "rests": np.linalg.norm(left, axis=1)}
    return pa.table({"dimension": [vectors.shape[1]], "block": [block.column("block")[0].as_py()]}
                    | {k: [v.tobytes()] for k, v in parts.items()})


def _search(k: int):
    def ask(row: dict, groups: list[dict]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        d = row["dimension"]
        part = lambda name, kind=np.float64: np.frombuffer(row[name], dtype=kind)
        ids, vectors, norms = part("ids", np.int64), part("vectors").reshape(-1, d), part("norms")
        signs = np.unpackbits(part("codes", np.uint8).reshape(CODES, len(ids), -1), axis=2, count=d) * 2.0 - 1
        coded = np.einsum("cnd,cn->dn", signs, part("weights").reshape(CODES, -1))
        slack = 2 * BOUND / np.sqrt(d) * part("rests")
        for group in groups:
            queries = np.frombuffer(group["query_vectors"]).reshape(-1, d)
            turned = (queries - part("centre")) @ _rotation(d)
            length = np.linalg.norm(turned, axis=1)
            estimates = norms ** 2 + length[:, None] ** 2 - 2 * (turned @ coded)
            for query_id, query, size, estimate in zip(np.frombuffer(group["query_ids"], np.int64), queries, length, estimates):
                estimate[ids == query_id] = np.inf
                exact = lambda at: np.sqrt(((vectors[at] - query) ** 2).sum(axis=1))
                at = np.argpartition(estimate, k - 1)[:k] if len(ids) > k else np.arange(len(ids))
                reach = exact(at[np.isfinite(estimate[at])]).max(initial=0) if len(ids) > k else np.inf
                at = np.flatnonzero((estimate - slack * size <= reach ** 2 * (1 + 1e-9) + 1e-9 * (1 + size ** 2)) & (ids != query_id))
                score = exact(at)
                best = np.lexsort((ids[at], score))[:k]
                yield np.full(len(best), query_id), ids[at][best], score[best]

    def run(block: pa.Table, queries: pa.Table) -> pa.Table:
        found = list(ask(block.to_pylist()[0], queries.to_pylist())) if block.num_rows and queries.num_rows else []
        columns = [np.concatenate(c) for c in zip(*found)] or [[]] * 3
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], ["query_id", "id", "score"])

    return run


def nearest(spark: SparkSession, vectors: DataFrame, is_query, k: int = 10,
            id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest other vectors, by Euclidean distance, of the rows where ``is_query`` holds.

    Returns query_id, rank (from 1), ``id_col`` and score (the distance in
    double precision), ties to the smaller id; all candidates if fewer than k.

    The index holds every vector in blocks: its randomly rotated offset from the
    block's mean as a weighted sum of sign vectors, and the length of what they
    leave over.  Each block ranks all its vectors by the distance estimated from
    them, then compares exactly those whose error bound allows a place among the k.
    A block meets its queries in one group, so it is moved once, not once for each query.

    Vectors that are null, zero or empty, or hold a null, infinite or undefined
    component, take no part, nor do rows with a null id.  Vectors of different
    lengths are never neighbours.  Equal vectors count one by one.
    """
    vector = F.col(vector_col).cast("array<double>")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"), is_query.alias("asks")).where(
        F.col("id").isNotNull() & F.exists("vector", lambda x: x != 0)
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    sizes = rows.groupBy(F.size("vector").alias("dimension")).agg(
        F.ceil(F.count("*") / BLOCK).alias("blocks"), F.ceil(F.count_if("asks") / QUERIES).alias("groups"))
    sizes = stored(spark, sizes, "vector-counts")
    rows = rows.withColumn("dimension", F.size("vector")).join(sizes, "dimension")
    part = lambda n: F.pmod(F.xxhash64("id"), F.greatest(F.col(n), F.lit(1)))
    index = stored(spark, rows.withColumn("block", part("blocks")).select("dimension", "block", "id", "vector")
                   .groupBy("dimension", "block").applyInArrow(
        _encode, "dimension long, block long, " + ", ".join(
            f"{c} binary" for c in ("ids", "vectors", "centre", "norms", "codes", "weights", "rests"))), "vector-index")

    def pack(group: pa.Table) -> pa.Table:
        return pa.table({c: [group.column(c)[0].as_py()] for c in ("dimension", "blocks", "group")}
                        | {"query_ids": [group.column("id").to_numpy().tobytes()],
                           "query_vectors": [group.column("vector").combine_chunks().flatten().to_numpy().tobytes()]})

    together = lambda group: F.floor(group / GROUPS)
    queries = (rows.where("asks").withColumn("group", part("groups")).select("dimension", "blocks", "group", "id", "vector")
               .groupBy("dimension", "group").applyInArrow(
        pack, "dimension long, blocks long, group long, query_ids binary, query_vectors binary")
               .select("dimension", together(F.col("group")).alias("turn"), "query_ids", "query_vectors",
                       F.explode(F.expr("sequence(0L, blocks - 1)")).alias("block")))
    turns = index.join(sizes.select("dimension", "groups"), "dimension").withColumn(
        "turn", F.explode(F.sequence(F.lit(0).cast("long"), together(F.greatest("groups", F.lit(1)) - 1)))).drop("groups")
    key = ["dimension", "block", "turn"]
    found = turns.groupBy(*key).cogroup(queries.groupBy(*key)).applyInArrow(_search(k), "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
