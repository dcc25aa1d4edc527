"""Hard negatives for contrastive training, found by rotated one-bit codes.

Every vector is turned by one random rotation and written as a sum of sign
vectors: each code holds the signs of what the codes before leave over, and is
stored with its alignment, the length of that rest along the code.  Inner
products between codes are popcounts.  By Cauchy-Schwarz the parts that no code
holds change an inner product by no more than the product of their lengths, so
the estimate comes with a certain interval.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .storage import stored

#: One-bit codes of each vector.
CODES = 4
#: Vectors in a block of the index, and anchors that it is asked about at a time.
BLOCK, ANCHORS = 4096, 256
#: Anchors compared side by side, so that their products stay in a core's cache.
TILE = 16

#: Stands for a score that has not been worked out.
UNKNOWN = np.iinfo(np.int64).min

_PACKED = "dimension long, block long, ids binary, labels binary, vectors binary, signs binary, alignments binary, lengths binary, rests binary"


@functools.lru_cache(maxsize=4)
def _rotation(dimension: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(13).standard_normal((dimension, dimension)))[0]


def _encode(group: pa.Table) -> pa.Table:
    """One row for a group of vectors: ids, labels, vectors, the packed signs and
    alignments of their codes, and the lengths of each vector and of what its codes leave over."""
    vectors = group.column("vector").combine_chunks().flatten().to_numpy().reshape(group.num_rows, -1)
    left = vectors @ _rotation(vectors.shape[1])
    n, d = left.shape
    parts = {"ids": group.column("id").to_numpy(), "labels": group.column("label").to_numpy(), "vectors": vectors}
    signs, alignments = np.zeros((CODES, n, 8 * -(-d // 64)), np.uint8), np.zeros((CODES, n))
    lengths = np.linalg.norm(left, axis=1)
    for i in range(CODES):
        signs[i, :, :-(-d // 8)] = np.packbits(left > 0, axis=1)
        alignments[i] = np.abs(left).sum(axis=1) / np.sqrt(d)
        left -= np.where(left > 0, 1, -1) * (alignments[i] / np.sqrt(d))[:, None]
    parts |= {"signs": signs, "alignments": alignments, "lengths": lengths, "rests": np.linalg.norm(left, axis=1)}
    return pa.table({"dimension": [d], "block": [group.column("block")[0].as_py()]} | {k: [v.tobytes()] for k, v in parts.items()})


class Vectors:
    """The vectors of one packed row with their codes."""

    def __init__(self, row: dict):
        part = lambda name, kind=np.int64: np.frombuffer(row[name], kind)
        self.ids, self.labels = part("ids"), part("labels")
        self.dimension, n = row["dimension"], len(self.ids)
        self.vectors = part("vectors").reshape(n, -1)
        self.signs = part("signs", np.uint64).reshape(CODES, n, -1)
        self.alignments = part("alignments", np.float64).reshape(CODES, n)
        self.lengths, self.rests = part("lengths", np.float64), part("rests", np.float64)

    def products(self, at: slice, other: Vectors) -> tuple[np.ndarray, np.ndarray]:
        """The least and the greatest inner product that some of the vectors can have with each of ``other``."""
        found = np.outer(self.alignments[:, at].sum(axis=0), other.alignments.sum(axis=0))
        for mine, a in zip(self.signs[:, at], self.alignments[:, at]):
            apart = np.zeros(found.shape)
            for theirs, b in zip(other.signs, other.alignments):
                for word in range(mine.shape[1]):
                    apart += np.bitwise_count(mine[:, None, word] ^ theirs[None, :, word]) * b
            found -= apart * (a * 2 / self.dimension)[:, None]
        # One side's rest meets the whole other side; the other's rest meets what this side has coded.
        slack = np.outer(self.rests[at], other.lengths) + np.outer(self.lengths[at] + self.rests[at], other.rests)
        slack += 1e-9 * np.outer(self.lengths[at], other.lengths) + 1e-6  # the rounding of the sums
        return found - slack, found + slack

    def bounds(self, other: Vectors) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Vector by vector, its place and its least and greatest inner products with ``other``."""
        for start in range(0, len(self.ids), TILE):
            yield from zip(range(start, len(self.ids)), *self.products(slice(start, start + TILE), other))


def _kth(values: np.ndarray, k: int) -> float:
    """The k-th largest value; lower than any if there are fewer."""
    return np.partition(values, len(values) - k)[len(values) - k] if len(values) >= k else -np.inf


def _first(ids: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, -score))[:k]


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Vectors, Vectors, dict]]:
    """The anchors and the block of each row, and the row."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
            yield Vectors({k[2:]: v for k, v in row.items() if k.startswith("a_")} | {"dimension": row["dimension"]}), Vectors(row), row


def _batch(names: list[str], parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    empty = tuple(np.empty(0, np.int64) for _ in names)
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(empty, *parts)], names)


def _positives(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for anchors, block, _ in _pairs(batches):
            out = []
            for i, low, high in anchors.bounds(block):
                same = np.flatnonzero((block.labels == anchors.labels[i]) & (block.ids != anchors.ids[i]))
                at = same[high[same] >= _kth(low[same], k)]
                score = block.vectors[at] @ anchors.vectors[i]
                best = _first(block.ids[at], score, k)
                out.append((np.full(len(best), anchors.ids[i]), block.ids[at][best], score[best]))
            yield _batch(["anchor", "id", "score"], out)

    return run


def _negatives(k: int, low_share: int, high_share: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for anchors, block, row in _pairs(batches):
            out, positives = [], np.frombuffer(row["positives"], np.int64).reshape(-1, 3)
            cuts = np.searchsorted(positives[:, 0], np.arange(len(anchors.ids) + 1))
            for i, low, high in anchors.bounds(block):
                wanted = positives[cuts[i]:cuts[i + 1]]
                near = np.flatnonzero((block.labels != anchors.labels[i]) & (100 * high >= low_share * wanted[:, 2].min()))
                low, high, score, ids = 100 * low[near], 100 * high[near], np.full(len(near), UNKNOWN), block.ids[near]
                for _, positive, own in wanted.tolist():
                    least, most = low_share * own, high_share * own
                    at = np.flatnonzero((high >= least) & (low <= most))
                    sure = low[at][(low[at] >= least) & (high[at] <= most)]
                    at = at[high[at] >= _kth(sure, k)]
                    new = at[score[at] == UNKNOWN]
                    score[new] = block.vectors[near[new]] @ anchors.vectors[i]
                    at = at[(100 * score[at] >= least) & (100 * score[at] <= most)]
                    at = at[_first(ids[at], score[at], k)]
                    out.append((np.full(len(at), anchors.ids[i]), np.full(len(at), positive), ids[at], score[at]))
            yield _batch(["anchor", "positive", "id", "score"], out)

    return run


def _with_positives(group: pa.Table) -> pa.Table:
    """The packed anchors of a group, and (place of the anchor, positive, score) of all their positives."""
    order = pa.array(range(group.num_rows))
    positives = [(i, p["id"], p["score"]) for i, found in zip(order.to_pylist(), group.column("positives").to_pylist()) for p in found]
    return _encode(group).append_column("positives", pa.array([np.array(positives, np.int64).tobytes()]))


def hard_negatives(spark: SparkSession, vectors: DataFrame, is_anchor, positives: int = 5, negatives: int = 3,
                   between: tuple[int, int] = (50, 95), scale: int = 256, id_col: str = "vec_id",
                   vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the rows of
    other labels that come close, but not too close.

    Components are multiplied by ``scale`` and rounded down; a score is the
    integer inner product with the anchor, which must fit 64 bits.  An anchor's
    positives are the ``positives`` other rows of its label with the highest
    scores.  A negative's score lies between the shares ``between``, in percent,
    of the positive's; the ``negatives`` highest are returned.  Equal scores rank
    by the smaller id.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score; a positive without a negative has no row.

    Rows with a null id, label or vector, an empty vector, or a null, infinite or
    undefined component take no part.  Vectors of different lengths never meet.
    Rows of equal id are one another's copies, never each other's positive.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"), is_anchor.alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & F.forall(
        "vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    rows = stored(spark, rows.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale))).withColumn(
        "dimension", F.size("vector").cast("long")), "integer-vectors")
    sizes = stored(spark, rows.groupBy("dimension").agg(
        F.ceil(F.count("*") / BLOCK).alias("blocks"), F.greatest(F.ceil(F.count_if("asks") / ANCHORS), F.lit(1)).alias("groups")), "vector-counts")
    rows = rows.join(sizes, "dimension")
    dealt = lambda some, parts, *more: some.withColumn("block", F.pmod(F.xxhash64("id"), parts)).select(
        "dimension", "block", "id", "label", "vector", *more).groupBy("dimension", "block")
    index = stored(spark, dealt(rows, "blocks").applyInArrow(_encode, _PACKED), "coded-vectors")

    tasks = max(sizes.agg(F.sum("blocks")).first()[0] or 0, 1)

    def asked(anchors: DataFrame) -> DataFrame:
        """Every block with every group of anchors, a task for each block."""
        anchors = anchors.select("dimension", *[F.col(c).alias(f"a_{c}") for c in anchors.columns if c not in ("dimension", "block", "positives")],
                                 *[c for c in anchors.columns if c == "positives"]).join(sizes, "dimension")
        anchors = anchors.withColumn("block", F.explode(F.expr("sequence(0L, blocks - 1)"))).drop("blocks", "groups")
        together = lambda some: some.repartition(tasks, "dimension", "block")
        return together(index).join(together(anchors), ["dimension", "block"])

    rank = lambda *key: F.row_number().over(Window.partitionBy(*key).orderBy(F.desc("score"), "id"))
    anchors = rows.where("asks")
    near = asked(dealt(anchors, "groups").applyInArrow(_encode, _PACKED)).mapInArrow(_positives(positives), "anchor long, id long, score long")
    near = (near.withColumn("rank", rank("anchor")).where(F.col("rank") <= positives)
            .groupBy(F.col("anchor").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives")))
    near = stored(spark, near, "positives")

    far = asked(dealt(anchors.join(near, "id"), "groups", "positives").applyInArrow(_with_positives, _PACKED + ", positives binary"))
    far = far.mapInArrow(_negatives(negatives, *between), "anchor long, positive long, id long, score long")
    far = far.withColumn("rank", rank("anchor", "positive")).where(F.col("rank") <= negatives)
    pairs = near.select(F.col("id").alias("anchor"), F.explode("positives").alias("p")).select(
        "anchor", F.col("p.id").alias("positive"), F.col("p.score").alias("positive_score"))
    return far.join(pairs, ["anchor", "positive"]).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank",
        F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
