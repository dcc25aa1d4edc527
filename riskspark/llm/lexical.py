"""Ranked lexical search over bit-sliced Bloom signatures.

The index keeps, for blocks of documents of similar size, a bitmap of the
documents for each signature bit.  A term sets its bits once for every step of
``STEPS`` that its number of occurrences reaches, so the bitmaps never
understate how often a document holds it.  Summing a query's weights over them
gives a score that no document exceeds; only documents whose sum reaches the
k-th best score known are read again and scored exactly.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .filters import filter_of, passes
from .hashing import mix, text_blocks, words
from .storage import stored

#: Bytes that separate terms: all of ASCII but letters and digits.
SEPARATORS = bytes([*range(48), *range(58, 65), *range(91, 97), *range(123, 128)])
#: Numbers of occurrences that a signature tells apart.
STEPS = np.array([1, 2, 3, 4, 6, 8, 12, 16, 24, 32, 48, 64, 96, 128])
#: Signature bits that an entry sets, and bits of the signature for each entry, at least.
HASHES, SPARE = 5, 16
#: Documents in a block of the index at most, and bits of its signatures.
BLOCK, BLOCK_BITS = 4096, 1 << 24
#: Words of the documents indexed together, roughly.
TOGETHER = 1 << 20
#: Terms of the queries searched for at a time.
QUERY_TERMS = 1 << 18

_SEEDS = mix(np.arange(1, 1 + len(STEPS) * HASHES, dtype=np.uint64)).reshape(len(STEPS), HASHES)


def _counted(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For blocks of texts: the first one's row, each text's number of terms, and
    every distinct term of each text with its occurrences (text, term hash, count)."""
    for first, data, offsets in text_blocks(column):
        term, bounds = words(data, offsets, SEPARATORS)
        length = np.diff(bounds)
        text = np.repeat(np.arange(len(length)), length)
        order = np.lexsort((term, text))
        term, text = term[order], text[order]
        new = np.flatnonzero(np.append(True, (term[1:] != term[:-1]) | (text[1:] != text[:-1]))) if len(term) else np.empty(0, int)
        yield first, length, text[new], term[new], np.diff(np.append(new, len(term)))


def _signatures(width: int, doc: np.ndarray, term: np.ndarray, count: np.ndarray, docs: int) -> np.ndarray:
    """A bitmap over the documents for every signature bit."""
    bits = np.zeros((width, docs), bool)
    for step, least in enumerate(STEPS):
        on = count >= least
        if not on.any():
            break
        for seed in _SEEDS[step]:
            bits[mix(term[on] ^ seed) & np.uint64(width - 1), doc[on]] = True
    return np.packbits(bits, axis=1)


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, parts, size = batch.column(0).to_numpy(), [], 0
        for first, length, text, term, count in _counted(batch.column(1)):
            parts.append((length, text + first, term, count))
            size += int(length.sum())
            if size >= TOGETHER or first + len(length) == len(ids):
                length, text, term, count = map(np.concatenate, zip(*parts))
                start = first + len(parts[-1][0]) - len(length)
                yield from _blocks(ids[start:start + len(length)], length, text - start, term, count)
                parts, size = [], 0


def _blocks(ids: np.ndarray, length: np.ndarray, text: np.ndarray, term: np.ndarray, count: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Index rows of some documents.  The first also has how many of all of them hold each term."""
    entries = np.bincount(text, np.searchsorted(STEPS, count, side="right"), len(ids)).astype(int)
    width = 2 ** np.ceil(np.log2(np.maximum(entries * SPARE, 64))).astype(int)
    known, seen = np.unique(term, return_counts=True)
    extra = {"terms": known.tobytes(), "seen": seen.astype(np.int32).tobytes()}
    for size in np.unique(width[length > 0]).tolist():
        chosen = np.flatnonzero((width == size) & (length > 0))
        step = min(BLOCK, max(BLOCK_BITS // size, 1))
        for docs in (chosen[i:i + step] for i in range(0, len(chosen), step)):
            place = np.full(len(ids), -1)
            place[docs] = np.arange(len(docs))
            on = place[text] >= 0
            slices = _signatures(size, place[text[on]], term[on], count[on], len(docs))
            row = {"ids": ids[docs].tobytes(), "lengths": length[docs].tobytes(), "slices": slices.tobytes(),
                   "docs": len(docs), "words": int(length[docs].sum())} | extra
            extra = {"terms": b"", "seen": b""}
            yield pa.RecordBatch.from_pylist([row], pa.schema(
                [(c, pa.binary()) for c in ("ids", "lengths", "slices", "terms", "seen")] + [("docs", pa.int64()), ("words", pa.int64())]))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


class Queries(NamedTuple):
    """Some queries with the weights of their terms; ``least`` is the score that a document must reach."""

    ids: np.ndarray
    terms: list[np.ndarray]
    weights: list[np.ndarray]
    docs: int
    words: int
    least: np.ndarray

    def damping(self, length: np.ndarray) -> np.ndarray:
        """How much the length of a document holds its scores down."""
        if int(length.max(initial=0)) * self.docs * 50 < 1 << 62:
            return 50 + 50 * length * self.docs // self.words
        return np.array([50 + 50 * n * self.docs // self.words for n in length.tolist()])


def _bounds(queries: Queries, row: dict) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query, the documents of an index row that hold a term of it, and scores that they don't exceed."""
    ids, length = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["lengths"], np.int64)
    slices = np.frombuffer(row["slices"], np.uint8).reshape(-1, (len(ids) + 7) // 8)
    damping = queries.damping(length)
    # A term seen at one step and not at the next occurs less often than that next step asks for.
    most = np.minimum(np.append(STEPS[1:] - 1, np.iinfo(np.int64).max // 1000)[:, None], length)
    gain = np.diff(1e9 * most / (1000 * most + 20 * damping), axis=0, prepend=0)
    for number, (term, weight) in enumerate(zip(queries.terms, queries.weights)):
        total, held = np.zeros(len(ids)), None
        for step in range(len(STEPS)):
            at = mix(term[:, None] ^ _SEEDS[step]) & np.uint64(len(slices) - 1)
            now = np.bitwise_and.reduce(slices[at], axis=1)
            held = now if held is None else now & held
            on = held.any(axis=1)
            if not on.any():
                break
            total += gain[step] * (weight[on] @ np.unpackbits(held[on], axis=1, count=len(ids)).astype(np.float32))
            term, weight, held = term[on], weight[on], held[on]
        # Room for the rounding of the sums.
        total *= 1 + 1e-5
        some = np.flatnonzero((total > 0) & (total >= queries.least[number]))
        yield number, ids[some], total[some]


def _likely(queries: Broadcast, k: int):
    """The ``k`` documents of each task with the highest bounds, for each query."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for row in _rows(batches):
            for number, ids, bound in _bounds(queries.value, row):
                old = best.get(number, (ids[:0], bound[:0]))
                ids, bound = np.append(old[0], ids), np.append(old[1], bound)
                top = np.argpartition(-bound, k)[:k] if len(ids) > k else slice(None)
                best[number] = ids[top], bound[top]
        for number, (ids, bound) in best.items():
            yield pa.RecordBatch.from_pydict({"query": pa.array([number] * len(ids), pa.int32()), "id": ids, "bound": bound})

    return run


def _possible(queries: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            for number, ids, _ in _bounds(queries.value, row):
                yield pa.RecordBatch.from_pydict({"query": pa.array([number] * len(ids), pa.int32()), "id": ids})

    return run


def _score(queries: Broadcast):
    """Exact scores of the documents that each text was asked about."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        q: Queries = queries.value
        for batch in batches:
            ids, asked = batch.column("id").to_pylist(), batch.column("queries").to_pylist()
            out = []
            for first, length, text, term, count in _counted(batch.column("text")):
                damping, bounds = q.damping(length), np.searchsorted(text, np.arange(len(length) + 1))
                for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                    own, often = term[a:b], count[a:b]
                    part = 1_000_000_000 * often // (1000 * often + 20 * damping[i])
                    for number in asked[first + i] if b > a else ():
                        at = np.minimum(np.searchsorted(own, q.terms[number]), b - a - 1)
                        score = int((q.weights[number] * part[at])[own[at] == q.terms[number]].sum())
                        if score > 0:
                            out.append((number, ids[first + i], score))
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in out], kind) for i, kind in enumerate((pa.int32(), pa.int64(), pa.int64()))],
                                             ["query", "id", "score"])

    return run


def _passing(bitmap: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(passes(bitmap.value, batch.column(0).to_numpy())))

    return run


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, length, text, term, _ in _counted(batch.column(1)):
            cuts = np.searchsorted(text, np.arange(len(length) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0)[first:first + len(length)], pa.ListArray.from_arrays(cuts, term.view(np.int64))], ["id", "terms"])


def _seen(terms: Broadcast):
    """How many documents of each index row hold each of the terms."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            known, seen = np.frombuffer(row["terms"], np.uint64), np.frombuffer(row["seen"], np.int32)
            on = np.isin(known, terms.value)
            yield pa.RecordBatch.from_pydict({"term": known[on].view(np.int64), "seen": seen[on].astype(np.int64)})

    return run


def signature_index(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The bit-sliced signatures of all documents that have a term, kept in the shared folder."""
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    return stored(spark, texts.mapInArrow(
        _index, "ids binary, lengths binary, slices binary, terms binary, seen binary, docs long, words long"), "signatures")


def search(spark: SparkSession, docs: DataFrame, items: DataFrame, k: int = 50, id_col: str = "doc_id",
           text_col: str = "text", item_col: str = "item_id", index: DataFrame | None = None) -> DataFrame:
    """The ``k`` highest-scoring documents for each item's text: ``item_col``, rank (from 1), ``id_col``, score.

    Terms are runs of ASCII letters, digits and other characters beyond ASCII;
    only A-Z match a-z.  A term's weight falls with the number of documents that
    hold it; its share of the score grows ever slower with its occurrences and
    falls with the document's length.  All scores are exact integers; equal ones
    rank by ``id_col``, and documents that score nothing are left out.

    ``index`` is a ``signature_index`` of the same documents, made here if not
    given.  Queries are searched for in groups of QUERY_TERMS terms, or one item
    if it is longer, so what travels to all tasks is bounded.

    Null texts and texts without a term are no documents, and as an item find
    nothing.  Items of equal id are one, with the terms of all.  Rows with a null
    id are left out; other columns are ignored.  Document ids must be unique.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    index = signature_index(spark, docs, id_col, text_col) if index is None else index
    total = index.agg(F.coalesce(F.sum("docs"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()

    asked = items.select(F.col(item_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    asked = (asked.mapInArrow(_query_terms, "id long, terms array<long>").select("id", F.explode("terms").alias("term"))
             .groupBy("id").agg(F.collect_set("term").alias("terms")))
    asked = stored(spark, asked, "query-terms")
    groups = 1 + (asked.agg(F.sum(F.size("terms"))).first()[0] or 0) // QUERY_TERMS
    found = [_ranked(spark, texts, index, _weighed(spark, index, group, *total), k)
             for group in (asked.where(F.pmod(F.xxhash64("id"), F.lit(groups)) == i) for i in range(groups))]
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out.select(F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score")


def _weighed(spark: SparkSession, index: DataFrame, group: DataFrame, docs: int, words: int) -> Queries:
    """The queries of one group with their terms' weights."""
    rows = group.orderBy("id").toArrow()
    terms = [np.sort(np.array(t, np.int64).view(np.uint64)) for t in rows.column("terms").to_pylist()]
    known = spark.sparkContext.broadcast(np.unique(np.concatenate([np.empty(0, np.uint64), *terms])))
    seen = index.where("terms <> x''").select("terms", "seen").mapInArrow(_seen(known), "term long, seen long").groupBy("term").agg(F.sum("seen").alias("seen"))
    seen = {int(t) & (1 << 64) - 1: n for t, n in seen.collect()}
    weigh: Callable[[int], int] = lambda t: math.floor(1000 * math.log((2 * docs + 2) / (2 * seen[t] + 1)))
    terms = [np.array([t for t in of.tolist() if t in seen], np.uint64) for of in terms]
    return Queries(rows.column("id").to_numpy(), terms, [np.array([weigh(t) for t in of.tolist()], np.int64) for of in terms],
                   docs, words, np.zeros(len(terms)))


def _ranked(spark: SparkSession, texts: DataFrame, index: DataFrame, queries: Queries, k: int) -> DataFrame:
    top = lambda by: F.row_number().over(Window.partitionBy("query").orderBy(F.desc(by), "id"))
    signatures = index.select("ids", "lengths", "slices")

    def scored(candidates: DataFrame, known: Broadcast) -> DataFrame:
        pairs = stored(spark, candidates.groupBy("id").agg(F.collect_list("query").alias("queries")), "candidates")
        near = texts.mapInArrow(_passing(filter_of(spark, pairs.select(F.col("id").alias("key")), pairs.count())), texts.schema)
        return near.join(pairs, "id").mapInArrow(_score(known), "query int, id long, score long")

    # The k-th best score among the likeliest documents is one that every other result must reach.
    known = spark.sparkContext.broadcast(queries)
    likely = signatures.mapInArrow(_likely(known, k), "query int, id long, bound double").withColumn("n", top("bound")).where(F.col("n") <= k)
    least = queries.least.copy()
    for number, score in (scored(likely.select("query", "id"), known).withColumn("n", top("score")).where(F.col("n") == k)
                          .select("query", "score").collect()):
        least[number] = score

    known = spark.sparkContext.broadcast(queries._replace(least=least))
    best = scored(signatures.mapInArrow(_possible(known), "query int, id long"), known).withColumn("rank", top("score")).where(F.col("rank") <= k)
    names = spark.createDataFrame(list(enumerate(queries.ids.tolist())), "query int, item long")
    return best.join(F.broadcast(names), "query").select("item", "rank", "id", "score")
