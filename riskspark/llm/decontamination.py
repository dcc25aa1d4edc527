"""Benchmark items inside training documents, by size-partitioned MinHash containment."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .hashing import shingle_sets, shingles, text_blocks, words

#: Words are runs of ASCII letters, digits and all non-ASCII characters.
SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())
#: Hash values that an item retains, on average at least.
SKETCH = 32
#: Shingles of items that are held in memory together; further items take another pass.
ITEM_SHINGLES = 4_000_000
SLACK = 0.3


class ItemIndex:
    """Sketches and full shingle sets of a bounded number of benchmark items.

    Items are partitioned by size: those of 2**c to 2**(c+1) shingles retain the
    hashes below a threshold that leaves about SKETCH of them.  Short items so
    keep every shingle and long ones a fixed number, and a document's own
    shingles are held against each partition under the same threshold.
    """

    def __init__(self, ids: list, sets: list[np.ndarray]):
        self.ids = np.array(ids, dtype=np.int64)
        self.sets = sets
        values, items = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        for i, s in enumerate(sets):
            size_class = len(s).bit_length() - 1
            kept = s if 2 ** size_class <= SKETCH else s[s < np.uint64((SKETCH << 64) >> size_class)]
            values.append(kept)
            items.append(np.full(len(kept), i))
        values, items = np.concatenate(values), np.concatenate(items)
        order = np.argsort(values, kind="stable")
        self.items = items[order]
        self.values, self.first = np.unique(values[order], return_index=True)
        self.first = np.append(self.first, len(items))
        self.retained = np.bincount(items, minlength=len(sets))
        self.seen = np.zeros(1 << 20, dtype=bool)
        self.seen[self.values >> np.uint64(44)] = True

    def matches(self, shingle: np.ndarray, percent: int) -> list[tuple[int, float]]:
        """(item id, containment) of the items of which the text holds ``percent`` or more."""
        hits = shingle[self.seen[shingle >> np.uint64(44)]]
        if not len(hits) or not len(self.values):
            return []
        hits = np.unique(hits)
        at = np.minimum(np.searchsorted(self.values, hits), len(self.values) - 1)
        at = at[self.values[at] == hits]
        if not len(at):
            return []
        found = np.bincount(np.concatenate([self.items[self.first[i]:self.first[i + 1]] for i in at]),
                            minlength=len(self.sets))
        near = np.flatnonzero((found > 0) & (found >= (percent / 100 - SLACK) * self.retained))
        if not len(near):
            return []
        own, out = np.unique(shingle), []
        for i in near:
            both = len(np.intersect1d(own, self.sets[i], assume_unique=True))
            if 100 * both >= percent * len(self.sets[i]):
                out.append((int(self.ids[i]), both / len(self.sets[i])))
        return out


def _item_indexes(spark: SparkSession, items: DataFrame, id_col: str, text_col: str, size: int) -> Iterator[ItemIndex]:
    """Indexes over the whole benchmark, each of about ITEM_SHINGLES at most."""
    items = (items.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
             .where("id is not null and text is not null").distinct())
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + total // (4 * ITEM_SHINGLES)
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part).toArrow().combine_chunks()
        text = rows.column("text").combine_chunks() if rows.num_rows else pa.array([], pa.string())
        kept = [(i, s) for i, s in zip(rows.column("id").to_pylist(), shingle_sets(text, size, SEPARATORS, short=False))
                if len(s)]
        yield ItemIndex([i for i, _ in kept], [s for _, s in kept])


def _contained(shared: Broadcast, size: int, percent: int):
    @F.arrow_udf("array<struct<item_id: bigint, containment: double>>")
    def contained(column: pa.Array) -> pa.Array:
        index, out = shared.value, []
        for _, data, offsets in text_blocks(column):
            word, bounds = words(data, offsets, SEPARATORS)
            every = shingles(word, size)
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                out.append([{"item_id": i, "containment": c}
                            for i, c in index.matches(every[a:max(a, b - size + 1)], percent)])
        return pa.array(out, pa.list_(pa.struct([("item_id", pa.int64()), ("containment", pa.float64())])))

    return contained


def items_found(spark: SparkSession, items: DataFrame, text: str = "text", id_col: str = "item_id",
                text_col: str = "text", size: int = 5, percent: int = 80):
    """A column: array of (item_id, containment) of the benchmark items that the text contains.

    An item is contained if at least ``percent`` of its distinct shingles of
    ``size`` words occur in the document, whatever the document's length.
    Letter case and punctuation do not count.  The retained hashes found in a
    document estimate the containment; full sets decide.  Documents are never
    shuffled: each task holds the bounded item index and reads whole texts.

    Null and empty texts contain nothing.  Items that are null, have a null id
    or fewer than ``size`` words take no part.  An item listed twice with one id
    is reported once for each different text.
    """
    found = None
    for index in _item_indexes(spark, items, id_col, text_col, size):
        part = _contained(spark.sparkContext.broadcast(index), size, percent)(F.col(text))
        found = part if found is None else F.concat(found, part)
    return found
