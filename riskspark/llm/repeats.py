"""Repeated passages, by sorting every suffix through a fixed number of bytes.

Digit by digit, from the most significant: suffixes whose digits so far are
unique leave, equal ones go on, and what is still equal after the last digit are
exactly the repeated windows.

The first digit of a window is its anchor, the substring of ANCHOR bytes with
the smallest hash in it.  Neighbouring windows mostly have the same anchor, so
a run of them travels as one segment.  The second digit is the hash of a whole
segment, the third that of a single window; only segments that share their
anchor with a different one need it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .filters import filter_of, passes
from .hashing import PrefixHash, mix, text_blocks
from .storage import stored

#: Windows of one segment at most; a segment's windows fit the bits of a long.
RUN = 64
#: Bits at most, as a power of two, of the filters that pass segments on to the next
#: digit.  A fuller one lets more segments go on; exact joins keep the results the same.
FILTER_BITS = 29
#: Different segments of one anchor whose windows are compared in one task.
TOGETHER = 1000
#: Windows whose anchors are found at a time.
SPAN = 1 << 20


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    rows = np.concatenate([x, np.full(-len(x) % width, np.iinfo(np.uint64).max, np.uint64)]).reshape(-1, width)
    down = np.minimum.accumulate(rows, axis=1).ravel()
    up = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(x) - width + 1
    return np.minimum(up[:n], down[width - 1:width - 1 + n])


def place_keys(ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """A hash of each segment's place: its document and position."""
    return mix(mix(ids.astype(np.uint64)) + positions.astype(np.uint64))


class Segments:
    """The segments of a block of texts: anchor hash, text, first window and run length."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, window: int):
        self.window, self.offsets = window, offsets
        self.anchor, self.text, self.start, self.run = (np.empty(0, t) for t in (np.uint64, int, int, int))
        if len(data) < window:
            return
        self.hashes, width = PrefixHash(data), window - RUN + 1
        at = np.arange(len(data) - width + 1)
        anchor = self.hashes.stretches(at, at + width)
        low = np.uint64((1 << 24) - 1)
        n = len(data) - window + 1
        # The place in the low bits makes the first of equal hashes the anchor.
        place = np.concatenate([i + (_sliding_min(
            anchor[i:i + SPAN + RUN - 1] & ~low | at[:len(anchor[i:i + SPAN + RUN - 1])].astype(np.uint64), RUN) & low).astype(np.int64)
            for i in range(0, n, SPAN)])
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:n]
        whole = at[:n] + window <= offsets[text + 1]
        new = np.ones(n + 1, bool)
        new[1:n] = (place[1:] != place[:-1]) | ~whole[:-1] | (text[1:] != text[:-1])
        end = new[1:] | np.append(~whole[1:], True)
        self.start = np.flatnonzero(new[:n] & whole)
        self.run = np.flatnonzero(end & whole) - self.start + 1
        self.anchor, self.text = anchor[place[self.start]], text[self.start]

    def position(self) -> np.ndarray:
        return self.start - self.offsets[self.text]

    def keys(self, ids: np.ndarray) -> np.ndarray:
        return place_keys(ids[self.text], self.position())


def _blocks(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[tuple[np.ndarray, Segments]]:
    for batch in batches:
        ids = batch.column(0).to_numpy()
        for first, data, offsets in text_blocks(batch.column(1)):
            yield ids[first:], Segments(data, offsets, window)


def _anchors(window: int):
    def run(batches):
        for _, s in _blocks(batches, window):
            yield pa.RecordBatch.from_arrays([pa.array(s.anchor.view(np.int64))], ["key"])

    return run


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = place_keys(batch.column(0).to_numpy(), batch.column(1).to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64))], ["key"])


def _shared_segments(window: int, twice: Broadcast):
    def run(batches):
        for ids, s in _blocks(batches, window):
            if len(on := np.flatnonzero(passes(twice.value, s.anchor))):
                whole = s.hashes.stretches(s.start[on], s.start[on] + s.run[on] + window - 1)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (
                    s.anchor[on].view(np.int64), whole.view(np.int64), ids[s.text[on]], s.position()[on].astype(np.int32))],
                    ["anchor", "whole", "id", "position"])

    return run


def _windows(window: int, mixed: Broadcast):
    def run(batches):
        for ids, s in _blocks(batches, window):
            if len(on := np.flatnonzero(passes(mixed.value, s.keys(ids)))):
                ends = np.cumsum(s.run[on])
                at = np.repeat(s.start[on] - ends + s.run[on], s.run[on]) + np.arange(ends[-1])
                hashes = s.hashes.stretches(at, at + window).view(np.int64)
                yield pa.RecordBatch.from_arrays([
                    pa.array(s.anchor[on].view(np.int64)), pa.array(ids[s.text[on]]), pa.array(s.position()[on].astype(np.int32)),
                    pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(hashes))],
                    ["anchor", "id", "position", "windows"])

    return run


def _cut(window: int, twice: Broadcast):
    def run(batches):
        for batch in batches:
            kept, removed, spans = [], [], []
            for first, data, offsets in text_blocks(batch.column(1)):
                s = Segments(data, offsets, window)
                # Bits of the windows that occur here first; all, unless the anchor was met twice.
                fresh = np.where(passes(twice.value, s.anchor), 0, -1) if len(s.anchor) else np.empty(0, int)
                bounds = np.searchsorted(s.text, np.arange(len(offsets)))
                position = s.position()
                for i in np.flatnonzero(np.diff(bounds)):
                    known = batch.column(2)[first + int(i)].values
                    if known is not None and len(known):
                        own = slice(bounds[i], bounds[i + 1])
                        at = np.searchsorted(position[own], known.field("position").to_numpy())
                        np.bitwise_or.at(fresh[own], at, known.field("fresh").to_numpy())
                covered = np.zeros(len(data) + 1, np.int64)
                for j in np.flatnonzero(fresh != -1):
                    again = s.start[j] + np.flatnonzero(~(fresh[j] >> np.arange(s.run[j])) & 1)
                    covered[again] += 1
                    np.add.at(covered, again + window, -1)
                gone = np.cumsum(covered[:-1]) > 0
                for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                    own = gone[a:b]
                    kept.append(data[a:b][~own].tobytes())
                    removed.append(int(own.sum()))
                    spans.append(int(np.count_nonzero(own[1:] & ~own[:-1]) + (b > a and own[0])))
            size = [k + r for k, r in zip(map(len, kept), removed)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(size, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()),
                 pa.array(kept, pa.binary())], ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    return run


def without_repeats(spark: SparkSession, docs: DataFrame, window: int = 100,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every byte covered by a ``window``-byte string that also starts earlier:
    in a document of smaller id, or before in the same one.

    Returns ``id_col``, n_bytes, n_removed, n_spans (runs of removed bytes) and
    kept, the other bytes.  Strings are compared as UTF-8 within one document
    and judged on the input, so overlapping repeats count in full.  ``window``
    must be more than RUN.

    Null texts are empty; texts shorter than the window stay whole.  Ids must be
    unique; rows with a null id are left out.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    again = stored(spark, texts.mapInArrow(_anchors(window), "key long").groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"), "repeated-anchors")
    twice = filter_of(spark, again, again.count(), FILTER_BITS)
    firsts = stored(spark, texts.mapInArrow(_shared_segments(window, twice), "anchor long, whole long, id long, position int")
                    .groupBy("anchor", "whole").agg(F.min(F.struct("id", "position")).alias("first"))
                    .select("anchor", "first.*"), "first-segments")
    several = stored(spark, firsts.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1"), "shared-anchors")
    mixed = filter_of(spark, firsts.join(several, "anchor", "left_semi").select("id", "position").mapInArrow(_places, "key long"), several.agg(F.sum("n")).first()[0] or 0, FILTER_BITS)

    # The windows of an anchor with very many segments are dealt over several tasks.
    crowded = several.where(F.col("n") > TOGETHER).select("anchor", F.ceil(F.col("n") / TOGETHER).alias("parts"))
    windows = (texts.mapInArrow(_windows(window, mixed), "anchor long, id long, position int, windows array<long>")
               .join(crowded, "anchor", "left")
               .withColumn("part", F.explode(F.expr("sequence(0L, coalesce(parts, 1L) - 1)")))
               .withColumn("windows", F.when(F.col("parts").isNull(), F.col("windows")).otherwise(
                   F.expr("transform(windows, w -> if(pmod(w, parts) = part, w, null))")))
               .where(F.exists("windows", lambda w: w.isNotNull())).drop("parts").repartition("anchor", "part"))
    # The filter also passes segments by chance.  A later copy of an anchor's only
    # segment would then be alone here and count as the first.
    shared = several.select("anchor", F.explode(F.expr(f"sequence(0L, cast(ceil(n / {TOGETHER}) as long) - 1)")).alias("part"))
    windows = windows.join(shared, ["anchor", "part"], "left_semi")
    fresh = (windows.select("anchor", "part", "id", "position", F.posexplode("windows").alias("i", "w")).where("w is not null")
             .groupBy("anchor", "part", "w").agg(F.min(F.struct("id", "position", "i")).alias("first"))
             .groupBy("anchor", "part", "first.id", "first.position").agg(F.bit_or(F.expr("shiftleft(1L, first.i)")).alias("fresh"))
             .select("id", "position", "fresh"))
    alone = firsts.join(several, "anchor", "left_anti").select("id", "position", F.lit(-1).cast("long").alias("fresh"))
    known = fresh.unionByName(alone).groupBy("id").agg(F.collect_list(F.struct("position", "fresh")).alias("known"))
    return texts.join(known, "id", "left").select("id", "text", "known").mapInArrow(
        _cut(window, twice), "id long, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("id", id_col)
