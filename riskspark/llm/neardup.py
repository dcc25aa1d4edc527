"""Near-duplicate documents by bottom-k sketches of their word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import connected_components
from .hashing import mix, shingle_sets
from .storage import stored

#: Hash values that a document's sketch retains.
SKETCH = 32
#: Documents in an inverted list up to which every pair of them is a candidate.
#: In a longer list each document is paired with the list's centres instead.
FULL_LIST = 16
CENTRES = 2
#: Lists, documents and share of a sketch by which the members of a crowd meet.
CROWD_LISTS = 6
CROWD_BLOCK = 1000
CROWD_SHARE = 0.55
#: A pair whose estimated similarity is this far below the threshold is not
#: verified: more than four deviations of the estimate.
SLACK = 0.3


def _sketches(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, low, high, kept = [], [], [], []
            for s in shingle_sets(batch.column(1), size):
                n.append(len(s))
                low.append(int(s.sum(dtype=np.uint64).astype(np.int64)))
                high.append(int(mix(s + np.uint64(1)).sum(dtype=np.uint64).astype(np.int64)))
                kept.append((s[:SKETCH] >> np.uint64(1)).astype(np.int64))
            ends = np.cumsum([0, *map(len, kept)]).astype(np.int32)
            values = np.concatenate(kept) if kept else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(low, pa.int64()), pa.array(high, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(values))],
                ["id", "n_shingles", "low", "high", "sketch"])

    return run


def _similar(size: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ok = []
            for x, y in zip(shingle_sets(batch.column(2), size), shingle_sets(batch.column(3), size)):
                both = len(np.intersect1d(x, y, assume_unique=True))
                ok.append(both > 0 and 100 * both >= percent * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(ok, pa.bool_()))

    return run


def _entries(spark: SparkSession, classes: DataFrame) -> DataFrame:
    """Inverted lists of the retained values: (value, id, width of the id's sketch, list length n)."""
    postings = classes.select("id", F.size("sketch").alias("width"), F.explode("sketch").alias("value"))
    lists = stored(spark, postings.groupBy("value").agg(F.count("*").alias("n")).where("n > 1"), "inverted-lists")
    return stored(spark, postings.join(lists, "value"), "list-entries")


def _candidates(spark: SparkSession, entries: DataFrame) -> DataFrame:
    """Pairs (a, b) of classes that share retained values, and how many lists name them."""
    short = entries.where(F.col("n") <= FULL_LIST)
    pairs = (short.select("value", F.col("id").alias("a")).join(short.select("value", F.col("id").alias("b")), "value")
             .where("a < b").select("a", "b"))
    # The classes nearest the middle of a crowd retain the most of what others retain.
    long = entries.where(F.col("n") > FULL_LIST)
    weight = long.groupBy("id").agg(F.sum("n").alias("weight"))
    centres = stored(spark, long.join(weight, "id")
                     .groupBy("value", F.pmod(F.xxhash64("id"), F.lit(CENTRES)).alias("slot"))
                     .agg(F.max(F.struct("weight", "id"))["id"].alias("centre"))
                     .groupBy("value").agg(F.collect_list("centre").alias("centres")), "list-centres")
    starred = (long.join(centres, "value").select("id", F.explode("centres").alias("centre")).where("id <> centre")
               .select(F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b")))
    return pairs.unionByName(starred).groupBy("a", "b").agg(F.count("*").alias("overlap"))


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = pa.array([s.view(np.int64) for s in shingle_sets(batch.column(1), size)], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), sets], ["id", "shingles"])

    return run


def _crowd_links(percent: int):
    """Links that join the components of the block as far as its strays do, one for each join."""
    def run(block: pa.Table) -> pa.Table:
        ids, of, stray = (block.column(c).to_numpy().copy() for c in ("id", "component", "stray"))
        sets = block.column("shingles").combine_chunks()
        ends = sets.offsets.to_numpy().astype(np.int64)
        _, codes = np.unique(sets.values.to_numpy()[ends[0]:ends[-1]], return_inverse=True)
        ends = ends - ends[0]
        length, marked = np.diff(ends), np.zeros(codes.max() + 1, dtype=np.int64)
        links = []
        for x in np.flatnonzero(stray):
            own = codes[ends[x]:ends[x + 1]]
            marked[own] = 1
            both = np.add.reduceat(marked[codes], ends[:-1])
            marked[own] = 0
            near = np.flatnonzero((100 * both >= percent * (length + length[x] - both)) & (of != of[x]))
            joined, first = np.unique(of[near], return_index=True)
            links += [(ids[x], ids[y]) for y in near[first]]
            of[np.isin(of, joined)] = of[x]
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return run


def _strays(spark: SparkSession, entries: DataFrame, found: DataFrame, texts: DataFrame,
            size: int, percent: int) -> DataFrame:
    """Links that the centres of long lists have missed.

    Two similar classes share more than CROWD_SHARE of their sketches.  If a
    short list holds one of the shared values, the pair was a candidate; else
    both have that many values in long lists, and form a crowd with others.  In
    each list of a crowd, the members outside its largest component are compared
    with all members, block by block, on full sets.
    """
    crowd = (entries.where(F.col("n") > FULL_LIST).groupBy("id", "width").agg(F.collect_list("value").alias("values"))
             .where(F.size("values") >= CROWD_SHARE * F.col("width"))
             .select("id", F.explode(F.slice(F.array_sort("values"), 1, CROWD_LISTS)).alias("value"))
             .join(found.withColumnRenamed("node", "id"), "id", "left")
             .select("value", "id", F.coalesce("component", "id").alias("component")))
    crowd = stored(spark, crowd, "crowd")
    parts = crowd.groupBy("value", "component").agg(F.count("*").alias("n"))
    lists = stored(spark, parts.groupBy("value").agg(
        F.sum("n").alias("members"), F.max(F.struct("n", "component")).alias("main"))
        .where("members > main.n").select(
            "value", F.col("main.component").alias("main"), F.ceil(F.col("members") / CROWD_BLOCK).alias("blocks"),
            F.ceil((F.col("members") - F.col("main.n")) / CROWD_BLOCK).alias("groups")), "crowd-lists")
    rows = crowd.join(lists, "value")
    part = lambda n: F.pmod(F.xxhash64("id"), n)
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), n - 1))
    members = rows.select("value", "id", "component", F.lit(False).alias("stray"), part(F.col("blocks")).alias("block"),
                          every(F.col("groups")).alias("group"))
    strays = rows.where("component <> main").select(
        "value", "id", "component", F.lit(True).alias("stray"), every(F.col("blocks")).alias("block"),
        part(F.col("groups")).alias("group"))
    sets = stored(spark, texts.join(rows.select("id").distinct(), "id").select("id", "text")
                  .mapInArrow(_sets(size), "id long, shingles array<long>"), "crowd-sets")
    links = (members.unionByName(strays).join(sets, "id").groupBy("value", "block", "group")
             .applyInArrow(_crowd_links(percent), "a long, b long"))
    return stored(spark, links.distinct(), "links")


def near_duplicates(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    Returns per document: ``id_col``, n_shingles, component_id (the smallest id
    reachable over links) and kept (whether that is the document itself).

    Every document keeps the SKETCH smallest hashes of its shingles, all from one
    hash function.  Documents with equal sets are one class.  Inverted lists of
    the retained values name the candidate pairs of classes; the sketch of the
    pair's union estimates the similarity; the full sets, computed from both
    whole texts, decide.

    Very large groups: a list of more than FULL_LIST classes pairs each member
    with a few centres only, so pairs grow with the members, not their square.
    The first pass verifies each class's most frequent partner; the second only
    pairs that are still in different components; the last compares the members
    that no centre has linked with the rest of their crowd.

    Null texts, and texts without a word, have no shingles and no links.  A text
    of fewer than ``size`` words is one shingle.  Ids must be unique; rows with a
    null id are left out.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    sketches = stored(spark, texts.mapInArrow(
        _sketches(size), "id long, n_shingles long, low long, high long, sketch array<long>"), "sketches")
    filled = sketches.where("n_shingles > 0")
    members = stored(spark, filled.groupBy("low", "high").agg(F.min("id").alias("class_id")), "classes")
    classes = filled.join(members.select(F.col("class_id").alias("id")), "id").select("id", "sketch")
    entries = _entries(spark, classes)
    pairs = stored(spark, _candidates(spark, entries), "candidates")

    ends = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    involved = stored(spark, texts.join(ends, "id").join(classes, "id"), "candidate-texts")

    def verified(some: DataFrame) -> DataFrame:
        side = lambda c, *columns: involved.select(F.col("id").alias(c), *(F.col(x).alias(f"{x}_{c}") for x in columns))
        union = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, SKETCH)
        estimate = F.size(F.array_intersect(union, F.array_intersect("sketch_a", "sketch_b"))) / F.size(union)
        near = (some.select("a", "b").join(side("a", "sketch"), "a").join(side("b", "sketch"), "b")
                .where(estimate >= percent / 100 - SLACK).select("a", "b")
                .join(side("a", "text"), "a").join(side("b", "text"), "b").select("a", "b", "text_a", "text_b"))
        return stored(spark, near.mapInArrow(_similar(size, percent), "a long, b long"), "links")

    best = (pairs.select(F.explode(F.array(F.struct(F.col("b").alias("id"), "overlap", "a", "b"),
                                           F.struct(F.col("a").alias("id"), "overlap", "a", "b"))).alias("p"))
            .groupBy("p.id").agg(F.max(F.struct("p.overlap", "p.a", "p.b")).alias("p")).select("p.a", "p.b").distinct())
    links = verified(best)
    found = connected_components(spark, links)
    of = lambda c: found.select(F.col("node").alias(c), F.col("component").alias(f"of_{c}"))
    open_pairs = (pairs.join(of("a"), "a", "left").join(of("b"), "b", "left")
                  .where(~F.coalesce("of_a", "a").eqNullSafe(F.coalesce("of_b", "b"))).select("a", "b")
                  .join(best, ["a", "b"], "left_anti"))
    links = links.unionByName(verified(open_pairs))
    found = connected_components(spark, links)
    links = links.unionByName(_strays(spark, entries, found, involved, size, percent))
    found = connected_components(spark, links)

    groups = stored(spark, members.join(found.withColumnRenamed("node", "class_id"), "class_id", "left")
                    .select("low", "high", F.coalesce("component", "class_id").alias("component_id")), "groups")
    every = filled.join(groups, ["low", "high"]).select("id", "n_shingles", "component_id").unionByName(
        sketches.where("n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component_id")))
    return every.select(F.col("id").alias(id_col), "n_shingles", "component_id",
                        (F.col("id") == F.col("component_id")).alias("kept"))
