"""Shards of near-equal bytes by a k-d tree over document metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .storage import stored

#: Buckets into which a search pass divides the range that holds a median.
BUCKETS = 1024
#: Share of a shard's bytes by which a cut may miss its median to keep equal rows together.
TOLERANCE = 0.002
#: Rows numbered in one task.
NUMBERED = 10_000


def _cuts(rows: DataFrame, nodes: dict[int, dict]) -> None:
    """Give each node its cut: the (key, tie) before which the wanted weight lies.

    Every pass sums the weight by node and bucket of the range still open, so
    the driver sees BUCKETS sums a node however many rows there are.
    """
    searched = dict(nodes)
    while searched:
        open_ranges = F.create_map(*(x for n, s in searched.items() for x in (
            F.lit(n), F.struct(F.lit(s["key"]).alias("dim"), F.lit(s["fixed"]).cast("long").alias("fixed"),
                               F.lit(s["low"]).cast("long").alias("low"),
                               F.lit(s["high"]).cast("long").alias("high"), F.lit(s["step"]).cast("long").alias("step")))))
        r = open_ranges[F.col("node")]
        key = F.element_at("keys", r["dim"] + 1)
        value = F.when(r["fixed"].isNull(), key).when(key == r["fixed"], F.col("tie"))
        sums: dict[int, dict[int, tuple]] = {}
        for n, bucket, *found in (rows.where(F.col("node").isin(list(searched))).withColumn("r", r).withColumn("value", value)
                                  .where("value between r.low and r.high")
                                  .groupBy("node", F.expr("(value - r.low) div r.step").alias("bucket"))
                                  .agg(F.sum("weight"), F.min("value"), F.max("value"), F.count("*")).collect()):
            sums.setdefault(n, {})[bucket] = tuple(found)
        for n, s in list(searched.items()):
            for _, (weight, low, high, count) in sorted(sums[n].items()):
                if s["before"] + weight > s["wanted"]:
                    break
                s["before"] += weight
            missing = s["wanted"] - s["before"]
            if min(missing, weight - missing) <= s["slack"] or count == 1:
                cut = low if missing <= weight - missing else high + 1
                s["cut"] = (cut, -1) if s["fixed"] is None else (s["fixed"], cut)
                del searched[n]
            elif low == high and s["fixed"] is None:
                s.update(fixed=low, low=0, high=(1 << 62) - 1, step=(1 << 62) // BUCKETS)
            elif low == high:
                s["cut"] = (s["fixed"], low)
                del searched[n]
            else:
                s.update(low=low, high=high, step=(high - low) // BUCKETS + 1)


def kd_shards(spark: SparkSession, rows: DataFrame, shards: int, dimensions: list[str], weight: str, id_col: str) -> DataFrame:
    """Deal rows into ``shards`` of near-equal total ``weight``: adds shard and slot.

    ``dimensions`` are columns of integers from 0 to 2**62 - 1.  The tree splits
    the rows at the weighted median of the dimension that is widest among them,
    against its range over all rows, until each leaf is one shard; a node of an
    odd number of shards is split in proportion.  Rows equal in that dimension
    stay together unless that would miss the median by more than TOLERANCE of a
    shard; then a hash of their id divides them.  ``slot`` numbers the rows of a
    shard from 0 without gaps.

    Weights must be positive.  Null dimensions count as 0.  No rows give no
    shards; fewer rows than shards leave some empty.  Equal rows are each dealt.
    """
    keys = F.array(*(F.coalesce(F.col(d).cast("long"), F.lit(0)) for d in dimensions))
    tie = F.shiftrightunsigned(F.xxhash64(id_col), 2)
    rows = stored(spark, rows.withColumns({"keys": keys, "tie": tie, "weight": F.col(weight), "node": F.lit(0)}), "shard-rows")
    # A node is numbered by its first shard; ``size`` is how many shards it holds.
    sizes, widths = {0: shards}, None
    while any(size > 1 for size in sizes.values()):
        ranges = rows.groupBy("node").agg(F.sum("weight").alias("total"), *(
            f(F.element_at("keys", i + 1)).alias(f"{f.__name__}{i}") for i in range(len(dimensions)) for f in (F.min, F.max)))
        nodes = {}
        for r in ranges.collect():
            if (size := sizes[r["node"]]) < 2:
                continue
            spread = [r[f"max{i}"] - r[f"min{i}"] for i in range(len(dimensions))]
            widths = widths or [max(s, 1) for s in spread]
            widest = max(range(len(dimensions)), key=lambda i: spread[i] / widths[i])
            nodes[r["node"]] = {"key": widest, "fixed": None, "low": r[f"min{widest}"], "high": r[f"max{widest}"],
                                "step": spread[widest] // BUCKETS + 1, "before": 0,
                                "wanted": r["total"] * (size // 2) // size, "slack": TOLERANCE * r["total"] / size}
        if not nodes:
            break
        _cuts(rows, nodes)
        side = F.create_map(*(x for n, s in nodes.items() for x in (F.lit(n), F.struct(
            F.lit(s["key"]).alias("dim"), F.lit(s["cut"][0]).cast("long").alias("key"), F.lit(s["cut"][1]).cast("long").alias("tie"),
            F.lit(n + sizes[n] // 2).alias("right")))))[F.col("node")]
        place = F.struct(F.element_at("keys", side["dim"] + 1).alias("key"), F.col("tie").alias("tie"))
        right = side.isNotNull() & (place >= F.struct(side["key"].alias("key"), side["tie"].alias("tie")))
        rows = stored(spark, rows.withColumn("node", F.when(right, side["right"]).otherwise(F.col("node"))), "shard-rows")
        sizes = {m: s for n, size in sizes.items() for m, s in (
            ((n, size // 2), (n + size // 2, size - size // 2)) if size > 1 else ((n, size),))}
    return _numbered(spark, rows.drop("keys", "tie", "weight").withColumnRenamed("node", "shard"), id_col)


def _numbered(spark: SparkSession, rows: DataFrame, id_col: str) -> DataFrame:
    """Add slot: numbers parts of each shard apart, each from the rows of the parts before it."""
    parts = 1 + rows.count() // (NUMBERED * 8)
    rows = rows.withColumn("part", F.pmod(F.xxhash64(id_col), F.lit(parts)))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = stored(spark, rows.groupBy("shard", "part").agg(F.count("*").alias("n")).select(
        "shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")), "shard-parts")
    number = F.row_number().over(Window.partitionBy("shard", "part").orderBy(id_col))
    return rows.withColumn("number", number).join(first, ["shard", "part"]).withColumn(
        "slot", F.col("first") + F.col("number") - 1).drop("part", "number", "first")
