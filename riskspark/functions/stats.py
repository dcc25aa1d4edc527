"""Distributed statistics that are exact at every size.

Sorting a column, or merging all its distinct values in one task as Spark's
exact ``percentile`` does, stops working when the column is large enough.  The
functions here use the digits of the values instead.  ``with_sort_key`` turns a
double into a whole number in the same order; the leading bits of that number
form a tree of value ranges.  Counts of such ranges are combined before they are
shuffled, and no task ever needs more than the ranges below one node.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

_KEY, _NODE = "_sort_key", "_node"
# Bits left over after each level of the search for a rank.  The first keeps sign,
# exponent and 6 bits of the fraction: few ranges, each of which is compared with all
# wanted ranks.  A further level splits a range into 65,536 at most.
_LEVELS = (46, 30, 15, 0)
# Bits by which pairs are compared at a time: three levels cover a whole key.
_STEP = 21
_FRACTION = 2 ** 52
_SMALLEST_NORMAL = 2.0 ** -1022
_SMALLEST = 2.0 ** -1074


def with_sort_key(df: DataFrame, value: str, key: str = _KEY) -> DataFrame:
    """Adds ``key``, a bigint that orders as the double column ``value`` does.

    Different doubles get different keys, but 0.0 and -0.0 share one.  As in
    Spark's own order NaN comes last.  Null stays null.
    """
    size = F.abs(F.col(value))
    # The logarithm may round to the next whole number, so the power decides.
    df = df.withColumn("_exponent", F.when((size >= _SMALLEST_NORMAL) & (size < math.inf),
                                           F.floor(F.log2(size))))
    df = df.withColumn("_power", F.pow(F.lit(2.0), F.col("_exponent")))
    shift = F.when(size < F.col("_power"), -1).when(size / F.col("_power") >= 2, 1).otherwise(0)
    df = df.withColumn("_exponent", F.col("_exponent") + shift)
    power = F.pow(F.lit(2.0), F.col("_exponent"))
    magnitude = (F.when(F.isnan(value), F.lit(2047 * _FRACTION + 1))
                 .when(size == math.inf, F.lit(2047 * _FRACTION))
                 .when(size < _SMALLEST_NORMAL, (size / F.lit(_SMALLEST)).cast("bigint"))
                 .otherwise((F.col("_exponent") + 1022) * F.lit(_FRACTION)
                            + (size / power * float(_FRACTION)).cast("bigint")))
    df = df.withColumn(key, magnitude)
    return df.withColumn(key, F.when(F.col(value) < 0, -F.col(key)).otherwise(F.col(key))).drop(
        "_exponent", "_power")


def _value_of(key: int) -> float:
    """The double that ``with_sort_key`` gave this key."""
    size = struct.unpack("<d", struct.pack("<q", abs(key)))[0]
    return -size if key < 0 else size


def exact_quantiles(long_df: DataFrame, value_col: str, probs: Sequence[float],
                    group_cols: Sequence[str] = ()) -> DataFrame:
    """Exact quantiles of ``value_col`` per group, with linear interpolation, as
    pandas, NumPy and DuckDB's ``quantile_cont`` define them.

    Nulls and NaN are skipped.  ``group_cols`` must be without nulls and have few
    distinct values (column names, feature names): results are one row per group and
    probability, columns ``*group_cols, p, quantile``.  Groups without values
    give no rows.

    Each pass counts the values per range, finds the ranges that hold the wanted
    ranks, and splits only those in the next pass.  It ends as soon as each holds a
    single distinct value: mostly after one or two passes, after four at the latest.
    ``long_df`` is read once a pass, so what is costly to compute should be stored.
    """
    g = list(group_cols)
    probs = sorted({float(p) for p in probs})
    values = long_df.select(*g, F.col(value_col).cast("double").alias("_x"))
    values = with_sort_key(values.where(F.col("_x").isNotNull() & ~F.isnan("_x")), "_x")
    # No key is null here.  Saying so keeps Spark from working each out again to test it
    # before a join.
    values = values.select(*g, F.coalesce(_KEY, F.lit(0)).alias(_KEY))

    # (group, position) of each wanted value: its key, or the range and the rank inside it.
    found: dict[tuple, int] = {}
    sought: dict[tuple, tuple[int, int]] = {}
    ends: dict[tuple, tuple[int, int, float]] = {}

    def settle(place: tuple, row, rank: int) -> None:
        if row["_low"] == row["_high"]:
            found[place] = row["_low"]
        else:
            sought[place] = (row[_NODE], rank)

    for row in _ranges_with_ranks(values, g, probs).collect():
        group = tuple(row[c] for c in g)
        for p in row["_probs"]:
            exact = p * (row["_total"] - 1)
            first = math.floor(exact)
            last = min(first + 1, row["_total"] - 1)
            ends[(group, p)] = (first, last, exact - first)
            for position in (first, last):
                if row["_start"] <= position < row["_start"] + row["_count"]:
                    settle((group, position), row, position - row["_start"])

    for coarse, fine in zip(_LEVELS, _LEVELS[1:]):
        if not sought:
            break
        places: dict[tuple, list[tuple]] = {}
        for (group, position), (node, rank) in sought.items():
            places.setdefault((*group, node, rank), []).append((group, position))
        sought = {}
        for row in _split_ranges(values, g, list(places), coarse, fine).collect():
            asked = (*(row[c] for c in g), row["_parent"], row["_rank"])
            for place in places[asked]:
                settle(place, row, row["_rank"] - row["_start"])

    out = []
    for (group, p), (first, last, share) in ends.items():
        low, high = (_value_of(found[(group, i)]) for i in (first, last))
        out.append((*group, p, low if low == high else low + (high - low) * share))
    schema = StructType([long_df.schema[c] for c in g]
                        + [StructField("p", DoubleType()), StructField("quantile", DoubleType())])
    return _small_table(long_df.sparkSession, out, schema)


def _small_table(spark: SparkSession, rows: list[tuple], schema: StructType) -> DataFrame:
    """The rows as part of the plan.  A list given to Spark as it is would start Python workers."""
    arrow = to_arrow_schema(schema)
    columns = list(zip(*rows)) or [()] * len(arrow)
    table = pa.table([pa.array(c, f.type) for c, f in zip(columns, arrow)], names=arrow.names)
    return spark.createDataFrame(table, schema)


def _counted(values: DataFrame, keys: Sequence[str], bits: int) -> DataFrame:
    """Count, smallest and largest key of each range of values, per ``keys``."""
    return values.groupBy(*keys, F.shiftright(_KEY, bits).alias(_NODE)).agg(
        F.count(F.lit(1)).alias("_count"), F.min(_KEY).alias("_low"), F.max(_KEY).alias("_high"))


def _count_before(keys: Sequence[str]) -> Column:
    before = Window.partitionBy(*keys).orderBy(_NODE).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum("_count").over(before), F.lit(0))


def _ranges_with_ranks(values: DataFrame, g: list[str], probs: Sequence[float]) -> DataFrame:
    """The coarsest ranges that hold a rank wanted for ``probs``, and for which of them."""
    ranges = _counted(values, g, _LEVELS[0]).select(
        "*", _count_before(g).alias("_start"),
        F.sum("_count").over(Window.partitionBy(*g)).alias("_total"))
    last = F.col("_total") - 1

    def holds(p: Column) -> Column:
        first = F.floor(p * last)
        return ((first < F.col("_start") + F.col("_count"))
                & (F.least(first + 1, last) >= F.col("_start")))

    wanted = F.filter(F.array(*[F.lit(p) for p in probs]), holds)
    return ranges.withColumn("_probs", wanted).where(F.size("_probs") > 0)


def _split_ranges(values: DataFrame, g: list[str], asked: list[tuple], coarse: int,
                  fine: int) -> DataFrame:
    """The parts of the ranges in ``asked`` (group, range, rank in it) that hold the rank.
    Both small tables have at most two rows for each group and probability."""
    spark = values.sparkSession
    fields = [values.schema[c] for c in g] + [StructField("_parent", LongType())]
    parents = _small_table(spark, list({a[:-1] for a in asked}), StructType(fields))
    ranks = _small_table(spark, asked, StructType([*fields, StructField("_rank", LongType())]))
    keys = [*g, "_parent"]
    inside = values.withColumn("_parent", F.shiftright(_KEY, coarse)).join(
        F.broadcast(parents), keys)
    parts = _counted(inside, keys, fine).withColumn("_start", _count_before(keys))
    return parts.join(F.broadcast(ranks), keys).where(
        (F.col("_rank") >= F.col("_start")) & (F.col("_rank") < F.col("_start") + F.col("_count")))


def pairs_won(df: DataFrame, score: str, first: Column, second: Column,
              group_cols: Sequence[str] = ()) -> DataFrame:
    """Over all pairs of a row where ``first`` holds and one where ``second`` holds: how
    many have the higher ``score`` in the first row, equal scores counting one half.
    Columns ``*group_cols, firsts, seconds, won``.

    Two different scores part at one node of the tree of value ranges.  So each level
    compares only the children of the same node, and passes on their totals.
    """
    g = list(group_cols)
    nodes = with_sort_key(df.withColumn(score, F.col(score).cast("double")), score, _NODE)
    nodes = nodes.groupBy(*g, _NODE).agg(F.count_if(first).alias("firsts"),
                                         F.count_if(second).alias("seconds"))
    nodes = nodes.withColumn("won", F.col("firsts").cast("double") * F.col("seconds") * 0.5)
    for above in (True, True, False):
        parent = F.shiftright(_NODE, _STEP) if above else F.lit(0).cast("bigint")
        nodes = nodes.withColumn("_parent", parent)
        lower = Window.partitionBy(*g, "_parent").orderBy(_NODE).rowsBetween(
            Window.unboundedPreceding, -1)
        beaten = F.coalesce(F.sum("seconds").over(lower), F.lit(0))
        nodes = nodes.withColumn("won", F.col("won") + F.col("firsts").cast("double") * beaten)
        nodes = nodes.groupBy(*g, "_parent").agg(
            *[F.sum(c).alias(c) for c in ("firsts", "seconds", "won")]).withColumnRenamed(
            "_parent", _NODE)
    return nodes.drop(_NODE)


def quantile_columns(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                     approx: bool = False, accuracy: int = 10000) -> DataFrame:
    """Quantiles of several columns of one table, in long form
    ``column_name, p, quantile``.  Exact by default; ``approx`` uses Spark's
    Greenwald-Khanna sketch (one pass, bounded memory)."""
    long_df = unpivot_values(df, columns)
    if not approx:
        return exact_quantiles(long_df, "value", probs, ["column_name"])
    arr = F.percentile_approx(nan_to_null_col("value"), list(map(float, probs)), accuracy)
    agg = long_df.groupBy("column_name").agg(arr.alias("_q"))
    agg = agg.where(F.col("_q").isNotNull())
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"),
                         F.col("_q").alias("quantile"))
    return (agg.select("column_name", F.explode(pairs).alias("_pq"))
            .select("column_name", "_pq.p", F.col("_pq.quantile").cast("double").alias("quantile")))


def nan_to_null_col(name: str) -> Column:
    c = F.col(name)
    return F.when(~F.isnan(c), c)


def unpivot_values(df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()) -> DataFrame:
    """Long form ``*id_cols, column_name, value`` (value as double, NaN as null)."""
    cast = df.select(*id_cols, *[nan_to_null_col(c).cast("double").alias(c)
                                 if _is_float(df, c) else F.col(c).cast("double").alias(c)
                                 for c in columns])
    return cast.unpivot(list(id_cols), list(columns), "column_name", "value")


def _is_float(df: DataFrame, name: str) -> bool:
    return df.schema[name].dataType.typeName() in ("double", "float")


def pivot_quantiles(q_long: DataFrame, names: dict[float, str],
                    key: str = "column_name") -> DataFrame:
    """Wide form: one row per key with one column per named probability."""
    return q_long.groupBy(key).agg(*[
        F.max(F.when(F.col("p") == F.lit(p), F.col("quantile"))).alias(n)
        for p, n in names.items()])


def g1_expr(n: Column, var_pop: Column, g1_pop: Column) -> Column:
    """G1 = sqrt(n(n-1))/(n-2) * m3/m2^1.5; 0 for a constant column with
    n >= 3, null below three values."""
    nd = n.cast("double")
    adj = F.sqrt(nd * (nd - 1)) / (nd - 2)
    return (F.when(n < 3, F.lit(None).cast("double"))
            .when(var_pop == 0, F.lit(0.0))
            .otherwise(g1_pop * adj))
