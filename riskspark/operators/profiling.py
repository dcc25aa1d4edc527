"""Table profiling: the numbers behind an exploratory report.

Every profile works on any DataFrame.  Statistics over many columns are one
wide aggregate or one aggregate over an unpivoted (column, value) form, so
the number of Spark jobs does not grow with the number of columns.
Quantiles are exact by default (see ``riskspark.functions.stats``); the
``approx_*`` variants use one-pass sketches for very large tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (ByteType, DoubleType, FloatType, IntegerType, LongType, ShortType,
                               StringType)

from riskspark.session import checkpointed
from riskspark.functions.columns import nan_to_null
from riskspark.functions.stats import g1_expr, pivot_quantiles, quantile_columns, unpivot_values

_NUMERIC = (ByteType, ShortType, IntegerType, LongType, FloatType, DoubleType)
HIST_BINS = 30
TOP_K = 10
LOW_CARDINALITY = 10
TOP_CARDINALITY = 20
OUTLIER_COLUMNS = 10
IQR_K = 1.5
STRONG_R = 0.5
# Relative error of the sketches that find the columns with few values.
SKETCH_RSD = 0.05
# Sketch accuracy of approximate quantiles: rank error at most n / accuracy.
APPROX_ACCURACY = 10_000


def numeric_columns(df: DataFrame) -> list[str]:
    """Integer and floating columns, in table order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, _NUMERIC)]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def _is_float(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (FloatType, DoubleType))


def _value(df: DataFrame, name: str) -> Column:
    """The column as double, NaN as null."""
    c = F.col(name).cast("double")
    return nan_to_null(c) if _is_float(df, name) else c


def _wide_to_long(row_df: DataFrame, columns: Sequence[str], stats: Sequence[str]) -> DataFrame:
    """A one-row frame with ``<stat>__<column>`` fields to one row per column."""
    structs = [F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("position"),
                        *[F.col(f"{s}__{c}").alias(s) for s in stats])
               for i, c in enumerate(columns)]
    return row_df.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*")


def _require_numeric(df: DataFrame) -> list[str]:
    cols = numeric_columns(df)
    if not cols:
        raise ValueError("the table has no numeric columns")
    return cols


def overview(df: DataFrame) -> DataFrame:
    """One row per column: position, SQL type, non-null count (NaN counts as
    a value here), and the table's row and column counts."""
    cols = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(F.col(c)).alias(f"nn__{c}") for c in cols])
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    structs = [F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"),
                        F.lit(types[c]).alias("data_type"), F.col(f"nn__{c}").alias("non_null"))
               for i, c in enumerate(cols)]
    return counts.select(F.explode(F.array(*structs)).alias("_r"), "_rows").select(
        "_r.column_name", "_r.position", "_r.data_type", F.col("_r.non_null").cast("bigint").alias("non_null"),
        F.col("_rows").cast("bigint").alias("total_rows"),
        F.lit(len(cols)).alias("total_columns"))


def _moments(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """count, mean, std, min, max, population variance and skewness per
    column in one wide aggregate, returned in long form."""
    aggs = []
    for c in cols:
        v = _value(df, c)
        aggs += [F.count(v).alias(f"count__{c}"), F.avg(v).alias(f"mean__{c}"),
                 F.stddev_samp(v).alias(f"std__{c}"), F.min(v).alias(f"min__{c}"),
                 F.max(v).alias(f"max__{c}"), F.var_pop(v).alias(f"m2__{c}"),
                 F.skewness(v).alias(f"g1__{c}")]
    row = df.agg(*aggs)
    return _wide_to_long(row, cols, ["count", "mean", "std", "min", "max", "m2", "g1"])


def _quartiles(df: DataFrame, cols: Sequence[str], approx: bool) -> DataFrame:
    q = quantile_columns(df, cols, [0.25, 0.5, 0.75], approx=approx, accuracy=APPROX_ACCURACY)
    return pivot_quantiles(q, {0.25: "q25", 0.5: "median", 0.75: "q75"})


def numeric_summary(df: DataFrame, approx: bool = False) -> DataFrame:
    """count, mean, std (sample), min, quartiles and max per numeric column."""
    cols = _require_numeric(df)
    mom = _moments(df, cols)
    quart = _quartiles(df, cols, approx)
    out = mom.join(F.broadcast(quart), "column_name", "left")
    return out.orderBy("position").select(
        "column_name", F.col("count").cast("bigint"), "mean", "std", "min", "q25", "median",
        "q75", "max")


def shape(df: DataFrame) -> DataFrame:
    """mean, median and adjusted Fisher-Pearson skewness per numeric column."""
    cols = _require_numeric(df)
    mom = _moments(df, cols)
    med = pivot_quantiles(quantile_columns(df, cols, [0.5]), {0.5: "median"})
    out = mom.join(F.broadcast(med), "column_name", "left")
    return out.orderBy("position").select(
        "column_name", "mean", "median",
        g1_expr(F.col("count"), F.col("m2"), F.col("g1")).alias("skewness"))


def _value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, value, value_count) for every distinct non-null value of
    each string column: one unpivot and one map-side combined aggregate."""
    long_df = df.select(*cols).unpivot([], list(cols), "column_name", "value")
    return (long_df.where(F.col("value").isNotNull())
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("value_count")))


def _few_valued(df: DataFrame, cols: Sequence[str], limit: int) -> list[str]:
    """The columns that may have at most ``limit`` distinct values, by one pass that keeps
    a sketch per column and shuffles no value.

    The sketch counts empty registers, and ``limit`` values fill at most as many.
    So it never estimates them at over twice the limit: no column is left out wrongly,
    and the few let in wrongly have little more values than allowed.
    """
    if not cols:
        return []
    row = df.agg(*[F.approx_count_distinct(c, SKETCH_RSD).alias(c) for c in cols]).first()
    return [c for c, estimate in zip(cols, row) if estimate <= 2 * limit]


def _counts_of_few(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Value counts of columns with few values, with the column's number of distinct
    values and of all values.  Only those few rows per column reach the window."""
    column = Window.partitionBy("column_name")
    return _value_counts(df, cols).select(
        "*", F.count(F.lit(1)).over(column).alias("n_distinct"),
        F.sum("value_count").over(column).alias("_present"))


def categorical_summary(df: DataFrame) -> DataFrame:
    """Distinct count per string column, and every value's count for columns
    with at most ten distinct values; a column without values gives no row."""
    cols = string_columns(df)
    few = _few_valued(df, cols, LOW_CARDINALITY)
    many = [c for c in cols if c not in few]
    parts = []
    if few:
        counted = _counts_of_few(df, few)
        listed = F.col("n_distinct") <= LOW_CARDINALITY
        parts.append(counted.select(
            "column_name", "n_distinct", F.when(listed, F.col("value")).alias("value"),
            F.when(listed, F.col("value_count")).alias("value_count")).distinct())
    if many:
        distinct = df.select(*many).unpivot([], many, "column_name", "value").where(
            F.col("value").isNotNull()).distinct()
        parts.append(distinct.groupBy("column_name").agg(F.count(F.lit(1)).alias("n_distinct"))
                     .select("*", F.lit(None).cast("string").alias("value"),
                             F.lit(None).cast("bigint").alias("value_count")))
    empty = df.sparkSession.createDataFrame(
        [], "column_name string, n_distinct bigint, value string, value_count bigint")
    return reduce(DataFrame.unionByName, parts) if parts else empty


def top_categories(df: DataFrame) -> DataFrame:
    """Top ten values (count desc, then value) of each string column with at
    most twenty distinct values, with their share of the column's values."""
    few = _few_valued(df, string_columns(df), TOP_CARDINALITY)
    if not few:
        return df.sparkSession.createDataFrame(
            [], "column_name string, rank int, value string, value_count bigint, share double")
    small = _counts_of_few(df, few).where(F.col("n_distinct") <= TOP_CARDINALITY)
    rank = F.row_number().over(Window.partitionBy("column_name")
                               .orderBy(F.col("value_count").desc(), F.col("value")))
    ranked = small.withColumn("rank", rank).where(F.col("rank") <= TOP_K)
    return ranked.select("column_name", F.col("rank").cast("int"), "value",
                         F.col("value_count").cast("bigint"),
                         (F.col("value_count") / F.col("_present")).alias("share"))


def histogram(df: DataFrame, bins: int = HIST_BINS) -> DataFrame:
    """Equal-width histogram of every numeric column with values: ``bins``
    bins from min to max (widened by 0.5 each way for a constant column),
    right edge of the last bin included, empty bins emitted."""
    cols = _require_numeric(df)
    bounds_row = df.agg(*[a for c in cols for a in (F.min(_value(df, c)).alias(f"lo__{c}"),
                                                    F.max(_value(df, c)).alias(f"hi__{c}"))])
    bounds = _wide_to_long(bounds_row, cols, ["lo", "hi"]).where(F.col("lo").isNotNull())
    same = F.col("lo") == F.col("hi")
    bounds = bounds.select(
        "column_name", "position",
        F.when(same, F.col("lo") - 0.5).otherwise(F.col("lo")).alias("_lo"),
        F.when(same, F.col("hi") + 0.5).otherwise(F.col("hi")).alias("_hi"))
    bounds = bounds.withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(bins))
    long_df = unpivot_values(df, cols).where(F.col("value").isNotNull())
    b = F.broadcast(bounds)  # one row per numeric column
    # Rounding may put a value on an edge one bin off; the reported edges decide.
    guess = F.least(F.floor((F.col("value") - F.col("_lo")) / F.col("_w")), F.lit(bins - 1))
    edge = F.col("_lo") + (F.col("_guess") + 1) * F.col("_w")
    shift = (F.when((F.col("value") >= edge) & (F.col("_guess") < bins - 1), 1)
             .when((F.col("value") < F.col("_lo") + F.col("_guess") * F.col("_w")) & (F.col("_guess") > 0), -1).otherwise(0))
    binned = long_df.join(b, "column_name").withColumn("_guess", guess).select(
        "column_name", (F.col("_guess") + shift + 1).cast("int").alias("bin"))
    counts = binned.groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("bin_count"))
    grid = bounds.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    out = grid.join(counts, ["column_name", "bin"], "left")
    return out.orderBy("position", "bin").select(
        "column_name", "bin",
        (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("lower"),
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("upper"),
        F.coalesce(F.col("bin_count"), F.lit(0)).cast("bigint").alias("bin_count"))


def correlation(df: DataFrame) -> DataFrame:
    """Pearson r for every ordered pair of numeric columns, over rows where
    both are present; null below two rows or for a constant column.

    Each row is expanded to one (pair, x, y) record per unordered pair
    (diagonal included) and aggregated by pair, so the aggregate stays small
    whatever the column count.  Covariance over deviations with
    ``try_divide`` gives null, not a division error, for a constant column.
    """
    cols = _require_numeric(df)
    if len(cols) < 2:
        raise ValueError("correlation needs two or more numeric columns")
    vals = {c: _value(df, c) for c in cols}
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    entries = [F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                        F.when(vals[b].isNotNull(), vals[a]).alias("x"),
                        F.when(vals[a].isNotNull(), vals[b]).alias("y"))
               for a, b in pairs]
    long_df = df.select(F.explode(F.array(*entries)).alias("_e")).select("_e.*")
    stats = long_df.groupBy("col_a", "col_b").agg(
        F.covar_samp("x", "y").alias("_cov"), F.stddev_samp("x").alias("_sx"),
        F.stddev_samp("y").alias("_sy"))
    defined = (F.col("_sx") > 0) & (F.col("_sy") > 0)
    r = F.when(defined & (F.col("col_a") == F.col("col_b")), F.lit(1.0)).when(
        defined, F.try_divide(F.col("_cov"), F.col("_sx") * F.col("_sy")))
    # Both orders come from the aggregate's few rows, so the table is scanned once.
    one = F.struct("col_a", "col_b")
    other = F.struct(F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"))
    orders = F.when(F.col("col_a") == F.col("col_b"), F.array(one)).otherwise(F.array(one, other))
    return stats.select(F.explode(orders).alias("_pair"), r.alias("r")).select("_pair.*", "r")


def strong_pairs(corr: DataFrame, k: int = TOP_K, threshold: float = STRONG_R) -> DataFrame:
    """The k strongest pairs of distinct columns with |r| > threshold and r
    below 1 after rounding to 10 decimals (both orders of a pair appear)."""
    rr = F.round(F.col("r"), 10)
    kept = corr.where((F.col("col_a") != F.col("col_b")) & (F.abs("r") > threshold) & (rr < 1))
    # The correlation table has one row per column pair: a tiny sort.
    ranked = kept.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("r").desc(), "col_a", "col_b")))
    return ranked.where(F.col("rank") <= k).select(F.col("rank").cast("int"), "col_a", "col_b",
                                                   "r")


def missing(df: DataFrame) -> DataFrame:
    """Missing count and percent per column (null, or NaN in float columns),
    only columns that have any, ranked largest first."""
    cols = df.columns
    miss = {c: (F.col(c).isNull() | F.isnan(c)) if _is_float(df, c) else F.col(c).isNull()
            for c in cols}
    row = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(m).alias(f"miss__{c}") for c, m in miss.items()])
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"miss__{c}").alias("missing_count"))
               for c in cols]
    long_df = row.select(F.explode(F.array(*entries)).alias("_m"), "_rows")
    kept = long_df.select("_m.column_name", "_m.missing_count", "_rows").where(
        F.col("missing_count") > 0)
    # One row per column: a tiny window.
    rank = F.row_number().over(Window.orderBy(F.col("missing_count").desc(), "column_name"))
    return kept.select("column_name", F.col("missing_count").cast("bigint"),
                       (F.lit(100.0) * F.col("missing_count") / F.col("_rows")).alias(
                           "missing_percent"),
                       rank.cast("int").alias("rank"))


def _fenced(df: DataFrame, cols: Sequence[str], approx: bool) -> DataFrame:
    """Per column: quartiles, fences, and (second pass) outlier counts,
    whiskers, extremes and the table's row count."""
    quart = _quartiles(df, cols, approx)
    iqr = F.col("q75") - F.col("q25")
    bounds = quart.select("column_name", F.col("q25").alias("q1"), "median",
                          F.col("q75").alias("q3"),
                          (F.col("q25") - IQR_K * iqr).alias("_lf"),
                          (F.col("q75") + IQR_K * iqr).alias("_uf"))
    bounds = checkpointed(bounds)
    long_df = unpivot_values(df, cols)
    joined = long_df.join(F.broadcast(bounds), "column_name", "left")  # one row per column
    v = F.col("value")
    outside = (v < F.col("_lf")) | (v > F.col("_uf"))
    stats = joined.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if(v.isNotNull() & outside).alias("outlier_count"),
        F.min(F.when(v >= F.col("_lf"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("_uf"), v)).alias("upper_whisker"),
        F.min(v).alias("min"), F.max(v).alias("max"))
    return stats.join(F.broadcast(bounds), "column_name", "left")


def _positions(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)],
                                           "column_name string, position int")


def outlier_summary(df: DataFrame, approx: bool = False) -> DataFrame:
    """IQR outlier count and percent of all rows, with the five-number
    summary, for the first ten numeric columns."""
    cols = _require_numeric(df)[:OUTLIER_COLUMNS]
    out = _fenced(df, cols, approx).join(F.broadcast(_positions(df, cols)), "column_name")
    return out.orderBy("position").select(
        "column_name", F.col("outlier_count").cast("bigint"),
        (F.lit(100.0) * F.col("outlier_count") / F.col("_rows")).alias("outlier_percent"),
        "min", "q1", "median", "q3", "max")


def box_stats(df: DataFrame) -> DataFrame:
    """Quartiles, whiskers (furthest values inside the fences) and outlier
    count per numeric column with values."""
    cols = _require_numeric(df)
    out = _fenced(df, cols, False).join(F.broadcast(_positions(df, cols)), "column_name")
    return out.where(F.col("q1").isNotNull()).orderBy("position").select(
        "column_name", "q1", "median", "q3", "lower_whisker", "upper_whisker",
        F.col("outlier_count").cast("bigint"))


def kpis(tx: DataFrame) -> DataFrame:
    """Headline figures: rows, distinct customers, fraud count and percent,
    amount mean, median and adjusted skewness."""
    amt = nan_to_null(F.col("amount").cast("double"))
    head = tx.agg(F.count(F.lit(1)).alias("transactions"),
                  F.count_distinct("customer_id").alias("customers"),
                  F.sum(F.col("fraud_result").cast("bigint")).alias("fraud_count"),
                  F.avg(amt).alias("amount_mean"), F.count(amt).alias("_n"),
                  F.var_pop(amt).alias("_m2"), F.skewness(amt).alias("_g1"))
    med = quantile_columns(tx, ["amount"], [0.5]).select(F.max("quantile")).scalar()
    return head.select(
        F.col("transactions").cast("bigint"), F.col("customers").cast("bigint"),
        F.coalesce(F.col("fraud_count"), F.lit(0)).cast("bigint").alias("fraud_count"),
        (F.lit(100.0) * F.coalesce(F.col("fraud_count"), F.lit(0)) / F.col("transactions"))
        .alias("fraud_percent"),
        "amount_mean", med.alias("amount_median"),
        g1_expr(F.col("_n"), F.col("_m2"), F.col("_g1")).alias("amount_skewness"))


def feature_profile(features: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distribution summary with skewness for the given (feature) columns."""
    mom = _moments(features, cols)
    quart = _quartiles(features, cols, False)
    out = mom.join(F.broadcast(quart), "column_name", "left").orderBy("position")
    return out.select(
        F.col("column_name").alias("feature"), F.col("count").cast("bigint"), "mean", "std",
        "min", "q25", "median", "q75", "max",
        g1_expr(F.col("count"), F.col("m2"), F.col("g1")).alias("skewness"))


def approx_customer_count(tx: DataFrame,
                          dimensions: Sequence[str] = ("provider_id", "channel_id",
                                                       "product_category"),
                          rsd: float = 0.01) -> DataFrame:
    """Per dimension value: exact row count and HyperLogLog++ estimate of
    distinct customers (sketches merge map-side, so hot values are cheap)."""
    long_df = tx.select("customer_id", *dimensions).unpivot(
        ["customer_id"], list(dimensions), "dimension", "value")
    return (long_df.where(F.col("value").isNotNull())
            .groupBy("dimension", "value")
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.approx_count_distinct("customer_id", rsd).alias("customers")))
