"""Evaluation of binary classifiers: stratified split, confusion-matrix
metrics and exact ROC AUC, all as distributed aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskspark.functions.columns import safe_ratio
from riskspark.functions.stats import pairs_won

TEST_SHARE_TENTHS = 2  # 20% of each class is held out
FOLDS = 3
SEED = 42
# Rows per hash bucket when ranking within a class; keeps every window task small.
_BUCKET_ROWS = 50_000


def stratified_split(df: DataFrame, key: str = "customer_id", label: str = "is_high_risk",
                     seed: int = SEED, folds: int = FOLDS) -> DataFrame:
    """Assign ``split`` ('train'/'test') and ``fold`` (train only).

    Each class is ordered by ``md5('<seed>:' || key)``; its first
    round(0.2 * n) rows are the test set and train rows take folds by rank
    modulo ``folds``.  The order depends only on the key and the seed, so the
    split is the same whatever the partitioning or row order.  Ranks are
    computed inside hash buckets (sized from the class counts) plus
    per-bucket offsets, never in one window over a whole class.
    """
    h = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    hashed = df.withColumn("_h", h)
    counts = hashed.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).first()[0] or 0
    buckets = max(1, -(-int(total) // _BUCKET_ROWS))
    # The first 8 hex digits of the hash, scaled to the bucket count, keep
    # bucket order consistent with hash order.
    prefix = F.conv(F.substring("_h", 1, 8), 16, 10).cast("bigint")
    hashed = hashed.withColumn("_b", (prefix * F.lit(buckets) / F.lit(2 ** 32)).cast("bigint"))
    sizes = hashed.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_bn"))
    sizes = sizes.join(counts, label)
    sizes = sizes.withColumn("_off", F.coalesce(F.sum("_bn").over(
        Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)))
    ranked = hashed.join(F.broadcast(sizes.select(label, "_b", "_off", "_n")), [label, "_b"])
    ranked = ranked.withColumn("_r", F.col("_off") - 1 + F.row_number().over(
        Window.partitionBy(label, "_b").orderBy("_h", key)))
    n_test = F.floor((F.col("_n") * TEST_SHARE_TENTHS + 5) / 10)
    is_test = F.col("_r") < n_test
    split = F.when(is_test, F.lit("test")).otherwise(F.lit("train"))
    fold = F.when(~is_test, ((F.col("_r") - n_test) % folds).cast("int"))
    return ranked.select(*df.columns, split.alias("split"), fold.alias("fold"))


def confusion(df: DataFrame, label: str = "is_high_risk", prediction: str = "prediction",
              group_cols: Sequence[str] = ()) -> DataFrame:
    """tp, fp, tn, fn and accuracy, precision, recall, f1 (class 1 positive;
    a ratio with a zero denominator is 0) in one aggregate."""
    y, p = F.col(label), F.col(prediction)
    counts = df.groupBy(*group_cols).agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"), F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 0) & (p == 0)).alias("tn"), F.count_if((y == 1) & (p == 0)).alias("fn"))
    return with_ratios(counts)


def with_ratios(counts: DataFrame) -> DataFrame:
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    precision = safe_ratio(tp, tp + fp)
    recall = safe_ratio(tp, tp + fn)
    f1 = safe_ratio(F.lit(2.0) * precision * recall, precision + recall)
    return counts.select("*", safe_ratio(tp + tn, tp + fp + tn + fn).alias("accuracy"),
                         precision.alias("precision"), recall.alias("recall"), f1.alias("f1"))


def roc_auc(df: DataFrame, score: str = "probability", label: str = "is_high_risk",
            group_cols: Sequence[str] = ()) -> DataFrame:
    """Exact ROC AUC per group: the share of (positive, negative) pairs where
    the positive scores higher, ties counting one half; null when a class is
    absent.  Columns ``*group_cols, positives, negatives, roc_auc``.

    Scores are reduced to distinct values with class counts (map-side
    combined) and compared range by range; no single task holds all scores.
    """
    g = list(group_cols)
    y = F.col(label)
    scored = df.where(F.col(score).isNotNull() & y.isNotNull())
    agg = pairs_won(scored, score, y == 1, y == 0, g).withColumnsRenamed(
        {"firsts": "positives", "seconds": "negatives", "won": "_wins"})
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_wins") / (F.col("positives").cast("double") * F.col("negatives")))
    return agg.select(*g, F.col("positives").cast("bigint"), F.col("negatives").cast("bigint"),
                      auc.alias("roc_auc"))


def predicted(probability: Column, threshold: float = 0.5) -> Column:
    """Class 1 when the probability exceeds the threshold (exactly 0.5 is 0)."""
    return (probability > F.lit(threshold)).cast("int")
