"""Model training on the labelled customer table with Spark ML.

Logistic regression is Spark's L-BFGS solver with ``regParam = 1 / (C * n)``
and ``standardization=False``: Spark minimises mean log-loss + regParam/2 *
|w|^2, which is the C-penalised objective divided by n.

The forest is a ``RandomForestClassificationModel``.  Like Spark's own, its trees
compare each feature with at most 31 values, so rows between the same values are
alike to them.  Spark counts those rows once, by class, and each tree draws its
rows from the counts: Poisson(1) times a row is Poisson(n) times n of them.  The
work of a tree then depends on the number of such cells (for three features at
most 32,768), not on the number of rows, and the trees spread over all tasks.

Trees are grown without a smallest size of a node to split, and splits of smaller
nodes are cut from them; so are lower depths and fewer trees.  So the grid search,
which cross-validates over the stored folds, grows one forest a fold for each size
of leaves.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Sequence
from multiprocessing.pool import ThreadPool
from statistics import fmean, pstdev

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (LogisticRegression, RandomForestClassificationModel,
                                       RandomForestClassifier)
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.functions.stats import quantile_columns
from riskspark.operators.woe import bin_of
from riskspark.session import join_path, run_dir

FEATURES = ["recency", "frequency", "monetary_total"]
LABEL = "is_high_risk"
SEED = 42
# Spark caps tree depth at 30; an unlimited depth becomes the cap.
MAX_TREE_DEPTH = 30
# Ranges of a feature that a forest tells apart.
BINS = 32

# The forest grid: tree count, depth (None = unlimited), split and leaf sizes.
GRID = {
    "max_depth": [10, 20, None],
    "min_samples_leaf": [1, 2],
    "min_samples_split": [2, 5],
    "n_estimators": [100, 200],
}


def grid_settings(grid: dict = GRID) -> list[dict]:
    """Settings in grid order, the last parameter varying fastest."""
    keys = list(grid)
    return [dict(zip(keys, values)) for values in itertools.product(*[grid[k] for k in keys])]


def _assembler(features: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol="_features", handleInvalid="skip")


def complete_rows(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Rows with every feature present (a null feature cannot be scored)."""
    cond = F.lit(True)
    for c in features:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def fit_logistic(train: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL,
                 c: float = 1.0, max_iter: int = 1000, tol: float = 1e-12) -> PipelineModel:
    """L2 logistic regression minimising 0.5*|w|^2 + C * sum(log-loss),
    intercept unpenalised, on unscaled features."""
    train = complete_rows(train, features)
    n = train.count()
    if n == 0:
        raise ValueError("no training rows")
    lr = LogisticRegression(featuresCol="_features", labelCol=label, regParam=1.0 / (c * n),
                            elasticNetParam=0.0, standardization=False, fitIntercept=True,
                            maxIter=max_iter, tol=tol, family="binomial")
    return Pipeline(stages=[_assembler(features), lr]).fit(train)


def _setting_params(setting: dict) -> dict:
    depth = setting["max_depth"]
    return {"numTrees": setting["n_estimators"],
            "maxDepth": MAX_TREE_DEPTH if depth is None else min(depth, MAX_TREE_DEPTH),
            "minInstancesPerNode": setting["min_samples_leaf"]}


def _splits(node: pa.StructArray, min_samples_split: int, max_depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Which nodes of a tree, in order of their ids, are split within the limits, and which are left."""
    left, right, prediction, rows = (np.array(node.field(c)) for c in ("leftChild", "rightChild", "prediction", "rawCount"))
    may_split = (left >= 0) & (rows >= min_samples_split)
    levels = [np.array([0])]
    while len(levels) <= max_depth and may_split[levels[-1]].any():
        inner = levels[-1][may_split[levels[-1]]]
        levels.append(np.concatenate([left[inner], right[inner]]))
    split, kept = np.zeros(len(left), bool), np.zeros(len(left), bool)
    for level in reversed(levels[:-1]):  # two leaves of one class are joined
        inner = level[may_split[level]]
        one, two = left[inner], right[inner]
        split[inner] = split[one] | split[two] | (prediction[one] != prediction[two])
    kept[0] = True
    for level in levels[:-1]:
        inner = level[split[level] & kept[level]]
        kept[left[inner]] = kept[right[inner]] = True
    return split & kept, kept


def _cut_tree(min_samples_split: int, max_depth: int):
    """From one tree's node table to that of the same tree grown within the limits."""
    def cut(tree: pa.Table) -> pa.Table:
        tree = tree.take(pa.array(np.argsort(tree.column("id").to_numpy())))
        node = tree.column("nodeData").combine_chunks()
        left, right = (np.array(node.field(c)) for c in ("leftChild", "rightChild"))
        split, kept = _splits(node, min_samples_split, max_depth)
        place = np.cumsum(kept) - 1
        new = {"id": place, "leftChild": np.where(split, place[left], -1), "rightChild": np.where(split, place[right], -1)}
        fields = [pa.array(new[f.name], f.type) if f.name in new else node.field(f.name) for f in node.type]
        nodes = pa.StructArray.from_arrays(fields, fields=list(node.type))
        return pa.table({"treeID": tree.column("treeID"), "nodeData": nodes}).filter(pa.array(kept))

    return cut


def cut_forest(saved: str, cut: str, min_samples_split: int = 2, max_depth: int = MAX_TREE_DEPTH,
               trees: int | None = None) -> RandomForestClassificationModel:
    """The forest saved in ``saved`` as if grown within lower limits; written to ``cut``.

    A node of fewer than ``min_samples_split`` rows, or at ``max_depth``, could not
    have been split, and its children change no other node.  Trees are drawn
    independently, so the first ``trees`` of them are a forest of that size.  The
    work is done on the node table of the saved model, tree by tree, where a node
    counts the rows drawn for its tree.
    """
    nodes = SparkSession.active().read.parquet(join_path(saved, "data"))
    nodes = nodes if trees is None else nodes.where(F.col("treeID") < trees)
    return _stored_forest(_cut(nodes, min_samples_split, max_depth), saved, cut, trees)


def _cut(nodes: DataFrame, min_samples_split: int, max_depth: int) -> DataFrame:
    return nodes.withColumn("id", F.col("nodeData.id")).groupBy("treeID").applyInArrow(
        _cut_tree(min_samples_split, max_depth), nodes.schema)


def _stored_forest(nodes: DataFrame, like: str, path: str, trees: int | None = None) -> RandomForestClassificationModel:
    """The forest of these nodes, written to ``path``, with the parameters of the one saved in ``like``."""
    spark = SparkSession.active()
    nodes.write.parquet(join_path(path, "data"))
    about_trees, about = spark.read.parquet(join_path(like, "treesMetadata")), spark.read.text(join_path(like, "metadata"))
    if trees is not None:
        about_trees = about_trees.where(F.col("_1") < trees)
        about = about.select(F.regexp_replace("value", r'"numTrees":\d+', f'"numTrees":{trees}').alias("value"))
    about_trees.write.parquet(join_path(path, "treesMetadata"))
    about.write.text(join_path(path, "metadata"))
    return RandomForestClassificationModel.load(path)


def without_small_splits(grown: RandomForestClassificationModel, min_samples_split: int,
                         folder: str) -> RandomForestClassificationModel:
    """The forest with every node of fewer than ``min_samples_split`` rows made a
    leaf; the steps are kept in ``folder``."""
    grown.write().save(join_path(folder, "grown"))
    return cut_forest(join_path(folder, "grown"), join_path(folder, "cut"), min_samples_split)


def forest(features: Sequence[str] = FEATURES, label: str = LABEL,
           seed: int = SEED) -> RandomForestClassifier:
    """The forest estimator with the parameters that all settings share.  One feature
    is drawn per split (the square root of three, rounded down)."""
    return RandomForestClassifier(featuresCol="_features", labelCol=label, seed=seed,
                                  featureSubsetStrategy="1", maxBins=BINS)


def _edges(rows: DataFrame, features: Sequence[str]) -> dict[str, list[float]]:
    """The values that each feature is compared with: the middles between all of its
    values if those are few, else quantiles of all rows."""
    edges = {c: set() for c in features}
    for r in quantile_columns(rows, features, [i / BINS for i in range(1, BINS)]).collect():
        edges[r["column_name"]].add(r["quantile"])
    for c in features:
        values = sorted(r[0] for r in rows.select(c).distinct().limit(BINS + 1).collect())
        if len(values) <= BINS:
            edges[c] = {low / 2 + high / 2 for low, high in itertools.pairwise(values)}
    return {c: sorted(filter(math.isfinite, edges[c])) for c in features}


def _cells(train: DataFrame, features: Sequence[str], label: str, keys: Sequence[str] = ()) -> DataFrame:
    """How many rows of each class a forest cannot tell apart: ``keys``, ``upto``
    (for each feature the next value that it is compared with), ``rows_0``, ``rows_1``."""
    rows = train.select(*keys, label, *[F.col(c).cast("double").alias(c) for c in features])
    rows = complete_rows(rows, features).where(~F.greatest(*[F.isnan(c) for c in features], F.lit(False)))
    upto = [F.element_at(F.array(*map(F.lit, [*edges, float("inf")])), bin_of(F.col(c), edges))
            for c, edges in _edges(rows, features).items()]
    return rows.groupBy(*keys, F.array(*upto).alias("upto")).agg(
        *[F.count_if(F.col(label) == k).alias(f"rows_{k}") for k in (0, 1)])


def stored_cells(train: DataFrame, path: str, features: Sequence[str] = FEATURES, label: str = LABEL,
                 keys: Sequence[str] = ()) -> DataFrame:
    """The counts of rows that forests grow from, written to ``path``."""
    _cells(train, features, label, keys).write.parquet(path)
    return train.sparkSession.read.parquet(path)


def _counted(cells: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The cells in order: their values by feature, and their rows by class."""
    table = cells.groupBy("upto").agg(F.sum("rows_0"), F.sum("rows_1")).orderBy("upto").toArrow()
    upto, *rows = (c.combine_chunks() for c in table.columns)
    return np.array(upto.to_pylist()), np.stack([np.array(r) for r in rows], axis=1)


def _gini(rows: np.ndarray) -> np.ndarray:
    """Gini impurity of nodes, times their rows."""
    return 2 * rows[..., 0] * rows[..., 1] / np.maximum(rows.sum(axis=-1), 1)


def _grow(bins: np.ndarray, rows: np.ndarray, max_depth: int, least: int, draw: np.random.Generator) -> dict[str, np.ndarray]:
    """One tree from its own draw of the rows, level by level; nodes are numbered in that order.

    A node is split where it lowers the impurity most in one feature, drawn at random,
    with at least ``least`` rows on either side.
    """
    rows, width = draw.poisson(rows), int(bins.max()) + 1
    drawn = rows.any(axis=1)
    bins, rows = bins[drawn], rows[drawn]
    node, nodes, first, levels = np.zeros(len(bins), int), 1, 0, []
    while nodes:
        count = lambda at, size: np.stack([np.bincount(at, rows[:, k], size) for k in (0, 1)], axis=-1)
        total, feature = count(node, nodes), draw.integers(bins.shape[1], size=nodes)
        bin_, at, gain = bins[np.arange(len(bins)), feature[node]], np.zeros(nodes, int), np.full(nodes, -1.0)
        mixed = np.flatnonzero(total.all(axis=1))
        if len(levels) < max_depth and len(mixed) and width > 1:
            below = count(node * width + bin_, nodes * width).reshape(nodes, width, 2)[mixed].cumsum(axis=1)[:, :-1]
            above = total[mixed, None] - below
            gains = (_gini(total[mixed])[:, None] - _gini(below) - _gini(above)) / total[mixed].sum(axis=1)[:, None]
            gains[np.minimum(below.sum(axis=-1), above.sum(axis=-1)) < least] = -1
            at[mixed], gain[mixed] = gains.argmax(axis=1), gains.max(axis=1)
        split = gain > 1e-12
        left = np.where(split, first + nodes + 2 * (np.cumsum(split) - 1), -1)
        levels.append({"rows": total, "feature": feature, "at": at, "gain": gain, "left": left})
        first, inner = first + nodes, split[node]
        node = (left[node] - first + (bin_ > at[node]))[inner]
        bins, rows, nodes = bins[inner], rows[inner], 2 * int(split.sum())
    return {name: np.concatenate([level[name] for level in levels]) for name in levels[0]}


NODE = ("struct<id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint, gain: double, "
        "leftChild: int, rightChild: int, split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>")


def _node_table(tree: dict[str, np.ndarray], values: list[np.ndarray]) -> pa.StructArray:
    """The nodes of a tree as a saved forest holds them (NODE)."""
    split, rows, size = tree["left"] >= 0, tree["rows"], tree["rows"].sum(axis=1)
    number = lambda column: pa.array(column, pa.int32())
    lists = lambda ends, flat: pa.ListArray.from_arrays(number(ends), pa.array(flat, pa.float64()))
    limits = np.array([values[f][b] for f, b in zip(tree["feature"][split], tree["at"][split])], float)
    where = pa.StructArray.from_arrays(
        [number(np.where(split, tree["feature"], -1)), lists(np.append(0, np.cumsum(split)), limits), number(np.full(len(split), -1))],
        ["featureIndex", "leftCategoriesOrThreshold", "numCategories"])
    return pa.StructArray.from_arrays(
        [number(np.arange(len(split))), pa.array((rows[:, 1] > rows[:, 0]).astype(float)), pa.array(_gini(rows) / np.maximum(size, 1)),
         lists(2 * np.arange(len(split) + 1), rows.ravel()), pa.array(size.astype(np.int64)), pa.array(np.where(split, tree["gain"], -1.0)),
         number(tree["left"]), number(np.where(split, tree["left"] + 1, -1)), where],
        ["id", "prediction", "impurity", "impurityStats", "rawCount", "gain", "leftChild", "rightChild", "split"])


def _ranges(cells: DataFrame, features: Sequence[str]) -> list[Bucketizer]:
    """A stage that numbers the ranges of each feature within which a forest grown from
    ``cells`` tells no rows apart; none if there is but one range."""
    upto = cells.select(*[F.collect_set(F.col("upto")[i]) for i in range(len(features))]).first()
    # The forest's ranges hold their upper end, those of the stage their lower one.
    splits = {c: [-math.inf, *(math.nextafter(v, math.inf) for v in sorted(values) if v < math.inf), math.inf]
              for c, values in zip(features, upto)}
    splits = {c: ends for c, ends in splits.items() if len(ends) > 2}
    return [Bucketizer(splitsArray=list(splits.values()), inputCols=list(splits), outputCols=[f"_range_{c}" for c in splits],
                       handleInvalid="skip")] if splits else []


def _fitted(rf: RandomForestClassifier, setting: dict, train: DataFrame) -> DataFrame:
    """The trees that grow from the cells ``train``, one a row: ``treeID`` and ``nodes``."""
    limits, seed = _setting_params(setting), rf.getSeed()
    upto, rows = _counted(train)
    if not len(rows):
        raise ValueError("no training rows")
    values, bins = zip(*(np.unique(column, return_inverse=True) for column in upto.T))
    bins = np.stack(bins, axis=1)

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number in (i for batch in batches for i in batch.column(0).to_pylist()):
            nodes = _node_table(_grow(bins, rows, limits["maxDepth"], limits["minInstancesPerNode"], np.random.default_rng([seed, number])), values)
            yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.ListArray.from_arrays(pa.array([0, len(nodes)], pa.int32()), nodes)],
                                             ["treeID", "nodes"])

    spark = train.sparkSession
    tasks = min(limits["numTrees"], 2 * spark.sparkContext.defaultParallelism)
    return spark.range(0, limits["numTrees"], numPartitions=tasks).mapInArrow(grow, f"treeID int, nodes array<{NODE}>")


def fit_forest(train: DataFrame, setting: dict, features: Sequence[str] = FEATURES,
               label: str = LABEL, seed: int = SEED, folder: str | None = None,
               cells: DataFrame | None = None) -> PipelineModel:
    """A forest of one setting; the steps of its making are kept in ``folder``, a new one if not given.
    ``cells`` are the counts of the rows from ``stored_cells``, if there are any yet."""
    spark, rf, limits = train.sparkSession, forest(features, label, seed), _setting_params(setting)
    folder = folder or run_dir(spark, "forest")
    cells = stored_cells(train, join_path(folder, "cells"), features, label) if cells is None else cells
    trees = _fitted(rf, setting, cells)
    # A forest without splits brings the parameters; the grown trees take the place of its own.
    bare = spark.createDataFrame([(Vectors.dense([0.0] * len(features)), k) for k in (0.0, 1.0)], ["_features", label])
    rf.copy({rf.getParam(k): v for k, v in limits.items()}).fit(bare).write().save(join_path(folder, "bare"))
    nodes = _cut(trees.select("treeID", F.explode("nodes").alias("nodeData")), setting["min_samples_split"], limits["maxDepth"])
    return PipelineModel(stages=[*_ranges(cells, features), _assembler(features),
                                 _stored_forest(nodes, join_path(folder, "bare"), join_path(folder, "forest"))])


def probability_of_one(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Adds ``probability`` (class 1) and ``prediction`` (probability > 0.5).

    A forest scores each combination of ranges that it tells apart once, whatever the
    number of rows in it.  ``df`` is then read twice, so what is costly to compute
    should be stored.
    """
    rows = complete_rows(df)
    p = vector_to_array(F.col("probability"))[1]
    scored = lambda some: model.transform(some).withColumn("probability", p).withColumn(
        "prediction", (F.col("probability") > 0.5).cast("int")).drop("_features", "rawPrediction")
    if not isinstance(model.stages[0], Bucketizer):
        return scored(rows)
    ranges, features = model.stages[0].getOutputCols(), model.stages[1].getInputCols()
    rows = model.stages[0].transform(rows)
    one = rows.groupBy(*ranges).agg(F.min(F.struct(*features)).alias("_row")).select("_row.*").repartition(
        2 * df.sparkSession.sparkContext.defaultParallelism)
    return rows.join(scored(one).select(*ranges, "probability", "prediction"), ranges).select(*df.columns, "probability", "prediction")


def grid_search(train_with_folds: DataFrame, grid: dict = GRID, features: Sequence[str] = FEATURES,
                label: str = LABEL, seed: int = SEED, parallelism: int = 8, folder: str | None = None,
                cells: DataFrame | None = None) -> list[dict]:
    """Cross-validated ROC AUC of every forest setting over the stored ``fold``
    column.  Returns one dict per setting, in grid order, with ``mean_auc``,
    ``std_auc`` (population) and ``is_best`` (highest mean, earliest on a tie).

    A fold's forest is grown once for each size of leaves, with the most trees and
    the greatest depth of the grid; all other settings are cut from it.  The counts
    that they grow from, by fold, are ``cells`` or else kept in ``folder``.
    """
    spark, settings = SparkSession.active(), grid_settings(grid)
    if cells is None:
        cells = stored_cells(train_with_folds, join_path(folder or run_dir(spark, "forest-grid"), "cells"), features, label, ["fold"])
    folds = sorted(r.fold for r in cells.select("fold").distinct().collect())
    depth = lambda s: _setting_params(s)["maxDepth"]
    largest = {"max_depth": max(map(depth, settings)), "n_estimators": max(grid["n_estimators"])}

    def score(job: tuple[int, int]) -> dict[int, float]:
        fold, leaf = job
        trees = _fitted(forest(features, label, seed), {**largest, "min_samples_leaf": leaf}, cells.where(F.col("fold") != fold))
        upto, rows = _counted(cells.where(F.col("fold") == fold))
        cuts = [(i, s["min_samples_split"], depth(s), s["n_estimators"]) for i, s in enumerate(settings) if s["min_samples_leaf"] == leaf]
        votes = trees.mapInArrow(_votes(cuts, upto), "setting int, votes array<double>")
        return dict(map(tuple, votes.groupBy("setting").applyInArrow(_auc(rows), "setting int, auc double").collect()))

    jobs = list(itertools.product(folds, grid["min_samples_leaf"]))
    with ThreadPool(parallelism) as pool:
        found = pool.map(inheritable_thread_target(spark)(score), jobs, chunksize=1)
    aucs = [[part[i] for part in found if i in part] for i in range(len(settings))]
    best = max(range(len(settings)), key=lambda i: (fmean(aucs[i]), -i))
    return [{**s, "mean_auc": fmean(aucs[i]), "std_auc": pstdev(aucs[i]), "is_best": i == best}
            for i, s in enumerate(settings)]


def _votes(cuts: list[tuple[int, int, int, int]], upto: np.ndarray):
    """From trees to the sums of their shares of class 1 for each cell, by setting.
    ``cuts``: number of the setting, smallest split, depth, trees."""
    def votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {i: np.zeros(len(upto)) for i, *_ in cuts}
        for number, nodes in ((n.as_py(), t.values) for batch in batches for n, t in zip(*batch.columns)):
            shares = {limits: _shares(nodes, _splits(nodes, *limits)[0], upto) for limits in {cut[1:3] for cut in cuts}}
            for i, least, depth, trees in cuts:
                if number < trees:
                    sums[i] += shares[least, depth]
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(list(sums.values()), pa.list_(pa.float64()))], ["setting", "votes"])

    return votes


def _shares(nodes: pa.StructArray, split: np.ndarray, upto: np.ndarray) -> np.ndarray:
    """The share of class 1 in the leaf that each cell falls into."""
    left, right = (np.array(nodes.field(c)) for c in ("leftChild", "rightChild"))
    where, limit = nodes.field("split"), np.full(len(left), np.nan)
    feature, limit[left >= 0] = np.array(where.field("featureIndex")), np.array(where.field("leftCategoriesOrThreshold").flatten())
    leaf, moving = np.zeros(len(upto), int), np.arange(len(upto))
    while len(moving := moving[split[leaf[moving]]]):
        at = leaf[moving]
        leaf[moving] = np.where(upto[moving, feature[at]] <= limit[at], left[at], right[at])
    rows = np.array(nodes.field("impurityStats").flatten()).reshape(-1, 2)
    return (rows[:, 1] / np.maximum(rows.sum(axis=1), 1))[leaf]


def _auc(rows: np.ndarray):
    """ROC AUC of one setting's votes, equal ones counting one half; ``rows`` of each cell by class."""
    def auc(parts: pa.Table) -> pa.Table:
        votes = np.sum(parts.column("votes").to_pylist(), axis=0).round(9)
        zeros, ones = (np.bincount(np.unique(votes, return_inverse=True)[1], rows[:, k]) for k in (0, 1))
        pairs = zeros.sum() * ones.sum()
        won = (ones * (np.cumsum(zeros) - zeros / 2)).sum() / pairs if pairs else float(zeros.sum() == 0)
        return pa.table({"setting": parts.column("setting")[:1], "auc": [float(won)]})

    return auc
