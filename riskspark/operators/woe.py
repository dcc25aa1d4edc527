"""Monotonic binning and weight of evidence (WoE) for scorecards.

Binning rule (standard scorecard practice): for q from 20 down to 2, the
edges are the distinct exact quantiles at i/q (i = 1..q-1); bins are
right-closed, the outer ones unbounded.  The finest q whose bins are all
non-empty and whose event rate strictly rises or strictly falls is kept,
else a single bin.  Null values form bin 0.  WoE = ln(event share /
non-event share), 0 when either share is 0; information value sums
(event share - non-event share) * WoE.

Fitting makes two distributed passes over the table: the exact quantiles at
every candidate fraction at once, then one count of customers and events per
fine bin (the union of all candidate edges).  Every candidate's bins are
unions of fine bins, so the choice between candidates reads only that small
table of counts.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasLabelCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.functions.stats import exact_quantiles

MAX_BINS = 20
MIN_BINS = 2


def candidate_fractions(max_bins: int = MAX_BINS, min_bins: int = MIN_BINS) -> list[Fraction]:
    return sorted({Fraction(i, q) for q in range(min_bins, max_bins + 1) for i in range(1, q)})


def bin_of(value: Column, edges: Sequence[float]) -> Column:
    """1 + number of edges strictly below the value (right-closed bins);
    0 for null.  A balanced tree of comparisons, so 127 edges take seven."""
    def search(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low + 1)
        middle = (low + high) // 2
        return F.when(value <= float(edges[middle]), search(low, middle)).otherwise(
            search(middle + 1, high))

    return F.when(value.isNull(), F.lit(0)).otherwise(search(0, len(edges)))


def _choose(edges_by_q: dict[int, list[float]], fine_edges: list[float],
            fine_counts: dict[int, tuple[int, int]]) -> list[float]:
    """The finest candidate whose bins are non-empty with strictly monotonic
    event rate; fine bin j covers (fine_edges[j-2], fine_edges[j-1]]."""
    for q in sorted(edges_by_q, reverse=True):
        cand = edges_by_q[q]
        cand_set = set(cand)
        bins: list[list[int]] = [[0, 0] for _ in range(len(cand) + 1)]
        k = 0
        for j in range(1, len(fine_edges) + 2):
            n, ev = fine_counts.get(j, (0, 0))
            bins[k][0] += n
            bins[k][1] += ev
            if j <= len(fine_edges) and fine_edges[j - 1] in cand_set:
                k += 1
        if any(n == 0 for n, _ in bins):
            continue
        rates = [ev / n for n, ev in bins]
        diffs = [b - a for a, b in zip(rates, rates[1:])]
        if all(d > 0 for d in diffs) or all(d < 0 for d in diffs):
            return cand
    return []


class WoeModel(Model, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted bins and weights of evidence; ``transform`` adds ``<col>_woe``."""

    stats = Param(Params._dummy(), "stats", "fitted bins as JSON",
                  typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, inputCols=None, stats=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def fitted(self) -> dict:
        return json.loads(self.getOrDefault(self.stats))

    def edges(self, feature: str) -> list[float]:
        return self.fitted()[feature]["edges"]

    def bin_column(self, feature: str, value: Column | None = None) -> Column:
        value = F.col(feature).cast("double") if value is None else value
        return bin_of(value, self.edges(feature))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        st = self.fitted()
        cols = {}
        for feature in self.getOrDefault(self.inputCols):
            woe = {int(b["bin"]): b["woe"] for b in st[feature]["bins"]}
            lookup = F.create_map(*[x for b, w in sorted(woe.items())
                                    for x in (F.lit(b), F.lit(float(w)))])
            cols[f"{feature}_woe"] = F.coalesce(F.element_at(lookup, self.bin_column(feature)),
                                                F.lit(0.0))
        return dataset.withColumns(cols)

    def bin_rows(self) -> list[tuple]:
        rows = []
        for feature in self.getOrDefault(self.inputCols):
            for b in self.fitted()[feature]["bins"]:
                rows.append((feature, int(b["bin"]), b["lower"], b["upper"], b["customers"],
                             b["events"], b["events"] / b["customers"], b["non_events"],
                             b["event_share"], b["non_event_share"], b["woe"], b["iv_part"]))
        return rows

    def bin_table(self, spark: SparkSession) -> DataFrame:
        """One row per feature and bin with counts, shares, WoE and IV part."""
        schema = ("feature string, bin int, lower double, upper double, customers bigint, "
                  "events bigint, event_rate double, non_events bigint, event_share double, "
                  "non_event_share double, woe double, iv_part double")
        return spark.createDataFrame(self.bin_rows(), schema)


class WoeEncoder(Estimator, HasInputCols, HasLabelCol, DefaultParamsReadable,
                 DefaultParamsWritable):
    """Fits monotonic bins and their WoE against a 0/1 label."""

    maxBins = Param(Params._dummy(), "maxBins", "finest quantile bin count tried",
                    typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, inputCols=None, labelCol="is_high_risk", maxBins=MAX_BINS):
        super().__init__()
        self._setDefault(labelCol="is_high_risk", maxBins=MAX_BINS)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> WoeModel:
        feats = self.getOrDefault(self.inputCols)
        label = self.getOrDefault(self.labelCol)
        fracs = candidate_fractions(self.getOrDefault(self.maxBins))
        long_df = dataset.select(F.col(label).cast("int").alias("_y"), *[
            F.col(c).cast("double").alias(c) for c in feats]).unpivot(
            ["_y"], list(feats), "feature", "value")
        long_df = long_df.withColumn("value", F.when(~F.isnan("value"), F.col("value")))
        q = exact_quantiles(long_df, "value", [float(f) for f in fracs], ["feature"]).collect()
        by_p = {(r["feature"], r["p"]): r["quantile"] for r in q}
        edges_by_q: dict[str, dict[int, list[float]]] = {}
        fine: dict[str, list[float]] = {}
        for feature in feats:
            cands = {}
            for qn in range(MIN_BINS, self.getOrDefault(self.maxBins) + 1):
                vals = [by_p.get((feature, float(Fraction(i, qn)))) for i in range(1, qn)]
                if all(v is not None for v in vals):
                    cands[qn] = sorted(set(vals))
            edges_by_q[feature] = cands
            fine[feature] = sorted({e for es in cands.values() for e in es})

        # One pass: customers and events per fine bin of every feature.
        fine_bin = F.lit(0)
        for feature in feats:
            fine_bin = F.when(F.col("feature") == feature,
                              bin_of(F.col("value"), fine[feature])).otherwise(fine_bin)
        counts = (long_df.withColumn("_fb", fine_bin).groupBy("feature", "_fb")
                  .agg(F.count(F.lit(1)).alias("n"), F.sum("_y").alias("ev")).collect())
        fine_counts: dict[str, dict[int, tuple[int, int]]] = {f: {} for f in feats}
        for r in counts:
            fine_counts[r["feature"]][int(r["_fb"])] = (int(r["n"]), int(r["ev"] or 0))

        stats = {}
        for feature in feats:
            chosen = _choose(edges_by_q[feature], fine[feature], fine_counts[feature])
            stats[feature] = _bin_stats(chosen, fine[feature], fine_counts[feature])
        return WoeModel(inputCols=list(feats), stats=json.dumps(stats))


def _bin_stats(edges: list[float], fine_edges: list[float],
               fine_counts: dict[int, tuple[int, int]]) -> dict:
    """Counts, shares, WoE and IV part of each bin of the chosen edges."""
    edge_set = set(edges)
    bins = {}
    k = 1
    for j in range(1, len(fine_edges) + 2):
        n, ev = fine_counts.get(j, (0, 0))
        acc = bins.setdefault(k, [0, 0])
        acc[0] += n
        acc[1] += ev
        if j <= len(fine_edges) and fine_edges[j - 1] in edge_set:
            k += 1
    if 0 in fine_counts:
        bins[0] = list(fine_counts[0])
    total_ev = sum(ev for n, ev in bins.values())
    total_non = sum(n - ev for n, ev in bins.values())
    out = []
    for b in sorted(bins):
        n, ev = bins[b]
        if n == 0:
            continue
        es = ev / total_ev if total_ev else 0.0
        ns = (n - ev) / total_non if total_non else 0.0
        woe = math.log(es / ns) if es > 0 and ns > 0 else 0.0
        lower = None if b <= 1 else edges[b - 2]
        upper = None if b == 0 or b > len(edges) else edges[b - 1]
        out.append({"bin": b, "lower": lower, "upper": upper, "customers": n, "events": ev,
                    "non_events": n - ev, "event_share": es, "non_event_share": ns, "woe": woe,
                    "iv_part": (es - ns) * woe})
    return {"edges": edges, "bins": out}


def monotonic_bins(model: WoeModel, spark: SparkSession) -> DataFrame:
    return model.bin_table(spark).select("feature", "bin", "lower", "upper", "customers",
                                         "events", "event_rate")


def woe_table(model: WoeModel, spark: SparkSession) -> DataFrame:
    return model.bin_table(spark).select("feature", "bin", "events", "non_events",
                                         "event_share", "non_event_share", "woe", "iv_part")


def information_value(model: WoeModel, spark: SparkSession) -> DataFrame:
    return (model.bin_table(spark).groupBy("feature")
            .agg(F.sum("iv_part").alias("iv"), F.count(F.lit(1)).cast("int").alias("bins")))
