"""RFM segmentation: k-means on standardised recency, frequency and monetary
total, and the cluster risk profile behind the alternative proxy label.

Spark ML's ``KMeans`` (k-means|| initialisation) runs from ten seeds and the
lowest-cost fit wins.  Its centres are then refined with Lloyd passes written
as DataFrame aggregates (assign to the nearest centre, average per cluster)
until the assignment is a fixed point: every customer's centre is its
nearest and every centre is its members' mean.  Each pass is one
map-side-combined aggregate over the customers; only k centres reach the
driver.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskspark.session import checkpointed
from riskspark.operators.preprocessing import PopulationScaler, PopulationScalerModel

RFM = ["recency", "frequency", "monetary_total"]
K = 3
STARTS = 10
SEED = 42
PARALLEL_STARTS = 4


def nearest(centres: Sequence[Sequence[float]], cols: Sequence[str]) -> Column:
    """Index of the nearest centre (squared Euclidean), ties to the lower index."""
    dists = []
    for c in centres:
        d = F.lit(0.0)
        for x, v in zip(cols, c):
            d = d + F.pow(F.col(x) - F.lit(float(v)), 2)
        dists.append(d)
    arr = F.array(*dists)
    return (F.array_position(arr, F.array_min(arr)) - 1).cast("int")


def _means(df: DataFrame, assign: Column, cols: Sequence[str]) -> dict[int, list[float]]:
    rows = df.groupBy(assign.alias("_c")).agg(*[F.avg(c).alias(c) for c in cols]).collect()
    return {int(r["_c"]): [float(r[c]) for c in cols] for r in rows}


def kmeans_fixed_point(scaled: DataFrame, cols: Sequence[str], k: int = K, starts: int = STARTS,
                       seed: int = SEED, parallelism: int = PARALLEL_STARTS) -> list[list[float]]:
    """Centres of the best of ``starts`` k-means fits (lowest cost, earliest
    seed on a tie), refined to a fixed point.  The starts are independent
    Spark jobs and are submitted from a few threads at once."""
    vec = VectorAssembler(inputCols=list(cols), outputCol="_v").transform(scaled)

    def fit(s: int) -> tuple[float, int, list[list[float]]]:
        model = KMeans(featuresCol="_v", k=k, seed=seed + s, maxIter=300, tol=0.0).fit(vec)
        return (model.summary.trainingCost, s, [list(map(float, c)) for c in model.clusterCenters()])

    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, starts))) as pool:
        fits = list(pool.map(fit, range(starts)))
    centres = min(fits)[2]
    # Each pass lowers the cost over finitely many assignments, so it ends.
    settled = False
    while not settled:
        means = _means(scaled, nearest(centres, cols), cols)
        new = [means[i] for i in sorted(means)]  # a cluster left empty is dropped
        settled = len(new) == len(centres) and all(
            abs(a - b) <= 1e-12 * max(1.0, abs(b)) for n, c in zip(new, centres)
            for a, b in zip(n, c))
        centres = new
    return centres


def cluster_scores(profile: DataFrame) -> DataFrame:
    """risk = r/max(r) - f/max(f) - m/max(m) over cluster means; a term whose
    maximum is 0 counts 0.  The profile has one row per cluster, so the
    window below spans at most k rows."""
    everything = Window.partitionBy()
    score = F.lit(0.0)
    for c, sign in (("recency_mean", 1.0), ("frequency_mean", -1.0),
                    ("monetary_total_mean", -1.0)):
        top = F.max(c).over(everything)
        term = F.when(top == 0, F.lit(0.0)).otherwise(F.col(c) / top)
        score = score + F.lit(sign) * term
    return profile.withColumn("risk_score", score)


def profile(assigned: DataFrame, cluster_col: str = "cluster") -> DataFrame:
    """Per cluster: customers, means of the unscaled features, risk score and
    the riskiest cluster (highest score, ties to the lowest id)."""
    prof = assigned.groupBy(cluster_col).agg(
        F.count(F.lit(1)).alias("customers"),
        *[F.avg(c).alias(f"{c}_mean") for c in RFM])
    scored = cluster_scores(prof)
    top = F.row_number().over(Window.orderBy(F.col("risk_score").desc(), F.col(cluster_col)))
    return scored.withColumn("is_riskiest", top == 1).select(
        F.col(cluster_col).cast("int").alias("cluster"), F.col("customers").cast("bigint"),
        "recency_mean", "frequency_mean", "monetary_total_mean", "risk_score", "is_riskiest")


class Segmentation:
    """A fitted segmentation: the scaler and the centres, ids ordered by
    cluster risk score (0 is the riskiest)."""

    def __init__(self, scaler: PopulationScalerModel, centres: list[list[float]]):
        self.scaler = scaler
        self.centres = centres

    @property
    def scaled_cols(self) -> list[str]:
        return [f"{c}_scaled" for c in RFM]

    def assign(self, rfm: DataFrame) -> DataFrame:
        scaled = self.scaler.transform(complete(rfm))
        return scaled.withColumn("cluster", nearest(self.centres, self.scaled_cols))

    def save(self, spark: SparkSession, path: str) -> None:
        self.scaler.write().save(f"{path}/scaler")
        spark.createDataFrame([(json.dumps(self.centres),)], "centres string") \
            .write.mode("errorifexists").json(f"{path}/centres")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Segmentation":
        scaler = PopulationScalerModel.load(f"{path}/scaler")
        centres = json.loads(spark.read.json(f"{path}/centres").first()["centres"])
        return cls(scaler, centres)


def complete(rfm: DataFrame) -> DataFrame:
    cond = F.lit(True)
    for c in RFM:
        cond = cond & F.col(c).isNotNull()
    return rfm.where(cond)


def fit_segmentation(rfm: DataFrame, k: int = K, starts: int = STARTS,
                     seed: int = SEED) -> Segmentation:
    """Scale, cluster, refine and renumber clusters by risk score (highest
    first)."""
    rows = complete(rfm)
    scaler = PopulationScaler(inputCols=RFM).fit(rows)
    scaled = checkpointed(scaler.transform(rows))
    cols = [f"{c}_scaled" for c in RFM]
    centres = kmeans_fixed_point(scaled, cols, k, starts, seed)
    assigned = scaled.withColumn("cluster", nearest(centres, cols))
    order = [r["cluster"] for r in profile(assigned).orderBy(
        F.col("risk_score").desc(), "cluster").select("cluster").collect()]
    return Segmentation(scaler, [centres[i] for i in order])
