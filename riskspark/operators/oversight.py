"""What auditors and risk officers ask of a scoring model: why a customer got a
score, where to set the cut-off, whom the model gets wrong, and whether the requests
still look like the customers it learned from."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskspark.functions.columns import nan_to_null
from riskspark.functions.stats import quantile_columns
from riskspark.operators.customer import CUSTOMER, SCORE_DECIMALS
from riskspark.operators.scoring import PROBABILITY_DECIMALS, RegistryLogisticModel
from riskspark.session import checkpointed

GROUP_ATTRIBUTES = ("product_category", "channel_id", "provider_id")
DECILES = [k / 10 for k in range(1, 10)]
DRIFT_DECIMALS = 2
# A share counts as at least this much, so that an empty bin has a finite drift.
LEAST_SHARE = 0.0001


def contributions(customers: DataFrame, model: RegistryLogisticModel) -> DataFrame:
    """How much each feature moves a customer's log-odds away from the average customer.

    One row per customer and model feature: ``feature_value``, ``contribution``
    (coefficient times the distance from the mean) and ``reason_rank`` (1 raises the
    risk most; ties by feature name).  Customers without a recency are left out.
    The means are the only thing computed over all customers; ranks are worked out
    inside each row.
    """
    kept = checkpointed(customers.where(F.col("recency").isNotNull()))
    weights = dict(zip(model.getOrDefault(model.featureNames), model.getOrDefault(model.coefficients)))
    means = kept.agg(*[F.avg(n).alias(n) for n in weights]).first()
    parts = kept.select(CUSTOMER, *weights, *[
        (F.lit(w) * (F.col(n) - F.lit(means[n]).cast("double"))).alias(f"_by_{n}") for n, w in weights.items()])

    def rank(name: str) -> Column:
        own = F.round(f"_by_{name}", SCORE_DECIMALS)
        ahead = [(F.round(f"_by_{n}", SCORE_DECIMALS) >= own) if n < name else (F.round(f"_by_{n}", SCORE_DECIMALS) > own)
                 for n in weights if n != name]
        return sum((a.cast("int") for a in ahead), F.lit(1))

    reasons = [F.struct(F.lit(n).alias("feature"), F.col(n).cast("double").alias("feature_value"),
                        F.col(f"_by_{n}").alias("contribution"), rank(n).alias("reason_rank")) for n in weights]
    return parts.select(CUSTOMER, F.explode(F.array(*reasons)).alias("_r")).select(CUSTOMER, "_r.*")


def cutoffs(scored: DataFrame) -> DataFrame:
    """What each possible approval cut-off would do.

    ``scored`` has ``risk_probability`` and the true ``is_high_risk``.  Customers
    whose probability, rounded to four decimals, lies below ``cutoff`` are approved.
    """
    p = F.bround("risk_probability", PROBABILITY_DECIMALS).cast(f"decimal({PROBABILITY_DECIMALS + 1},{PROBABILITY_DECIMALS})")
    at = scored.groupBy(p.alias("cutoff")).agg(
        F.count("*").alias("_n"), F.count_if(F.col("is_high_risk") == 1).alias("_high"))
    # Four decimals allow 10,001 cut-offs at most, so one ordered window serves any number of customers.
    below = Window.partitionBy().orderBy("cutoff").rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.partitionBy()
    before = lambda name: F.coalesce(F.sum(name).over(below), F.lit(0))
    counted = at.select("cutoff", before("_n").alias("approved_customers"), before("_high").alias("approved_high_risk"),
                        F.sum("_n").over(everyone).alias("_all"),
                        F.sum(F.col("_n") - F.col("_high")).over(everyone).alias("_low"))
    approved_low = F.col("approved_customers") - F.col("approved_high_risk")
    return counted.select(
        "cutoff", "approved_customers", "approved_high_risk", (F.col("_low") - approved_low).alias("refused_low_risk"),
        (F.col("approved_customers") / F.col("_all")).alias("approval_rate"),
        F.try_divide("approved_high_risk", "approved_customers").alias("approved_risk_rate"))


def _tidy(name: str) -> Column:
    """A value without stray spellings: no-break spaces, outer blanks and capitals."""
    plain = F.trim(F.translate(name, "\u00a0", "_"))
    return F.translate(plain, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def main_values(tx: DataFrame, attributes: Sequence[str] = GROUP_ATTRIBUTES) -> DataFrame:
    """Each customer's most frequent value of every attribute, the smallest on a tie
    and null without any.  Rows are first counted by all attributes at once, so what
    is counted again for each attribute no longer grows with the history."""
    combined = (tx.where(F.col(CUSTOMER).isNotNull())
                .groupBy(CUSTOMER, *[_tidy(a).alias(a) for a in attributes]).agg(F.count("*").alias("_n")))
    counts = (combined.unpivot([CUSTOMER, "_n"], list(attributes), "attribute", "value")
              .groupBy(CUSTOMER, "attribute", "value").agg(F.sum("_n").alias("_n")))
    best = lambda a: F.min(F.when((F.col("attribute") == a) & F.col("value").isNotNull(),
                                  F.struct(-F.col("_n"), F.col("value"))))["value"]
    return counts.groupBy(CUSTOMER).agg(*[best(a).alias(a) for a in attributes])


def group_errors(scored: DataFrame, tx: DataFrame, attributes: Sequence[str] = GROUP_ATTRIBUTES) -> DataFrame:
    """False alarms and misses of the model by the customers' main values.

    ``scored`` has customer_id, the true ``is_high_risk`` and ``flagged``.  One row
    per attribute and value; a rate without customers to measure it on is null.
    """
    wide = scored.join(main_values(tx, attributes), CUSTOMER, "left")
    long = wide.unpivot(["is_high_risk", "flagged"], list(attributes), "attribute", "group_value")
    high, flagged = F.col("is_high_risk") == 1, F.col("flagged")
    counts = long.groupBy("attribute", "group_value").agg(
        F.count("*").alias("customers"), F.count_if(high).alias("high_risk_customers"),
        F.count_if(flagged).alias("flagged_customers"),
        F.count_if(flagged & ~high).alias("_alarms"), F.count_if(~flagged & high).alias("_misses"))
    return counts.select(
        "attribute", "group_value", "customers", "high_risk_customers", "flagged_customers",
        F.try_divide("_alarms", F.col("customers") - F.col("high_risk_customers")).alias("false_alarm_rate"),
        F.try_divide("_misses", "high_risk_customers").alias("miss_rate"))


def feature_drift(customers: DataFrame, requests: DataFrame, features: Sequence[str]) -> DataFrame:
    """Population stability of each feature: requests against the customers.

    Bins end at the customers' deciles (rounded to two decimals, equal ones merged);
    the outer bins are open.  One row per feature and bin, empty bins included, with
    both shares, their drift and the feature's sum.  Missing values are left out.
    """
    customers = checkpointed(customers.select(*features))
    edges: dict[str, list[float]] = {f: [] for f in features}
    # Nine numbers a feature.
    deciles = quantile_columns(customers, features, DECILES).select(
        "column_name", F.round("quantile", DRIFT_DECIMALS).alias("edge")).distinct().orderBy("column_name", "edge")
    for row in deciles.collect():
        edges[row.column_name].append(row.edge)

    bin_of = F.lit(1)
    for name, ends in edges.items():
        above = sum(((F.round("value", DRIFT_DECIMALS) > e).cast("int") for e in ends), F.lit(1))
        bin_of = F.when(F.col("feature") == name, above).otherwise(bin_of)

    def counted(df: DataFrame, name: str) -> DataFrame:
        values = df.select(*[nan_to_null(F.col(f).cast("double")).alias(f) for f in features])
        return (values.unpivot([], list(features), "feature", "value").where("value is not null")
                .groupBy("feature", bin_of.alias("bin")).agg(F.count("*").alias(name)))

    bins = customers.sparkSession.createDataFrame(
        [(f, i + 1, ([None] + ends)[i], (ends + [None])[i]) for f, ends in edges.items() for i in range(len(ends) + 1)],
        "feature string, bin int, lower double, upper double")
    found = (bins.join(counted(customers, "_customers"), ["feature", "bin"], "left")
             .join(counted(requests, "_requests"), ["feature", "bin"], "left"))
    of_feature = Window.partitionBy("feature")
    share = lambda name: F.coalesce(F.try_divide(F.coalesce(name, F.lit(0)), F.sum(name).over(of_feature)), F.lit(0.0))
    shares = found.select("feature", "bin", "lower", "upper", share("_customers").alias("customer_share"),
                          share("_requests").alias("request_share"))
    c, r = (F.greatest(n, F.lit(LEAST_SHARE)) for n in ("customer_share", "request_share"))
    drifts = shares.withColumn("drift", (r - c) * F.log(r / c))
    return drifts.withColumn("feature_drift", F.sum("drift").over(of_feature))
