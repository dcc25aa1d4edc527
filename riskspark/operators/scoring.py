"""Scoring customers and requests with a logistic model from the registry.

The model is a handful of numbers, so scoring is a projection: the
probability is a generated-code expression over the feature columns, with no
shuffle, no Python UDF and no model broadcast beyond the literals.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.functions.columns import logistic_probability
from riskspark.sources.registry import LogisticSpec

FLAG_THRESHOLD = 0.5
PROBABILITY_DECIMALS = 4


class RegistryLogisticModel(Transformer, DefaultParamsWritable, DefaultParamsReadable):
    """A fitted logistic model that saves and loads with ``pyspark.ml``
    persistence.  ``transform`` adds ``risk_probability`` (unrounded) and
    ``model_version``."""

    featureNames = Param(Params._dummy(), "featureNames", "features in coefficient order",
                         typeConverter=TypeConverters.toListString)
    coefficients = Param(Params._dummy(), "coefficients", "weights in feature order",
                         typeConverter=TypeConverters.toListFloat)
    intercept = Param(Params._dummy(), "intercept", "intercept",
                      typeConverter=TypeConverters.toFloat)
    version = Param(Params._dummy(), "version", "model version (run id)",
                    typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, featureNames=None, coefficients=None, intercept=None, version=None):
        super().__init__()
        self._set(**self._input_kwargs)

    @classmethod
    def from_spec(cls, spec: LogisticSpec) -> "RegistryLogisticModel":
        return cls(featureNames=list(spec.feature_names), coefficients=list(spec.coefficients),
                   intercept=spec.intercept, version=spec.run_id)

    def probability(self):
        names = self.getOrDefault(self.featureNames)
        return logistic_probability([F.col(n) for n in names],
                                    self.getOrDefault(self.coefficients),
                                    self.getOrDefault(self.intercept))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns({
            "risk_probability": self.probability(),
            "model_version": F.lit(self.getOrDefault(self.version)),
        })


def with_flags(scored: DataFrame) -> DataFrame:
    """Flag on the unrounded probability, then round half-to-even to 4
    decimals and name the level; null probability gives null flag and level."""
    p = F.col("risk_probability")
    flag = F.when(p.isNotNull(), (p >= F.lit(FLAG_THRESHOLD)).cast("int"))
    level = F.when(flag == 1, F.lit("high")).when(flag == 0, F.lit("low"))
    return scored.withColumns({
        "is_high_risk": flag,
        "risk_level": level,
        "risk_probability": F.bround(p, PROBABILITY_DECIMALS),
    })


def score_requests(valid: DataFrame, model: RegistryLogisticModel) -> DataFrame:
    """Score validated requests: flag, rounded probability, level, version."""
    scored = with_flags(model.transform(valid))
    return scored.select("request_id", "customer_id", "is_high_risk", "risk_probability",
                         "risk_level", "model_version")


def score_customers(rfm: DataFrame, model: RegistryLogisticModel) -> DataFrame:
    """Score every customer from recency, frequency and monetary total."""
    scored = with_flags(model.transform(rfm))
    return scored.select("customer_id", "recency", "frequency", "monetary_total",
                         "risk_probability", "is_high_risk", "risk_level", "model_version")
