"""Feature transformers as ``pyspark.ml`` estimators and models.

Each estimator fits a few numbers or category lists per column with
distributed aggregates (only those small fitted values reach the driver) and
each model applies them as plain column expressions.  All of them save and
load with ``pyspark.ml`` persistence, alone or inside a ``Pipeline``.

They replace Spark's own stages where those differ from the required
definitions: ``Imputer`` uses an approximate median, and ``StandardScaler``
divides by the sample deviation and does not centre by default.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Pipeline, PipelineModel, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCol, HasOutputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from riskspark.functions.stats import exact_quantiles, unpivot_values


class _HasStats(Params):
    stats = Param(Params._dummy(), "stats", "fitted statistics as JSON",
                  typeConverter=TypeConverters.toString)

    def fitted(self) -> dict:
        return json.loads(self.getOrDefault(self.stats))


def _outputs(stage, default_suffix: str = "") -> list[str]:
    ins = stage.getOrDefault(stage.inputCols)
    if stage.isDefined(stage.outputCols) and stage.getOrDefault(stage.outputCols):
        return stage.getOrDefault(stage.outputCols)
    return [c + default_suffix for c in ins]


def _num(df: DataFrame, name: str) -> Column:
    c = F.col(name).cast("double")
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return F.when(~F.isnan(c), c)
    return c


class MedianImputerModel(Model, HasInputCols, HasOutputCols, _HasStats,
                         DefaultParamsReadable, DefaultParamsWritable):
    """Replaces null and NaN with the fitted median; other values unchanged."""

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None, stats=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        med = self.fitted()
        outs = _outputs(self)
        return dataset.withColumns({
            o: F.coalesce(_num(dataset, c), F.lit(med.get(c)).cast("double"))
            for c, o in zip(self.getOrDefault(self.inputCols), outs)})


class MedianImputer(Estimator, HasInputCols, HasOutputCols, DefaultParamsReadable,
                    DefaultParamsWritable):
    """Median imputation with the exact, linearly interpolated median of each
    column's non-null, non-NaN values (median of {1, 2, 3, 10} is 2.5)."""

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> MedianImputerModel:
        cols = self.getOrDefault(self.inputCols)
        q = exact_quantiles(unpivot_values(dataset, cols), "value", [0.5], ["column_name"])
        med = {r["column_name"]: r["quantile"] for r in q.collect()}
        kw = {"outputCols": self.getOrDefault(self.outputCols)} if self.isSet(self.outputCols) else {}
        return MedianImputerModel(inputCols=cols, stats=json.dumps(med), **kw)


class ModeImputerModel(Model, HasInputCols, HasOutputCols, _HasStats,
                       DefaultParamsReadable, DefaultParamsWritable):
    """Replaces null with the fitted most frequent value."""

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None, stats=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        mode = self.fitted()
        outs = _outputs(self)
        return dataset.withColumns({
            o: F.coalesce(F.col(c), F.lit(mode.get(c)).cast("string"))
            for c, o in zip(self.getOrDefault(self.inputCols), outs)})


def most_frequent(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, value): the most frequent non-null value of each column,
    ties to the smallest by code point.  Two map-side combined aggregates over
    the value counts, never one task per whole column."""
    long_df = df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot(
        [], list(cols), "column_name", "value")
    vc = (long_df.where(F.col("value").isNotNull())
          .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n")))
    top = vc.groupBy("column_name").agg(F.max("_n").alias("_top"))
    best = vc.join(F.broadcast(top), "column_name").where(F.col("_n") == F.col("_top"))
    return best.groupBy("column_name").agg(F.min("value").alias("value"))


class ModeImputer(Estimator, HasInputCols, HasOutputCols, DefaultParamsReadable,
                  DefaultParamsWritable):
    """Most-frequent imputation of categorical columns (exact text)."""

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> ModeImputerModel:
        cols = self.getOrDefault(self.inputCols)
        mode = {r["column_name"]: r["value"] for r in most_frequent(dataset, cols).collect()}
        kw = {"outputCols": self.getOrDefault(self.outputCols)} if self.isSet(self.outputCols) else {}
        return ModeImputerModel(inputCols=cols, stats=json.dumps(mode), **kw)


class PopulationScalerModel(Model, HasInputCols, HasOutputCols, _HasStats,
                            DefaultParamsReadable, DefaultParamsWritable):
    """(x - mean) / population deviation; a constant column gives 0 and a
    null stays null."""

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None, stats=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        st = self.fitted()
        outs = _outputs(self, "_scaled")
        cols = {}
        for c, o in zip(self.getOrDefault(self.inputCols), outs):
            mean, sd = st[c]
            x = _num(dataset, c)
            if mean is None:
                cols[o] = F.lit(None).cast("double")
            elif not sd:
                cols[o] = F.when(x.isNotNull(), F.lit(0.0))
            else:
                cols[o] = (x - F.lit(mean)) / F.lit(sd)
        return dataset.withColumns(cols)


class PopulationScaler(Estimator, HasInputCols, HasOutputCols, DefaultParamsReadable,
                       DefaultParamsWritable):
    """Standardisation to zero mean and unit population deviation."""

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> PopulationScalerModel:
        cols = self.getOrDefault(self.inputCols)
        row = dataset.agg(*[a for c in cols for a in (
            F.avg(_num(dataset, c)).alias(f"m_{c}"),
            F.stddev_pop(_num(dataset, c)).alias(f"s_{c}"))]).first()
        st = {c: [row[f"m_{c}"], row[f"s_{c}"]] for c in cols}
        kw = {"outputCols": self.getOrDefault(self.outputCols)} if self.isSet(self.outputCols) else {}
        return PopulationScalerModel(inputCols=cols, stats=json.dumps(st), **kw)


class OneHotModel(Model, HasInputCols, HasOutputCols, _HasStats,
                  DefaultParamsReadable, DefaultParamsWritable):
    """One slot per fitted category; null or unseen values give all zeros."""

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None, stats=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cats = self.fitted()
        outs = _outputs(self, "_vec")
        cols = {}
        for c, o in zip(self.getOrDefault(self.inputCols), outs):
            values = cats[c]
            if not values:
                cols[o] = F.array().cast("array<double>")
                continue
            # A literal comparison per slot stays in generated code; a lambda
            # over the slots would be interpreted row by row.
            cols[o] = F.array(*[F.when(F.col(c) == F.lit(v), F.lit(1.0)).otherwise(F.lit(0.0))
                                for v in values])
        return dataset.withColumns(cols)


# Upper bound on the categories of all one-hot columns together.
MAX_CATEGORIES = 10_000


def _code_point_key(value: str) -> list[int]:
    return [ord(ch) for ch in value]


def _category_counts(df: DataFrame, cols: Sequence[str]) -> list:
    """(column_name, value, count) of every non-null value.  The category lists are the
    model; they are fetched only up to a fixed bound, beyond which fitting fails, so that
    an identifier column cannot flood the driver."""
    long_df = df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot(
        [], list(cols), "column_name", "value")
    counts = (long_df.where(F.col("value").isNotNull()).groupBy("column_name", "value").count()
              .limit(MAX_CATEGORIES + 1).collect())
    if len(counts) > MAX_CATEGORIES:
        raise ValueError(f"more than {MAX_CATEGORIES} categories in {cols}; "
                         "one-hot encoding needs a low-cardinality column")
    return counts


class OneHot(Estimator, HasInputCols, HasOutputCols, DefaultParamsReadable,
             DefaultParamsWritable):
    """One-hot encoding over the distinct non-null values seen in fitting,
    ordered by code point; case, blanks and Unicode make distinct slots."""

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> OneHotModel:
        cols = self.getOrDefault(self.inputCols)
        cats = {c: [] for c in cols}
        for r in _category_counts(dataset, cols):
            cats[r["column_name"]].append(r["value"])
        cats = {c: sorted(v, key=_code_point_key) for c, v in cats.items()}
        kw = {"outputCols": self.getOrDefault(self.outputCols)} if self.isSet(self.outputCols) else {}
        return OneHotModel(inputCols=cols, stats=json.dumps(cats), **kw)


class ArrayAssembler(Transformer, HasInputCols, HasOutputCol, DefaultParamsReadable,
                     DefaultParamsWritable):
    """Concatenates numeric and array<double> columns into one array<double>."""

    @keyword_only
    def __init__(self, inputCols=None, outputCol=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        parts = []
        for c in self.getOrDefault(self.inputCols):
            if dataset.schema[c].dataType.typeName() == "array":
                parts.append(F.col(c).cast("array<double>"))
            else:
                parts.append(F.array(F.col(c).cast("double")))
        return dataset.withColumn(self.getOrDefault(self.outputCol), F.concat(*parts))


NUMERIC_FEATURES = ["recency", "frequency", "total_amount", "avg_amount", "std_amount",
                    "transaction_count", "transaction_hour", "transaction_day"]
CATEGORICAL_FEATURES = ["product_category", "channel_id", "provider_id"]


def _prefixed(prefix: str, cols: Sequence[str]) -> list[str]:
    return [f"_{prefix}_{c}" for c in cols]


def feature_pipeline(numeric: Sequence[str] = NUMERIC_FEATURES,
                     categorical: Sequence[str] = CATEGORICAL_FEATURES,
                     output: str = "features") -> Pipeline:
    """Median imputation then population scaling of the numeric columns,
    most-frequent imputation then one-hot encoding of the categorical ones,
    assembled in that order into one array<double>."""
    num_imp, num_scaled = _prefixed("imp", numeric), _prefixed("sc", numeric)
    cat_imp, cat_vec = _prefixed("imp", categorical), _prefixed("oh", categorical)
    return Pipeline(stages=[
        MedianImputer(inputCols=list(numeric), outputCols=num_imp),
        PopulationScaler(inputCols=num_imp, outputCols=num_scaled),
        ModeImputer(inputCols=list(categorical), outputCols=cat_imp),
        OneHot(inputCols=cat_imp, outputCols=cat_vec),
        ArrayAssembler(inputCols=num_scaled + cat_vec, outputCol=output),
    ])


def _scale_after_imputation(row, c: str, median: float | None) -> list[float | None]:
    """Mean and population deviation of a column once its missing values are the median."""
    n, missing = row[f"n_{c}"], row["_rows"] - row[f"n_{c}"]
    if not n:
        return [None, None]
    if row[f"low_{c}"] == row[f"high_{c}"]:
        return [median, 0.0]
    rows, gap = n + missing, median - row[f"mean_{c}"]
    variance = (row[f"var_{c}"] * n + gap * gap * n * missing / rows) / rows
    return [row[f"mean_{c}"] + gap * missing / rows, math.sqrt(variance)]


def fit_feature_pipeline(df: DataFrame, numeric: Sequence[str] = NUMERIC_FEATURES,
                         categorical: Sequence[str] = CATEGORICAL_FEATURES,
                         output: str = "features") -> PipelineModel:
    """What ``feature_pipeline(...).fit(df)`` gives, in fewer passes over the rows.

    Fitted one after another, each stage reads the table again, transformed by those
    before it.  Here the scaler follows from the moments of the present values and the
    number of missing ones, and one table of value counts gives both the most
    frequent values and the categories.  Each pass reads only the columns it needs.
    """
    quantiles = exact_quantiles(unpivot_values(df, numeric), "value", [0.5], ["column_name"])
    medians = {r["column_name"]: r["quantile"] for r in quantiles.collect()}
    aggregates = [F.count(F.lit(1)).alias("_rows")]
    for c in numeric:
        x = _num(df, c)
        aggregates += [F.count(x).alias(f"n_{c}"), F.avg(x).alias(f"mean_{c}"),
                       F.var_pop(x).alias(f"var_{c}"), F.min(x).alias(f"low_{c}"),
                       F.max(x).alias(f"high_{c}")]
    row = df.agg(*aggregates).first()
    scales = {f"_imp_{c}": _scale_after_imputation(row, c, medians.get(c)) for c in numeric}

    counts: dict[str, dict[str, int]] = {c: {} for c in categorical}
    for r in _category_counts(df, categorical):
        counts[r["column_name"]][r["value"]] = r["count"]
    modes = {c: min(found, key=lambda v: (-found[v], _code_point_key(v)))
             for c, found in counts.items() if found}
    categories = {f"_imp_{c}": sorted(found, key=_code_point_key) for c, found in counts.items()}

    num_imp, num_scaled = _prefixed("imp", numeric), _prefixed("sc", numeric)
    cat_imp, cat_vec = _prefixed("imp", categorical), _prefixed("oh", categorical)
    return PipelineModel([
        MedianImputerModel(inputCols=list(numeric), outputCols=num_imp, stats=json.dumps(medians)),
        PopulationScalerModel(inputCols=num_imp, outputCols=num_scaled, stats=json.dumps(scales)),
        ModeImputerModel(inputCols=list(categorical), outputCols=cat_imp, stats=json.dumps(modes)),
        OneHotModel(inputCols=cat_imp, outputCols=cat_vec, stats=json.dumps(categories)),
        ArrayAssembler(inputCols=num_scaled + cat_vec, outputCol=output),
    ])


def load_feature_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
