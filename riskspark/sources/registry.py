"""The model registry: fitted runs with their coefficients and status."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


class NoScorableModel(RuntimeError):
    """No promoted run carries an intercept and coefficients."""


@dataclass(frozen=True)
class LogisticSpec:
    """A logistic model as the registry stores it."""

    run_id: str
    model_type: str
    trained_at: datetime | None
    feature_names: tuple[str, ...]
    intercept: float
    coefficients: tuple[float, ...]

    @property
    def version(self) -> str:
        return self.run_id


def scorable(registry: DataFrame) -> DataFrame:
    """Rows that can be scored from the table alone (forest rows carry no trees)."""
    return registry.where(F.col("intercept").isNotNull() & F.col("coefficients").isNotNull())


def current_model_row(registry: DataFrame) -> DataFrame:
    """The model scoring must use: the latest promoted scorable run; a tie on
    trained_at goes to the greater run_id.  One row, or none."""
    promoted = scorable(registry).where(F.col("status") == "promoted")
    order = Window.orderBy(F.col("trained_at").desc(), F.col("run_id").desc())
    # The registry holds one row per training run: a tiny table.
    ranked = promoted.withColumn("_rank", F.row_number().over(order))
    return ranked.where(F.col("_rank") == 1).select(
        "run_id", "model_type", "trained_at", "feature_names", "intercept", "coefficients",
        F.col("run_id").alias("model_version"))


def _spec(row) -> LogisticSpec:
    return LogisticSpec(row["run_id"], row["model_type"], row["trained_at"],
                        tuple(row["feature_names"]), float(row["intercept"]),
                        tuple(float(c) for c in row["coefficients"]))


def current_model(registry: DataFrame) -> LogisticSpec:
    """Fetch the current model's parameters (a handful of numbers) or fail;
    scoring never falls back to a stand-in model."""
    rows = current_model_row(registry).collect()
    if not rows:
        raise NoScorableModel("no promoted model with an intercept and coefficients")
    return _spec(rows[0])


def scorable_models(registry: DataFrame) -> list[LogisticSpec]:
    """Every scorable run, any status (for side-by-side comparison)."""
    return [_spec(r) for r in scorable(registry).orderBy("run_id").collect()]
