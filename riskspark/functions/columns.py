"""Column-level building blocks.  All are built-in Spark expressions, so they
stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def nan_to_null(col: Column | str) -> Column:
    """Treat a floating NaN as missing, as the profiling and feature rules do."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c)


def elapsed_whole_days(later: Column, earlier: Column) -> Column:
    """Floor of (later - earlier) in days, so two hours before gives -1.

    ``datediff`` counts calendar-day boundaries and ``timestampdiff(DAY)``
    truncates toward zero; neither matches floored elapsed time.  Both count
    local clock time, so the instants are subtracted instead: a day with a
    clock change still has 24 hours.  A ``timestamp_ntz`` is taken in the session's zone.
    """
    micros = F.unix_micros(later.cast("timestamp")) - F.unix_micros(earlier.cast("timestamp"))
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("bigint")


def utc_clock(df, name: str) -> Column:
    """The time column as a UTC wall clock, whatever the session time zone.

    A ``timestamp`` is an instant and its hour or date depend on the session
    zone, so it is converted to the UTC wall clock first; a
    ``timestamp_ntz`` already is a wall clock and is used as it is.
    """
    col = F.col(name)
    if df.schema[name].dataType.typeName() == "timestamp":
        return F.convert_timezone(F.current_timezone(), F.lit("UTC"), col)
    return col


def weekday_monday0(ts: Column) -> Column:
    """Day of week with Monday = 0 and Sunday = 6."""
    return F.weekday(ts).cast("int")


def calendar_columns(ts: Column, prefix: str = "transaction_") -> dict[str, Column]:
    """Hour, day of month, month, year, weekday (Monday = 0) and weekend flag
    of a wall-clock column (see :func:`utc_clock`)."""
    dow = weekday_monday0(ts)
    return {
        f"{prefix}hour": F.hour(ts).cast("int"),
        f"{prefix}day": F.dayofmonth(ts).cast("int"),
        f"{prefix}month": F.month(ts).cast("int"),
        f"{prefix}year": F.year(ts).cast("int"),
        f"{prefix}dayofweek": dow,
        f"{prefix}weekend": F.when(dow.isNull(), F.lit(None).cast("int"))
                           .otherwise(dow.isin(5, 6).cast("int")),
    }


def logistic_probability(features: list[Column], coefficients: list[float],
                         intercept: float) -> Column:
    """p = 1 / (1 + exp(-(b + sum w_i x_i))); null when any feature is null."""
    margin = F.lit(float(intercept))
    for x, w in zip(features, coefficients):
        margin = margin + x.cast("double") * F.lit(float(w))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def round_half_even(col: Column, scale: int) -> Column:
    return F.bround(col, scale)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, or 0 when the denominator is 0 (metric convention)."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))
